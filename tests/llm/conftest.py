import pytest

TEXTS = "doc_id bigint, text string, source string"


@pytest.fixture(scope="session")
def documents(spark):
    """A DataFrame of made-up documents from a list of texts or of (id, text) pairs."""

    def make(rows):
        pairs = [r if isinstance(r, tuple) else (k, r) for k, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "a") for i, t in pairs], TEXTS).repartition(3)

    return make
