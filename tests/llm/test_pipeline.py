"""Every stage over the given tables and over rows with nulls, copies and more columns."""

import pytest

import corpus_pipeline
from sparkmine.llm.suffixes import remove_repeated_bytes


def test_all_stages_over_the_smallest_table(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    assert out.filter("n_tokens > 0 and decodes").count() == out.count() > 50


@pytest.mark.parametrize("stage", [s for s in corpus_pipeline.STAGES], ids=lambda s: s[0])
def test_odd_rows(spark, sf001, stage):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(1, text, "a", "x", 5, "k"), (1, text, "a", "x", 5, "k"), (2, text + " more", None, None, None, "k"),
            (None, None, None, None, None, None), (3, "", "a", "x", 0, "k"), (4, "é" * 5000, "a", "y", 1, "k")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string")
    out = stage[1](spark, docs, sf001)
    assert out.count() > 0
    if stage is not corpus_pipeline.STAGES[-1]:
        assert out.columns == docs.columns
    assert stage[1](spark, docs.limit(0), sf001).count() == 0


def test_rows_without_or_with_equal_ids_stay_apart(spark, sf001):
    texts = [" ".join(f"{word}{k * k}" for k in range(60)) for word in ("ant", "bee", "cow", "dog")]
    rows = [(None, texts[0], 7), (None, texts[1], 8), (5, texts[2], 9), (5, texts[3], 10), (5, texts[3], 10)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id int")
    kept = corpus_pipeline.drop_near_copies(spark, docs, sf001)
    assert sorted((r.text, r.id) for r in kept.collect()) == sorted({(t, i) for _, t, i in rows})
    more = docs.union(spark.createDataFrame([(None, texts[0] + " " + texts[2], 11)], docs.schema))
    cut = {r.id: r.kept.decode() for r in remove_repeated_bytes(more).collect()}
    assert cut[8] == texts[1] and texts[0] in (cut[7], cut[11][: len(texts[0])])
