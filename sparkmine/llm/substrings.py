"""Exact substring deduplication on words, by seed and extend.

Every passage of ``min_words`` words holds a winnowed anchor: the short word sequence with
the least hash in it. Documents are joined on these anchors, each match is extended both ways
over the windows that hold the anchor, and overlapping repeated windows grow into maximal
repeats of at least ``min_words`` words. All but the occurrence with the smallest document id go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.columns import add_columns
from sparkmine.llm.repeats import covered, cut_text, join_repeats
from sparkmine.llm.windows import word_values, words

RESULT = "n_words bigint, removed array<struct<first:bigint,last:bigint>>, kept string"
_RANGES = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
_TYPE = pa.struct([("n_words", pa.int64()), ("removed", _RANGES), ("kept", pa.string())])


def _word_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, own = words(data, bounds)
    return word_values(data, starts, ends), own


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 13,
    anchor_words: int = 5,
) -> DataFrame:
    """``documents`` with ``n_words``, ``removed`` (word ranges, ends inclusive) and ``kept``.

    A word is a run of characters other than ASCII white space. It is removed if it lies in
    ``min_words`` consecutive words that also start in a document with a smaller id; passages
    are judged on the input, not on what is left. ``kept`` holds the other words, joined by one
    space. A null or empty text has no words. Rows that share an id are documents of
    their own; a null id sorts first. Columns named like a result are
    replaced.
    """
    joined = join_repeats(
        documents, id_column, text_column, _word_tokens, min_words, anchor_words, within=False, steps=(4, 1)
    )

    def keep(text: bytes, starts: np.ndarray, n: np.ndarray) -> dict:
        found = text.split()
        if not len(starts):
            return {"n_words": len(found), "removed": [], "kept": b" ".join(found).decode()}
        left, at, removed = [], 0, []
        for first, end in zip(*(x.tolist() for x in covered(starts, n, min_words)), strict=True):
            left += found[at:first]
            removed.append({"first": first, "last": end - 1})
            at = end
        return {"n_words": len(found), "removed": removed, "kept": b" ".join(left + found[at:]).decode()}

    over = cut_text(keep)

    @F.arrow_udf(RESULT)
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(over(text, spans), _TYPE)

    return add_columns(joined, cut(F.col("row").getField(text_column), "runs"), ["n_words", "removed", "kept"])
