"""Exact substring deduplication on bytes, by refining buckets of suffixes.

Suffixes start out in buckets of equal q-grams. A bucket is refined by sorting its members on
the identifiers of the text at later offsets; a member that stays alone is settled and leaves,
and the buckets that are left are refined again on the identifiers found so far, until they
stand for ``min_bytes`` equal bytes. Only one suffix in every few dozen enters: the one whose
q-gram has the least hash in its window, which equal windows choose alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.columns import add_columns
from sparkmine.llm.repeats import covered, cut_text, join_repeats
from sparkmine.llm.windows import BYTE_VALUES

RESULT = "n_bytes bigint, removed array<struct<first:bigint,last:bigint>>, kept binary"
_RANGES = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
_TYPE = pa.struct([("n_bytes", pa.int64()), ("removed", _RANGES), ("kept", pa.binary())])


def _byte_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[data], bounds


def remove_repeated_bytes(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 100,
    q: int = 32,
) -> DataFrame:
    """``documents`` with ``n_bytes``, ``removed`` (byte ranges, ends inclusive) and ``kept``.

    Texts are taken as UTF-8; a null text is empty. A byte is removed if it lies in ``min_bytes``
    bytes that also start earlier: in a document with a smaller id, or before them in the same
    one. Strings are judged on the input, not on what is left. ``kept`` holds the other bytes, and
    can begin or end within a character. Rows that share an id are documents of their own, one
    after the other; a null id sorts first. Columns named like a result are replaced.
    """
    joined = join_repeats(
        documents, id_column, text_column, _byte_tokens, min_bytes, q, within=True, steps=(32, 8, 1)
    )

    def keep(text: bytes, starts: np.ndarray, n: np.ndarray) -> dict:
        if not len(starts):
            return {"n_bytes": len(text), "removed": [], "kept": text}
        left, at, removed = [], 0, []
        for first, end in zip(*(x.tolist() for x in covered(starts, n, min_bytes)), strict=True):
            left.append(text[at:first])
            removed.append({"first": first, "last": end - 1})
            at = end
        return {"n_bytes": len(text), "removed": removed, "kept": b"".join([*left, text[at:]])}

    over = cut_text(keep)

    @F.arrow_udf(RESULT)
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(over(text, spans), _TYPE)

    return add_columns(joined, cut(F.col("row").getField(text_column), "runs"), ["n_bytes", "removed", "kept"])
