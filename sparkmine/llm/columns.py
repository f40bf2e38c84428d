"""Arrow text columns as numpy arrays, and column bookkeeping shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.workspace import cut_lineage

#: Whole documents are worked on in groups of about this many bytes, so the numpy
#: arrays of a task stay small whatever the size of an Arrow batch.
GROUP_BYTES = 4 << 20

#: Stands for a missing document id where ids are compared: it sorts before all others.
NO_ID = -(2**63)


#: Bytes of text that a Python worker gets at once, unless the session sets another limit than Spark's.
BATCH_SETTING, SPARK_BATCH, BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "8m"


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small enough for two Python workers beside an executor's heap."""
    if spark.conf.get(BATCH_SETTING, SPARK_BATCH) == SPARK_BATCH:
        spark.conf.set(BATCH_SETTING, BATCH)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its ``len + 1`` value offsets; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    width = np.int64 if str(column.type).startswith("large") else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds.astype(np.int64)


def document_groups(
    column: pa.Array, size: int = GROUP_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive whole documents: first row, their bytes, and offsets into those bytes."""
    data, bounds = utf8(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        last = max(int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1, row + 1)
        last = min(last, rows)
        yield row, data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row]
        row = last


def row_key(column: str) -> Column:
    """A document id to join on that is never null."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(NO_ID))


def own_ids(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each document as ``row``, with an ``id`` that no other row has and that sorts like its own.

    Rows are numbered, and written, only if they share an id or several have none; those follow one
    another in an order set by their texts.
    """
    rows = documents.select(row_key(id_column).alias("id"), F.struct("*").alias("row"))
    if rows.groupBy("id").count().filter("count > 1").isEmpty():
        return rows
    # The random number spreads copies over the ranges of the sort.
    ordered = rows.orderBy("id", F.xxhash64(F.col("row").getField(text_column)), F.rand(0))
    return cut_lineage(ordered.select(F.monotonically_increasing_id().alias("id"), "row"))


def add_columns(rows: DataFrame, values: Column, names: Sequence[str]) -> DataFrame:
    """The fields of the struct column ``row`` and of ``values``, which win over equal names."""
    taken = {name.lower() for name in names}
    fields = rows.schema["row"].dataType.names
    kept = [F.col("row").getField(c).alias(c) for c in fields if c.lower() not in taken]
    return rows.select("row", values.alias("values")).select(*kept, *(F.col("values").getField(n).alias(n) for n in names))
