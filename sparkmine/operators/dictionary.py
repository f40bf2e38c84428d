"""Dense, collision-free integer codes for string ids.

The distinct ids are range-partitioned and sorted; each id's code is its
position inside its partition plus the number of ids in all earlier
partitions, which is its rank in binary order.  The rank does not depend on
where partition boundaries fall, so reruns give the same codes, and only one
row per partition (its size) reaches the driver.  Joins and aggregates keyed by
4-byte codes shuffle far fewer bytes than 22-character string ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.workspace import cut_lineage

MAX_CODE = 2**31 - 1


def number_sorted(rows: DataFrame, *order, partitions: int | None = None) -> tuple[DataFrame, int]:
    """``rows`` with ``position`` (from 0) in the given order, and how many rows there are.

    No two rows may be equal in ``order``, or their positions could change from run to run.
    """
    n_parts = partitions or max(1, rows.sparkSession.sparkContext.defaultParallelism)
    first = F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ordered = cut_lineage(
        rows.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .select(
            *rows.columns,
            F.spark_partition_id().alias("pid"),
            (F.monotonically_increasing_id() - first).alias("pos"),
        )
    )
    sizes = ordered.groupBy("pid").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(
        "pid",
        (F.sum("n").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("offset"),
    ).fillna(0, ["offset"])
    total = sizes.agg(F.sum("n")).first()[0] or 0
    numbered = ordered.join(F.broadcast(offsets), "pid").select(
        *rows.columns, (F.col("offset") + F.col("pos")).alias("position"))
    return numbered, total


def build_dictionary(ids: DataFrame, kind: str, partitions: int | None = None) -> DataFrame:
    """``kind, id, code``: dense, collision-free int codes for the distinct ``id`` values."""
    distinct = ids.select("id").where(F.col("id").isNotNull()).distinct()
    numbered, total = number_sorted(distinct, "id", partitions=partitions)
    if total > MAX_CODE:
        raise ValueError(f"{total} distinct {kind} ids do not fit in 31-bit codes")
    return numbered.select(F.lit(kind).alias("kind"), "id", F.col("position").cast("int").alias("code"))


def codes(dictionary: DataFrame, id_col: str, code_col: str) -> DataFrame:
    return dictionary.select(F.col("id").alias(id_col), F.col("code").alias(code_col))
