"""Partition layouts: rows per partition and the cost of a keyed count under each.

A layout is how rows are spread over partitions before a keyed aggregate:

* ``scan``        -- as the files were split by the reader;
* ``round_robin`` -- ``repartition(n)``, even sizes regardless of key;
* ``keyed``       -- ``repartition(n, key)``, every key in one partition, so the
  aggregate after it needs no further shuffle.

Partition sizes are computed with ``spark_partition_id`` and a grouped count,
zero-filled against ``range(n)``; only one row per partition reaches the driver.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUTS = ("scan", "round_robin", "keyed")


def apply_layout(df: DataFrame, layout: str, n: int, key: str) -> DataFrame:
    if layout == "scan":
        return df
    if layout == "round_robin":
        return df.repartition(n)
    if layout == "keyed":
        return df.repartition(n, key)
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")


def num_partitions(df: DataFrame) -> int:
    return df.rdd.getNumPartitions()


def partition_sizes(spark: SparkSession, df: DataFrame, layout: str, n: int, key: str) -> DataFrame:
    """One row per partition of ``df`` under ``layout``: ``layout, partition, n``."""
    laid = apply_layout(df, layout, n, key)
    parts = num_partitions(laid) if layout == "scan" else n
    counts = (
        laid.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    slots = spark.range(parts).select(F.col("id").cast("int").alias("partition"))
    return (
        slots.join(counts, "partition", "left")
        .select(
            F.lit(layout).alias("layout"),
            "partition",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def keyed_count(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def time_keyed_count(df: DataFrame, key: str) -> int:
    """Milliseconds to run the keyed count to completion without writing anything."""
    started = time.perf_counter()
    keyed_count(df, key).write.format("noop").mode("overwrite").save()
    return int(round((time.perf_counter() - started) * 1000))


def compare_layouts(
    spark: SparkSession, df: DataFrame, key: str, n: int, layouts=LAYOUTS
) -> DataFrame:
    """Per layout: rows per partition (an array, empty partitions included) and the
    time of a keyed count.

    The input is materialised once first so that every layout starts from the
    same cached scan and the timings compare layouts, not file reading.
    """
    base = df.persist()
    base.count()
    rows = []
    for layout in layouts:
        laid = apply_layout(base, layout, n, key)
        sizes = [
            r["n"]
            for r in partition_sizes(spark, base, layout, n, key).orderBy("partition").collect()
        ]
        rows.append((layout, sizes, time_keyed_count(laid, key)))
    base.unpersist()
    return spark.createDataFrame(
        rows, "layout string, sizes array<bigint>, elapsed_ms bigint"
    )
