"""Exact quantiles of groups of any size.

Equal values are counted first. The counts are then sorted by group and value into ranges, and each range
gets the number of rows that its group has in the ranges before it. A running sum inside a range thus gives
every value's ranks in its whole group, though no task holds more than a range.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.workspace import cut_lineage


def group_quantiles(rows: DataFrame, group: str, value: str, shares: Mapping[str, str]) -> DataFrame:
    """``group``, ``n`` and a column for each share: the value at rank share x n, rounded up, in ascending order.

    ``shares`` maps column names to shares over 0 and up to 1, written as text (``"0.25"``) so that ranks are exact. Equal
    values each keep a rank. Null values are left out; a null group is a group of its own.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).alias("v")).agg(
        F.count(F.lit(1)).alias("times"))
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(counts.repartitionByRange(partitions, "g", "v").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("g").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, and one more for each further group in it.
    parts = placed.groupBy("g", "part").agg(F.sum("times").alias("own")).select(
        F.col("g").alias("g_"), F.col("part").alias("part_"), F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"),
        F.sum("own").over(Window.partitionBy("g")).alias("n"))
    upto = F.col("before") + F.sum("times").over(Window.partitionBy("g", "part").orderBy("v"))
    ranked = placed.join(parts, F.col("g").eqNullSafe(F.col("g_")) & (F.col("part") == F.col("part_"))).select(
        "g", "v", "n", "times", upto.alias("last"))

    def at(share: str):
        exact = Fraction(share)
        rank = F.expr(f"(n * {exact.numerator} + {exact.denominator - 1}) div {exact.denominator}")
        return F.max(F.when((rank <= F.col("last")) & (rank > F.col("last") - F.col("times")), F.col("v")))

    return ranked.groupBy(F.col("g").alias(group)).agg(F.max("n").alias("n"), *(at(s).alias(name) for name, s in shares.items()))
