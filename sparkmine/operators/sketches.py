"""One-pass summaries: distinct raters per business and widespread words.

``approx_distinct`` keeps a DataSketches theta sketch per group.  Sketches are
built map-side and merged across partitions, so a group holding a third of
all rows costs one sketch of at most 2^lg_k hashes, not a gathered set.  Up to
2^lg_k distinct values the sketch holds the 63-bit hash of each and the count is
exact; above, its relative standard error is 1 / sqrt(2^lg_k), 0.8% for the
default lg_k 14, so a 5% bound holds with a wide margin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14


def approx_distinct(df: DataFrame, key: str, value: str, lg_k: int = DEFAULT_LG_K,
                    name: str = "estimate") -> DataFrame:
    """``key, name``: estimated number of distinct non-NULL ``value`` per ``key``."""
    return df.groupBy(key).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(value), lg_k)).cast("bigint").alias(name)
    )


def widespread_items(pairs: DataFrame, report_fraction: float, error_fraction: float) -> DataFrame:
    """``item, est_support`` for items in at least ``report_fraction`` of the baskets.

    ``pairs`` are distinct (basket, item) pairs.  Items are counted with one
    grouped aggregate combined map-side; the output is cut at the midpoint
    between the two fractions, so every item at or above ``report_fraction`` is
    reported and none below ``report_fraction - 2 * (report - midpoint)``
    (``error_fraction`` when it is half of ``report_fraction``).  The counts are
    exact, which meets any error bound; the vocabulary, not the data, bounds
    the aggregate's output.
    """
    n = pairs.select("basket_id").distinct().count()
    cutoff = (report_fraction + error_fraction) / 2.0 * n
    return (
        pairs.groupBy("item")
        .agg(F.count(F.lit(1)).alias("est_support"))
        .where(F.col("est_support") >= F.lit(cutoff))
    )
