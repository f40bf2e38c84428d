"""Salted equi-joins for keys that make a large share of the joined rows.

When one key (a very popular business, the basket of a bulk-rating account)
makes a large share of a join's output, all of it lands in one task.
``split_keys`` multiplies the rows that both sides hold for each key and finds
keys that make more than an average task's share.  Each gets as many salts as it
has such shares; the large side's rows for it are spread over the salts by a hash
of their own columns, and the other side's rows are copied once per salt.

Every key found makes more than one partition's share of all joined rows, so there are
fewer of them than shuffle partitions at any input size, and broadcasting them
is safe.  Other keys get salt 0 on both sides and join as before.  With no such
key at all the plain join is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.workspace import cut_lineage

# Joined rows, a few seconds' work, below which a piece of a key is not worth a task of its own.
SMALLEST_PIECE = 10_000_000


def split_keys(large: DataFrame, small: DataFrame, keys: Sequence[str],
               smallest_piece: int = SMALLEST_PIECE) -> DataFrame | None:
    """``keys..., _salts`` for every key to split when ``large`` joins ``small``, or None."""
    keys = list(keys)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias(name))

    made = cut_lineage(
        count(large, "_l").join(count(small, "_s"), keys)
        .select(*keys, (F.col("_l") * F.col("_s")).alias("_made")))
    total, most = made.agg(F.sum("_made"), F.max("_made")).first()
    partitions = int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    piece = max((total or 0.0) / partitions, float(smallest_piece))
    if most is None or most <= piece:
        return None
    return made.where(F.col("_made") > piece).select(
        *keys, F.ceil(F.col("_made") / F.lit(piece)).cast("int").alias("_salts"))


def salted_join(large: DataFrame, small: DataFrame, keys: Sequence[str],
                hot: DataFrame | None, how: str = "inner") -> DataFrame:
    """``large`` joined with ``small`` on ``keys``, the keys in ``hot`` split across salts.

    ``hot`` comes from ``split_keys``; None means that no key is split.  Supported joins:
    ``inner`` and ``left_semi`` (both keep one output row per matching pair, so salting
    does not change the result).
    """
    keys = list(keys)
    if how not in ("inner", "left_semi"):
        raise ValueError("salted joins support inner and left_semi")
    if hot is None:
        # No key is hot: the plain join keeps the planner free to reuse shuffles.
        return large.join(small, keys, how)
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), salts).cast("int")
    big = (
        large.join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", spread)
        .drop("_salts")
    )
    copies = (
        small.join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
        .drop("_salts")
    )
    return big.join(copies, keys + ["_salt"], how).drop("_salt")
