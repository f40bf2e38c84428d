"""How many businesses that accounts rated well later were among their recommendations.

Recommending by popularity needs no lists: a business is among an account's best ``k`` if fewer than ``k``
businesses before it are unrated, that is, if its place less the account's rated businesses before it is
below ``k``. These are counted in blocks of places, so that an account that rated almost everything is spread
over as many tasks as there are blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.operators.dictionary import number_sorted

PAIR = ["user_code", "business_code"]
#: Places by popularity in a block.
BLOCK_PLACES = 4096


def later_liked(rated: DataFrame, later: DataFrame, min_stars: float = 4.0) -> DataFrame:
    """``user_code, business_code``: pairs with at least ``min_stars`` in ``later`` that ``rated`` lacks."""
    return later.where(F.col("stars") >= min_stars).select(*PAIR).distinct().join(rated.select(*PAIR), PAIR, "left_anti")


def popular_hits(liked: DataFrame, rated: DataFrame, k: int = 10, block_places: int = BLOCK_PLACES) -> DataFrame:
    """The pairs of ``liked`` whose business is among the ``k`` with most raters that the user has not rated.

    ``rated`` holds each pair once. Equal numbers of raters are ordered by ``business_code``.
    """
    raters = rated.groupBy("business_code").agg(F.count(F.lit(1)).alias("n"))
    places, _ = number_sorted(raters, F.desc("n"), "business_code")
    places = places.select("business_code", F.col("position").alias("place"))
    known = rated.select(*PAIR).join(liked.select("user_code").distinct(), "user_code", "left_semi")
    points = (
        known.withColumn("counted", F.lit(1)).unionByName(liked.select(*PAIR).withColumn("counted", F.lit(0)))
        .join(places, "business_code").withColumn("block", F.floor(F.col("place") / block_places)))
    upto = Window.partitionBy("user_code", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    inside = points.withColumn("inside", F.sum("counted").over(upto)).where("counted = 0")
    earlier = Window.partitionBy("user_code").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = points.groupBy("user_code", "block").agg(F.sum("counted").alias("own")).select(
        "user_code", "block", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    unrated_before = F.col("place") - F.col("inside") - F.col("before")
    return inside.join(blocks, ["user_code", "block"]).where(unrated_before < k).select(*PAIR)


def hit_rates(liked: DataFrame, hits: dict[str, DataFrame]) -> DataFrame:
    """``method, n_users, n_relevant, n_hits, n_users_hit, recall`` for the pairs of ``liked`` that each method found."""
    marked = liked.select(*PAIR)
    for method, found in hits.items():
        marked = marked.join(found.select(*PAIR, F.lit(1).alias(method)), PAIR, "left")
    users = marked.groupBy("user_code").agg(F.count(F.lit(1)).alias("n"), *(F.count(F.col(m)).alias(m) for m in hits))
    totals = users.agg(
        F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_relevant"),
        F.array(*(F.struct(F.lit(m).alias("method"), F.coalesce(F.sum(m), F.lit(0)).alias("n_hits"),
                           F.count_if(F.col(m) > 0).alias("n_users_hit")) for m in hits)).alias("found"))
    return totals.select("n_users", "n_relevant", F.inline("found")).select(
        "method", "n_users", "n_relevant", "n_hits", "n_users_hit", F.try_divide("n_hits", "n_relevant").alias("recall"))
