"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it reaches; roots themselves are left out.

    ``links`` has two columns of comparable ids; links to itself, repeated links and either order
    are fine. Large-star and small-star steps take turns until no link changes, which takes few
    turns however long the chains are. Each step is written, so that joins on a node with very
    many links can be split.
    """
    a, b = links.columns
    down = [F.greatest(a, b).alias("node"), F.least(a, b).alias("root")]
    stars = cut_lineage(links.filter(F.col(a) != F.col(b)).select(*down).distinct())
    state = None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 31))).first()
        if not found[0] or found == state:
            return stars
        state = found
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = cut_lineage(both.groupBy("node").agg(F.min("root").alias("least")))
        large = (
            both.join(least, "node").filter(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
        )
        stars = cut_lineage(large.distinct())
        least = cut_lineage(stars.groupBy("node").agg(F.min("root").alias("least")))
        small = (
            stars.join(least, "node").filter(F.col("root") != F.col("least"))
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
        )
        stars = cut_lineage(least.withColumnRenamed("least", "root").union(small).distinct())
