"""Association rules: which further item baskets hold that already hold certain others."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.workspace import cut_lineage


def association_rules(itemsets: DataFrame, n_baskets: int, confidence: str = "0.5") -> DataFrame:
    """``antecedent, consequent, support, confidence, lift`` for the rules that hold in enough baskets.

    ``itemsets`` (``items, size, support``) are all sets that are frequent among ``n_baskets`` baskets, so they
    include every set one member short of another. A rule says that baskets with the antecedent also hold the
    consequent; its confidence is the share that do, at least ``confidence``, which is text so that the comparison
    is made in whole numbers. Its lift is that share over the share of all baskets with the consequent.
    """
    sets = cut_lineage(itemsets.select("items", "size", "support"))
    rules = sets.where(F.col("size") > 1).select("items", "support", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support")
    held = sets.select(F.col("items").alias("antecedent"), F.col("support").alias("n_antecedent"))
    single = sets.where(F.col("size") == 1).select(F.col("items")[0].alias("consequent"), F.col("support").alias("n_consequent"))
    least = Fraction(confidence)
    wide = "decimal(20,0)"
    enough = (F.col("support").cast(wide) * F.lit(least.denominator).cast("decimal(10,0)")
              >= F.col("n_antecedent").cast(wide) * F.lit(least.numerator).cast("decimal(10,0)"))
    share = F.col("support") / F.col("n_antecedent")
    return rules.join(held, "antecedent").where(enough).join(single, "consequent").select(
        "antecedent", "consequent", "support", share.alias("confidence"),
        (share / (F.col("n_consequent") / F.lit(n_baskets))).alias("lift"))
