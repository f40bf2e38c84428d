"""Frequent itemsets: baskets, Apriori levels, SON's two passes and report rendering.

Input is a long table of (basket, item) pairs.  A basket is the set of its
distinct non-NULL items, compared as exact strings; the support of an itemset
is the number of baskets containing all of its members, and an itemset is
frequent at support ``s`` (an absolute, inclusive basket count).

Counting plan.  Itemsets are found level by level.  Two frequent (k-1)-itemsets that
share all but their last member make a candidate of size k: every frequent k-set
arises so, because all its subsets are frequent.  Candidates are counted in baskets that
are packed into bits once (``operators.basket_bits``), so the occurrences of itemsets
in baskets are never written or shuffled, and a very large basket is no task's burden.

The same code runs SON's first pass with the chunk as an extra grouping key
and a per-chunk threshold, so every chunk is mined in parallel across the
cluster instead of inside one task.  The second pass counts the union of the local
candidates, of all sizes at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions import itemset_text
from sparkmine.operators.basket_bits import SLICE_BASKETS, pack, supports
from sparkmine.workspace import cut_lineage

ITEMSET_SCHEMA = "items array<string>, size int, support bigint"
# Tasks that pair the frequent single items with each other.
PAIRING_PIECES = 32


def support_count(fraction: float, n_baskets: int) -> int:
    """Absolute support for a fraction of the baskets, rounded up exactly (at least 1)."""
    return max(1, math.ceil(Fraction(str(fraction)) * n_baskets))


def basket_pairs(df: DataFrame, basket: str = "basket_id", item: str = "item") -> DataFrame:
    """Distinct ``basket_id, item`` pairs with NULL items removed."""
    return (
        df.select(F.col(basket).alias("basket_id"), F.col(item).alias("item"))
        .where(F.col("item").isNotNull())
        .distinct()
    )


def baskets(pairs: DataFrame) -> DataFrame:
    """``basket_id, items, size``: each basket's distinct items in binary order."""
    return (
        pairs.groupBy("basket_id")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .select("basket_id", "items", F.size("items").cast("int").alias("size"))
    )


def count_baskets(pairs: DataFrame) -> int:
    return pairs.select("basket_id").distinct().count()


def frequent_items(pairs: DataFrame, support: int) -> DataFrame:
    """``item, support`` for items in at least ``support`` baskets."""
    return (
        pairs.groupBy("item")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= support)
    )


def pair_candidates(items: DataFrame) -> DataFrame:
    """``item_a, item_b``: every unordered pair of the given items, ``item_a < item_b``.

    ``items`` holds the frequent single items, whose number is bounded by
    (total pairs) / support.  Each item gets a dense index in binary order and
    is paired with the higher indexes through ``sequence``, so pairs come from
    an equi-join on the index rather than a Cartesian product.
    """
    ranked = items.select(
        "item", (F.row_number().over(Window.orderBy("item")) - 1).alias("idx")
    )
    ranked = cut_lineage(ranked)
    k = ranked.count()
    if k < 2:
        return ranked.sparkSession.createDataFrame([], "item_a string, item_b string")
    # Spark's sequence counts down when start > stop, so the last item is left out.
    higher = ranked.where(F.col("idx") < k - 1).select(
        F.col("item").alias("item_a"),
        F.explode(F.sequence(F.col("idx") + 1, F.lit(k - 1))).alias("j"),
    )
    other = ranked.select(F.col("idx").alias("j"), F.col("item").alias("item_b"))
    return higher.join(other, "j").select("item_a", "item_b")


def level_candidates(frequent: DataFrame, k: int) -> DataFrame:
    """``items, size``: unions of two frequent (k-1)-itemsets sharing their first k-2 members.

    ``frequent`` has ``items`` (sorted arrays of length k-1).  For k = 2 these
    are all pairs of frequent items.  No subset pruning is applied.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    if k == 2:
        singles = frequent.select(F.col("items")[0].alias("item"))
        return pair_candidates(singles).select(
            F.array("item_a", "item_b").alias("items"), F.lit(2).alias("size")
        )
    prev = frequent.where(F.size("items") == k - 1).select(
        F.slice("items", 1, k - 2).alias("prefix"), F.element_at("items", -1).alias("last")
    )
    a, b = prev.alias("a"), prev.alias("b")
    return (
        a.join(b, (F.col("a.prefix") == F.col("b.prefix")) & (F.col("a.last") < F.col("b.last")))
        .select(
            F.concat(F.col("a.prefix"), F.array(F.col("a.last"), F.col("b.last"))).alias("items"),
            F.lit(k).alias("size"),
        )
    )


def _threshold_ok(count: Column, keys: Sequence[str], support: int,
                  n_baskets: int | None) -> Column:
    if not keys:
        return count >= support
    # Local threshold of a chunk with m of the N baskets: count * N >= s * m.
    # The products can pass 64 bits.
    wide = "decimal(19,0)"
    return count.cast(wide) * F.lit(n_baskets).cast(wide) >= (
        F.lit(support).cast(wide) * F.col("_m").cast(wide)
    )


def _extended(level: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """``keys..., items`` of size ``k``: unions of two itemsets of ``level`` sharing all but their last member."""
    # Single items all share the empty prefix, so their pairs are spread over several tasks.
    pieces = PAIRING_PIECES if k == 2 else 1
    last = F.element_at("items", -1)
    prev = level.select(*keys, F.slice("items", 1, k - 2).alias("prefix"), "items", last.alias("last"))
    a = prev.withColumn("piece", F.pmod(F.xxhash64("last"), F.lit(pieces)).cast("int"))
    b = prev.select(*keys, "prefix", F.col("last").alias("next"),
                    F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece"))
    return a.join(b, [*keys, "prefix", "piece"]).where(F.col("next") > F.col("last")).select(
        *keys, F.concat("items", F.array("next")).alias("items"))


def _mine_levels(
    pairs: DataFrame,
    support: int,
    keys: Sequence[str] = (),
    chunk_sizes: DataFrame | None = None,
    n_baskets: int | None = None,
    max_size: int | None = None,
    smallest_piece: int = SLICE_BASKETS,
) -> DataFrame:
    """Level-wise mining over ``pairs`` (``basket_id, item`` plus ``keys``).

    Returns ``keys..., items, size, support``.
    """
    keys = list(keys)

    def _keep(counted: DataFrame) -> DataFrame:
        ok = _threshold_ok(F.col("support"), keys, support, n_baskets)
        sized = counted.join(F.broadcast(chunk_sizes), keys) if keys else counted
        return cut_lineage(sized.where(ok).drop("_m"))

    level = _keep(pairs.groupBy(*keys, F.array("item").alias("items")).agg(F.count(F.lit(1)).alias("support")))
    results = [level.withColumn("size", F.lit(1))]
    if max_size != 1:
        found = level.select(*keys, F.col("items")[0].alias("item"))
        packed = pack(pairs.join(found, [*keys, "item"], "left_semi"), keys, smallest_piece)
    k = 1
    while max_size is None or k < max_size:
        k += 1
        level = _keep(supports(packed, _extended(level, keys, k)))
        if level.isEmpty():
            break
        results.append(level.withColumn("size", F.lit(k)))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(*keys, "items", F.col("size").cast("int").alias("size"),
                      F.col("support").cast("bigint").alias("support"))


def apriori(pairs: DataFrame, support: int, max_size: int | None = None,
            smallest_piece: int = SLICE_BASKETS) -> DataFrame:
    """Every itemset in at least ``support`` baskets: ``items, size, support``.

    A task counts in about ``smallest_piece`` baskets.
    """
    return _mine_levels(pairs, support, max_size=max_size, smallest_piece=smallest_piece)


def chunked(pairs: DataFrame, chunks: int) -> DataFrame:
    """Assign each basket to a chunk: ``basket_id mod chunks`` (non-negative) for
    integral ids, a hash of the id modulo ``chunks`` for any other id type."""
    from pyspark.sql.types import IntegralType

    key = F.col("basket_id")
    if not isinstance(pairs.schema["basket_id"].dataType, IntegralType):
        key = F.xxhash64(key)
    return pairs.withColumn("chunk", F.pmod(key, F.lit(chunks)).cast("int"))


def son_local_candidates(pairs: DataFrame, support: int, chunks: int) -> DataFrame:
    """SON pass 1: ``chunk, items, size, local_support`` for itemsets frequent in a chunk.

    A chunk with m of the N baskets keeps an itemset counted x times when
    ``x * N >= support * m``, an exact integer form of the scaled threshold.
    """
    with_chunk = chunked(pairs, chunks)
    sizes = with_chunk.select("chunk", "basket_id").distinct().groupBy("chunk").agg(
        F.count(F.lit(1)).alias("_m")
    )
    sizes = cut_lineage(sizes)
    n = sizes.agg(F.sum("_m")).first()[0] or 0
    local = _mine_levels(with_chunk, support, keys=["chunk"], chunk_sizes=sizes, n_baskets=n)
    return local.select("chunk", "items", "size", F.col("support").alias("local_support"))


def son_candidate_support(pairs: DataFrame, support: int, chunks: int) -> DataFrame:
    """SON pass 2: exact support over all baskets of every locally frequent itemset."""
    local = son_local_candidates(pairs, support, chunks)
    candidates = cut_lineage(local.select("items").distinct())
    # Every item of a candidate is a candidate itself.
    items = candidates.where(F.size("items") == 1).select(F.col("items")[0].alias("item"))
    counted = supports(pack(pairs.join(items, "item", "left_semi")), candidates)
    return counted.select("items", F.size("items").cast("int").alias("size"), "support")


def son_frequent_itemsets(pairs: DataFrame, support: int, chunks: int = 4) -> DataFrame:
    """SON: local candidates per chunk, exact recount, global threshold."""
    return son_candidate_support(pairs, support, chunks).where(F.col("support") >= support)


def frequent_itemsets(pairs: DataFrame, support: int, method: str = "son",
                      chunks: int = 4) -> DataFrame:
    """Every itemset in at least ``support`` baskets by ``son``, ``apriori`` or ``fpgrowth``."""
    if method == "son":
        return son_frequent_itemsets(pairs, support, chunks)
    if method == "apriori":
        return apriori(pairs, support)
    if method == "fpgrowth":
        return fpgrowth_itemsets(baskets(pairs), support, count_baskets(pairs))
    raise ValueError(f"unknown method {method!r}")


def fpgrowth_itemsets(basket_sets: DataFrame, support: int, n_baskets: int) -> DataFrame:
    """The same itemsets from Spark ML's parallel FP-growth, as a cross-check.

    ``minSupport`` is set half a basket below ``support`` so an itemset in
    exactly ``support`` baskets is not lost to floating-point rounding.
    """
    from pyspark.ml.fpm import FPGrowth

    if support > n_baskets:
        return basket_sets.sparkSession.createDataFrame([], ITEMSET_SCHEMA)
    model = FPGrowth(itemsCol="items", minSupport=(support - 0.5) / n_baskets,
                     minConfidence=1.0).fit(basket_sets.select("items"))
    return model.freqItemsets.select(
        F.sort_array("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("support"),
    )


def size_summary(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy("size").agg(
        F.count(F.lit(1)).alias("n_itemsets"), F.max("support").alias("max_support")
    )


def report_lines(itemsets: DataFrame) -> DataFrame:
    """``size, line``: the itemsets of each size rendered ``(a,b),(a,c)`` in array order.

    Each line holds all itemsets of one size, as the report format requires;
    lines are built per size in parallel.
    """
    rendered = F.struct(F.col("items").alias("k"), itemset_text("items").alias("t"))
    return itemsets.groupBy("size").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(rendered)), lambda x: x["t"]), ",")
        .alias("line")
    )


def report_text(lines: DataFrame) -> DataFrame:
    """``size, pos, line`` rows of the report file: sizes ascending, a blank line
    (``pos`` 0) before every size but the first.  Write them ordered by size, pos."""
    first = lines.agg(F.min("size")).first()[0]
    parts = F.when(
        F.col("size") == F.lit(first), F.array(F.struct(F.lit(1).alias("pos"), F.col("line")))
    ).otherwise(
        F.array(F.struct(F.lit(0).alias("pos"), F.lit("").alias("line")),
                F.struct(F.lit(1).alias("pos"), F.col("line")))
    )
    return lines.select("size", F.explode(parts).alias("p")).select("size", "p.pos", "p.line")
