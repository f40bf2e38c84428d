"""Mixing sources to target weights: an exact share of words from each, in random order.

Each document gets a random but repeatable key from its id. Within a source, documents are
taken by ascending key. The first digits of the key deal a source out into ranges; word
counts are summed by range, and the sums of earlier ranges, added to those within a range,
tell each document where it starts. So no source has to be in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.columns import row_key
from sparkmine.workspace import cut_lineage

RANGES = 1 << 10


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def capped_shares(sizes: dict[str | None, int], weights: dict[str | None, float], most: float) -> dict[str | None, float]:
    """Share the sum of all sizes out by weight; no share is above ``most`` times its own size, and
    what is over goes to the others by weight."""
    left, shares = float(sum(sizes.values())), {}
    open_sources = {s for s in sizes if sizes[s] and weights[s] > 0}
    while open_sources:
        unit = left / sum(weights[s] for s in sorted(open_sources, key=lambda s: (s is None, s or "")))
        full = {s for s in open_sources if weights[s] * unit > most * sizes[s]}
        if not full:
            shares |= {s: weights[s] * unit for s in open_sources}
            break
        shares |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources -= full
    return {s: shares.get(s, 0.0) for s in sizes}


def mix_sources(
    documents: DataFrame,
    weights: Callable[[list[str | None]], dict[str | None, float]],
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Per document: id, source, ``size`` (words), ``source_size``, ``target``, and ``taken``.

    ``weights`` gets the sources, sorted by code point with null last, and returns their weights.
    The list of sources and sizes is held by the driver: a mix names each source with its weight.
    ``target`` is the source's share in words, at most ``max_epochs`` times its size. A source is
    passed through as often as the target needs; in the last pass the document at the cut gives
    only its first words. So ``taken`` adds up to the target, rounded, and is at most
    ``size * ceil(max_epochs)`` for a document. An empty or null text has size 0 and gives nothing.
    The same rows give the same mix in any order or layout.
    """
    key = F.xxhash64(row_key(id_column), F.lit(seed))
    sized = cut_lineage(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size"), key.alias("key"),
        F.pmod(F.shiftrightunsigned(key, 40), F.lit(RANGES)).cast("int").alias("range"),
    ))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    sizes = {r.source: r.words for r in ranges.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = capped_shares(sizes, weights(names), max_epochs)
    budgets = documents.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in names], "source string, source_size bigint, target double"
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        F.col("source").alias("s"), F.col("range").alias("r"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    ).join(budgets, F.col("s").eqNullSafe(F.col("source"))).drop("source")
    own = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))).withColumn(
        "start", F.col("before") + F.sum("size").over(own) - F.col("size")
    )
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("start")
    taken = passes * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))
    return placed.select(
        F.col("id").alias(id_column), F.col("source").alias(source_column),
        "size", "source_size", "target", taken.cast("bigint").alias("taken"),
    )
