"""Suggestions that need no rating history: businesses alike by their raters, and the best of each city.

Similar businesses come from joining the raters with themselves, which makes a row for every two
businesses of every account: far more rows than there are ratings, so they are never shuffled. Instead the ratings are:
businesses are dealt into blocks, and every two blocks meet in a partition of their own. Its task counts the raters
that their businesses share and returns only the best of each business.

An account that rates almost everything would still make a row for almost every two businesses. So the heaviest accounts,
one fewer than two businesses must share, stay out of that count: any pair that shares enough raters shares one
of the others too. Whether the heavy accounts rated both businesses is added afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.operators.blocks import spread
from sparkmine.operators.dictionary import build_dictionary, codes
from sparkmine.operators.neighbors import BLOCK_RATINGS, SMALLEST_PIECE
from sparkmine.operators.ratings import heaviest_accounts
from sparkmine.workspace import cut_lineage

# Joined rows that a task works on at a time, about.
STEP_ROWS = 2_000_000


def _steps(ends: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of rows that make up to ``most`` joined rows, or of one row; ``ends`` counts those made up to each row."""
    start = 0
    while start < len(ends):
        made = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, made + most, "right")))
        yield slice(start, end)
        start = end


def _shared_raters(own: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], size: int,
                   step_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``a, b, n``: how many users rated both, for some businesses ``a`` of ``own`` at a time.

    Both sides are ``user, business``, with businesses numbered below ``size``.
    """
    order = np.argsort(other[0], kind="stable")
    users, businesses = other[0][order], other[1][order]
    order = np.argsort(own[1], kind="stable")
    user, business = own[0][order], own[1][order].astype(np.int64)
    first = np.searchsorted(users, user)
    count = np.searchsorted(users, user, "right") - first
    last = np.flatnonzero(np.append(business[1:] != business[:-1], True)) if len(business) else np.empty(0, np.int64)
    for group in _steps(np.cumsum(count)[last], step_rows):
        rows = slice(last[group.start - 1] + 1 if group.start else 0, last[group.stop - 1] + 1)
        found = []
        # A business with very many raters takes several steps, whose counts are added up.
        for step in _steps(np.cumsum(count[rows]), step_rows):
            row, place = spread(first[rows][step], count[rows][step])
            found.append(np.unique(business[rows][step][row] * size + businesses[place], return_counts=True))
        pair, n = found[0]
        if len(found) > 1:
            pair, at = np.unique(np.concatenate([pairs for pairs, _ in found]), return_inverse=True)
            n = np.bincount(at, np.concatenate([counts for _, counts in found])).astype(np.int64)
        yield pair // size, pair % size, n


def _best_of_blocks(batches: Iterator[pa.RecordBatch], heavy: list[int], k: int, min_shared: int, min_similarity: float,
                    step_rows: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` businesses of one block that are most like each business of the other."""
    batches = list(batches)
    if not batches:
        return
    user, code, block, other = (np.concatenate([b[c].to_numpy() for b in batches])
                                for c in ("user_code", "business_code", "block", "other"))
    names, business, raters = np.unique(code, return_inverse=True, return_counts=True)
    rated_by_heavy = [np.bincount(business[user == u], minlength=len(names)) for u in heavy]
    light = ~np.isin(user, heavy)
    for mine in np.unique(block):
        own = block == mine
        theirs = light & (block == other[own][0])
        own &= light
        for a, b, n in _shared_raters((user[own], business[own]), (user[theirs], business[theirs]), len(names), step_rows):
            shared = n + sum(rated[a] * rated[b] for rated in rated_by_heavy)
            enough = np.flatnonzero((shared >= min_shared) & (a != b))
            a, b, shared = a[enough], b[enough], shared[enough]
            similarity = shared / (raters[a] + raters[b] - shared)
            order = np.lexsort((b, -shared, -similarity, a))
            order = order[similarity[order] >= min_similarity]
            rank = np.arange(len(order)) - np.searchsorted(a[order], a[order])
            best = order[rank < k]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (names[a[best]], names[b[best]], shared[best].astype(np.int64), similarity[best])],
                ["business_code", "similar_code", "shared_raters", "similarity"])


def similar_businesses(raters: DataFrame, k: int = 10, min_shared: int = 2, min_similarity: float = 0.0,
                       smallest_piece: int = SMALLEST_PIECE, step_rows: int = STEP_ROWS) -> DataFrame:
    """``business_id, rank, similar_id, shared_raters, similarity``: the ``k`` businesses whose raters overlap
    most with each one's own.

    ``raters`` holds ``user_id, business_id``; repeats change nothing. ``similarity`` is the share of users who
    rated both among those who rated either. Two businesses are compared if ``min_shared`` users rated both, and
    kept if they are at least ``min_similarity`` alike. Equal similarities are ranked by shared raters, then by id.
    """
    pairs = cut_lineage(raters.select("user_id", "business_id").distinct())
    users, businesses = (
        cut_lineage(build_dictionary(pairs.select(F.col(f"{kind}_id").alias("id")), kind).select("id", "code"))
        for kind in ("user", "business"))
    coded = cut_lineage(
        pairs.join(codes(users, "user_id", "user_code"), "user_id")
        .join(codes(businesses, "business_id", "business_code"), "business_id").select("user_code", "business_code"))
    heavy = heaviest_accounts(coded.select(F.col("user_code").alias("user_id")), min_shared - 1)
    sizes = coded.groupBy("user_code").agg(F.count(F.lit(1)).cast("double").alias("n"))
    made, ratings = sizes.agg(F.sum(F.when(~F.col("user_code").isin(heavy), F.col("n") * F.col("n"))), F.sum("n")).first()
    partitions = int(raters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(1, math.ceil(math.sqrt(2 * min((made or 0.0) / smallest_piece, partitions))),
                math.ceil((ratings or 0.0) / BLOCK_RATINGS))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    # Codes follow the order of the ids, so that they decide between equals as ids would.
    best = Window.partitionBy("business_code").orderBy(F.desc("similarity"), F.desc("shared_raters"), "similar_code")
    return (
        coded.withColumn("block", F.pmod("business_code", F.lit(count)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
        .withColumn("cell", (high * (high + 1) / 2 + low).cast("int"))
        .repartitionById(count * (count + 1) // 2, "cell").drop("cell")
        .mapInArrow(partial(_best_of_blocks, heavy=heavy, k=k, min_shared=min_shared, min_similarity=min_similarity,
                            step_rows=step_rows),
                    "business_code int, similar_code int, shared_raters bigint, similarity double")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .join(codes(businesses, "business_id", "business_code"), "business_code")
        .join(codes(businesses, "similar_id", "similar_code"), "similar_code")
        .select("business_id", "rank", "similar_id", "shared_raters", "similarity"))


def city_top_businesses(ratings: DataFrame, current: DataFrame, k: int = 10, prior: int = 10) -> DataFrame:
    """``city, rank, business_id, name, n_raters, score``: the ``k`` best-rated open businesses of each city.

    ``ratings`` has one rating per user and business, ``current`` one row per business. The score is the mean
    of a business's ratings and ``prior`` more of the overall mean, so that a few raters alone don't decide.
    Scores are compared in nine decimals; equal ones are ranked by raters, then by id.
    """
    stats = cut_lineage(ratings.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_raters"), F.sum("stars").alias("total")))
    total, count = stats.agg(F.sum("total"), F.sum("n_raters")).first()
    mean = total / count if count else 0.0
    score = (F.col("total") + F.lit(prior * mean)) / (F.col("n_raters") + prior)
    open_now = current.where(F.col("is_open") & F.col("city").isNotNull()).select("business_id", "city", "name")
    best = Window.partitionBy("city").orderBy(F.round("score", 9).desc(), F.desc("n_raters"), "business_id")
    return (
        stats.join(open_now, "business_id").withColumn("score", score)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("city", "rank", "business_id", "name", "n_raters", "score"))
