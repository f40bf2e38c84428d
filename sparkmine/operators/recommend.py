"""The businesses that a factor model predicts each user to rate highest.

A predicted rating is the product of two factor vectors, so it is at most the product of their lengths.
Businesses are therefore taken in blocks, those with the longest vectors first, and a user is done once its
k-th best prediction is at least what the longest vector still to come could give. Only users that are not done
meet the next block. One block at a time, of bounded size, is sent to all tasks; users are dealt into groups by a
hash, and bring the businesses of that block that they have rated.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.workspace import cut_lineage

#: Businesses in a block and users in a group, about.
BLOCK_BUSINESSES, GROUP_USERS = 4096, 1024
_STATE = "user_code int, features array<float>, part int, codes array<int>, scores array<float>, n_blocks int, done boolean"
_LISTS = {"features": pa.list_(pa.float32()), "codes": pa.list_(pa.int32()), "scores": pa.list_(pa.float32())}


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten()).reshape(rows, -1)


def _search(codes: np.ndarray, factors: np.ndarray, longest_left: float, k: int):
    """A function that offers the businesses of a block to the users of a group."""

    def over(users: pa.Table, rated: pa.Table) -> pa.Table:
        users = users.sort_by("user_code")
        if not len(users):  # all users of the group are done
            return pa.table({**{c: users[c].cast(_LISTS.get(c, users[c].type)) for c in users.column_names}, "done": pa.array([], pa.bool_())})
        own = _matrix(users["features"], len(users))
        scores = own @ factors.T
        row = np.searchsorted(users["user_code"].to_numpy(), rated["user_code"].to_numpy())
        # Ratings of users that are done find no row of their own.
        row = np.minimum(row, len(users) - 1)
        known = users["user_code"].to_numpy()[row] == rated["user_code"].to_numpy()
        scores[row[known], np.searchsorted(codes, rated["business_code"].to_numpy()[known])] = -np.inf
        offered = np.hstack([_matrix(users["scores"], len(users)), scores])
        names = np.hstack([_matrix(users["codes"], len(users)), np.broadcast_to(codes, scores.shape)])
        best = np.argpartition(-offered, k - 1, axis=1)[:, :k]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(offered, best, 1), axis=1, kind="stable"), 1)
        offered, names = np.take_along_axis(offered, best, 1), np.take_along_axis(names, best, 1)
        # Predictions are 32-bit numbers: leave room for their rounding.
        bound = np.linalg.norm(own, axis=1) * longest_left * (1 + 1e-5)
        done = offered[:, -1] >= bound
        best = {"features": own, "codes": names.astype(np.int32), "scores": offered.astype(np.float32)}
        lists = {c: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(_LISTS[c]) for c, x in best.items()}
        return pa.table({
            "user_code": users["user_code"], "part": users["part"], **lists,
            "n_blocks": pa.array(users["n_blocks"].to_numpy() + 1, pa.int32()), "done": done,
        })

    return over


def best_unrated(users: DataFrame, businesses: DataFrame, rated: DataFrame, k: int = 10,
                 block_businesses: int = BLOCK_BUSINESSES, group_users: int = GROUP_USERS) -> DataFrame:
    """``user_code, rank, business_code, score, n_blocks``: each user's ``k`` best businesses that it has not rated.

    ``users`` and ``businesses`` hold ``id, features`` of a factor model; ``rated`` holds ``user_code,
    business_code``. ``n_blocks`` counts the blocks of businesses that the user was compared with.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    ranges = max(1, math.ceil(businesses.count() / block_businesses))
    placed = cut_lineage(
        businesses.select(F.col("id").alias("business_code"), "features", length.alias("length"))
        .repartitionByRange(ranges, F.desc("length"), "business_code").withColumn("block", F.spark_partition_id()))
    blocks = placed.groupBy("block").agg(F.max("length").alias("length")).orderBy("block").collect()
    part = F.pmod(F.hash("user_code"), F.lit(max(1, math.ceil(users.count() / group_users))))
    empty = F.array_repeat(F.lit(-1), k), F.array_repeat(F.lit(float("-inf")).cast("float"), k)
    waiting = users.select(F.col("id").alias("user_code"), "features").select(
        "user_code", "features", part.alias("part"), empty[0].alias("codes"), empty[1].alias("scores"), F.lit(0).alias("n_blocks"))
    rated = cut_lineage(rated.join(placed.select("business_code", "block"), "business_code").select(
        "user_code", "business_code", "block", part.alias("part")))
    found = []
    for k_block, block in enumerate(blocks):
        own = placed.where(F.col("block") == block.block).select("business_code", "features").orderBy("business_code").toArrow()
        left = blocks[k_block + 1].length if k_block + 1 < len(blocks) else 0.0
        search = _search(own["business_code"].to_numpy(), _matrix(own["features"], len(own)), left, k)
        known = rated.where(F.col("block") == block.block).select("user_code", "business_code", "part")
        state = cut_lineage(waiting.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(search, _STATE))
        found.append(state if k_block + 1 == len(blocks) else state.where("done"))
        waiting = state.where("NOT done").drop("done")
        if waiting.isEmpty():
            break
    if not found:
        return users.sparkSession.createDataFrame([], "user_code int, rank int, business_code int, score double, n_blocks int")
    result = found[0]
    for part_found in found[1:]:
        result = result.unionByName(part_found)
    return result.select("user_code", "n_blocks", F.posexplode(F.arrays_zip("codes", "scores")).alias("place", "best")).where(
        "best.codes >= 0 AND best.scores > double('-inf')").select(
        "user_code", (F.col("place") + 1).alias("rank"), F.col("best.codes").alias("business_code"),
        F.col("best.scores").cast("double").alias("score"), "n_blocks")
