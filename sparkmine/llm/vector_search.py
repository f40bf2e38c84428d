"""Exact top-k search by inner product over M-trees.

Vectors are dealt out to trees of bounded size. A tree's leaf pages hold near vectors with their
distances from the page's centre and a radius that covers them; its root holds the centres. One more
coordinate gives all vectors of a tree the same length, so that the nearest ones have the largest inner
products. A search takes pages by their least possible distance and stops when none can hold a better
vector; within a page, stored distances and the triangle inequality save most products.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.workspace import cut_lineage

#: Vectors in a tree and in a leaf page, and queries that search a tree in one go.
TREE_ROWS, PAGE_ROWS, QUERY_ROWS = 50_000, 256, 5_000

_PAGE = "tree int, ids array<bigint>, vectors array<double>, away array<double>, centre array<double>, radius double"


def _pages(points: np.ndarray) -> list[np.ndarray]:
    """Split rows by the nearer of two far ones until they fit into pages."""
    full, waiting = [], [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= PAGE_ROWS:
            full.append(rows)
            continue
        own = points[rows]
        one = own[np.argmax(((own - own[0]) ** 2).sum(axis=1))]
        other = own[np.argmax(((own - one) ** 2).sum(axis=1))]
        nearer = own @ (other - one) < (other @ other - one @ one) / 2
        if not len(rows) // 20 < nearer.sum() < len(rows) - len(rows) // 20:
            nearer = np.argsort(np.argsort(own @ (other - one), kind="stable")) < len(rows) // 2
        waiting += [rows[nearer], rows[~nearer]]
    return full


def _build(table: pa.Table) -> pa.Table:
    """The leaf pages of one tree."""
    ids = table.column("id").to_numpy()
    vectors = np.asarray(table.column("vector").combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
    squares = (vectors**2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
    rows = []
    for page in _pages(points):
        centre = points[page].mean(axis=0)
        away = np.sqrt(((points[page] - centre) ** 2).sum(axis=1))
        order = np.argsort(away, kind="stable")
        page, away = page[order], away[order]
        rows.append((ids[page], points[page].ravel(), away, centre, away[-1]))
    tree = np.full(len(rows), table.column("tree")[0].as_py(), np.int32)
    lists = [pa.array([r[k] for r in rows]) for k in range(5)]
    return pa.Table.from_arrays([pa.array(tree), *lists], ["tree", "ids", "vectors", "away", "centre", "radius"])


def _search(k: int):
    def over(pages: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if pages.num_rows and queries.num_rows:
            centres = np.array(pages.column("centre").to_pylist())
            radii = pages.column("radius").to_numpy()
            leaves = [
                (np.asarray(i.values), np.asarray(v.values).reshape(len(i), -1), np.asarray(a.values))
                for i, v, a in zip(*(pages.column(c) for c in ("ids", "vectors", "away")), strict=True)
            ]
            length = (centres.shape[1] and leaves[0][1][0] @ leaves[0][1][0]) or 0.0
            names = queries.column("id").to_numpy()
            asked = np.asarray(queries.column("vector").combine_chunks().flatten(), np.float64).reshape(len(names), -1)
            for name, q in zip(names, asked, strict=True):
                found.append(_nearest(int(name), q, k, centres, radii, leaves, length))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.Table.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["query_id", "vec_id", "score"])

    return over


def _nearest(name, q, k, centres, radii, leaves, length):
    """The k best vectors of a tree for one query, other than itself; ties go to smaller ids."""
    square = q @ q
    point = np.append(q, 0.0)
    distance = np.sqrt(((centres - point) ** 2).sum(axis=1))
    least = distance - radii
    slack = 1e-6 * (1 + math.sqrt(square + length))  # covers rounding of the distances
    ids, scores, worst = np.zeros(0, np.int64), np.zeros(0), math.inf
    for page in np.argsort(least, kind="stable"):
        if least[page] > worst + slack:
            break
        own, vectors, away = leaves[page]
        low, high = np.searchsorted(away, [distance[page] - worst - slack, distance[page] + worst + slack])
        ids = np.concatenate([ids, own[low:high]])
        scores = np.concatenate([scores, vectors[low:high, :-1] @ q])
        keep = ids != name
        ids, scores = ids[keep], scores[keep]
        best = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[best], scores[best]
        if len(ids) == k:
            worst = math.sqrt(max(0.0, square + length - 2 * scores[-1]))
    return np.full(len(ids), name), ids, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k largest inner products.

    Both inputs have ``id`` (bigint) and ``vector`` (whole numbers, array<bigint>); shorter vectors are
    filled up with zeros. Vectors that are null or hold a null take no part, nor does a null id. A query
    doesn't find its own id; ties go to smaller ids. Products are exact while they stay below 2**53.
    """
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = cut_lineage(vectors.filter(usable).select("id", "vector"))
    asked = queries.filter(usable).select("id", "vector")
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked_count, asked_width = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, asked_width or 0, 1)
    trees, blocks = max(1, -(-count // TREE_ROWS)), max(1, -(-asked_count // QUERY_ROWS))
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), width)), 1, width).alias("vector")

    def part(seed: int, parts: int):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int")

    pages = cut_lineage(rows.select(part(1, trees).alias("tree"), "id", filled).groupBy("tree").applyInArrow(_build, _PAGE))
    index = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    searches = asked.select(
        part(2, blocks).alias("block"), "id", filled, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    )
    near = index.groupBy("tree", "block").cogroup(searches.groupBy("tree", "block")).applyInArrow(
        _search(k), "query_id bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
