"""Exact supports of itemsets, counted in baskets that are packed into bits.

The baskets are dealt into slices. Within a slice each item has a row of bits, one per basket, and an
itemset is in as many baskets as its items' rows have common bits. Only the packed rows, the itemsets and their counts per
slice are shuffled, never a row for each itemset of each basket. A basket has one bit per
item, so no basket is too large for a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.workspace import cut_lineage

#: Baskets of a slice, about.
SLICE_BASKETS = 32_768
#: Itemsets that a task counts at most, about, and bytes of packed rows that it works on at a time.
TASK_ITEMSETS, STEP_BYTES = 1_000_000, 64_000_000


@dataclass(frozen=True)
class PackedBaskets:
    """Stored rows ``keys..., slice, item, bits``."""

    rows: DataFrame
    slices: int
    keys: tuple[str, ...]


def _types(df: DataFrame, names: Sequence[str]) -> str:
    return "".join(f"`{name}` {df.schema[name].dataType.simpleString()}, " for name in names)


def pack(pairs: DataFrame, keys: Sequence[str] = (), slice_baskets: int = SLICE_BASKETS) -> PackedBaskets:
    """``pairs`` (``keys..., basket_id, item``) as bits; baskets with different keys are kept apart."""
    slices = max(1, math.ceil(pairs.select("basket_id").distinct().count() / slice_baskets))
    by = [*keys, "slice"]
    dealt = pairs.select(*keys, F.pmod(F.xxhash64("basket_id"), F.lit(slices)).cast("int").alias("slice"), "basket_id", "item")

    def packed(rows: pa.Table) -> pa.Table:
        basket, item = (rows[c].combine_chunks().dictionary_encode("encode") for c in ("basket_id", "item"))
        width = 8 * math.ceil(len(basket.dictionary) / 64)
        bits = np.zeros(len(item.dictionary) * width, np.uint8)
        place = basket.indices.to_numpy()
        np.bitwise_or.at(bits, item.indices.to_numpy().astype(np.int64) * width + (place >> 3), (1 << (place & 7)).astype(np.uint8))
        found = rows.select(by).take(np.zeros(len(item.dictionary), np.int64))
        return found.append_column("item", item.dictionary).append_column(
            "bits", pa.array([x.tobytes() for x in bits.reshape(-1, width)], pa.binary()))

    rows = dealt.groupBy(*by).applyInArrow(packed, f"{_types(dealt, by)}item string, bits binary")
    return PackedBaskets(cut_lineage(rows), slices, tuple(keys))


def _counter(keys: Sequence[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def counted(packed: pa.Table, itemsets: pa.Table) -> pa.Table:
        support = np.zeros(len(itemsets), np.int64)
        if len(packed) and len(itemsets):
            bits = np.frombuffer(b"".join(packed["bits"].to_pylist()), np.uint64).reshape(len(packed), -1)
            bits = np.vstack([bits, np.zeros_like(bits[:1])])  # the last row is for items that no basket holds
            items = itemsets["items"].combine_chunks()
            place = pc.index_in(items.flatten(), value_set=packed["item"].combine_chunks()).fill_null(len(packed)).to_numpy()
            size = items.value_lengths().to_numpy()
            ends = np.cumsum(size)
            step = max(1, STEP_BYTES // int(bits[0].nbytes * size.max()))
            for start in range(0, len(size), step):
                first = (ends - size)[start:start + step]
                rows = bits[place[first[0]:ends[start:start + step][-1]]]
                common = np.bitwise_and.reduceat(rows, first - first[0], axis=0)
                support[start:start + step] = np.bitwise_count(common).sum(axis=1)
        found = np.flatnonzero(support)
        return itemsets.select([*keys, "items"]).take(found).append_column("support", pa.array(support[found]))

    return counted


def supports(baskets: PackedBaskets, itemsets: DataFrame) -> DataFrame:
    """``keys..., items, support`` for each of the distinct ``itemsets`` (``keys..., items``) that a basket holds."""
    keys = list(baskets.keys)
    itemsets = cut_lineage(itemsets.select(*keys, "items"))
    parts = max(1, math.ceil(itemsets.count() / TASK_ITEMSETS))
    by = [*keys, "slice", "part"]

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    packed = baskets.rows.select("*", every(parts).alias("part"))
    asked = itemsets.select("*", F.pmod(F.xxhash64("items"), F.lit(parts)).cast("int").alias("part"),
                            every(baskets.slices).alias("slice"))
    counted = packed.groupBy(*by).cogroup(asked.groupBy(*by)).applyInArrow(
        _counter(keys), f"{_types(itemsets, keys)}items array<string>, support bigint")
    return counted.groupBy(*keys, "items").agg(F.sum("support").alias("support"))
