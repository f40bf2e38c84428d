from __future__ import annotations

from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq

from sparkmine.operators import basket_bits, itemsets


def test_supports_over_slices_and_parts_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(basket_bits, "TASK_ITEMSETS", 10)
    baskets = {b: {i for i in "abcdef" if (b * 7 + ord(i)) % (ord(i) % 4 + 2)} for b in range(150)}
    pairs = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "basket_id int, item string")
    asked = [c for k in (1, 2, 4) for c in combinations("abcdefx", k)]
    packed = basket_bits.pack(pairs, slice_baskets=70)
    assert packed.slices == 3
    found = basket_bits.supports(packed, spark.createDataFrame([(list(c),) for c in asked], "items array<string>"))
    want = {c: sum(set(c) <= items for items in baskets.values()) for c in asked}
    assert {tuple(r["items"]): r.support for r in found.collect()} == {c: n for c, n in want.items() if n}


def test_mining_writes_no_row_per_basket_and_itemset(spark, tmp_out):
    spark.conf.set("spark.sparkmine.workDir", tmp_out)
    try:
        pairs = spark.range(400).selectExpr("id AS basket_id", "explode(split('a b c d e f g', ' ')) AS item")
        found = itemsets.son_candidate_support(pairs, 400, 2).collect()
    finally:
        spark.conf.unset("spark.sparkmine.workDir")
    assert len(found) == 127 and {r.support for r in found} == {400}
    written = sum(pq.read_metadata(p).num_rows for p in Path(tmp_out).rglob("*.parquet") if p.is_file())
    assert 0 < written < 5_000  # 127 itemsets in each of 400 baskets are 50,800 rows
