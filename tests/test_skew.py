"""Salted joins give the same results as plain joins when every key is hot."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparkmine.operators import itemsets, skew


def test_salted_join_equals_plain_join(spark):
    large = spark.range(0, 500).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c")], "k long, s string")
    # 167 rows for key 0, 2 x 167 for key 1 and none for key 2, over the session's partitions.
    share = 501 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = skew.split_keys(large, small, ["k"], 1)
    assert {r.k: r._salts for r in hot.collect()} == {
        k: math.ceil(n / share) for k, n in {0: 167, 1: 334}.items() if n > share}
    assert skew.split_keys(large, small, ["k"]) is None
    salted = sorted(tuple(r) for r in skew.salted_join(large, small, ["k"], hot).collect())
    plain = sorted(tuple(r) for r in large.join(small, "k").collect())
    assert salted == plain
    semi = skew.salted_join(large, small, ["k"], hot, "left_semi").count()
    assert semi == large.join(small, "k", "left_semi").count()


def test_itemsets_with_every_basket_hot(spark):
    rows = [(b, w) for b in range(30) for w in "abcdefg"[: 2 + b % 6]]
    pairs = itemsets.basket_pairs(spark.createDataFrame(rows, "basket_id bigint, item string"))
    plain = {tuple(r["items"]): r["support"] for r in itemsets.apriori(pairs, 5).collect()}
    salted = {tuple(r["items"]): r["support"]
              for r in itemsets.apriori(pairs, 5, smallest_piece=1).collect()}
    assert plain == salted and len(plain) > 7
