from __future__ import annotations

import random

import pytest

from sparkmine.operators import hit_rate

PAIRS = "user_code int, business_code int"


@pytest.mark.parametrize("block_places", [7, 4096])
def test_popular_hits_equal_recommendation_lists(spark, block_places):
    rng = random.Random(5)
    rated = {(rng.randrange(30), int(rng.paretovariate(0.7)) % 80) for _ in range(700)} | {(0, b) for b in range(75)}
    known = sorted({b for _, b in rated})
    liked = {(rng.randrange(0, 30, 2), rng.choice(known)) for _ in range(400)} - rated
    popular = sorted(known, key=lambda b: (-sum(x == b for _, x in rated), b))
    want = {(u, b) for u, b in liked if b in [x for x in popular if (u, x) not in rated][:5]}
    frames = [spark.createDataFrame(sorted(x), PAIRS) for x in (liked, rated)]
    assert sorted(map(tuple, hit_rate.popular_hits(*frames, 5, block_places).collect())) == sorted(want)


def test_rates_without_liked_businesses(spark):
    none = spark.createDataFrame([], PAIRS)
    found = hit_rate.hit_rates(none, {"als": none, "popular": none}).collect()
    assert sorted(map(tuple, found)) == [("als", 0, 0, 0, 0, None), ("popular", 0, 0, 0, 0, None)]
