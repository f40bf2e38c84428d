from __future__ import annotations

import random
from itertools import combinations

import pytest

from sparkmine.operators import suggestions
from sparkmine.plans import suggestions as jobs
from sparkmine.plans import suggestions_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["similar_businesses", "city_top_businesses"])
def test_jobs_match_reference_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, d), duck(d), getattr(suggestions_sql, name.upper() + "_SQL"))


def _plain(raters, k, min_shared, min_similarity):
    """The same ranks by comparing all businesses."""
    groups = {}
    for user, business in raters:
        groups.setdefault(business, set()).add(user)
    found = {b: [] for b in groups}
    for a, b in combinations(groups, 2):
        shared = len(groups[a] & groups[b])
        similarity = shared / len(groups[a] | groups[b])
        if shared >= min_shared and similarity >= min_similarity:
            found[a].append((-similarity, -shared, b))
            found[b].append((-similarity, -shared, a))
    return {(b, rank + 1): (other, -n, pytest.approx(-s)) for b, near in found.items()
            for rank, (s, n, other) in enumerate(sorted(near)[:k])}


@pytest.mark.parametrize("settings", [(10, 2, 0.0), (3, 3, 0.0), (3, 1, 0.0), (10, 2, 0.3)])
@pytest.mark.parametrize("smallest_piece", [1, 10**7])
def test_similar_businesses_equal_all_pairs(spark, settings, smallest_piece):
    rng = random.Random(4)
    raters = [("bot", f"b{k}") for k in range(40)] + [("second", f"b{k}") for k in range(0, 40, 2)]
    raters += [(f"u{rng.randrange(25)}", f"b{rng.randrange(50)}") for _ in range(220)]
    df = spark.createDataFrame([*raters, *raters[:30]], "user_id string, business_id string")
    found = suggestions.similar_businesses(df, *settings, smallest_piece=smallest_piece).collect()
    assert {(r.business_id, r["rank"]): (r.similar_id, r.shared_raters, r.similarity) for r in found} == _plain(raters, *settings)


def test_the_heaviest_account_pairs_nothing(spark, capsys):
    """A bot that rated everything adds to what others share, but makes no pair of its own."""
    raters = [("bot", f"b{k}") for k in range(300)] + [(u, b) for u in ("u", "v") for b in ("b1", "b2")]
    df = spark.createDataFrame(raters, "user_id string, business_id string")
    found = suggestions.similar_businesses(df)
    assert sorted(map(tuple, found.collect())) == [("b1", 1, "b2", 3, 1.0), ("b2", 1, "b1", 3, 1.0)]


def test_pairs_of_businesses_are_never_shuffled(spark, capsys):
    """Only ratings and each block's best are shuffled: 30 accounts that rated the same 200 businesses make 1.2 M pairs."""
    raters = spark.range(6000).selectExpr("concat('u', id % 30) AS user_id", "concat('b', id div 30) AS business_id")
    found = suggestions.similar_businesses(raters, step_rows=1000)
    found.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "user_code#" in plan and "HashAggregate" not in plan
    rows = found.collect()
    assert len(rows) == 2000 and {(r.shared_raters, r.similarity) for r in rows} == {(30, 1.0)}
    first = sorted(f"b{k}" for k in range(200))[:11]
    assert [r.similar_id for r in sorted(rows, key=lambda r: r["rank"]) if r.business_id == first[3]] == first[:3] + first[4:]


def test_best_of_each_city_are_cut_before_the_shuffle(spark, sf001, capsys):
    jobs.city_top_businesses(spark, sf001).explain()
    assert capsys.readouterr().out.count("WindowGroupLimit") == 2


def test_cities_without_ratings_have_no_rows(spark):
    ratings = spark.createDataFrame([], "user_id string, business_id string, stars double")
    current = spark.createDataFrame([("b", "n", "c", True)], "business_id string, name string, city string, is_open boolean")
    assert suggestions.city_top_businesses(ratings, current).count() == 0
