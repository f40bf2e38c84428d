from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkmine.operators import itemsets
from sparkmine.plans import itemsets as jobs
from sparkmine.plans import itemsets_sql
from tests.oracle import assert_same, duck

# Basket 1 repeats "a" on purpose.
SMALL = {1: ["a", "a", "b", "c"], 2: ["a", "b", "c", "10"], 3: ["a", "b", "2"],
         4: ["a", "c", "10", "2"], 5: ["b", "c", "d"], 6: ["a", "b", "c"]}


def _pairs(spark, baskets):
    rows = [(b, i) for b, items in baskets.items() for i in items]
    return itemsets.basket_pairs(spark.createDataFrame(rows, "basket_id bigint, item string"))


def brute_force(baskets, support):
    sets = [set(v) for v in baskets.values()]
    universe = sorted(set().union(*sets)) if sets else []
    out = {}
    for k in range(1, len(universe) + 1):
        found = False
        for combo in itertools.combinations(universe, k):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= support:
                out[combo] = n
                found = True
        if not found:
            break
    return out


def _as_dict(df):
    return {tuple(r["items"]): r["support"] for r in df.collect()}


def test_small_fixture_son_and_report(spark):
    pairs = _pairs(spark, SMALL)
    got = _as_dict(itemsets.son_frequent_itemsets(pairs, 2, 2))
    assert got == brute_force(SMALL, 2)
    lines = {r.size: r.line for r in itemsets.report_lines(
        itemsets.son_frequent_itemsets(pairs, 2, 3)).collect()}
    assert lines == {1: "(10),(2),(a),(b),(c)",
                     2: "(10,a),(10,c),(2,a),(a,b),(a,c),(b,c)",
                     3: "(10,a,c),(a,b,c)"}
    assert len(_as_dict(itemsets.son_frequent_itemsets(pairs, 3, 2))) == 7
    assert _as_dict(itemsets.son_frequent_itemsets(pairs, 6, 2)) == {}


@pytest.mark.parametrize("chunks", [1, 2, 3, 10])
def test_result_does_not_depend_on_chunks(spark, chunks):
    pairs = _pairs(spark, SMALL)
    assert _as_dict(itemsets.son_frequent_itemsets(pairs, 2, chunks)) == brute_force(SMALL, 2)


def test_boundary_support_is_inclusive(spark):
    baskets = {b: (["x"] if b < 7 else []) + ["y"] for b in range(25)}
    pairs = _pairs(spark, baskets)
    got = _as_dict(itemsets.son_frequent_itemsets(pairs, 7, 4))
    assert got[("x",)] == 7
    fp = _as_dict(itemsets.fpgrowth_itemsets(itemsets.baskets(pairs), 7, 25))
    assert fp == got


@settings(max_examples=6, deadline=None)
@given(st.dictionaries(st.integers(0, 40), st.lists(st.sampled_from("abcdefg"), max_size=6),
                       min_size=1, max_size=14),
       st.integers(1, 4), st.integers(1, 5))
def test_son_equals_brute_force_and_fpgrowth(spark, baskets, support, chunks):
    baskets = {b: v for b, v in baskets.items() if v}
    if not baskets:
        return
    pairs = _pairs(spark, baskets)
    want = brute_force(baskets, support)
    assert _as_dict(itemsets.son_frequent_itemsets(pairs, support, chunks)) == want
    assert _as_dict(itemsets.apriori(pairs, support)) == want
    fp = _as_dict(itemsets.fpgrowth_itemsets(itemsets.baskets(pairs), support, len(baskets)))
    assert fp == want


def test_support_count_rounds_up_exactly():
    assert itemsets.support_count(0.05, 740) == 37
    assert itemsets.support_count(0.05, 743) == 38
    assert itemsets.support_count(0.01, 1) == 1


SQL_JOBS = [
    "itemset_association_rules", "basket_sets", "frequent_single_items", "frequent_pair_candidates",
    "apriori_level_candidates", "son_local_candidates", "son_candidate_support",
    "son_frequent_itemsets", "itemset_size_summary", "itemset_report_lines",
    "co_rated_business_itemsets", "business_category_itemsets"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_jobs_match_reference_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, d), duck(d),
                getattr(itemsets_sql, name.upper() + "_SQL"))


def test_approx_frequent_words_bounds(spark, data_root):
    d = f"{data_root}/odd"
    pairs = jobs.word_pairs(spark, d)
    n = itemsets.count_baskets(pairs)
    exact = {r.item: r.support for r in itemsets.frequent_items(pairs, 1).collect()}
    got = {r.item: r.est_support for r in jobs.approx_frequent_words(spark, d).collect()}
    for w, f in exact.items():
        if f >= 0.01 * n:
            assert w in got
        if f < 0.005 * n:
            assert w not in got
    for w, e in got.items():
        assert abs(e - exact[w]) <= 0.005 * n


def test_methods_agree_on_category_baskets(spark, data_root):
    from sparkmine.operators import businesses as biz

    current = biz.current_snapshot(jobs.tables.businesses(spark, f"{data_root}/odd"))
    pairs = itemsets.basket_pairs(biz.current_categories(current), "business_id", "category")
    s = itemsets.support_count(0.01, itemsets.count_baskets(pairs))
    results = {m: _as_dict(itemsets.frequent_itemsets(pairs, s, method=m))
               for m in ("son", "apriori", "fpgrowth")}
    assert results["son"] == results["apriori"] == results["fpgrowth"]
    assert len(results["son"]) > 0


def test_local_threshold_beyond_64_bits(spark):
    rows = spark.createDataFrame([(3_000_000_000, 4_000_000_000)], "n bigint, _m bigint")
    ok = itemsets._threshold_ok(F.col("n"), ["chunk"], 9_000_000_000, 12_000_000_000)
    assert rows.select(ok).first()[0]
