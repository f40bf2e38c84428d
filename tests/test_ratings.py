from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkmine.operators import businesses as biz
from sparkmine.operators import ratings
from sparkmine.plans import ratings as jobs
from sparkmine.plans import ratings_sql
from tests.oracle import assert_same, duck

SQL_JOBS = [
    "train_ratings_clean", "test_ratings_clean", "ratings_quarantine",
    "ratings_latest_per_pair", "ratings_orphan_report", "user_rating_stats",
    "business_rating_stats", "ratings_incremental_merge", "business_current_snapshot",
    "business_snapshot_history", "bulk_rating_accounts", "ratings_business_state",
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_jobs_match_reference_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    sql = getattr(ratings_sql, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)


LINES = "review_id string, user_id string, business_id string, stars string, " \
        "posted_at timestamp, ingested_at timestamp"


def _ts(s):
    import datetime as dt
    return dt.datetime.fromisoformat(s) if s else None


def test_validation_rules(spark):
    rows = [
        ("r1", "u", "b", " 4 ", "2020-01-01", "2020-01-02"),
        ("r1", "u", "b", " 4 ", "2020-01-01", "2020-01-02"),  # replayed copy
        ("r2", "user_id", "business_id", "stars", None, None),  # repeated header line
        ("r3", None, "b", "4", "2020-01-01", "2020-01-01"),
        ("r4", "u", None, "4", "2020-01-01", "2020-01-01"),
        ("r5", "u", "b", "  ", "2020-01-01", "2020-01-01"),
        ("r6", "u", "b", "4,5", "2020-01-01", "2020-01-01"),
        ("r7", "u", "b", "3.5", "2020-01-03", "2020-01-04"),
        ("r8", "u", "c", "0", None, "2020-01-04"),
        ("r9", "u", "c", "five", "2020-01-01", "2020-01-01"),
        ("r10", "u", "c", "1e3", "2020-01-01", "2020-01-01"),
    ]
    df = spark.createDataFrame([(a, b, c, d, _ts(e), _ts(f)) for a, b, c, d, e, f in rows], LINES)
    clean = {r.review_id: r.stars for r in ratings.clean_lines(df).collect()}
    assert clean == {"r1": 4.0, "r7": 3.5, "r8": 0.0}
    reasons = {r.review_id: r.reason for r in ratings.quarantine(df, "train").collect()}
    assert reasons == {"r2": "header", "r3": "missing_user", "r4": "missing_business",
                       "r5": "missing_stars", "r6": "bad_stars", "r9": "bad_stars",
                       "r10": "bad_stars"}
    current = {(r.user_id, r.business_id): (r.stars, r.n_lines)
               for r in ratings.current_ratings(ratings.clean_lines(df)).collect()}
    assert current == {("u", "b"): (3.5, 2), ("u", "c"): (0.0, 1)}


def test_merge_is_independent_of_batching(spark):
    rows = [
        ("a", "u", "b", "2", "2020-01-05", "2020-01-05"),
        ("b", "u", "b", "4", "2020-01-01", "2020-03-01"),  # late line, older post: loses
        ("c", "u", "b", "5", "2020-01-05", "2020-01-06"),  # same time, higher stars: wins
        ("d", "u", "b", "5", "2020-01-05", "2020-01-07"),  # full tie: smaller id kept
        ("e", "v", "b", "1", None, "2020-01-02"),
    ]
    df = ratings.clean_lines(spark.createDataFrame(
        [(a, b, c, d, _ts(e), _ts(f)) for a, b, c, d, e, f in rows], LINES))
    whole = {(r.user_id, r.business_id): (r.stars, r.review_id)
             for r in ratings.merge_current(None, df).collect()}
    step = None
    for rid in ["d", "b", "a", "e", "c"]:
        step = ratings.merge_current(step, df.where(F.col("review_id") == rid))
    stepped = {(r.user_id, r.business_id): (r.stars, r.review_id) for r in step.collect()}
    assert whole == stepped == {("u", "b"): (5.0, "c"), ("v", "b"): (1.0, "e")}


def test_profiles_agree_with_stats(spark, data_root):
    d = f"{data_root}/odd"
    stats = {r.user_id: (r.n_items, r.mean_stars) for r in jobs.user_rating_stats(spark, d).collect()}
    profiles = {r.user_id: r.profile for r in jobs.user_rating_profiles(spark, d).collect()}
    assert set(stats) == set(profiles)
    for u, p in profiles.items():
        assert len(p) == stats[u][0]
        assert abs(sum(p.values()) / len(p) - stats[u][1]) < 1e-9
    raters = {r.business_id: r.raters for r in jobs.business_rater_profiles(spark, d).collect()}
    assert sum(len(m) for m in raters.values()) == sum(len(p) for p in profiles.values())


def test_history_merge_matches_full_build(spark, data_root):
    feed = jobs.tables.businesses(spark, f"{data_root}/odd")
    first = feed.where(F.hash("business_id", "updated_at") % 2 == 0)
    second = feed.where(F.hash("business_id", "updated_at") % 2 != 0)
    merged = biz.merge_history(biz.merge_history(None, first), second)
    full = biz.snapshot_history(feed)
    assert sorted(merged.collect()) == sorted(full.collect())
    current = biz.upsert_current(None, first, first)
    for _ in range(2):  # the second time as after a stop before the list of snapshots was stored
        current = biz.upsert_current(current, full, second)
    assert sorted(current.collect()) == sorted(biz.current_snapshot(feed).collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_approx_distinct_raters_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = {r.business_id: r.n for r in jobs.clean_train(spark, d).groupBy("business_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.business_id: r.est_raters for r in jobs.approx_distinct_raters(spark, d).collect()}
    assert set(est) == set(exact)
    for b, n in exact.items():
        if n <= 100:
            assert est[b] == n
        assert abs(est[b] - n) <= 0.05 * n


def test_busiest_spans_equal_counting_from_each_rating(spark):
    import datetime as dt
    import random

    rng, start, day = random.Random(3), dt.datetime(1969, 12, 28), 86_400
    lines = [("bot", rng.randrange(9 * day)) for _ in range(400)] + [("pair", 5), ("pair", 5 + day), ("late", 7), ("late", 6 + day)]
    lines += [(f"u{rng.randrange(9)}", rng.randrange(40) * day // 4) for _ in range(150)]
    rows = [(user, start + dt.timedelta(seconds=at)) for user, at in lines]
    df = spark.createDataFrame([*rows, ("bot", None), ("never", None)], "user_id string, posted_at timestamp").repartition(5)
    want = {}
    for user in {user for user, _ in rows}:
        own = sorted(at for u, at in rows if u == user)
        peak, first = max((sum(at <= x < at + dt.timedelta(days=1) for x in own), start - at) for at in own)
        want[user] = (len(own), peak, start - first)
    micros = F.unix_micros("peak_start")
    found = {r[0]: (r[1], r[2], dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r[3])) for r in
             ratings.busiest_spans(df).select("user_id", "n_ratings", "peak_ratings", micros).collect()}
    assert found == want


def test_state_when_rated_takes_nothing_from_later_snapshots(spark):
    feed = spark.createDataFrame(
        [("b", "n", city, "s", tags, is_open, _ts(at)) for city, tags, is_open, at in (
            ("old", ["x"], True, "2020-01-01"), ("old", ["x"], True, "2020-01-01"), (None, [], None, "2020-02-01"))],
        "business_id string, name string, city string, state string, categories array<string>, is_open boolean, updated_at timestamp")
    rated = spark.createDataFrame(
        [("before", "b", _ts("2019-12-31")), ("at", "b", _ts("2020-01-01")), ("after", "b", _ts("2020-03-01")),
         ("undated", "b", None), ("unknown", "B", _ts("2020-03-01"))], "review_id string, business_id string, posted_at timestamp")
    found = {r.review_id: (r.city, r.categories, r.is_open) for r in biz.state_when_rated(rated, feed).collect()}
    none = (None, None, None)
    assert found == {"before": none, "at": ("old", ["x"], True), "after": (None, [], None), "undated": none, "unknown": none}
