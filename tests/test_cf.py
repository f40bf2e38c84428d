from __future__ import annotations

import pytest
from sparkmine.plans import cf as jobs
from sparkmine.plans import cf_sql
from tests.oracle import assert_same, duck

TRAIN = {
    "u1": dict(a=5, b=3, c=4),
    "u2": dict(a=4, b=2, c=3, d=5),
    "u3": dict(a=1, b=5, d=2),
    "u4": dict(a=3, e=3),
    "u5": dict(a=5, b=5, c=4),
    "u6": dict(a=1, b=1, c=2, f=1),
    "u7": dict(a=2, b=1, c=1),
    "u8": dict(a=5, b=4, c=4, g=1),
    "u9": dict(z=2, y=4),
}
# (user, item, truth, expected prediction)
CASES = [
    ("u1", "d", 4, 5.0), ("u1", "e", 4, 4.0), ("u1", "x", 2, 4.0),
    ("u3", "c", 1, 3.072824), ("u4", "b", 1, 3.0), ("u5", "d", 5, 4.666667),
    ("u7", "g", 4, 0.0), ("u9", "a", 2, 3.0), ("ux", "a", 5, 3.0),
]


@pytest.fixture()
def fixture_frames(spark):
    train = spark.createDataFrame(
        [(u, i, float(r)) for u, items in TRAIN.items() for i, r in items.items()],
        "user_id string, business_id string, stars double")
    truth = spark.createDataFrame(
        [(f"t{k}", u, i, float(t)) for k, (u, i, t, _) in enumerate(CASES)],
        "review_id string, user_id string, business_id string, stars double")
    return train, truth


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", [
    "user_cf_predictions", "user_cf_predictions_file", "cf_neighbor_weights",
    "cf_neighbor_weights_bot_excluded",
    "cf_prediction_errors", "cf_error_histogram", "cf_rmse", "cf_prediction_sources",
    "cf_request_neighborhoods", "cf_error_by_category",
])
def test_jobs_match_reference_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, d), duck(d), getattr(cf_sql, name.upper() + "_SQL"))


def test_popular_item_requests(spark, data_root):
    d = f"{data_root}/odd"
    rows = jobs.cf_popular_item_requests(spark, d).collect()
    assert rows
    preds = {(r.user_id, r.business_id): r.prediction for r in jobs.cf_predictions(spark, d).collect()}
    for r in rows:
        assert r.prediction == pytest.approx(preds[(r.user_id, r.business_id)], abs=1e-12)
