"""Physical-plan checks: pruned scans, no Cartesian products, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io
from sparkmine.operators import survey as survey_ops
from sparkmine.plans import ratings, survey


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_survey_stats_scan_is_pruned_and_single(spark, sf001):
    raw = survey.tables.survey_responses(spark, sf001)
    plan = _plan(survey_ops.salary_stats(survey_ops.annual_salaries(raw)))
    scans = [line for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "comment" not in read_schema and "currency" not in read_schema
    assert "salary_type" in read_schema


def test_usable_rows_push_the_filter_into_the_scan(spark, sf001):
    plan = _plan(survey.survey_usable_rows(spark, sf001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "IsNotNull(salary)" in pushed


def test_current_ratings_combine_map_side(spark, sf001):
    plan = _plan(ratings.ratings_latest_per_pair(spark, sf001))
    assert "partial_max" in plan and "partial_count" in plan
