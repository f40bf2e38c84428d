from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkmine.operators import layout, survey
from sparkmine.plans import survey as jobs
from sparkmine.plans import survey_sql
from sparkmine.sources import files
from tests.oracle import assert_same, duck

SMALL_CSV = '''Country,Salary,SalaryType
A,"1,000",Monthly
A,500,Weekly
A,"30,000",Yearly
A,NA,Yearly
A,0,Monthly
B,00,NA
B,0.5,Yearly
B,100,
B,,Monthly
"C, Republic of",99999999999,Yearly
"C, Republic of",abc,Yearly
'''


@pytest.fixture()
def small_survey(spark, tmp_out):
    path = os.path.join(tmp_out, "survey.csv")
    with open(path, "w") as f:
        f.write(SMALL_CSV)
    df = files.read_csv_strings(spark, path, ["country", "salary", "salary_type"])
    return df.withColumn("respondent_id", F.monotonically_increasing_id())


def test_counts_with_total(small_survey):
    counts = survey.country_counts(survey.usable_rows(small_survey))
    got = [(r.country, r.is_total, r.n)
           for r in survey.country_counts_report_order(counts).collect()]
    assert got == [("Total", True, 8), ("A", False, 3), ("B", False, 3),
                   ("C, Republic of", False, 2)]


def test_empty_input_still_has_total(small_survey):
    counts = survey.country_counts(survey.usable_rows(small_survey.limit(0)))
    assert [(r.country, r.is_total, r.n) for r in counts.collect()] == [("Total", True, 0)]


def test_salary_stats_small(small_survey):
    stats = survey.stats_report_order(survey.salary_stats(survey.annual_salaries(small_survey)))
    got = [tuple(r) for r in stats.collect()]
    assert got == [
        ("A", 3, 12000, 30000, 22666.67),
        ("B", 2, 0, 0, 0.25),
        ("C, Republic of", 1, 2147483647, 2147483647, 9.9999999999e10),
    ]


def test_report_lines_format(small_survey):
    stats = survey.salary_stats(survey.annual_salaries(small_survey))
    lines = [r.line for r in survey.stats_report_lines(stats).orderBy("ord").collect()]
    assert lines == [
        "A,3,12000,30000,22666.67",
        "B,2,0,0,0.25",
        '"C, Republic of",1,2147483647,2147483647,9.9999999999E10',
    ]


def test_report_csv_round_trip(spark, small_survey, tmp_out):
    stats = survey.stats_report_order(survey.salary_stats(survey.annual_salaries(small_survey)))
    files.write_headerless_csv(stats, os.path.join(tmp_out, "report"))
    text = "".join(
        open(os.path.join(tmp_out, "report", f)).read()
        for f in sorted(os.listdir(os.path.join(tmp_out, "report"))) if f.endswith(".csv")
    )
    assert text.splitlines() == [
        "A,3,12000,30000,22666.67",
        "B,2,0,0,0.25",
        '"C, Republic of",1,2147483647,2147483647,9.9999999999E10',
    ]


def test_rejected_and_counted_partition_the_input(small_survey):
    rejected = survey.rejected_rows(small_survey)
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == sorted(["sentinel_salary", "sentinel_salary", "missing_period",
                              "missing_salary", "unparsable_salary"])
    counted = survey.annual_salaries(small_survey).where(F.col("annual_salary").isNotNull())
    assert counted.count() + rejected.count() == small_survey.count()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["survey_usable_rows", "survey_annual_salary",
                                  "survey_country_counts", "survey_salary_stats",
                                  "survey_rejected_rows", "survey_currency_summary"])
def test_jobs_match_reference_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    sql = getattr(survey_sql, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)


def test_quantiles_within_rank_error(spark, data_root):
    d = f"{data_root}/odd"
    approx = {r.country: r for r in jobs.survey_salary_quantiles_approx(spark, d).collect()}
    annual = survey.annual_salaries(jobs._survey(spark, d)).where(
        F.col("annual_salary").isNotNull())
    groups = {}
    for r in annual.select("country", "annual_salary").collect():
        groups.setdefault(r.country, []).append(r.annual_salary)
    assert set(groups) == set(approx)
    import math
    for country, values in groups.items():
        values.sort()
        n = len(values)
        row = approx[country]
        assert row.n == n
        assert row.p25 <= row.p50 <= row.p75
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_partition_sizes_cover_all_rows(spark, data_root):
    d = f"{data_root}/sf0.01"
    sizes = jobs.survey_partition_sizes(spark, d)
    usable = jobs.survey_usable_rows(spark, d).count()
    totals = {r.layout: r.total for r in sizes.groupBy("layout").agg(
        F.sum("n").alias("total")).collect()}
    assert totals == {name: usable for name in layout.LAYOUTS}
    keyed = sizes.where("layout = 'keyed'").count()
    assert keyed == jobs.LAYOUT_PARTITIONS


def test_layout_comparison(spark, data_root):
    d = f"{data_root}/sf0.001"
    result = {r.layout: r for r in jobs.survey_layout_comparison(spark, d).collect()}
    usable = jobs.survey_usable_rows(spark, d).count()
    assert set(result) == set(layout.LAYOUTS)
    for r in result.values():
        assert sum(r.sizes) == usable and r.elapsed_ms >= 0
    rr = result["round_robin"].sizes
    assert max(rr) - min(rr) <= 1


def test_report_lines_read_back_as_the_statistics(spark, data_root, tmp_out):
    d = f"{data_root}/odd"
    lines = jobs.survey_stats_report_lines(spark, d)
    path = os.path.join(tmp_out, "lines")
    files.write_text_lines(lines.orderBy("ord"), path)
    back = (spark.read.schema("country string, n bigint, min_salary int, max_salary int, "
                              "avg_salary double")
            .option("quote", '"').option("escape", '"').csv(path))
    stats = survey.salary_stats(survey.annual_salaries(jobs._survey(spark, d)))
    assert sorted(back.collect(), key=str) == sorted(stats.collect(), key=str)
    ords = [r.ord for r in lines.collect()]
    assert sorted(ords) == list(range(1, len(ords) + 1))


def test_csv_readers_and_sql_view(spark, small_survey, tmp_out):
    path = os.path.join(tmp_out, "survey2.csv")
    with open(path, "w") as f:
        f.write(SMALL_CSV)
    df = files.read_survey_csv(spark, path)
    via_sql = survey.salary_stats_sql(df)
    via_df = survey.salary_stats(survey.annual_salaries(
        df.withColumn("respondent_id", F.monotonically_increasing_id())))
    assert sorted(via_sql.collect(), key=str) == sorted(via_df.collect(), key=str)


def test_pairs_and_ratings_csv(spark, tmp_out):
    pairs = os.path.join(tmp_out, "pairs.csv")
    with open(pairs, "w") as f:
        f.write("1,a\n1,a\n2,b,extra\n")
    got = sorted(tuple(r) for r in files.read_pairs_csv(spark, pairs).collect())
    assert got == [("1", "a"), ("1", "a"), ("2", "b")]
    rated = os.path.join(tmp_out, "ratings.csv")
    with open(rated, "w") as f:
        f.write("user_id,business_id,stars\nu,b,4\nuser_id,business_id,stars\n")
    rows = files.read_ratings_csv(spark, rated).collect()
    assert [tuple(r) for r in rows] == [("u", "b", "4"), ("user_id", "business_id", "stars")]


def test_quoted_empty_fields_stay_texts(spark, tmp_out):
    path = os.path.join(tmp_out, "blanks.csv")
    with open(path, "w") as f:
        f.write('user_id,business_id,stars\n"",b,\n" u",,""\n')
    rows = files.read_ratings_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [("", "b", None), (" u", None, "")]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["survey_salary_outliers", "survey_experience_pay", "survey_sql_view"])
def test_pay_comparisons_match_reference_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, d), duck(d), getattr(survey_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("factor", [1, 8])
def test_pay_comparisons_do_not_depend_on_the_unit(spark, factor):
    pay = [(k, "X", str(v * factor), "Yearly", "AAA", f"{k % 2}") for k, v in enumerate([100, 110, 120, 130, 100000, 1])]
    pay += [(9, "Y", "5", "Weekly", None, "1"), (10, "Y", "-4", "Yearly", "BBB", "1")]
    df = spark.createDataFrame(pay, "respondent_id long, country string, salary string, salary_type string, currency string, years_coding string")
    assert sorted(r.respondent_id for r in survey.salary_outliers(df).collect()) == [4, 5]
    found = {r.years_coding: (r.n, r.p50) for r in survey.experience_pay(df, {"p50": "0.5"}).collect()}
    assert found == {"0": (3, 120 / 110), "1": (3, 1.0)}


def test_a_survey_can_be_published_again(spark, small_survey):
    for _ in range(2):
        name = survey.publish(small_survey, "answers_again")
        assert spark.newSession().sql(f"SELECT * FROM {name}").count() == 11
