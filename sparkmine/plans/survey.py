"""Named survey jobs: each reads ``survey_responses`` from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import layout, survey
from sparkmine.plans.common import job_dir, write_and_reload
from sparkmine.sources import files, tables

_COLS = ["respondent_id", "country", "salary", "salary_type"]


def _survey(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.survey_responses(spark, sf_dir, _COLS)


def survey_usable_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Survey rows with a usable salary, projected to id, country, salary, period."""
    return survey.usable_rows(_survey(spark, sf_dir))


def survey_annual_salary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each usable answer with a pay period, converted to an annual amount."""
    return survey.annual_salaries(_survey(spark, sf_dir))


def survey_rejected_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows left out of the salary statistics with their reason, written to their own table."""
    rejected = survey.rejected_rows(_survey(spark, sf_dir))
    return write_and_reload(rejected, f"{job_dir(spark, 'survey_rejected_rows')}/rejected")


def survey_country_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usable-salary respondents per country with a Total row; also writes the CSV report."""
    out = job_dir(spark, "survey_country_counts")
    counts = write_and_reload(
        survey.country_counts(survey.usable_rows(_survey(spark, sf_dir))), f"{out}/counts"
    )
    report = survey.country_counts_report_order(counts).select("country", "n")
    files.write_headerless_csv(report, f"{out}/report")
    return counts


def survey_salary_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-country count, min, max and mean annual salary; also writes the CSV report."""
    out = job_dir(spark, "survey_salary_stats")
    stats = write_and_reload(
        survey.salary_stats(survey.annual_salaries(_survey(spark, sf_dir))), f"{out}/stats"
    )
    files.write_headerless_csv(survey.stats_report_order(stats), f"{out}/report")
    return stats


def survey_salary_stats_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The salary statistics, computed by SQL over a global temporary view of the answers."""
    return survey.salary_stats_sql(_survey(spark, sf_dir))


def survey_stats_report_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The salary statistics rendered as the lines of the headerless CSV report."""
    stats = survey.salary_stats(survey.annual_salaries(_survey(spark, sf_dir)))
    return survey.stats_report_lines(stats)


def survey_salary_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quartiles of annual salary per country."""
    return survey.salary_quantiles_approx(survey.annual_salaries(_survey(spark, sf_dir)))


# Partition count of the two repartitioned layouts in the layout comparison.
LAYOUT_PARTITIONS = 8


def survey_partition_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per partition (empty ones included) of the usable rows under each layout."""
    usable = survey.usable_rows(_survey(spark, sf_dir))
    parts = [
        layout.partition_sizes(spark, usable, name, LAYOUT_PARTITIONS, "country")
        for name in layout.LAYOUTS
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def survey_layout_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per partition and keyed-count time under scan, round-robin and keyed layouts."""
    usable = survey.usable_rows(_survey(spark, sf_dir))
    result = layout.compare_layouts(spark, usable, "country", LAYOUT_PARTITIONS)
    out = job_dir(spark, "survey_layout_comparison")
    lines = result.select(
        F.concat_ws(
            ",",
            "layout",
            F.array_join(F.transform("sizes", lambda s: s.cast("string")), ","),
            F.col("elapsed_ms").cast("string"),
        ).alias("line")
    )
    files.write_text_lines(lines, f"{out}/report")
    return result


_WITH_CURRENCY = [*_COLS, "currency"]
# Columns of the quartile reports and the shares of the rows below them.
QUARTILES = {"p25": "0.25", "p50": "0.5", "p75": "0.75"}


def survey_currency_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usable answers and annual salary quartiles per currency; no amount is converted."""
    answers = tables.survey_responses(spark, sf_dir, _WITH_CURRENCY)
    return survey.currency_summary(answers, QUARTILES)


def survey_salary_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Annual salaries far outside the usual range of their currency, written to a table of their own."""
    answers = tables.survey_responses(spark, sf_dir, _WITH_CURRENCY)
    return write_and_reload(survey.salary_outliers(answers), f"{job_dir(spark, 'survey_salary_outliers')}/outliers")


def survey_experience_pay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quartiles of pay by years of coding, relative to the median of the same currency."""
    answers = tables.survey_responses(spark, sf_dir, [*_WITH_CURRENCY, "years_coding"])
    return survey.experience_pay(answers, QUARTILES)


def survey_sql_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The usable salaries without commas, asked in SQL from the survey published under a name."""
    view = survey.publish(_survey(spark, sf_dir), "survey_responses")
    return spark.sql(survey.USABLE_SALARIES_SQL.format(view=view))
