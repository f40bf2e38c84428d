"""Survey cleaning and per-country salary statistics.

A survey row is *usable* when its salary text is present and is not one of the
sentinels ``NA`` or ``0``, compared on the raw text (so ``00``, ``0.0`` and
junk stay usable).  Statistics also need a pay period; the amount is the salary
with thousands separators removed, read as a decimal number, and the annual
salary scales it by the period (``Monthly`` x 12, ``Weekly`` x 52, any other
present period x 1, case-sensitively).

All steps are single-scan column expressions plus one grouped aggregate whose
partial (map-side) phase collapses rows before the shuffle, so a country
holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions import (
    csv_field,
    double_text,
    parse_amount,
    plain_text,
    saturating_int,
)
from sparkmine.operators.quantiles import group_quantiles
from sparkmine.workspace import cut_lineage

# Salary texts that mean "no answer", compared exactly on the raw value.
SALARY_SENTINELS = ["NA", "0"]
# Pay-period multipliers to a yearly amount; any other non-NULL period counts as yearly.
PERIOD_FACTORS = {"Monthly": 12, "Weekly": 52}


def is_usable(salary: Column) -> Column:
    return salary.isNotNull() & ~salary.isin(*SALARY_SENTINELS)


def annual_factor(period: Column) -> Column:
    expr = None
    for name, factor in PERIOD_FACTORS.items():
        expr = (F.when(period == name, F.lit(factor)) if expr is None
                else expr.when(period == name, F.lit(factor)))
    return expr.otherwise(F.lit(1))


def usable_rows(survey: DataFrame) -> DataFrame:
    """Rows with a usable salary, projected to id, country, salary and period."""
    return survey.where(is_usable(F.col("salary"))).select(
        "respondent_id", "country", "salary", "salary_type"
    )


def annual_salaries(survey: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Usable rows with a pay period, with the parsed amount, the annual salary and ``more`` columns."""
    amount = parse_amount(F.col("salary"))
    return (
        survey.where(is_usable(F.col("salary")) & F.col("salary_type").isNotNull())
        .select(
            "respondent_id",
            "country",
            "salary_type",
            amount.alias("amount"),
            *more,
        )
        .withColumn("annual_salary", F.col("amount") * annual_factor(F.col("salary_type")))
    )


def currency_summary(survey: DataFrame, shares: Mapping[str, str]) -> DataFrame:
    """``currency, n_usable, n_salaries`` and exact salary quantiles for each currency of the usable rows.

    ``shares`` maps the quantiles' column names to their shares; they are NULL without an annual salary.
    """
    usable = survey.where(is_usable(F.col("salary"))).groupBy("currency").agg(F.count(F.lit(1)).alias("n_usable"))
    paid = annual_salaries(survey, ["currency"])
    found = group_quantiles(paid, "currency", "annual_salary", shares).withColumnRenamed("currency", "_currency")
    return usable.join(found, F.col("currency").eqNullSafe(F.col("_currency")), "left").select(
        "currency", "n_usable", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_salaries"), *shares)


def salary_outliers(survey: DataFrame, spread: float = 1.5) -> DataFrame:
    """Respondents whose annual salary is far outside the usual range of their currency.

    Salaries are compared by ratio, as they spread over orders of magnitude: with f = (p75 / p25) to the power
    ``spread``, those below p25 / f or above p75 x f are outliers. Only salaries above 0 are judged. A NULL
    currency is a currency of its own.
    """
    paid = annual_salaries(survey, ["currency"]).where("annual_salary > 0")
    quartiles = group_quantiles(paid, "currency", "annual_salary", {"p25": "0.25", "p75": "0.75"})
    factor = F.pow(F.col("p75") / F.col("p25"), F.lit(spread))
    limits = quartiles.select(F.col("currency").alias("_currency"), (F.col("p25") / factor).alias("low_limit"),
                              (F.col("p75") * factor).alias("high_limit"))
    return (
        paid.join(limits, F.col("currency").eqNullSafe(F.col("_currency")))
        .where((F.col("annual_salary") < F.col("low_limit")) | (F.col("annual_salary") > F.col("high_limit")))
        .select("respondent_id", "country", "currency", "annual_salary", "low_limit", "high_limit"))


def experience_pay(survey: DataFrame, shares: Mapping[str, str]) -> DataFrame:
    """``years_coding, n`` and quantiles of pay relative to the median of the same currency.

    Salaries without a currency, or in one whose median is not above 0, are left out. ``shares`` maps the
    quantiles' column names to their shares.
    """
    paid = annual_salaries(survey, ["currency", "years_coding"]).where(F.col("currency").isNotNull())
    medians = group_quantiles(paid, "currency", "annual_salary", {"median": "0.5"}).where("median > 0")
    # Once written, their size is known, and the salaries of a common currency need not be shuffled to join them.
    relative = paid.join(cut_lineage(medians.select("currency", "median")), "currency").select(
        "years_coding", (F.col("annual_salary") / F.col("median")).alias("relative_pay"))
    return group_quantiles(relative, "years_coding", "relative_pay", shares)


def rejected_rows(survey: DataFrame) -> DataFrame:
    """Rows the salary statistics leave out, each with the first reason that applies."""
    salary, period = F.col("salary"), F.col("salary_type")
    reason = (
        F.when(salary.isNull(), F.lit("missing_salary"))
        .when(salary.isin(*SALARY_SENTINELS), F.lit("sentinel_salary"))
        .when(period.isNull(), F.lit("missing_period"))
        .when(parse_amount(salary).isNull(), F.lit("unparsable_salary"))
    )
    return (
        survey.select("respondent_id", "country", "salary", "salary_type", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def country_counts(usable: DataFrame, total_label: str = "Total") -> DataFrame:
    """Rows per country plus a total row (``is_total``); the total exists even for no rows.

    The total is summed from the per-country groups, which are one row per
    country, so the input is scanned and shuffled once.
    """
    groups = usable.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    total = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n")).select(
        F.lit(total_label).alias("country"), F.lit(True).alias("is_total"), "n"
    )
    return total.unionByName(
        groups.select("country", F.lit(False).alias("is_total"), F.col("n").cast("bigint"))
    )


def country_counts_report_order(counts: DataFrame) -> DataFrame:
    """Total row first, then countries in binary string order (NULL country first)."""
    return counts.orderBy(F.col("is_total").desc(), F.col("country").asc_nulls_first())


def salary_stats(annual: DataFrame) -> DataFrame:
    """Per country: count, int-saturated min and max, and mean rounded to 2 places."""
    return annual.groupBy("country").agg(
        F.count("annual_salary").alias("n"),
        saturating_int(F.min("annual_salary")).alias("min_salary"),
        saturating_int(F.max("annual_salary")).alias("max_salary"),
        F.round(F.avg("annual_salary"), 2).alias("avg_salary"),
    )


# The statistics as SQL over a registered view, for callers who keep their
# logic in SQL; the result equals ``salary_stats(annual_salaries(...))``.
SALARY_STATS_SQL = r"""
WITH parsed AS (
  SELECT country, salary_type,
         regexp_extract(replace(salary, ',', ''),
           '^\\s*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s*$', 1) AS core
  FROM {view}
  WHERE salary IS NOT NULL AND salary NOT IN ('NA', '0') AND salary_type IS NOT NULL
), annual AS (
  SELECT country,
         CASE WHEN core <> '' THEN CAST(core AS DOUBLE) END
           * CASE salary_type WHEN 'Monthly' THEN 12 WHEN 'Weekly' THEN 52 ELSE 1 END AS a
  FROM parsed
), agg AS (
  SELECT country, count(a) AS n, min(a) AS lo, max(a) AS hi, avg(a) AS mean
  FROM annual GROUP BY country
)
SELECT country, n,
  CASE WHEN lo IS NULL THEN NULL WHEN isnan(lo) THEN 0 WHEN lo >= 2147483647 THEN 2147483647
       WHEN lo <= -2147483648 THEN -2147483648 ELSE CAST(lo AS INT) END AS min_salary,
  CASE WHEN hi IS NULL THEN NULL WHEN isnan(hi) THEN 0 WHEN hi >= 2147483647 THEN 2147483647
       WHEN hi <= -2147483648 THEN -2147483648 ELSE CAST(hi AS INT) END AS max_salary,
  round(mean, 2) AS avg_salary
FROM agg
"""


def salary_stats_sql(survey: DataFrame, view: str = "survey_answers") -> DataFrame:
    """The per-country statistics through a global temporary view and Spark SQL."""
    return survey.sparkSession.sql(SALARY_STATS_SQL.format(view=publish(survey, view)))


# The usable answers as SQL over a published survey.
USABLE_SALARIES_SQL = """
SELECT respondent_id, country, replace(salary, ',', '') AS salary, salary_type
FROM {view}
WHERE salary IS NOT NULL AND salary NOT IN ('NA', '0')
"""


def publish(survey: DataFrame, name: str) -> str:
    """Make the survey known to all sessions of the application; returns its name in SQL."""
    survey.createOrReplaceGlobalTempView(name)
    return f"{survey.sparkSession.conf.get('spark.sql.globalTempDatabase')}.{name}"


def stats_report_order(stats: DataFrame) -> DataFrame:
    return stats.orderBy(F.col("country").asc_nulls_first())


def stats_report_lines(stats: DataFrame) -> DataFrame:
    """``country,n,min,max,avg`` text lines with their 1-based position in country order.

    The statistics hold one row per country, a small table, so numbering it
    with a global window is cheap.
    """
    line = F.concat_ws(
        ",",
        csv_field(F.col("country")),
        plain_text(F.col("n")),
        plain_text(F.col("min_salary")),
        plain_text(F.col("max_salary")),
        double_text(F.col("avg_salary")),
    )
    w = Window.orderBy(F.col("country").asc_nulls_first())
    return stats.select(F.row_number().over(w).cast("int").alias("ord"), line.alias("line"))


def salary_quantiles_approx(annual: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of annual salary per country (rank error at most n/accuracy).

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and merges partial summaries, so no group is ever gathered in one place.
    """
    q = F.percentile_approx("annual_salary", [0.25, 0.5, 0.75], accuracy)
    return (
        annual.where(F.col("annual_salary").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "country",
            "n",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )
