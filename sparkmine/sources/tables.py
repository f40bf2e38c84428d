"""Readers for the raw input tables (one Parquet dataset per table in a folder).

Only the columns a job names are selected, so the Parquet scan reads just
those (``ReadSchema`` in the plan) and Catalyst pushes filters into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` under ``root``, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


RATING_COLUMNS = ["review_id", "user_id", "business_id", "stars", "posted_at", "ingested_at"]
BUSINESS_COLUMNS = [
    "business_id", "name", "city", "state", "categories", "is_open", "updated_at",
]


def survey_responses(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "survey_responses", columns)


def train_ratings(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "train_ratings", columns or RATING_COLUMNS)


def test_ratings(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "test_ratings", columns or RATING_COLUMNS)


def businesses(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "businesses", columns or BUSINESS_COLUMNS)


def reviewers(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "reviewers", columns)


def basket_items(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "basket_items", columns or ["basket_id", "item"])
