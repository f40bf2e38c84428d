"""Named jobs that suggest businesses without a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.operators import businesses as biz
from sparkmine.operators import ratings, suggestions
from sparkmine.plans.ratings import current_train_ratings
from sparkmine.sources import tables


def similar_businesses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each business the ten businesses whose raters overlap most with its own."""
    lines = tables.train_ratings(spark, sf_dir, ["user_id", "business_id", "stars"])
    return suggestions.similar_businesses(lines.where(ratings.is_valid()))


def city_top_businesses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best-rated open businesses of each city, for accounts without any ratings."""
    current = biz.current_snapshot(tables.businesses(spark, sf_dir))
    return suggestions.city_top_businesses(current_train_ratings(spark, sf_dir), current)
