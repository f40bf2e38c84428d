"""Evaluation of rating predictions against held-out truth: errors, histogram, RMSE.

Each truth row is scored with the single prediction of its (user, business)
pair, so a pair rated twice in the test data contributes two rows, never a
cross product of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions import ERROR_BUCKET_LABELS, error_bucket, rounded_abs_error


def prediction_errors(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """``review_id, user_id, business_id, stars, prediction, abs_error`` per scored truth row.

    ``predictions`` has one row per pair; truth rows without a prediction drop out.
    """
    return (
        truth.select("review_id", "user_id", "business_id", "stars")
        .join(predictions.select("user_id", "business_id", "prediction"),
              ["user_id", "business_id"])
        .select(
            "review_id",
            "user_id",
            "business_id",
            "stars",
            "prediction",
            rounded_abs_error("prediction", "stars").alias("abs_error"),
        )
    )


def error_histogram(spark: SparkSession, errors: DataFrame) -> DataFrame:
    """Counts of ``abs_error`` in the five fixed buckets, empty buckets included."""
    buckets = spark.createDataFrame(ERROR_BUCKET_LABELS, "bucket int, label string")
    counts = errors.groupBy(error_bucket("abs_error").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        F.broadcast(buckets)
        .join(counts, "bucket", "left")
        .select("bucket", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def rmse(errors: DataFrame) -> DataFrame:
    """One row: ``n`` scored rows, ``mse`` and ``rmse`` (NULL for no rows)."""
    sq = F.pow(F.col("prediction") - F.col("stars"), 2)
    return errors.agg(
        F.count(F.lit(1)).alias("n"), F.avg(sq).alias("mse")
    ).select("n", "mse", F.sqrt("mse").alias("rmse"))


def rmse_by(errors: DataFrame, key: str) -> DataFrame:
    sq = F.pow(F.col("prediction") - F.col("stars"), 2)
    return errors.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(sq)).alias("rmse")
    )
