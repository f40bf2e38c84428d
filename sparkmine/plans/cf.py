"""Named user-based collaborative-filtering jobs over the training and held-out lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import businesses as biz
from sparkmine.operators import evaluate, neighbors
from sparkmine.operators.ratings import heaviest_accounts, pair_ratings
from sparkmine.plans.common import job_dir, write_and_reload
from sparkmine.plans.ratings import clean_test, clean_train, current_train_ratings
from sparkmine.sources import files, tables
from sparkmine.workspace import cut_lineage

PREDICTION_HEADER = ["UserID", "MovieId", "Pred_rating"]
WEIGHT_SCHEMA = "user_id string, neighbor_id string, overlap bigint, weight double, neighbor_mean double, is_bulk boolean"


def truth_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid held-out lines, one per review."""
    return clean_test(spark, sf_dir).select("review_id", "user_id", "business_id", "stars")


def requests(truth: DataFrame) -> DataFrame:
    return truth.select("user_id", "business_id").distinct()


def scored_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return neighbors.score_requests(
        current_train_ratings(spark, sf_dir), requests(truth_rows(spark, sf_dir))
    )


def cf_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scored_requests(spark, sf_dir).select("user_id", "business_id", "prediction")


def write_predictions_csv(predictions: DataFrame, path: str) -> None:
    """Predictions sorted by user then business (binary order), header ``UserID,MovieId,Pred_rating``.

    Parts are written in sort order, so their concatenation is the sorted file.
    """
    files.write_csv_with_header(
        predictions.orderBy("user_id", "business_id").toDF(*PREDICTION_HEADER), path
    )


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = files.read_csv_strings(spark, path, PREDICTION_HEADER)
    ids = (F.coalesce(c, F.lit("")).alias(c) for c in PREDICTION_HEADER[:2])  # CSV reads "" as NULL
    return raw.select(*ids, F.col("Pred_rating").cast("double").alias("Pred_rating"))


def user_cf_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson user-based predictions for every held-out pair; writes the sorted CSV,
    the error histogram and the RMSE next to the prediction table."""
    out = job_dir(spark, "user_cf_predictions")
    predictions = write_and_reload(cf_predictions(spark, sf_dir), f"{out}/predictions")
    write_predictions_csv(predictions, f"{out}/predictions_csv")
    errors = evaluate.prediction_errors(truth_rows(spark, sf_dir), predictions)
    evaluate.error_histogram(spark, errors).write.mode("overwrite").parquet(f"{out}/histogram")
    evaluate.rmse(errors).write.mode("overwrite").parquet(f"{out}/rmse")
    return predictions


def user_cf_predictions_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the predictions as the sorted CSV with header and read it back by header."""
    path = f"{job_dir(spark, 'user_cf_predictions_file')}/predictions_csv"
    write_predictions_csv(cf_predictions(spark, sf_dir), path)
    return read_predictions_csv(spark, path)


def cf_neighbor_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    ratings = current_train_ratings(spark, sf_dir)
    reqs = neighbors.known_requests(requests(truth_rows(spark, sf_dir)), ratings)
    return neighbors.neighbor_weights(ratings, reqs)


def cf_neighbor_weights_bot_excluded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of the neighbour weights the bulk-rating account causes; its pairs are written to their own table."""
    out = job_dir(spark, "cf_neighbor_weights_bot_excluded")
    lines = cut_lineage(clean_train(spark, sf_dir))
    account = next(iter(heaviest_accounts(lines, 1)), None)
    ratings = cut_lineage(pair_ratings(lines))
    reqs = neighbors.known_requests(requests(truth_rows(spark, sf_dir)), ratings)
    is_bulk = F.coalesce((F.col("user_id") == account) | (F.col("neighbor_id") == account), F.lit(False))
    neighbors.neighbor_weights(ratings, reqs, heavy=account).withColumn("is_bulk", is_bulk).write.partitionBy(
        "is_bulk").parquet(f"{out}/weights")
    others, bulk = (
        spark.read.schema(WEIGHT_SCHEMA).parquet(f"{out}/weights").where(F.col("is_bulk") == kind).drop("is_bulk")
        for kind in (False, True))
    return neighbors.weight_summary(spark, others, write_and_reload(bulk, f"{out}/bulk_weights"))


def cf_prediction_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluate.prediction_errors(truth_rows(spark, sf_dir), cf_predictions(spark, sf_dir))


def cf_error_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluate.error_histogram(spark, cf_prediction_errors(spark, sf_dir))


def cf_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluate.rmse(cf_prediction_errors(spark, sf_dir))


def cf_prediction_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    return neighbors.prediction_sources(spark, scored_requests(spark, sf_dir))


def cf_request_neighborhoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scored_requests(spark, sf_dir).where(F.col("basis") != "unknown_user").select(
        "user_id", "business_id", "n_raters", "n_weighted", "sum_abs_weight"
    )


def cf_error_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """CF RMSE per category of the business's current snapshot (NULL: no category)."""
    errors = cf_prediction_errors(spark, sf_dir)
    cats = biz.current_categories(biz.current_snapshot(tables.businesses(spark, sf_dir)))
    labelled = errors.join(cats, "business_id", "left")
    return evaluate.rmse_by(labelled, "category")


# Share of all rating accounts from which a business counts as popular.
POPULAR_SHARE = 0.01


def cf_popular_item_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predictions for every held-out request on businesses that 1% of all accounts have rated.

    These requests have the largest all-rater neighbourhoods; the job reports
    each prediction with its neighbourhood size and basis so that the cost and
    the effect of the widest neighbourhoods can be watched.
    """
    ratings = current_train_ratings(spark, sf_dir)
    popularity = ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("business_raters"))
    least = POPULAR_SHARE * ratings.select("user_id").distinct().count()
    top = cut_lineage(popularity.where(F.col("business_raters") >= least))
    reqs = requests(truth_rows(spark, sf_dir)).join(top, "business_id", "left_semi")
    scored = neighbors.score_requests(ratings, reqs)
    return scored.join(top, "business_id").select(
        "user_id", "business_id", "business_raters", "n_weighted", "basis", "prediction"
    )
