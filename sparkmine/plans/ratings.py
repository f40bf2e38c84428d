"""Named rating-ingest and business-feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import businesses as biz
from sparkmine.operators import ratings
from sparkmine.plans.common import job_dir, write_and_reload
from sparkmine.sources import tables
from sparkmine.sources.versioned import VersionedTable
from sparkmine.workspace import stored_dir


def clean_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ratings.clean_lines(tables.train_ratings(spark, sf_dir))


def clean_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ratings.clean_lines(tables.test_ratings(spark, sf_dir))


def current_train_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``user_id, business_id, stars``: one current training rating per pair."""
    return ratings.pair_ratings(clean_train(spark, sf_dir))


def _ingest(spark: SparkSession, lines: DataFrame, source: str, job: str) -> DataFrame:
    out = job_dir(spark, job)
    ratings.quarantine(lines, source).write.mode("overwrite").parquet(f"{out}/quarantine")
    return write_and_reload(ratings.clean_lines(lines), f"{out}/clean")


def train_ratings_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed, validated training lines (one per review); bad lines go to a quarantine table."""
    return _ingest(spark, tables.train_ratings(spark, sf_dir), "train", "train_ratings_clean")


def test_ratings_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed, validated held-out lines (one per review); bad lines go to a quarantine table."""
    return _ingest(spark, tables.test_ratings(spark, sf_dir), "test", "test_ratings_clean")


def ratings_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every invalid training and held-out line with the reason it was rejected."""
    return ratings.quarantine(tables.train_ratings(spark, sf_dir), "train").unionByName(
        ratings.quarantine(tables.test_ratings(spark, sf_dir), "test")
    )


def ratings_latest_per_pair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One current rating per (user, business) with the number of lines for the pair."""
    return ratings.current_ratings(clean_train(spark, sf_dir))


def ratings_orphan_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid training lines whose user or business is missing from the reference tables."""
    return ratings.orphan_report(
        clean_train(spark, sf_dir),
        tables.reviewers(spark, sf_dir, ["user_id"]),
        tables.businesses(spark, sf_dir, ["business_id"]),
    )


def user_rating_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ratings.user_stats(current_train_ratings(spark, sf_dir))


def business_rating_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ratings.business_stats(current_train_ratings(spark, sf_dir))


def user_rating_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ratings.user_profiles(current_train_ratings(spark, sf_dir))


def business_rater_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ratings.business_profiles(current_train_ratings(spark, sf_dir))


def apply_ingestion_days(spark: SparkSession, lines: DataFrame, table: VersionedTable) -> DataFrame | None:
    """Merge the UTC days of ``ingested_at`` whose lines ``table`` has not had yet, and log each.

    A day is logged with the number and hash of its lines, so that one with later lines is merged
    again.  The winner of a pair does not depend on the order of lines or on repeats, so all
    pending days go into one merge.  Ratings whose lines are gone stay in the table.  Only the
    list of distinct days (one row per calendar day) is brought to the driver.  None if no line
    was ever applied.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / 86_400_000_000).cast("int"))
    dated = lines.where(F.col("ingested_at").isNotNull()).withColumn("_day", day.cast("string"))
    content = F.sum(F.xxhash64(*lines.columns) % (1 << 31))
    done = table.applied_batches()
    found = {f"{r[0]} {r[1]} {r[2]}": r[0] for r in dated.groupBy("_day").agg(F.count("*"), content).collect()}
    pending = sorted(found.keys() - done)
    if pending:
        days = spark.createDataFrame([(found[key],) for key in pending], "_day string")
        batch = dated.join(F.broadcast(days), "_day", "left_semi").drop("_day")
        table.commit(ratings.merge_current(table.read(), batch), pending)
    return table.read()


def ratings_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert training lines, batched by ingestion day, into the stored current-rating table."""
    table = VersionedTable(spark, f"{stored_dir(spark, 'ratings_incremental_merge', sf_dir)}/current")
    result = apply_ingestion_days(spark, clean_train(spark, sf_dir), table)
    if result is None:
        return spark.createDataFrame(
            [], "user_id string, business_id string, stars double, posted_at timestamp, "
                "review_id string")
    return result


def update_history(table: VersionedTable, feed: DataFrame) -> DataFrame:
    """Merge the snapshots of ``feed`` that the stored history lacks into it."""
    stored = table.read()
    new = biz.new_snapshots(stored, feed)
    if stored is None or not new.isEmpty():
        table.commit(biz.merge_history(stored, new), [f"merge {table.latest_version() + 1}"])
    return table.read()


def update_current(current: VersionedTable, seen: VersionedTable, feed: DataFrame) -> DataFrame:
    """Upsert the businesses with snapshots that the stored list ``seen`` lacks into the current table.

    The list holds only each snapshot's business and time. It is stored last: after a stop in between, a rerun
    finds the same new snapshots and upserts the same rows again.
    """
    stored = seen.read()
    new = biz.new_snapshots(stored, feed)
    if stored is None or not new.isEmpty():
        listed = new.select("business_id", "updated_at").distinct()
        listed = listed if stored is None else stored.unionByName(listed)
        current.commit(biz.upsert_current(current.read(), listed, new), [f"merge {current.latest_version() + 1}"])
        seen.commit(listed, [f"merge {seen.latest_version() + 1}"])
    return current.read()


def business_current_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One current row per business, upserted into the stored current table."""
    out = stored_dir(spark, "business_current_snapshot", sf_dir)
    return update_current(VersionedTable(spark, f"{out}/current"), VersionedTable(spark, f"{out}/seen"),
                          tables.businesses(spark, sf_dir))


def business_snapshot_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validity-interval history of the business feed, merged into the stored history."""
    out = stored_dir(spark, "business_snapshot_history", sf_dir)
    return update_history(VersionedTable(spark, f"{out}/history"), tables.businesses(spark, sf_dir))


def approx_distinct_raters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct raters per business from one pass of mergeable sketches."""
    from sparkmine.operators import sketches

    valid = tables.train_ratings(spark, sf_dir).where(ratings.is_valid())
    return sketches.approx_distinct(valid, "business_id", "user_id", name="est_raters")


def bulk_rating_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The most ratings that each account ever wrote within 24 hours, to find accounts that rate in bulk."""
    return ratings.busiest_spans(clean_train(spark, sf_dir))


def ratings_business_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each training rating with the business snapshot in force when it was written."""
    rated = clean_train(spark, sf_dir).drop("ingested_at")
    return biz.state_when_rated(rated, tables.businesses(spark, sf_dir))
