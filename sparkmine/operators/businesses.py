"""Business snapshot feed: current rows and validity-interval history.

The feed can repeat rows exactly and can hold several snapshots per business;
rows equal in (business_id, updated_at) are identical, so that pair identifies
a snapshot.  History rows get ``valid_to`` from the next snapshot of the same
business with a window partitioned by business (a handful of rows per key).
Merges recompute only the businesses named by the incoming snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["business_id", "name", "city", "state", "categories", "is_open", "updated_at"]
HISTORY_COLUMNS = [
    "business_id", "updated_at", "valid_to", "name", "city", "state", "categories", "is_open",
    "is_current",
]
CURRENT_COLUMNS = SNAPSHOT_COLUMNS + ["n_snapshots"]


def distinct_snapshots(feed: DataFrame) -> DataFrame:
    """One row per snapshot; rows equal in (business_id, updated_at) are identical."""
    return feed.select(*SNAPSHOT_COLUMNS).distinct()


def snapshot_history(feed: DataFrame) -> DataFrame:
    """One row per distinct snapshot with its validity interval and current flag."""
    w = Window.partitionBy("business_id").orderBy("updated_at")
    return (
        distinct_snapshots(feed)
        .withColumn("valid_to", F.lead("updated_at").over(w))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*HISTORY_COLUMNS)
    )


def state_when_rated(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """``ratings`` with the business's ``snapshot_at, city, categories, is_open`` at ``posted_at``.

    They come from the latest snapshot that is not later than the rating, and are all NULL if there is none.
    Each snapshot is valid until the next, so a rating meets one at most. A business with very many ratings has few
    snapshots; adaptive execution splits its ratings over several tasks and copies the snapshots.
    """
    states = snapshot_history(feed).select(
        F.col("business_id").alias("_id"), F.col("updated_at").alias("snapshot_at"), "valid_to", "city", "categories", "is_open")
    in_force = (F.col("posted_at") >= F.col("snapshot_at")) & (F.col("valid_to").isNull() | (F.col("posted_at") < F.col("valid_to")))
    return ratings.join(states, (F.col("business_id") == F.col("_id")) & in_force, "left").select(
        *ratings.columns, "snapshot_at", "city", "categories", "is_open")


def current_snapshot(feed: DataFrame) -> DataFrame:
    """One row per business: its latest snapshot and how many distinct snapshots it has."""
    payload = [c for c in SNAPSHOT_COLUMNS if c not in ("business_id", "updated_at")]
    latest = F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in payload])).alias("s")
    return (
        feed.groupBy("business_id")
        .agg(latest, F.count_distinct("updated_at").alias("n_snapshots"))
        .select("business_id", *[F.col(f"s.{c}").alias(c) for c in payload],
                F.col("s.updated_at").alias("updated_at"), "n_snapshots")
        .select(*CURRENT_COLUMNS)
    )


def new_snapshots(stored: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Rows of ``feed`` whose (business_id, updated_at) ``stored`` does not hold."""
    if stored is None:
        return feed
    known = stored.select(F.col("business_id").alias("_id"), F.col("updated_at").alias("_at"))
    same = F.col("business_id").eqNullSafe(F.col("_id")) & F.col("updated_at").eqNullSafe(F.col("_at"))
    return feed.join(known, same, "left_anti")


def merge_history(history: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new feed rows into a stored history; untouched businesses are carried over."""
    if history is None:
        return snapshot_history(incoming)
    keys = incoming.select("business_id").distinct()
    untouched = history.join(keys, "business_id", "left_anti")
    touched = history.join(keys, "business_id", "left_semi").select(*SNAPSHOT_COLUMNS)
    rebuilt = snapshot_history(touched.unionByName(incoming.select(*SNAPSHOT_COLUMNS)))
    return untouched.select(*HISTORY_COLUMNS).unionByName(rebuilt)


def upsert_current(current: DataFrame | None, seen: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the current table for the businesses named in ``incoming``.

    ``seen`` holds the (business_id, updated_at) of every snapshot so far, those of ``incoming`` included.
    Upserting the same rows again changes nothing.
    """
    if current is None:
        return current_snapshot(incoming)
    keys = incoming.select("business_id").distinct()
    known = current.join(keys, "business_id", "left_semi").select(*SNAPSHOT_COLUMNS)
    latest = current_snapshot(known.unionByName(incoming.select(*SNAPSHOT_COLUMNS))).drop("n_snapshots")
    counts = seen.join(keys, "business_id", "left_semi").groupBy("business_id").agg(F.count(F.lit(1)).alias("n_snapshots"))
    untouched = current.join(keys, "business_id", "left_anti").select(*CURRENT_COLUMNS)
    return untouched.unionByName(latest.join(counts, "business_id").select(*CURRENT_COLUMNS))


def current_categories(current: DataFrame) -> DataFrame:
    """``business_id, category``: distinct non-NULL categories of each current snapshot."""
    return (
        current.select("business_id", F.explode(F.array_distinct("categories")).alias("category"))
        .where(F.col("category").isNotNull())
    )
