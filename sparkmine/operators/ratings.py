"""Rating-line ingest: validation, quarantine, de-duplication and current ratings.

Raw rating lines arrive as text.  A line is *valid* when it names a user and a
business and its stars read as a plain decimal number once surrounding white
space is trimmed (no separators, no exponent, no words).  Lines that share a
``review_id`` are copies of one line and count once.

The *current rating* of a (user, business) pair is the line with the latest
``posted_at`` (a missing time loses to any time), ties going to the higher
stars.  It is computed with one grouped aggregate of ``max(struct(...))``, which
Spark combines map-side before the shuffle, so the bulk-rating account that
writes a large share of the lines spreads over as many groups as it has pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions import is_blank, is_decimal, parse_decimal

# Repeated CSV header lines show up as rows carrying the column names.
HEADER_USER = "user_id"
HEADER_STARS = "stars"

LINE_COLUMNS = ["review_id", "user_id", "business_id", "stars", "posted_at", "ingested_at"]


def is_valid(user: Column | None = None, business: Column | None = None,
             stars: Column | None = None) -> Column:
    user = F.col("user_id") if user is None else user
    business = F.col("business_id") if business is None else business
    stars = F.col("stars") if stars is None else stars
    return user.isNotNull() & business.isNotNull() & is_decimal(stars)


def is_header() -> Column:
    """True for a header line that was repeated inside a file and read as a row."""
    return F.coalesce((F.col("user_id") == HEADER_USER) & (F.col("stars") == HEADER_STARS), F.lit(False))


def without_headers(lines: DataFrame) -> DataFrame:
    return lines.where(~is_header())


def rejection_reason() -> Column:
    """The first reason a line is invalid, or NULL for a valid line."""
    user, business, stars = F.col("user_id"), F.col("business_id"), F.col("stars")
    return (
        F.when(is_header(), F.lit("header"))
        .when(user.isNull(), F.lit("missing_user"))
        .when(business.isNull(), F.lit("missing_business"))
        .when(is_blank(stars), F.lit("missing_stars"))
        .when(~is_decimal(stars), F.lit("bad_stars"))
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Valid lines, one per ``review_id``, with stars as a double."""
    return (
        lines.where(is_valid())
        .select(
            "review_id",
            "user_id",
            "business_id",
            parse_decimal(F.col("stars")).alias("stars"),
            "posted_at",
            "ingested_at",
        )
        # Lines sharing a review_id are identical copies, so a full-row distinct
        # removes them with a hash aggregate combined map-side (dropping
        # duplicates on review_id alone would plan a sort-based first()).
        .distinct()
    )


def quarantine(lines: DataFrame, source: str) -> DataFrame:
    """Invalid lines, one per ``review_id``, with the reason they were rejected."""
    return (
        lines.select(
            F.lit(source).alias("source"),
            "review_id",
            "user_id",
            "business_id",
            "stars",
            rejection_reason().alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def current_ratings(clean: DataFrame) -> DataFrame:
    """One row per (user, business): latest posted rating and the number of lines."""
    best = F.max(F.struct(F.col("posted_at"), F.col("stars"))).alias("best")
    return (
        clean.groupBy("user_id", "business_id")
        .agg(best, F.count(F.lit(1)).alias("n_lines"))
        .select(
            "user_id",
            "business_id",
            F.col("best.stars").alias("stars"),
            F.col("best.posted_at").alias("posted_at"),
            "n_lines",
        )
    )


def pair_ratings(clean: DataFrame) -> DataFrame:
    """``user_id, business_id, stars``: the current rating of every pair."""
    return current_ratings(clean).select("user_id", "business_id", "stars")


def user_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg("stars").alias("mean_stars")
    )


def business_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("stars").alias("mean_stars")
    )


def heaviest_accounts(ratings: DataFrame, count: int) -> list[str]:
    """The ``count`` users with most rows, of equals the smallest ids first."""
    sizes = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return [r.user_id for r in sizes.orderBy(F.desc("n"), "user_id").limit(count).collect()]


def busiest_spans(clean: DataFrame, seconds: int = 86_400) -> DataFrame:
    """``user_id, n_ratings, peak_ratings, peak_start``: the most ratings each account wrote within ``seconds``.

    A span starts at a rating and leaves out the instant at which it ends; ``peak_start`` is the first of the
    busiest. Ratings without a time are left out.

    The time line is cut into parts of one span, and a part also gets the ratings of the next one, so no task
    holds more than two spans of an account. Running counts at a span's start and end give its ratings, in one
    pass over the sorted part.
    """
    width = seconds * 1_000_000
    instants = clean.where(F.col("posted_at").isNotNull()).groupBy("user_id", F.unix_micros("posted_at").alias("at")).agg(
        F.count(F.lit(1)).alias("n"))
    at, n = F.col("at"), F.col("n")
    part = ((at - F.pmod(at, F.lit(width))) / width).cast("bigint")
    no_start, none = F.lit(None).cast("bigint"), F.lit(0).cast("bigint")

    def point(part: Column, place: Column, counted: Column, start: Column, is_end: bool) -> Column:
        return F.struct(part.alias("part"), place.alias("place"), counted.alias("n"), start.alias("start"), F.lit(is_end).alias("is_end"))

    points = instants.select("user_id", F.inline(F.array(
        point(part, at, n, at, False), point(part - 1, at, n, no_start, False), point(part, at + width, none, at, True))))
    # At one instant, spans end before its ratings are counted.
    order = Window.partitionBy("user_id", "part").orderBy("place", F.desc("is_end")).rowsBetween(Window.unboundedPreceding, 0)
    upto = points.withColumn("upto", F.sum("n").over(order)).where(F.col("start").isNotNull())
    within = F.sum(F.when(F.col("is_end"), F.col("upto")).otherwise(F.col("n") - F.col("upto")))
    spans = upto.groupBy("user_id", "part", "start").agg(within.alias("within"), F.sum("n").alias("n"))
    best = F.max(F.struct("within", (-F.col("start")).alias("before")))
    return spans.groupBy("user_id").agg(F.sum("n").alias("n_ratings"), best.alias("best")).select(
        "user_id", "n_ratings", F.col("best.within").alias("peak_ratings"), F.timestamp_micros(-F.col("best.before")).alias("peak_start"))


def user_profiles(ratings: DataFrame) -> DataFrame:
    """One map per user from business to current rating."""
    entries = F.collect_list(F.struct(F.col("business_id"), F.col("stars")))
    return ratings.groupBy("user_id").agg(F.map_from_entries(entries).alias("profile"))


def business_profiles(ratings: DataFrame) -> DataFrame:
    """One map per business from rating account to current rating."""
    entries = F.collect_list(F.struct(F.col("user_id"), F.col("stars")))
    return ratings.groupBy("business_id").agg(F.map_from_entries(entries).alias("raters"))


def orphan_report(clean: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """Valid lines whose user or business is absent from the reference tables."""
    known_users = reviewers.select("user_id").distinct().withColumn("_u", F.lit(True))
    known_biz = businesses.select("business_id").distinct().withColumn("_b", F.lit(True))
    return (
        clean.select("review_id", "user_id", "business_id")
        .join(known_users, "user_id", "left")
        .join(known_biz, "business_id", "left")
        .select(
            "review_id",
            "user_id",
            "business_id",
            F.col("_u").isNull().alias("missing_user"),
            F.col("_b").isNull().alias("missing_business"),
        )
        .where(F.col("missing_user") | F.col("missing_business"))
    )


# --- incremental upsert of current ratings -------------------------------------------

_MAX_LONG = 9223372036854775807


def _merge_rank() -> Column:
    """Smallest value wins: latest posted_at, then highest stars, then smallest review_id."""
    posted = F.coalesce(-F.unix_micros(F.col("posted_at")), F.lit(_MAX_LONG))
    return F.struct(posted.alias("p"), (-F.col("stars")).alias("s"), F.col("review_id").alias("r"))


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of clean lines into a current-rating table.

    Only pairs named in the batch are recomputed; the rest of the table is
    carried over by an anti-join.  The winner rule is associative, so the
    result does not depend on how lines were split into batches.
    """
    cols = ["user_id", "business_id", "stars", "posted_at", "review_id"]
    incoming = batch.select(*cols)
    if current is None:
        touched, untouched = incoming, None
    else:
        keys = incoming.select("user_id", "business_id").distinct()
        untouched = current.join(keys, ["user_id", "business_id"], "left_anti")
        touched = current.join(keys, ["user_id", "business_id"], "left_semi").select(*cols)
        touched = touched.unionByName(incoming)
    merged = (
        touched.groupBy("user_id", "business_id")
        .agg(F.min(F.struct(_merge_rank().alias("k"), *[F.col(c) for c in cols[2:]])).alias("w"))
        .select("user_id", "business_id", "w.stars", "w.posted_at", "w.review_id")
    )
    return merged if untouched is None else untouched.select(*cols).unionByName(merged)
