"""Numeric column expressions with NULL-preserving, ANSI-safe semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647
INT_MIN = -2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def saturating_int(value: Column | str) -> Column:
    """Truncate a double toward zero to int, saturating at the int bounds.

    NULL stays NULL and NaN becomes 0, as the legacy JVM cast does; under ANSI
    mode a plain ``cast('int')`` would raise on overflow instead.
    """
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit(None).cast("int"))
        .when(F.isnan(v), F.lit(0))
        .when(v >= INT_MAX, F.lit(INT_MAX))
        .when(v <= INT_MIN, F.lit(INT_MIN))
        .otherwise(v.cast("int"))
    )


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp to ``[low, high]``; NULL stays NULL (``least``/``greatest`` would hide it)."""
    v = _col(value)
    return F.when(v < low, F.lit(float(low))).when(v > high, F.lit(float(high))).otherwise(v)


# Absolute-error buckets of the rating evaluations: half-open unit ranges and
# a last open bucket, with their report labels.
ERROR_BUCKET_LABELS = [
    (0, ">=0 and <1"),
    (1, ">=1 and <2"),
    (2, ">=2 and <3"),
    (3, ">=3 and <4"),
    (4, ">=4"),
]


def error_bucket(abs_error: Column | str) -> Column:
    """Bucket number 0..4 of a non-negative absolute error."""
    e = _col(abs_error)
    return F.when(e >= 4, F.lit(4)).otherwise(F.floor(e).cast("int"))


def rounded_abs_error(prediction: Column | str, truth: Column | str) -> Column:
    """|prediction - truth| rounded half-up to nine places.

    Rounding first keeps floating-point noise from moving an error across a
    bucket boundary.
    """
    return F.round(F.abs(_col(prediction) - _col(truth)), 9)
