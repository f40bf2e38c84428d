"""Strict text-to-number parsing as column expressions.

Spark's own ``try_cast`` accepts ``NaN``, ``Infinity`` and suffixes such as
``4.0d``; raw exports must not.  These helpers first check the text against a
plain decimal pattern and only then cast, so every bad value becomes NULL and
no job ever aborts on a bad line.  They are pure JVM expressions and stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and fraction, surrounded by optional
# white space; group 1 is the number itself.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
# The same with an optional exponent (``1e12``, ``2.5E-3``).
DECIMAL_EXP_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str, exponent: bool = False) -> Column:
    """The double value of ``text``, or NULL when it is not a plain decimal."""
    pattern = DECIMAL_EXP_PATTERN if exponent else DECIMAL_PATTERN
    core = F.regexp_extract(_col(text), pattern, 1)
    return F.when(core != "", core.cast("double"))


def is_decimal(text: Column | str, exponent: bool = False) -> Column:
    """True when ``text`` reads as a decimal number; NULL input gives false."""
    pattern = DECIMAL_EXP_PATTERN if exponent else DECIMAL_PATTERN
    return F.coalesce(_col(text).rlike(pattern), F.lit(False))


def parse_amount(text: Column | str) -> Column:
    """A typed amount such as ``1,000`` or `` 2.5e3``: commas dropped, exponent allowed."""
    return parse_decimal(F.replace(_col(text), F.lit(","), F.lit("")), exponent=True)


def is_blank(text: Column | str) -> Column:
    """True for NULL or for text that is empty once white space is trimmed."""
    c = _col(text)
    return c.isNull() | (F.regexp_replace(c, r"^\s+|\s+$", "") == "")
