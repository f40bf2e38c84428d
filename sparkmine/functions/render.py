"""Text rendering of report fields as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_field(text: Column | str) -> Column:
    """One CSV field: quoted when it holds a comma or a double quote, inner quotes doubled.

    NULL renders as the empty field.
    """
    c = _col(text)
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(
        F.when(c.contains(",") | c.contains('"'), quoted).otherwise(c), F.lit("")
    )


def double_text(value: Column | str) -> Column:
    """A double as the shortest text that reads back to it (``2.01E7``, ``22666.67``).

    There is at least one fractional digit, and scientific notation from 10^7 up or below 10^-3, as in Spark's
    cast.  Before Java 19 the cast prints too many digits for some large numbers; the last ones are then rounded
    off as long as the result reads back.  NULL renders empty.
    """
    c = _col(value)
    text = c.cast("string")
    mantissa, power = F.substring_index(text, "E", 1), F.regexp_extract(text, "E.*", 0)
    shortest = F.lit(None).cast("string")
    n_digits = F.length(F.regexp_extract(mantissa, r"^-?\d\.(\d+)$", 1))
    for kept in (14, 15, 16):
        up = F.round(mantissa.try_cast("decimal(20,18)"), kept).cast("string")
        cut = F.regexp_extract(mantissa, rf"^-?\d\.\d{{{kept}}}", 0)
        for fewer in (up, cut):
            shorter = F.concat(F.regexp_replace(fewer, r"(\.\d+?)0+$", "$1"), power)
            shortest = F.coalesce(shortest, F.when((n_digits > kept) & (shorter.try_cast("double") == c), shorter))
    return F.coalesce(shortest, text, F.lit(""))


def plain_text(value: Column | str) -> Column:
    """Integers and other values as plain text; NULL renders empty."""
    return F.coalesce(_col(value).cast("string"), F.lit(""))


def itemset_text(items: Column | str) -> Column:
    """``(a,b,c)``: members joined by commas, spaces and apostrophes removed."""
    cleaned = F.transform(_col(items), lambda x: F.translate(x, " '", ""))
    return F.concat(F.lit("("), F.array_join(cleaned, ","), F.lit(")"))
