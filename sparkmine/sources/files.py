"""CSV and text readers and writers for the job reports.

Reports are small (one row per country, per itemset size, per bucket) and are
written as a single part file by narrowing to one partition *after* any sort:
``coalesce(1)`` concatenates the range-sorted partitions in order.  Large
outputs (predictions, clean tables) keep their parallelism.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What an empty field without quotes reads as, and from there NULL; a quoted one stays an empty text.
NO_VALUE = "\0"


def read_csv_strings(
    spark: SparkSession, path: str, columns: Sequence[str], header: bool = True
) -> DataFrame:
    """Read a quoted CSV with every field as a string; no type inference."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (
        spark.read.option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NO_VALUE)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def write_headerless_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A one-file headerless CSV report in the row order of ``df``."""
    (
        df.coalesce(1)
        .write.mode(mode)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_csv_with_header(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A CSV with header, one part per partition, rows in partition order."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_text_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row, as a single file, in row order."""
    lines.select(F.col(column).alias("value")).coalesce(1).write.mode("overwrite").text(path)


# --- whole tables as CSV ----------------------------------------------------------------

# Quoting that gives every text back: quotes are doubled, blanks at the edges stay.
_EXACT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Instants in UTC to the microsecond, whatever the session's time zone.
_INSTANT = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a table as CSV from which ``import_csv`` gives the same rows back.

    NULL is an empty field and the empty text a quoted one. A row whose only column is NULL would be a
    blank line, which readers skip, so such tables need a second column.
    """
    df.write.options(header=header, **_EXACT, **_INSTANT).csv(path)


def import_csv(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """Read CSV files by position as the columns of ``schema``, without changing a text.

    Fields are read as text, line breaks inside quotes included, and then cast; one that does not read as
    its type becomes NULL. Further fields of a line are ignored. Only an empty field without quotes is NULL. Files are read whole, one to a task, as a
    line break may lie inside a field.
    """
    columns = T.StructType.fromDDL(schema)
    texts = T.StructType([T.StructField(c.name, T.StringType()) for c in columns])
    # Spark turns the text that stands for an empty field into NULL, so it must not occur in the data.
    read = spark.read.options(header=header, multiLine=True, nullValue=uuid.uuid4().hex, enforceSchema=True, **_EXACT)
    return read.schema(texts).csv(path).select(*(F.col(c.name).try_cast(c.dataType).alias(c.name) for c in columns))


# --- raw text inputs --------------------------------------------------------------------

RATING_CSV_COLUMNS = ["user_id", "business_id", "stars"]


def read_survey_csv(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """A quoted survey CSV with header, every field as text (no type inference).

    ``columns`` maps header names to ours; by default the three salary fields
    ``Country, Salary, SalaryType`` are read.
    """
    columns = columns or {"Country": "country", "Salary": "salary", "SalaryType": "salary_type"}
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("nullValue", NO_VALUE).option("inferSchema", False).csv(path))
    return raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in columns.items()])


def read_ratings_csv(spark: SparkSession, path: str, review_ids: bool = False) -> DataFrame:
    """Rating lines ``user, item, rating`` by position, as text.

    The first header line is skipped by the reader; repeated header lines and
    bad numbers stay as text rows for ``operators.ratings`` to quarantine.
    """
    cols = (["review_id"] if review_ids else []) + RATING_CSV_COLUMNS
    return read_csv_strings(spark, path, cols, header=True)


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``basket, item`` lines; further fields are ignored and an empty item stays empty."""
    raw = read_csv_strings(spark, path, ["basket_id", "item"], header=False)
    return raw.select("basket_id", F.coalesce("item", F.lit("")).alias("item"))
