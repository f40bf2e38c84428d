"""Helpers shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmine.workspace import run_dir


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame reading it back.

    Jobs that must also write a report compute their result once, store it in
    the shared folder, and derive both the report and the returned rows from the
    stored table; the stored table also cuts the lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def job_dir(df_or_spark, job: str) -> str:
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return run_dir(spark, job)
