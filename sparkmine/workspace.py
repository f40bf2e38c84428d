"""Where jobs put the tables, reports and streaming checkpoints they write.

Everything lands in the shared folder named by ``spark.checkpoint.dir`` (or by
``spark.sparkmine.workDir`` when a deployment wants a separate place), so that
written tables survive the loss of any executor and are visible to all of them.
Each run takes its own fresh sub-folder, except for tables that later runs update; nothing is
ever deleted.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.sparkmine.workDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Root folder for job output, read from the session configuration."""
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (a folder shared by all executors) before running jobs"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{shared_dir(spark)}/sparkmine/{job}/{uuid.uuid4().hex}"


def stored_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of the tables that ``job`` keeps up to date from ``source``, the same for every run."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/sparkmine/stored/{job}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared folder and return a DataFrame reading it.

    Used between iterations of level-wise or alternating algorithms so plans
    stay short and a lost executor never forces a replay from the first level.
    A written table costs one pass; an eager RDD checkpoint would compute the
    plan twice (once to count, once to write).
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/sparkmine/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
