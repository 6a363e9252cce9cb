"""Session-level settings shared by the jobs.

Jobs that write tables or cut lineage need a folder every executor can reach.
The cluster names it in ``spark.checkpoint.dir``; ``spark.methylgrid.warehouse`` may
point somewhere else.  Only a local-mode session (a single machine) may fall
back to a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Default parameters of an imputation run.
MIN_COVERAGE = 10
COVERAGE_QUANTILE = 0.999
ERROR_QUANTILE = 0.99
MAX_DISTANCE = 1000
CALL_FOLDER = "landing/calls"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="methylgrid-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Folder that holds the tables and files the jobs write.

    It lies beside the checkpoints of single applications, so a restarted one
    finds what the last one stored.
    """
    configured = spark.conf.get("spark.methylgrid.warehouse", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/methylgrid-warehouse"


def source_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder where a job keeps its tables and progress for one source."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/{job}-{tag}"


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder name inside the warehouse for one run's output."""
    return f"{warehouse_dir(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut a long lineage by writing the rows to the shared checkpoint folder.

    Used before a table is read many times (model search, iterative
    selection); the checkpoint survives the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write a table beside the checkpoints as Parquet and read it from there.

    Compressed columns take a fraction of a checkpoint's rows, and every
    reader fetches only those that it uses.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
