"""Refreshing a stored result table for the samples whose call files changed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid import config
from methylgrid.plans.cohort import Cohort, table_path
from methylgrid.plans.ingest import DEFAULT_SINCE, changed_since
from methylgrid.sources import tables


def build_result_table(run: Cohort, path: str) -> None:
    """Write a run's interpolation result as a sample-partitioned table."""
    tables.replace_samples(run.fast_result(), path, run.samples)


def refresh_samples(run: Cohort, path: str, since: datetime) -> DataFrame:
    """Recompute only the samples whose call file changed after ``since`` and swap their partitions.

    Each sample's result depends only on its own calls and the catalogue, so
    a run over the changed files alone gives exactly their rows.
    """
    changed = changed_since(run.raw_lines, since, run.settings.folder).select("file_path")
    lines = run.raw_lines.join(changed, "file_path", "left_semi")
    part = run.with_lines(lines)
    tables.replace_samples(part.fast_result(), path, part.samples)
    return changed


def upsert_sample_results(
    spark: SparkSession,
    tables_dir: str,
    since: datetime = DEFAULT_SINCE,
    path: str | None = None,
) -> DataFrame:
    """Build the result table as of ``since``, then replace the rows of samples changed after it.

    Returns the final stored table, which equals a full run over all lines.
    """
    source = table_path(tables_dir, "bed_lines")
    path = path or f"{config.source_folder(spark, 'upsert', f'{source}|{since.isoformat()}')}/results"
    full = Cohort.from_tables(spark, tables_dir)
    as_of = full.with_lines(full.raw_lines.where(F.col("arrived_at") <= F.lit(since)))
    build_result_table(as_of, path)
    refresh_samples(full, path, since)
    return tables.read_table(spark, path, tables.RESULT_SCHEMA)
