"""Jobs over merged sites: strand merging, coverage caps, filters and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid import config
from methylgrid.operators import coverage
from methylgrid.plans.cohort import Cohort
from methylgrid.sources import landing


def collapse_strands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's plus- and minus-strand calls of a CpG site merged into one coverage-weighted value."""
    return Cohort.from_tables(spark, tables_dir).sites


def keep_strands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each call as its own site, for runs with strand merging turned off."""
    return Cohort.from_tables(spark, tables_dir, collapse=False).sites


def coverage_cap(spark: SparkSession, tables_dir: str, q: float = config.COVERAGE_QUANTILE) -> DataFrame:
    """Each sample's coverage outlier cap: the exact nearest-rank quantile of merged coverage."""
    return coverage.coverage_cap(Cohort.from_tables(spark, tables_dir).sites, q)


def observed_sites(
    spark: SparkSession, tables_dir: str, min_coverage: int = config.MIN_COVERAGE
) -> DataFrame:
    """Merged sites with coverage at least ``min_coverage`` and strictly below the sample's cap."""
    return Cohort.from_tables(spark, tables_dir, min_coverage=min_coverage).observed


def observed_sites_unmerged(
    spark: SparkSession,
    tables_dir: str,
    min_coverage: int = config.MIN_COVERAGE,
    q: float = config.COVERAGE_QUANTILE,
) -> DataFrame:
    """Coverage-filtered per-strand sites for runs with strand merging turned off."""
    return Cohort.from_tables(spark, tables_dir, collapse=False, min_coverage=min_coverage, coverage_q=q).observed


def high_coverage_outliers(spark: SparkSession, tables_dir: str, q: float = config.COVERAGE_QUANTILE) -> DataFrame:
    """Merged sites dropped because their coverage reached the sample's cap."""
    return coverage.high_coverage_outliers(Cohort.from_tables(spark, tables_dir).sites, q)


def strand_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged sites per sample and strand label, to spot one-sided libraries."""
    return coverage.strand_balance(Cohort.from_tables(spark, tables_dir).sites)


def coverage_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distribution of merged site coverage per sample, with running counts."""
    return coverage.coverage_histogram(Cohort.from_tables(spark, tables_dir).sites)


def approx_coverage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based coverage quantiles per sample for dashboards."""
    return coverage.approx_coverage_quantiles(Cohort.from_tables(spark, tables_dir).sites)


def sample_qc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quality row per sample, from lines read to observations on the catalogue."""
    run = Cohort.from_tables(spark, tables_dir)
    current = landing.current_call_lines(run.lines, run.settings.folder)
    n_lines = current.where(F.col("line_no") != 1).groupBy("sample_id").agg(
        F.count_distinct("line_no").alias("n_lines")
    )
    n_invalid = landing.quarantine_bad_lines(run.lines, run.settings.folder).groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_invalid")
    )
    n_calls = run.calls.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_calls"))
    n_merged = run.sites.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_merged"))
    caps = run.caps.select("sample_id", "cap")
    observed = run.observed
    n_observed = observed.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_observed"))
    on_grid = observed.join(run.grid.select("chr", "start"), ["chr", "start"], "left_semi")
    n_on = on_grid.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_on_catalogue"))
    out = run.samples
    for part in (n_lines, n_invalid, n_calls, n_merged, caps, n_observed, n_on):
        out = out.join(part, "sample_id", "left")
    counts = ["n_lines", "n_invalid", "n_calls", "n_merged", "n_observed", "n_on_catalogue"]
    return out.select(
        "sample_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts[:4]],
        "cap",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts[4:]],
    )
