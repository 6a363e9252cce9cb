"""Jobs over the catalogue grid: site preparation, alignment, neighbours and coverage-hole reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.functions.bins import gap_range
from methylgrid.operators import grid
from methylgrid.plans.cohort import Cohort, table_path
from methylgrid.sources import catalogue as cat


def _catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.read_catalogue(spark, table_path(tables_dir, "cpg_catalogue"))


def _blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.read_blacklist(spark, table_path(tables_dir, "site_blacklist"))


def prepare_catalogue(spark: SparkSession, tables_dir: str, use_blacklist: bool = False) -> DataFrame:
    """The grid of non-sex-chromosome CpG sites to impute, optionally minus blacklisted sites."""
    blacklist = _blacklist(spark, tables_dir) if use_blacklist else None
    return cat.prepare_catalogue(_catalogue(spark, tables_dir), blacklist)


def blacklisted_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid sites the blacklist removes, with the number of matching entries."""
    return cat.blacklisted_sites(_catalogue(spark, tables_dir), _blacklist(spark, tables_dir))


def catalogue_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue sites listed more than once, which would multiply rows in alignment."""
    return cat.catalogue_duplicates(_catalogue(spark, tables_dir))


def blacklist_hygiene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blacklist entries by status: matching a site, pointing at none, or lacking a start."""
    return cat.blacklist_hygiene(_catalogue(spark, tables_dir), _blacklist(spark, tables_dir))


def align_to_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample on the grid; sites a sample did not observe carry null values."""
    return Cohort.from_tables(spark, tables_dir).aligned()


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid row with its nearest observed site on each side, same sample and chromosome."""
    return Cohort.from_tables(spark, tables_dir).all_neighbours


def off_catalogue_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and chromosome: kept observations, and how many never reach the grid."""
    run = Cohort.from_tables(spark, tables_dir)
    on = run.grid.select("chr", "start").withColumn("_on", F.lit(1))
    tagged = run.observed.join(on, ["chr", "start"], "left")
    return tagged.groupBy("sample_id", "chr").agg(
        F.count(F.lit(1)).alias("n_observed"),
        F.sum(F.when(F.col("_on").isNull(), 1).otherwise(0)).cast("long").alias("n_off"),
    )


def missing_runs(spark: SparkSession, tables_dir: str, min_sites: int = 5) -> DataFrame:
    """Stretches of at least ``min_sites`` consecutive grid sites a sample left unobserved."""
    run = Cohort.from_tables(spark, tables_dir)
    return grid.missing_runs(run.observed, run.indexed_grid, run.samples, run.n_sites, min_sites, run.linked)


def approx_distinct_observed_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chromosome: grid sites, and an estimate of those observed in at least one sample."""
    run = Cohort.from_tables(spark, tables_dir)
    n_sites = run.grid.groupBy("chr").agg(F.count(F.lit(1)).alias("n_sites"))
    seen = grid.observed_on_grid(run.observed, run.indexed_grid).where(F.col("avg").isNotNull())
    est = seen.groupBy("chr").agg(F.approx_count_distinct("start", 0.01).alias("est_observed"))
    return n_sites.join(est, "chr", "left").select(
        "chr", "n_sites", F.coalesce("est_observed", F.lit(0)).cast("long").alias("est_observed")
    )


def chromosome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and chromosome: grid sites, observed sites, observed share and mean methylation."""
    aligned = Cohort.from_tables(spark, tables_dir).aligned()
    out = aligned.groupBy("sample_id", "chr").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count("avg").alias("n_observed"),
        F.avg("avg").alias("mean_avg"),
    )
    return out.select(
        "sample_id",
        "chr",
        "n_sites",
        "n_observed",
        (F.col("n_observed") / F.col("n_sites")).alias("observed_share"),
        "mean_avg",
    )


def catalogue_gap_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between neighbouring grid sites per chromosome, in the distance-bin ranges."""
    indexed = cat.index_sites(cat.prepare_catalogue(_catalogue(spark, tables_dir)))
    gaps = grid.site_gaps(indexed).withColumn("gap_range", gap_range("gap"))
    return gaps.groupBy("chr", "gap_range").agg(
        F.count(F.lit(1)).alias("n_gaps"), F.max("gap").alias("max_gap")
    )
