"""The CpG site catalogue and the site blacklist, and the grid built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from methylgrid.functions.names import SEX_CHROMOSOMES, normalise_chromosome

# Positions per block when sites are numbered: a block holds at most this many sites.
INDEX_BLOCK_BITS = 16


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue rows ``chr, start, end`` with the chromosome name normalised."""
    return spark.read.parquet(path).select(
        normalise_chromosome("chr").alias("chr"),
        F.col("start").cast("long").alias("start"),
        F.col("end").cast("long").alias("end"),
    )


def read_blacklist(spark: SparkSession, path: str) -> DataFrame:
    """Blacklist rows ``chr, start, reason`` with the chromosome name normalised."""
    raw = spark.read.parquet(path)
    reason = F.col("reason") if "reason" in raw.columns else F.lit(None).cast("string")
    return raw.select(
        normalise_chromosome("chr").alias("chr"),
        F.col("start").cast("long").alias("start"),
        reason.alias("reason"),
    )


def prepare_catalogue(catalogue: DataFrame, blacklist: DataFrame | None = None) -> DataFrame:
    """The grid of sites to impute: ``chr, start, end``, one row per site.

    Sex chromosomes are dropped (``MT`` and other contigs stay), repeated sites
    count once with their smallest end, and with a blacklist every site that
    has an entry with the same chromosome and start is removed.
    """
    grid = (
        catalogue.where(~F.col("chr").isin(*SEX_CHROMOSOMES))
        .groupBy("chr", "start")
        .agg(F.min("end").alias("end"))
    )
    if blacklist is not None:
        entries = blacklist.where(F.col("start").isNotNull()).select("chr", "start").distinct()
        grid = grid.join(entries, ["chr", "start"], "left_anti")
    return grid


def index_sites(grid: DataFrame, block_bits: int = INDEX_BLOCK_BITS) -> DataFrame:
    """Number the grid's sites ``0 .. N-1`` in ``(chr, start)`` order as ``site_idx``.

    Sites are counted per 2^16-base block; a running sum over the block
    counts (one row per occupied block of the reference genome, a table
    bounded by genome length, not by the number of samples) gives each block's
    first number, and a row number inside the block finishes the numbering.
    """
    blocks = grid.withColumn("_blk", F.shiftright("start", block_bits))
    counts = blocks.groupBy("chr", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("chr", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("chr", "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = blocks.join(offsets, ["chr", "_blk"])
    inside = Window.partitionBy("chr", "_blk").orderBy("start")
    return numbered.select(
        "chr",
        "start",
        "end",
        (F.col("_off") + F.row_number().over(inside) - 1).alias("site_idx"),
    )


def blacklisted_sites(catalogue: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Grid sites (no blacklist applied) that have blacklist entries, with ``n_entries``."""
    entries = (
        blacklist.where(F.col("start").isNotNull())
        .groupBy("chr", "start")
        .agg(F.count(F.lit(1)).alias("n_entries"))
    )
    return prepare_catalogue(catalogue).join(entries, ["chr", "start"]).select(
        "chr", "start", "end", "n_entries"
    )


def catalogue_duplicates(catalogue: DataFrame) -> DataFrame:
    """Catalogue sites listed more than once, X and Y included."""
    return (
        catalogue.groupBy("chr", "start")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("end").alias("n_ends"))
        .where(F.col("n_rows") > 1)
    )


def blacklist_hygiene(catalogue: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Count blacklist entries that match a catalogue site, point at none, or lack a start."""
    sites = catalogue.select("chr", "start").distinct().withColumn("_site", F.lit(True))
    tagged = blacklist.join(sites, ["chr", "start"], "left").select(
        "chr",
        "start",
        F.when(F.col("start").isNull(), "no_start")
        .when(F.col("_site"), "matches_site")
        .otherwise("not_a_site")
        .alias("status"),
    )
    return tagged.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("chr", F.coalesce(F.col("start"), F.lit(-1)))).alias("_nd"),
    ).select("status", "n_rows", F.col("_nd").alias("n_distinct"))
