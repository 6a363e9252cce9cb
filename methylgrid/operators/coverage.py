"""Per-sample coverage caps and the coverage filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from methylgrid.config import COVERAGE_QUANTILE, MIN_COVERAGE
from methylgrid.functions.quantiles import approx_quantiles, nearest_rank_quantile
from methylgrid.functions.running import running_count


def coverage_cap(sites: DataFrame, q: float = COVERAGE_QUANTILE) -> DataFrame:
    """``sample_id, n_rows, cap``: the exact nearest-rank ``q`` quantile of site coverage."""
    caps = nearest_rank_quantile(sites, ["sample_id"], "total_coverage", q)
    return caps.select("sample_id", F.col("n").alias("n_rows"), F.col("value").alias("cap"))


def filter_coverage(
    sites: DataFrame,
    caps: DataFrame | None,
    min_coverage: int = MIN_COVERAGE,
) -> DataFrame:
    """Keep sites with coverage at least ``min_coverage`` and strictly below the sample's cap.

    ``caps`` may be None to turn the outlier cut off.  Returns ``sample_id,
    chr, start, strand, avg``.
    """
    kept = sites.where(F.col("total_coverage") >= min_coverage)
    if caps is not None:
        kept = kept.join(caps.select("sample_id", "cap"), "sample_id").where(
            F.col("total_coverage") < F.col("cap")
        )
    return kept.select("sample_id", "chr", "start", "strand", "avg")


def observed_sites(
    sites: DataFrame,
    min_coverage: int = MIN_COVERAGE,
    q: float | None = COVERAGE_QUANTILE,
) -> DataFrame:
    """Sites passing the minimum coverage and below the sample's ``q`` coverage cap."""
    caps = coverage_cap(sites, q) if q is not None else None
    return filter_coverage(sites, caps, min_coverage)


def high_coverage_outliers(sites: DataFrame, q: float = COVERAGE_QUANTILE) -> DataFrame:
    """Sites dropped because their coverage reached the sample's cap."""
    caps = coverage_cap(sites, q).select("sample_id", "cap")
    return sites.join(caps, "sample_id").where(F.col("total_coverage") >= F.col("cap")).select(
        "sample_id", "chr", "start", "total_coverage", "cap"
    )


def strand_balance(sites: DataFrame) -> DataFrame:
    """Merged sites per sample and strand label, with each label's share of the sample."""
    counts = sites.groupBy("sample_id", "strand").agg(F.count(F.lit(1)).alias("n_sites"))
    total = F.sum("n_sites").over(Window.partitionBy("sample_id"))
    return counts.select("sample_id", "strand", "n_sites", (F.col("n_sites") / total).alias("share"))


def coverage_histogram(sites: DataFrame) -> DataFrame:
    """Sites per coverage value per sample, with the running count up to each value."""
    hist = sites.groupBy("sample_id", "total_coverage").agg(F.count(F.lit(1)).alias("n_sites"))
    return running_count(hist, ["sample_id"], "total_coverage", "n_sites", "cum_sites")


def approx_coverage_quantiles(
    sites: DataFrame, qs=(0.01, 0.25, 0.5, 0.75, 0.99, 0.999)
) -> DataFrame:
    """Approximate coverage quantiles per sample, within a rank error of 0.0001 n."""
    return approx_quantiles(sites, ["sample_id"], "total_coverage", qs).select(
        "sample_id", "q", F.col("value").cast("long").alias("value")
    )
