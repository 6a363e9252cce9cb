"""Leave-one-out errors, error limits, distance-correlation profiles and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.config import ERROR_QUANTILE, MAX_DISTANCE
from methylgrid.functions.bins import distance_bin
from methylgrid.functions.quantiles import approx_quantiles, nearest_rank_quantile

PREDICTORS = ["lg_b_dist", "lg_f_dist", "lg_b_meth", "lg_f_meth", "b_corr", "f_corr"]


def error_limit(loo: DataFrame, q: float = ERROR_QUANTILE) -> DataFrame:
    """``sample_id, n_errors, limit``: exact nearest-rank ``q`` quantile of leave-one-out errors."""
    limits = nearest_rank_quantile(loo, ["sample_id"], "error", q)
    return limits.select("sample_id", F.col("n").alias("n_errors"), F.col("value").alias("limit"))


def approx_error_limit(loo: DataFrame, q: float = ERROR_QUANTILE) -> DataFrame:
    """``sample_id, approx_limit``: sketch-based quantile of errors, rank error below 0.0001 n."""
    return approx_quantiles(loo, ["sample_id"], "error", [q]).select(
        "sample_id", F.col("value").alias("approx_limit")
    )


def with_bins(df: DataFrame) -> DataFrame:
    """Add ``b_dist_bin`` and ``f_dist_bin``."""
    return df.withColumn("b_dist_bin", distance_bin("b_dist")).withColumn("f_dist_bin", distance_bin("f_dist"))


def training_sites(
    loo: DataFrame, limits: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Known sites a model learns from.

    Error strictly below the sample's limit and both neighbours within
    ``max_distance``; neighbours are those of the untrimmed set.  Adds the
    distance bins.
    """
    kept = loo.where(F.col("error").isNotNull()).join(limits.select("sample_id", "limit"), "sample_id")
    kept = kept.where(F.col("error") < F.col("limit"))
    if max_distance > 0:
        kept = kept.where((F.col("b_dist") <= max_distance) & (F.col("f_dist") <= max_distance))
    return with_bins(
        kept.select("sample_id", "chr", "start", "avg", "b_dist", "f_dist", "b_meth", "f_meth")
    )


def correlation_profile(training: DataFrame) -> DataFrame:
    """Per sample and forward-distance bin: Pearson correlation of ``f_meth`` and ``avg``.

    Population moments; bin -1 (over 2000 bases) is forced to 0; bins whose
    correlation is undefined (one row, or a constant column) are left out.
    """
    grouped = training.groupBy("sample_id", "f_dist_bin").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.covar_pop("f_meth", "avg").alias("_cov"),
        F.stddev_pop("f_meth").alias("_sx"),
        F.stddev_pop("avg").alias("_sy"),
        # Rounding can leave a constant column with a tiny spread, so constancy is tested exactly.
        ((F.min("f_meth") < F.max("f_meth")) & (F.min("avg") < F.max("avg"))).alias("_varies"),
    )
    corr = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    corr = F.when(F.col("f_dist_bin") == -1, F.lit(0.0)).otherwise(F.when(F.col("_varies") & ~F.isnan(corr), corr))
    return grouped.select("sample_id", "f_dist_bin", "n_rows", corr.alias("corr")).where(
        F.col("corr").isNotNull()
    )


def with_correlations(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``b_corr`` (profile at the backward bin) and ``f_corr`` (at the forward bin).

    The forward profile serves both sides; a bin without a profile row gives null.
    """
    prof = profile.select("sample_id", "f_dist_bin", "corr")
    b = prof.select("sample_id", F.col("f_dist_bin").alias("b_dist_bin"), F.col("corr").alias("b_corr"))
    f = prof.select("sample_id", "f_dist_bin", F.col("corr").alias("f_corr"))
    return df.join(b, ["sample_id", "b_dist_bin"], "left").join(f, ["sample_id", "f_dist_bin"], "left")


def with_logs(df: DataFrame) -> DataFrame:
    """Add ``lg_*``: the natural logarithm of 1 + each neighbour value and distance."""
    return df.select(
        "*",
        F.log1p("b_meth").alias("lg_b_meth"),
        F.log1p("f_meth").alias("lg_f_meth"),
        F.log1p("b_dist").alias("lg_b_dist"),
        F.log1p("f_dist").alias("lg_f_dist"),
    )


TRAINING_COLUMNS = [
    "sample_id", "chr", "start", "avg", "b_meth", "f_meth", "b_dist", "f_dist",
    "b_corr", "f_corr", "lg_b_meth", "lg_f_meth", "lg_b_dist", "lg_f_dist",
]

SCORING_COLUMNS = [
    "sample_id", "chr", "start", "b_dist", "f_dist", "b_meth", "f_meth", "b_dist_bin", "f_dist_bin",
    "b_corr", "f_corr", "lg_b_meth", "lg_f_meth", "lg_b_dist", "lg_f_dist",
]


def training_features(training: DataFrame, profile: DataFrame) -> DataFrame:
    """Response ``avg`` and the six predictors for every training site."""
    return with_logs(with_correlations(training, profile)).select(*TRAINING_COLUMNS)


def scoring_features(neighbours: DataFrame, profile: DataFrame) -> DataFrame:
    """The six predictors for every missing grid site (no distance limit); nulls propagate."""
    missing = with_bins(
        neighbours.where(F.col("avg").isNull()).select(
            "sample_id", "chr", "start", "b_dist", "f_dist", "b_meth", "f_meth"
        )
    )
    return with_logs(with_correlations(missing, profile)).select(*SCORING_COLUMNS)
