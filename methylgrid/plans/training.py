"""Jobs preparing and auditing the model inputs: leave-one-out errors, limits, profiles and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid import config
from methylgrid.functions.bins import distance_bin
from methylgrid.operators import features
from methylgrid.plans.cohort import Cohort


class ModelInputs:
    """Leave-one-out table, limits, training sites, profile and features of one run."""

    def __init__(self, run: Cohort, max_distance: int = config.MAX_DISTANCE) -> None:
        self.run = run
        self.max_distance = max_distance
        self.loo = run.leave_one_out
        self.limits = features.error_limit(self.loo)
        self.training = config.store(features.training_sites(self.loo, self.limits, max_distance))
        self.profile = config.store(features.correlation_profile(self.training))

    def training_features(self) -> DataFrame:
        return features.training_features(self.training, self.profile)

    def scoring_features(self) -> DataFrame:
        return features.scoring_features(self.run.all_neighbours, self.profile)


def model_inputs(run: Cohort) -> ModelInputs:
    """The run's model inputs, built once per run; without a distance limit the default one holds for training."""
    if "model_inputs" not in run.derived:
        limit = run.settings.max_distance
        run.derived["model_inputs"] = ModelInputs(run, limit if limit > 0 else config.MAX_DISTANCE)
    return run.derived["model_inputs"]


def _inputs(spark: SparkSession, tables_dir: str) -> ModelInputs:
    return model_inputs(Cohort.from_tables(spark, tables_dir))


def leave_one_out_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known grid site interpolated from its nearest other known sites, with the error."""
    return Cohort.from_tables(spark, tables_dir).leave_one_out


def error_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's noise limit: the exact nearest-rank 0.99 quantile of leave-one-out errors."""
    return _inputs(spark, tables_dir).limits


def approx_error_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based 0.99 quantile of leave-one-out errors, for monitoring."""
    return features.approx_error_limit(Cohort.from_tables(spark, tables_dir).leave_one_out)


def training_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known sites a model learns from: error under the limit, both neighbours within 1000 bases."""
    return _inputs(spark, tables_dir).training


def correlation_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and forward-distance bin: correlation of a site's value with its forward neighbour's."""
    return _inputs(spark, tables_dir).profile


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's training table: response and six predictors."""
    return _inputs(spark, tables_dir).training_features()


def scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six predictors for every missing grid site."""
    return _inputs(spark, tables_dir).scoring_features()


def training_set_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: known sites surviving each training filter, to spot samples too thin for a model."""
    m = _inputs(spark, tables_dir)
    loo_counts = m.loo.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_known"), F.count("error").alias("n_with_error")
    )
    trimmed = m.loo.where(F.col("error").isNotNull()).join(m.limits.select("sample_id", "limit"), "sample_id")
    n_trimmed = trimmed.where(F.col("error") >= F.col("limit")).groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_trimmed")
    )
    n_training = m.training.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_training"))
    n_bins = m.profile.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_bins"))
    n_score = m.run.all_neighbours.where(F.col("avg").isNull()).groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_to_score")
    )
    out = m.run.samples
    for part in (loo_counts, m.limits.select("sample_id", "limit"), n_trimmed, n_training, n_bins, n_score):
        out = out.join(part, "sample_id", "left")
    return out.select(
        "sample_id",
        _zero_if_null("n_known"),
        _zero_if_null("n_with_error"),
        "limit",
        _zero_if_null("n_trimmed"),
        _zero_if_null("n_training"),
        _zero_if_null("n_bins"),
        _zero_if_null("n_to_score"),
    )


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def fast_impute_accuracy(spark: SparkSession, tables_dir: str, max_distance: int = config.MAX_DISTANCE) -> DataFrame:
    """Leave-one-out interpolation error per sample and forward-distance bin, untrimmed."""
    loo = Cohort.from_tables(spark, tables_dir).leave_one_out
    rows = loo.where(
        F.col("error").isNotNull() & (F.col("b_dist") <= max_distance) & (F.col("f_dist") <= max_distance)
    )
    return rows.groupBy("sample_id", distance_bin("f_dist").alias("f_dist_bin")).agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.avg("error").alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.max("error").alias("max_error"),
    )


def distance_bin_counts(spark: SparkSession, tables_dir: str, max_distance: int = config.MAX_DISTANCE) -> DataFrame:
    """Missing sites per sample by distance bin to their forward observed neighbour."""
    nb = Cohort.from_tables(spark, tables_dir).all_neighbours
    rows = nb.where(F.col("avg").isNull() & F.col("f_dist").isNotNull())
    fillable = F.col("b_dist").isNotNull() & (F.col("b_dist") <= max_distance) & (F.col("f_dist") <= max_distance)
    return rows.groupBy("sample_id", distance_bin("f_dist").alias("f_dist_bin")).agg(
        F.count(F.lit(1)).alias("n_missing"),
        F.sum(fillable.cast("long")).alias("n_fillable"),
    )
