"""Comparisons of samples over the imputed cohort: group differences and principal components."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid import config
from methylgrid.functions.significance import adjust_p_values, welch_p_value
from methylgrid.operators.interpolate import IMPUTED
from methylgrid.plans.cohort import Cohort
from methylgrid.sources.landing import call_paths, sample_from_path

# Values of a group that lie closer together than this count as equal.
SAME_VALUE = 1e-6
# Components with a smaller share of the variance are rounding.
LEAST_SHARE = 1e-12


def differential_methylation(
    spark: SparkSession, tables_dir: str, group_a: tuple[str, ...] = ("LAB1", "LAB2")
) -> DataFrame:
    """Per grid site, test whether two groups of samples differ in mean methylation after imputation.

    Group A are the samples whose call file's path contains any of the given
    texts, group B all others.  Returns counts and means of both groups, the
    p-value of Welch's t-test and its adjustment for the number of sites.
    """
    run = Cohort.from_tables(spark, tables_dir)
    in_a = F.lit(False)
    for text in group_a:
        in_a = in_a | F.col("file_path").contains(text)
    groups = call_paths(run.lines, run.settings.folder).groupBy(sample_from_path("file_path").alias("sample_id")).agg(F.max(in_a).alias("in_a"))
    valued = run.fast_result().where(F.col("avg").isNotNull()).join(groups, "sample_id")
    statistics = []
    for name, member in (("a", F.col("in_a")), ("b", ~F.col("in_a"))):
        value = F.when(member, F.col("avg"))
        statistics += [
            F.count(value).alias(f"n_{name}"),
            F.avg(value).alias(f"mean_{name}"),
            F.var_samp(value).alias(f"var_{name}"),
            (F.max(value) - F.min(value)).alias(f"range_{name}"),
        ]
    sites = valued.groupBy("chr", "start").agg(*statistics)
    testable = (F.least("n_a", "n_b") >= 2) & (F.greatest("range_a", "range_b") > SAME_VALUE)
    p_value = welch_p_value(*(F.when(testable, F.col(f"{part}_{name}")) for name in "ab" for part in ("n", "mean", "var")))
    tested = config.materialize(sites.select("chr", "start", "n_a", "n_b", "mean_a", "mean_b", p_value.alias("p_value")))
    return adjust_p_values(tested)


def clock_scores(run: Cohort, clock: DataFrame, intercept: float) -> DataFrame:
    """Score every sample of a run on a methylation clock: a weighted sum over fixed sites.

    ``clock`` holds one row ``chr, start, weight, reference`` per site.  The
    reference value stands in where a sample has no value after interpolation.
    Returns ``sample_id, score, n_observed, n_imputed, n_reference``, samples
    without any observation included.

    Starting from the score of a sample that has reference values alone, only
    the values that a sample does have are joined and summed.
    """
    n_sites, base = clock.agg(F.count("*"), F.coalesce(F.sum(F.col("weight") * F.col("reference") / 100), F.lit(0.0))).first()
    valued = run.fast_result().where("avg is not null").join(clock, ["chr", "start"])
    imputed = F.col("sample") == IMPUTED
    sums = valued.groupBy("sample_id").agg(
        F.sum(F.col("weight") * (F.col("avg") - F.col("reference")) / 100).alias("change"),
        F.count_if(~imputed).alias("n_observed"),
        F.count_if(imputed).alias("n_imputed"),
    )
    found = run.samples.join(sums, "sample_id", "left").fillna(0)
    score = (F.col("change") + intercept + base).alias("score")
    return found.select("sample_id", score, "n_observed", "n_imputed", (F.lit(n_sites) - F.col("n_observed") - F.col("n_imputed")).alias("n_reference"))


def principal_components(values: DataFrame, count: int = 5) -> DataFrame:
    """Scores of samples on the leading principal components of their values.

    ``values`` holds ``sample_id, chr, start, avg`` with one row for every
    sample and site; a null takes the site's mean.  Spark sums the products of
    all pairs of samples over the sites, a matrix as large as the number of
    samples squared, whose eigenvectors give the scores.  Samples without any
    value are left out; equal samples give no rows.
    """
    spark = values.sparkSession
    counts = values.groupBy("sample_id").agg(F.count("avg").alias("n")).orderBy("sample_id").collect()
    valued = [number for number, row in enumerate(counts) if row.n]
    schema = "sample_id string, component int, score double, share double"
    if len(valued) < 2:
        return spark.createDataFrame([], schema)
    in_order = F.array_sort(F.collect_list(F.struct("sample_id", "avg")))
    sites = values.groupBy("chr", "start").agg(
        in_order.alias("row"), F.avg("avg").alias("mean"), (F.min("avg") < F.max("avg")).alias("varies")
    )
    centred = F.transform("row", lambda value: F.coalesce(value["avg"] - F.col("mean"), F.lit(0.0)))
    rows = sites.where("varies").select(array_to_vector(centred).alias("row"))
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    gram = RowMatrix(MLUtils.convertVectorColumnsFromML(rows, "row")).computeGramianMatrix().toArray()
    variances, axes = np.linalg.eigh(gram[np.ix_(valued, valued)])
    shares = variances / variances.sum()
    found = [
        (counts[number].sample_id, component, float(axes[place, -component] * np.sqrt(variances[-component])), float(shares[-component]))
        for component in range(1, min(count, len(valued) - 1) + 1)
        if shares[-component] >= LEAST_SHARE
        for place, number in enumerate(valued)
    ]
    return spark.createDataFrame(found, schema)


def cohort_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place samples on the leading components of the completed matrix, to see outliers, batches and groups."""
    result = Cohort.from_tables(spark, tables_dir).fast_result(max_distance=0)
    return principal_components(config.materialize(result.select("sample_id", "chr", "start", "avg")))
