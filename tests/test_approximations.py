"""Approximate reports stay within their stated error against exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from methylgrid.plans import grid_reports, quality, training
from methylgrid.plans.cohort import Cohort


def _rank_ok(values: list, v, q: float) -> bool:
    n = len(values)
    below = sum(x < v for x in values)
    at_most = sum(x <= v for x in values)
    return v in values and below <= (q + 0.001) * n and at_most >= (q - 0.001) * n


def test_approx_coverage_quantiles(spark, small_tables):
    sites = Cohort.from_tables(spark, small_tables).sites.toPandas()
    for r in quality.approx_coverage_quantiles(spark, small_tables).collect():
        values = sites.loc[sites.sample_id == r.sample_id, "total_coverage"].tolist()
        assert _rank_ok(values, r.value, r.q), (r.sample_id, r.q)


def test_approx_error_limit(spark, small_tables):
    loo = training.leave_one_out_error(spark, small_tables).where(F.col("error").isNotNull()).toPandas()
    for r in training.approx_error_limit(spark, small_tables).collect():
        values = loo.loc[loo.sample_id == r.sample_id, "error"].tolist()
        assert _rank_ok(values, r.approx_limit, 0.99), r.sample_id


def test_approx_distinct_observed_sites(spark, small_tables):
    aligned = grid_reports.align_to_catalogue(spark, small_tables)
    exact = {
        r.chr: r.n
        for r in aligned.where(F.col("avg").isNotNull()).groupBy("chr").agg(F.count_distinct("start").alias("n")).collect()
    }
    for r in grid_reports.approx_distinct_observed_sites(spark, small_tables).collect():
        want = exact.get(r.chr, 0)
        if want == 0:
            assert r.est_observed == 0
        else:
            assert abs(r.est_observed - want) <= 0.05 * want, r.chr
