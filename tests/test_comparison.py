"""Group differences, their adjustment, and components against plain NumPy versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from methylgrid.functions import significance
from methylgrid.plans import comparison, impute
from methylgrid.plans.cohort import Cohort


def test_t_probability_matches_closed_forms():
    t = np.array([-30.0, -2.5, -1.0, 0.0, 1e-4, 0.3, 1.0, 4.0, 1000.0])
    one = 1 - 2 / np.pi * np.arctan(np.abs(t))
    two = 1 - np.abs(t) / np.sqrt(2 + t * t)
    assert np.allclose(significance.two_sided_t(t, np.full(len(t), 1.0)), one, rtol=1e-9, atol=1e-14)
    assert np.allclose(significance.two_sided_t(t, np.full(len(t), 2.0)), two, rtol=1e-9, atol=1e-12)
    # With very many degrees of freedom it is the normal distribution.
    assert significance.two_sided_t(np.array([1.959963984540054]), np.array([1e7]))[0] == pytest.approx(0.05, abs=1e-6)


def _adjusted(p: list[float]) -> list[float]:
    scaled = [(x, x * len(p) / sum(y <= x for y in p)) for x in p]
    return [min(s for y, s in scaled if y >= x) for x in p]


@pytest.mark.parametrize("block", [7, 100_000])
def test_adjustment_matches_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(significance, "RANK_BLOCK", block)
    source = random.Random(5)
    p = [source.choice([0.0, 1.0, 0.25, source.random(), source.random() ** 4]) for _ in range(200)]
    rows = [(i, x) for i, x in enumerate(p)] + [(-1, None)]
    found = {r.site: r.q_value for r in significance.adjust_p_values(spark.createDataFrame(rows, "site int, p_value double")).collect()}
    assert found.pop(-1) is None
    assert [found[i] for i in range(len(p))] == pytest.approx(_adjusted(p), abs=1e-12)


def test_groups_follow_the_imputed_values(spark, small_tables):
    values = impute.impute_cohort(spark, small_tables, write_files=False).dropna(subset=["avg"]).toPandas()
    values["a"] = values.sample_id.str.contains("LAB1|LAB2")
    found = {(r.chr, r.start): r for r in comparison.differential_methylation(spark, small_tables).collect()}
    assert len(found) == values.groupby(["chr", "start"]).ngroups
    tested = 0
    for site, rows in values.groupby(["chr", "start"]):
        a, b = rows.avg[rows.a].to_numpy(), rows.avg[~rows.a].to_numpy()
        row = found[site]
        assert (row.n_a, row.n_b) == (len(a), len(b))
        if min(len(a), len(b)) < 2 or max(np.ptp(a), np.ptp(b)) <= 1e-6:
            assert row.p_value is None and row.q_value is None
            continue
        u, v = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
        freedom = (u + v) ** 2 / (u**2 / (len(a) - 1) + v**2 / (len(b) - 1))
        expected = significance.two_sided_t(np.array([(a.mean() - b.mean()) / np.sqrt(u + v)]), np.array([freedom]))[0]
        assert row.p_value == pytest.approx(expected, rel=1e-6)
        assert row.p_value <= row.q_value <= 1
        tested += 1
    assert tested


def test_components_match_a_singular_value_decomposition(spark):
    source = np.random.default_rng(2)
    matrix = source.normal(size=(6, 40)) * 10 + 50
    matrix[source.random(matrix.shape) < 0.2] = np.nan
    matrix[3] = np.nan
    rows = [(f"s{i}", "1", j, None if np.isnan(x) else float(x)) for i, line in enumerate(matrix) for j, x in enumerate(line)]
    found = comparison.principal_components(spark.createDataFrame(rows, "sample_id string, chr string, start int, avg double")).collect()
    kept = np.delete(matrix, 3, 0)
    centred = np.nan_to_num(kept - np.nanmean(kept, 0))
    scores, sizes, _ = np.linalg.svd(centred, full_matrices=False)
    names = ["s0", "s1", "s2", "s4", "s5"]
    assert {r.component for r in found} == {1, 2, 3, 4}
    for component in range(1, 5):
        column = {r.sample_id: r for r in found if r.component == component}
        assert sorted(column) == names
        own = np.array([column[name].score for name in names])
        expected = scores[:, component - 1] * sizes[component - 1]
        assert np.allclose(own * np.sign(own @ expected), expected, atol=1e-6)
        assert column["s0"].share == pytest.approx(sizes[component - 1] ** 2 / (sizes**2).sum())


def test_equal_samples_have_no_components(spark):
    rows = [(f"s{i}", "1", j, j / 3) for i in range(3) for j in range(5)]
    assert comparison.principal_components(spark.createDataFrame(rows, "sample_id string, chr string, start int, avg double")).count() == 0


def test_clock_scores_match_a_plain_sum(spark, small_tables):
    """Observed, filled and reference values each count once per site; a sample without calls has references alone."""
    run = Cohort.from_tables(spark, small_tables)
    grid = run.grid.orderBy("chr", "start").toPandas()
    # Made-up clock over every third site.
    sites = [(row.chr, row.start, (i % 7 - 3) / 10, float(i % 101)) for i, row in enumerate(grid.itertuples()) if i % 3 == 0]
    run.samples = run.samples.union(spark.createDataFrame([("no calls",)], "sample_id string"))
    clock = spark.createDataFrame(sites, "chr string, start int, weight double, reference double")
    found = {row.sample_id: row for row in comparison.clock_scores(run, clock, 20.0).collect()}
    values = {(row.sample_id, row.chr, row.start): (row.avg, row.sample) for row in run.fast_result().where("avg is not null").collect()}
    assert len(found) > 2 and found["no calls"].n_reference == len(sites)
    for sample, row in found.items():
        held = [values.get((sample, chrom, start)) for chrom, start, *_ in sites]
        score = 20 + sum(weight * (reference if value is None else value[0]) / 100 for value, (*_, weight, reference) in zip(held, sites))
        filled = sum(value is not None and value[1] == "imputed" for value in held)
        assert row.score == pytest.approx(score)
        assert (row.n_imputed, row.n_reference) == (filled, held.count(None))
        assert row.n_observed + row.n_imputed + row.n_reference == len(sites)
