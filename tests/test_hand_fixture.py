"""End-to-end rules on a small hand-built cohort whose results are worked out by hand.

The calls below are made up for the test.  Sample ``s1`` covers the cases of
strand pairing, unknown strand, minimum coverage, a lone minus call, zero
coverage, the coverage cap, an off-catalogue call and a sex chromosome.
"""

from __future__ import annotations

import pandas as pd
import pytest

from methylgrid.operators import features
from methylgrid.plans.cohort import Cohort
from tests.helpers import assert_frames_equal, bed_line, catalogue, landed

CALLS = [
    ("chr1", 100, "+", 10, 80),
    ("chr1", 101, "-", 30, 40),
    ("chr1", 150, ".", 20, 0),
    ("chr1", 200, "+", 4, 100),
    ("chr1", 301, "-", 12, 90),
    ("chr1", 400, "+", 0, 0),
    ("chr1", 500, "+", 10, 10),
    ("chr1", 600, "+", 500, 70),
    ("chr1", 700, "+", 20, 30),
    ("chr1", 750, "+", 20, 99),
    ("chr1", 2700, "+", 15, 60),
    ("chrX", 100, "+", 20, 50),
]

SITES = [("1", s) for s in (50, 100, 150, 200, 300, 400, 500, 600, 700, 1700, 2000, 2700, 2800)]
SITES += [("2", 100), ("X", 100)]

# chr, start, strand, sample, b_dist, f_dist, avg, kept at D = 1000
EXPECTED = [
    ("1", 50, None, "imputed", None, 50, None, False),
    ("1", 100, "+/-", "s1", 0, 0, 50.0, True),
    ("1", 150, None, "imputed", 50, 150, 60.0, True),
    ("1", 200, None, "imputed", 100, 100, 70.0, True),
    ("1", 300, "-", "s1", 0, 0, 90.0, True),
    ("1", 400, None, "imputed", 100, 100, 50.0, True),
    ("1", 500, "+", "s1", 0, 0, 10.0, True),
    ("1", 600, None, "imputed", 100, 100, 20.0, True),
    ("1", 700, "+", "s1", 0, 0, 30.0, True),
    ("1", 1700, None, "imputed", 1000, 1000, 45.0, True),
    ("1", 2000, None, "imputed", 1300, 700, 49.5, False),
    ("1", 2700, "+", "s1", 0, 0, 60.0, True),
    ("1", 2800, None, "imputed", 100, None, None, False),
    ("2", 100, None, "imputed", None, None, None, False),
]


@pytest.fixture(scope="module")
def run(spark):
    lines = landed(spark, {"landing/calls/s1.bed": [bed_line(*c) for c in CALLS]})
    return Cohort(spark, lines, catalogue(spark, SITES))


def _expected_result(gated: bool) -> pd.DataFrame:
    rows = [
        ("s1", c, s, s + 2, strand, sample, avg)
        for c, s, strand, sample, _, _, avg, kept in EXPECTED
        if kept or not gated
    ]
    return pd.DataFrame(rows, columns=["sample_id", "chr", "start", "end", "strand", "sample", "avg"])


def test_coverage_cap_is_500(run):
    caps = run.caps.toPandas()
    assert caps.to_dict("records") == [{"sample_id": "s1", "n_rows": 9, "cap": 500}]


def test_observations(run):
    got = run.observed.toPandas().sort_values(["chr", "start"])
    assert list(zip(got.chr, got.start, got.strand, got.avg)) == [
        ("1", 100, "+/-", 50.0),
        ("1", 300, "-", 90.0),
        ("1", 500, "+", 10.0),
        ("1", 700, "+", 30.0),
        ("1", 750, "+", 99.0),
        ("1", 2700, "+", 60.0),
        ("X", 100, "+", 50.0),
    ]


def test_ungated_result(run):
    assert_frames_equal(run.fast_result(0).toPandas(), _expected_result(False), ["chr", "start"])


def test_gated_result(run):
    assert_frames_equal(run.fast_result(1000).toPandas(), _expected_result(True), ["chr", "start"])


def test_neighbour_distances(run):
    got = run.all_neighbours.toPandas().sort_values(["chr", "start"])
    expected = [(b, f) for _, _, _, _, b, f, _, _ in EXPECTED]
    as_ints = [(None if pd.isna(b) else int(b), None if pd.isna(f) else int(f)) for b, f in zip(got.b_dist, got.f_dist)]
    assert as_ints == expected


def test_blacklisted_site_is_never_a_neighbour(spark):
    lines = landed(spark, {"landing/calls/s1.bed": [bed_line(*c) for c in CALLS]})
    blacklist = spark.createDataFrame([("1", 300, "test")], "chr string, start long, reason string")
    run = Cohort(spark, lines, catalogue(spark, SITES), blacklist).with_settings(use_blacklist=True)
    got = run.fast_result(1000).toPandas().set_index("start")
    assert 300 not in got.index
    assert got.loc[150, "avg"] == pytest.approx(45.0)
    assert got.loc[200, "avg"] == pytest.approx(40.0)
    assert got.loc[400, "avg"] == pytest.approx(20.0)


def test_leave_one_out_and_training(run):
    loo = run.leave_one_out.toPandas().set_index("start")
    assert loo.loc[300, "error"] == pytest.approx(60.0)
    assert loo.loc[500, "error"] == pytest.approx(50.0)
    assert loo.loc[700, "error"] == pytest.approx(15.454545454545)
    assert pd.isna(loo.loc[100, "error"]) and pd.isna(loo.loc[2700, "error"])
    limits = features.error_limit(run.leave_one_out).toPandas()
    assert limits.loc[0, "limit"] == pytest.approx(60.0) and limits.loc[0, "n_errors"] == 3
    training = features.training_sites(run.leave_one_out, features.error_limit(run.leave_one_out), 1000).toPandas()
    assert list(training.start) == [500]


def test_unmerged_minus_call_misses_the_grid(spark):
    lines = landed(spark, {"landing/calls/s1.bed": [bed_line(*c) for c in CALLS]})
    run = Cohort(spark, lines, catalogue(spark, SITES)).with_settings(collapse=False)
    got = run.fast_result(1000).toPandas()
    assert not ((got.start == 300) & (got.sample == "s1")).any()
    assert ((got.start == 101) | (got.start == 301)).sum() == 0
