"""Variants of a run against the runs that they derive from."""

from __future__ import annotations

import re

import pytest

from methylgrid.plans import impute
from tests.helpers import assert_frames_equal

KEYS = ["sample_id", "chr", "start"]


@pytest.fixture(scope="module")
def default_run(spark, small_tables):
    return impute.impute_cohort(spark, small_tables, write_files=False).toPandas()


def test_selected_files_give_the_rows_of_their_samples(spark, small_tables, scratch_dir, default_run):
    found = impute.impute_cohort_fast_selected(spark, small_tables, scratch_dir).toPandas()
    chosen = default_run[[bool(re.search(r"LAB1|rep\d", sample)) for sample in default_run["sample_id"]]]
    assert 0 < len(chosen) < len(default_run)
    assert_frames_equal(found, chosen, KEYS)


def test_low_coverage_only_adds_observations(spark, small_tables, scratch_dir, default_run):
    found = impute.impute_cohort_fast_low_coverage(spark, small_tables, scratch_dir).toPandas()
    both = default_run.merge(found, on=KEYS, suffixes=("", "_low"))
    assert len(both) == len(default_run) <= len(found)
    observed = both[both["sample"] != "imputed"]
    assert (observed["sample_low"] == observed["sample"]).all()
    assert observed["avg_low"].to_numpy() == pytest.approx(observed["avg"].to_numpy())
    assert (found["sample"] != "imputed").sum() > len(observed)


def test_site_matrix_holds_every_value_of_the_run(spark, small_tables, default_run):
    rows = impute.cohort_site_matrix(spark, small_tables).collect()
    found = {(sample, row["chr"], row["start"]): value for row in rows for sample, value in row["avg_by_sample"].items()}
    assert len({(row["chr"], row["start"]) for row in rows}) == len(rows)
    assert found == pytest.approx({tuple(row[:3]): row[3] for row in default_run[[*KEYS, "avg"]].itertuples(index=False)})
