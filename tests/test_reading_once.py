"""Runs read and parse the landed text once, and keep what several steps read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from methylgrid.plans import impute
from methylgrid.plans.cohort import Cohort
from methylgrid.sources import landing
from methylgrid.streaming import deliveries
from tests.helpers import bed_line, catalogue, landed

STARTS = range(100, 1100, 100)


@pytest.fixture()
def tables(spark, scratch_dir):
    """Made-up calls of two samples, which leave out every third and every fourth site."""
    files = {
        f"landing/calls/{name}.bed": [bed_line("chr1", s, "+", 20 + s // 100, s % 90) for s in STARTS if s // 100 % gap]
        for name, gap in (("a", 3), ("b", 4))
    }
    landed(spark, files).write.parquet(f"{scratch_dir}/bed_lines.parquet")
    catalogue(spark, [("1", s) for s in STARTS]).write.parquet(f"{scratch_dir}/cpg_catalogue.parquet")
    return scratch_dir


def test_sample_names_do_not_read_the_lines_again(spark, tables):
    samples = landing.sample_ids(spark.read.parquet(f"{tables}/bed_lines.parquet"))
    assert samples.inputFiles() == []
    assert {row.sample_id for row in samples.collect()} == {"a", "b"}


def test_stream_parses_a_batch_once(spark, tables, monkeypatch):
    parsed = []
    with_fields = landing.with_fields
    monkeypatch.setattr(landing, "with_fields", lambda lines: parsed.append(1) or with_fields(lines))
    streamed = deliveries.stream_impute_on_arrival(spark, tables)
    assert len(parsed) == 1
    whole = impute.impute_cohort(spark, tables, write_files=False)
    assert streamed.count() == whole.count() > 0 and streamed.exceptAll(whole).isEmpty()


def test_histogram_counts_kept_sites(spark, tables):
    histogram = impute.completeness_histogram(spark, tables)
    assert not [path for path in histogram.inputFiles() if tables in path]
    assert histogram.agg(F.sum("sites_observed")).first()[0] == len(STARTS)


def test_hidden_sites_link_like_a_run_without_them(spark, tables):
    run = Cohort.from_tables(spark, tables)
    hidden = F.col("start") % 200 == 0
    wanted = run.with_observed(run.observed.where(~hidden)).linked
    found = run.hiding(hidden).linked.select(wanted.columns)
    assert found.count() == wanted.count() > 0 and found.exceptAll(wanted).isEmpty()
