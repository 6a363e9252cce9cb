"""Stored tables and repeated runs always follow the latest deliveries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from methylgrid.operators import features
from methylgrid.plans import impute, ingest, refresh
from methylgrid.sources import landing, sinks
from methylgrid.streaming import deliveries
from tests.helpers import bed_line, catalogue, landed

FIRST = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
SECOND = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
SITES = [("1", start) for start in range(100, 1000, 100)]

# Made-up calls; the last line has a coverage that is no number.
GOOD = [bed_line("chr1", start, "+", 20 + start // 100, start // 10) for start in (100, 300, 500, 900)]
BAD = bed_line("chr1", 700, "+", "NA", 50)


def _deliver(spark, folder, name, files, arrived=FIRST):
    """Add one delivery of call files to a tables folder."""
    rows = landed(spark, {f"landing/calls/{path}.bed": lines for path, lines in files.items()}, arrived)
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}/bed_lines.parquet")
    if not os.path.exists(f"{folder}/{name}/cpg_catalogue.parquet"):
        catalogue(spark, SITES).write.parquet(f"{folder}/{name}/cpg_catalogue.parquet")
    return f"{folder}/{name}"


def _samples(result):
    return sorted(row.sample_id for row in result.select("sample_id").distinct().collect())


def test_new_file_is_seen_in_the_same_session(spark, scratch_dir):
    tables = _deliver(spark, scratch_dir, "a", {"S1": GOOD})
    assert _samples(impute.impute_cohort(spark, tables, write_files=False)) == ["S1"]
    _deliver(spark, scratch_dir, "a", {"S2": GOOD})
    assert _samples(impute.impute_cohort(spark, tables, write_files=False)) == ["S1", "S2"]


def test_tables_of_two_sources_stay_apart(spark, scratch_dir):
    ingest.ingest_call_files(spark, _deliver(spark, scratch_dir, "a", {"S1": GOOD, "S2": GOOD}))
    assert _samples(ingest.ingest_call_files(spark, _deliver(spark, scratch_dir, "b", {"Z9": GOOD}))) == ["Z9"]


def test_redelivery_empties_what_it_no_longer_holds(spark, scratch_dir):
    tables = _deliver(spark, scratch_dir, "a", {"S1": [*GOOD, BAD], "S2": GOOD})
    path = f"{scratch_dir}/quarantine"
    assert ingest.quarantine_bad_lines(spark, tables, path).count() == 1
    assert deliveries.stream_ingest_calls(spark, tables).count() == 8
    assert deliveries.stream_quarantine(spark, tables).count() == 1
    assert _samples(deliveries.stream_impute_on_arrival(spark, tables)) == ["S1", "S2"]
    # The second delivery has no unreadable line, and too little coverage for any result.
    low = [bed_line("chr1", start, "+", 2, 50) for start in (100, 300)]
    _deliver(spark, scratch_dir, "a", {"S1": low}, SECOND)
    assert ingest.quarantine_bad_lines(spark, tables, path).count() == 0
    assert deliveries.stream_ingest_calls(spark, tables).count() == 6
    assert deliveries.stream_quarantine(spark, tables).count() == 0
    assert _samples(deliveries.stream_impute_on_arrival(spark, tables)) == ["S2"]
    assert _samples(refresh.upsert_sample_results(spark, tables, FIRST)) == ["S2"]


def test_runs_store_their_unreadable_lines(spark, scratch_dir):
    tables = _deliver(spark, scratch_dir, "a", {"S1": [*GOOD, BAD]})
    impute.impute_cohort_fast(spark, tables, f"{scratch_dir}/out")
    stored = spark.read.parquet(f"{scratch_dir}/out/_quarantine").where("line is not null").collect()
    assert [(row.line_no, row.reason) for row in stored] == [(6, "bad_number")]


def test_run_without_call_files_fails(spark, scratch_dir):
    tables = _deliver(spark, scratch_dir, "a", {"archive/S1": GOOD})
    with pytest.raises(ValueError, match="no call file"):
        impute.impute_cohort_fast(spark, tables)


def test_integers_of_any_length_that_fits(spark):
    lines = landed(spark, {"landing/calls/S1.bed": [bed_line("1", 100, "+", 10**18, 50), bed_line("1", 200, "+", 10**19, 50)]})
    assert [row.coverage for row in landing.parse_calls(lines).collect()] == [10**18]
    assert [row.reason for row in landing.quarantine_bad_lines(lines).collect()] == ["bad_number"]


def test_result_files_keep_every_row(spark, scratch_dir):
    rows = [("S1", "1", start, start + 2, ".", "imputed", 5.0) for start in range(5)]
    result = spark.createDataFrame(rows, "sample_id string, chr string, start long, end long, strand string, sample string, avg double")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    try:
        sinks.write_sample_files(result, scratch_dir, ["S1"])
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert sinks.read_sample_file(spark, f"{scratch_dir}/imputed_S1.bed").count() == 5


def test_constant_bins_have_no_correlation(spark):
    # Values whose sums round differently from partition to partition.
    rows = spark.range(2000).repartition(7).selectExpr(
        "'s' as sample_id", "id % 100 as f_dist_bin", "0.1 + id % 100 / 3 as f_meth", "id * 0.7 as avg"
    )
    assert features.correlation_profile(rows).count() == 0
