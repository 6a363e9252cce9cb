"""Runs that start from a folder of call files on disk."""

from __future__ import annotations

import os

import pytest

from methylgrid.operators.interpolate import RESULT_COLUMNS
from methylgrid.plans import impute
from methylgrid.sources import landing
from tests.helpers import bed_line, catalogue

SITES = [("1", start) for start in range(100, 1100, 100)]


@pytest.fixture()
def folder(spark, scratch_dir):
    """Two samples with spaces and accents in their names, a header-only file, and files to ignore."""
    calls = os.path.join(scratch_dir, "calls")
    os.makedirs(os.path.join(calls, "run=1"))
    lines = [bed_line("chr1", start, "+", 20 + start // 100, 50) for _, start in SITES if start != 500]
    files = {
        "É one.bed": lines,
        "two+%20.x.bed": ["track name=two", *(line + "\r" for line in lines[:-1]), "broken"],
        "none.bed": ["#chrom\tstart"],
        "two.BED": lines,
        "notes.txt": lines,
        "run=1/old.bed": lines,
    }
    for name, content in files.items():
        with open(os.path.join(calls, name), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(content) + "\n")
    catalogue(spark, SITES).write.parquet(os.path.join(scratch_dir, "sites"))
    return scratch_dir


@pytest.mark.parametrize("split_bytes", ["128m", "100"])
def test_lines_keep_their_numbers_over_splits(spark, folder, split_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = landing.read_call_files(spark, f"file:{folder}/calls").where("file_path like '%two%.x.bed'").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    with open(f"{folder}/calls/two+%20.x.bed", encoding="utf-8", newline="") as text:
        expected = text.read().split("\n")[:-1]
    assert [r.line for r in sorted(rows, key=lambda r: r.line_no)] == expected
    assert sorted(r.line_no for r in rows) == list(range(1, len(expected) + 1))


def test_folder_run(spark, folder):
    out = f"{folder}/out"
    result = impute.impute_call_folder(
        spark, f"{folder}/calls", f"{folder}/sites", out, skip_first_line=False, coverage_q=None
    )
    assert result.columns == RESULT_COLUMNS
    found = {(r.sample_id, r.start): r for r in result.collect()}
    assert {sample for sample, _ in found} == {"É one", "two+%20.x"}
    assert found["É one", 100].sample == "É one"  # its first line is data
    assert found["É one", 500].avg == 50 and found["É one", 500].sample == "imputed"
    assert sorted(n for n in os.listdir(out) if n.endswith(".bed") and n[0] != ".") == [
        "imputed_none.bed", "imputed_two+%20.x.bed", "imputed_É one.bed"
    ]
    with open(f"{out}/imputed_none.bed") as text:
        assert len(text.readlines()) == 1
    bad = spark.read.parquet(f"{out}/_quarantine").where("line is not null").collect()
    assert sorted((r.sample_id, r.line_no) for r in bad) == [("none", 1), ("two+%20.x", 1), ("two+%20.x", 10)]


def test_folder_without_call_files_fails(spark, folder):
    os.makedirs(f"{folder}/empty")
    with pytest.raises(ValueError, match="no call file"):
        impute.impute_call_folder(spark, f"{folder}/empty", f"{folder}/sites", f"{folder}/out")
