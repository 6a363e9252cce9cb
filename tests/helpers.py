"""Helpers shared by the tests: hand-built inputs and frame comparison."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

ARRIVED = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def bed_line(chrom: str, start: int, strand: str, coverage, percent, end: int | None = None) -> str:
    """A bedMethyl-style line with 11 tab-separated fields."""
    end = start + 1 if end is None else end
    fields = [chrom, str(start), str(end), ".", "0", strand, str(start), str(end), "0,0,0", str(coverage), str(percent)]
    return "\t".join(fields)


def landed(spark: SparkSession, files: dict[str, list[str]], arrived: dt.datetime = ARRIVED) -> DataFrame:
    """Landed-lines rows: each file gets a track line 1, then the given lines."""
    rows = []
    for path, lines in files.items():
        rows.append((path, 1, 'track name="test"', arrived))
        for i, text in enumerate(lines, start=2):
            rows.append((path, i, text, arrived))
    return spark.createDataFrame(rows, "file_path string, line_no long, line string, arrived_at timestamp")


def catalogue(spark: SparkSession, sites: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(c, s, s + 2) for c, s in sites], "chr string, start long, end long")


def assert_frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> None:
    """Same rows regardless of order; doubles within ``tol``, nulls equal to nulls."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(keys).reset_index(drop=True)
    b = expected.sort_values(keys).reset_index(drop=True)
    for col in a.columns:
        x, y = a[col], b[col]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xx = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yy = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            same = np.isclose(xx, yy, rtol=tol, atol=tol) | (np.isnan(xx) & np.isnan(yy))
        else:
            same = ((x.astype(object) == y.astype(object)) | (x.isna() & y.isna())).to_numpy()
        assert same.all(), f"column {col} differs in {int((~same).sum())} rows:\n{a[~same].head()}\n{b[~same].head()}"
