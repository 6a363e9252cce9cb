"""Merging the two strands' calls of a site, also when a call is repeated or does not end at the next base."""

from __future__ import annotations

from methylgrid.operators import strands

COLUMNS = "sample_id string, chr string, start long, end long, strand string, coverage long, percent double, line_no long"


def _merge(spark, calls: list[tuple]) -> list[tuple]:
    frame = spark.createDataFrame([("s", "1", *call, line) for line, call in enumerate(calls, 2)], COLUMNS)
    merged = strands.collapse_strands(frame)
    return sorted(tuple(r) for r in merged.select("start", "strand", "total_coverage", "avg").collect())


def test_last_repeat_counts_on_each_strand(spark):
    calls = [
        (100, 101, "+", 10, 80.0),
        (101, 102, "-", 30, 40.0),
        (100, 101, "+", 30, None),
        (101, 102, ".", 99, 99.0),
        (200, 201, "+", 0, 5.0),
        (301, 302, "-", 5, 20.0),
    ]
    assert _merge(spark, calls) == [(100, "+/-", 60, 20.0), (300, "-", 5, 20.0)]


def test_calls_pair_by_the_plus_calls_end(spark):
    calls = [
        (100, 105, "+", 10, 100.0),  # pairs with the call at 105, not with that at 101
        (101, 102, "-", 10, 50.0),
        (105, 106, "-", 30, 20.0),
        (200, 201, "+", 10, 10.0),  # both pair with the call at 201
        (198, 201, "+", 10, 30.0),
        (201, 202, "-", 10, 50.0),
        (300, 309, "+", 10, 60.0),  # ends where no call starts
        (400, 390, "+", 10, 0.0),  # ends before its start
        (390, 391, "-", 10, 100.0),
    ]
    assert _merge(spark, calls) == [
        (100, "+/-", 40, 40.0),
        (100, "-", 10, 50.0),
        (198, "+/-", 20, 40.0),
        (200, "+/-", 20, 30.0),
        (300, "+", 10, 60.0),
        (390, "+/-", 20, 50.0),
    ]
