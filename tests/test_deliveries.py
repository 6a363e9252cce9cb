"""Redelivered files: diffs between deliveries and the choice of the current one."""

from __future__ import annotations

import datetime as dt

from methylgrid.plans import ingest
from methylgrid.sources import landing
from tests.helpers import bed_line, landed

FIRST = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
SECOND = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def _two_deliveries(spark):
    # Made-up deliveries of one call file: the second drops one call, adds one,
    # corrects one percentage and keeps two as they were.
    old = [
        bed_line("chr1", 100, "+", 20, 50),
        bed_line("chr1", 200, "+", 20, 60),
        bed_line("chr1", 300, "+", 20, 70),
        bed_line("chr1", 400, "+", 20, 80),
    ]
    new = [
        bed_line("chr1", 100, "+", 20, 50),
        bed_line("chr1", 200, "+", 20, 65),
        bed_line("chr1", 400, "+", 20, 80),
        bed_line("chr1", 500, "+", 20, 90),
    ]
    path = "landing/calls/S1.bed"
    return landed(spark, {path: old}, FIRST).unionByName(landed(spark, {path: new}, SECOND))


def test_current_delivery_is_the_latest(spark):
    calls = landing.parse_calls(_two_deliveries(spark)).toPandas().sort_values("start")
    assert list(calls.start) == [100, 200, 400, 500]
    assert list(calls.percent) == [50.0, 65.0, 80.0, 90.0]


def test_delivery_diff_counts(spark, monkeypatch):
    lines = _two_deliveries(spark)
    monkeypatch.setattr(ingest, "_lines", lambda s, d: lines)
    row = ingest.delivery_diff(spark, "unused").collect()[0]
    assert (row.added, row.removed, row.changed, row.unchanged) == (1, 1, 1, 2)
    assert row.previous_arrived_at.replace(tzinfo=None) == FIRST.replace(tzinfo=None)
    refresh = ingest.changed_since(lines, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)).collect()
    assert [(r.sample_id, r.previous_arrived_at is not None) for r in refresh] == [("S1", True)]
