"""Steps whose work or memory must not grow faster than the call files."""

from __future__ import annotations

from methylgrid.plans import impute, ingest
from methylgrid.plans.cohort import Cohort
from tests.helpers import bed_line, catalogue, landed


def test_spellings_are_compared_by_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "CALLS_PER_TASK", 10)
    rows = [("s", "1", start, "+", "chr1", start + 2) for start in range(95)] + [("s", "1", 7, "+", "CHR1", 99)]
    calls = spark.createDataFrame(rows, "sample_id string, chr string, start long, strand string, raw_chr string, line_no long")
    last = ingest.last_spellings(calls, len(rows))
    assert last.rdd.getNumPartitions() == 10
    assert sorted(r.raw_chr for r in last.collect()) == ["CHR1"] + ["chr1"] * 94


def test_completeness_counts_a_sample_once_per_site_without_distinct(spark, capsys):
    # In the first file a plus call that ends late leaves the minus call of its site alone: two observations at 100.
    twice = [("chr1", 100, "+", 20, 50, 109), ("chr1", 101, "-", 20, 50), ("chr1", 300, "+", 20, 50), ("chr1", 500, "+", 900, 1)]
    once = [("chr1", 100, "+", 20, 50), ("chr1", 500, "+", 900, 1)]
    lines = landed(spark, {f"landing/calls/{name}.bed": [bed_line(*c) for c in calls] for name, calls in (("a", twice), ("b", once))})
    run = Cohort(spark, lines, catalogue(spark, [("1", 100), ("1", 200), ("1", 300), ("2", 100)]))
    sites = impute._site_completeness(run)
    sites.explain(True)
    assert "distinct" not in capsys.readouterr().out.lower()
    found = {(r.chr, r.start): (r.n_samples, r.n_observed, r.n_valued) for r in sites.collect()}
    assert found == {("1", 100): (2, 2, 2), ("1", 200): (2, 0, 1), ("1", 300): (2, 1, 1), ("2", 100): (2, 0, 0)}
