"""Column functions and distributed building blocks against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from methylgrid.functions import quantiles
from methylgrid.functions.bins import distance_bin, gap_range
from methylgrid.functions.names import normalise_chromosome, sample_from_path
from methylgrid.functions.ordered import with_previous_next
from methylgrid.functions.quantiles import approx_quantiles, nearest_rank_quantile
from methylgrid.functions.running import running_count


def test_distance_bins(spark):
    values = [1, 200, 201, 210, 211, 500, 501, 2000, 2001, None]
    df = spark.createDataFrame([(v,) for v in values], "d long")
    got = [r.b for r in df.select(distance_bin("d").alias("b")).collect()]
    assert got == [1, 200, 210, 210, 220, 500, 600, 2000, -1, None]


def test_gap_ranges(spark):
    df = spark.createDataFrame([(1,), (200,), (201,), (500,), (501,), (2000,), (2001,)], "g long")
    got = [r.r for r in df.select(gap_range("g").alias("r")).collect()]
    assert got == ["1-200", "1-200", "201-500", "201-500", "501-2000", "501-2000", ">2000"]


def test_chromosome_names(spark):
    df = spark.createDataFrame([("chr1",), ("CHR2",), ("3",), ("chrM",), ("Chr1",), ("Un_ctg0107",)], "c string")
    got = [r.c for r in df.select(normalise_chromosome("c").alias("c")).collect()]
    assert got == ["1", "2", "3", "M", "1", "Un_ctg0107"]


def test_sample_names(spark):
    paths = ["landing/calls/a.x.bed", "landing/calls/LAB2-00101.rep2.bed", "landing/calls/Échantillon 3.bed"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r.s for r in df.select(sample_from_path("p").alias("s")).collect()]
    assert got == ["a.x", "LAB2-00101.rep2", "Échantillon 3"]


def _nearest_rank(values, q):
    s = sorted(values)
    n = len(s)
    from fractions import Fraction

    x = (n - 1) * Fraction(str(q))
    i = int(x + Fraction(1, 2))
    return s[i]


def test_quantile_of_0_to_599(spark):
    df = spark.createDataFrame([("a", v) for v in range(600)], "g string, v long")
    got = nearest_rank_quantile(df, ["g"], "v", 0.999).collect()
    assert [(r.g, r.n, r.value) for r in got] == [("a", 600, 598)]


def test_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        n = rng.randint(1, 300)
        rows += [(g, rng.choice([0, 1, 5, 70000, 10**9]) + rng.randint(0, 40)) for _ in range(n)]
    rows += [("c", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    for q in (0.0, 0.5, 0.99, 0.999, 1.0):
        got = {r.g: (r.n, r.value) for r in nearest_rank_quantile(df, ["g"], "v", q).collect()}
        for g in ("a", "b", "c"):
            vals = [v for gg, v in rows if gg == g and v is not None]
            assert got[g] == (len(vals), _nearest_rank(vals, q)), (g, q)


def test_double_quantiles_match_brute_force(spark):
    rng = random.Random(11)
    rows = [("a", rng.random() * 10 ** rng.randint(-3, 3)) for _ in range(500)]
    rows += [("a", 0.0), ("a", 0.0), ("b", 3.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.01, 0.5, 0.99):
        got = {r.g: r.value for r in nearest_rank_quantile(df, ["g"], "v", q).collect()}
        for g in ("a", "b"):
            assert got[g] == _nearest_rank([v for gg, v in rows if gg == g], q)


def test_quantiles_of_large_groups_are_exact(spark, monkeypatch):
    """A bracket around the rank, ties over it, and a bracket that misses all give the same values."""
    rng = random.Random(2)
    rows = [("a", rng.random()) for _ in range(30_000)] + [("b", float(rng.choice([1, 2, 2, 2, 9]))) for _ in range(25_000)]
    df = spark.createDataFrame(rows + [("c", 4.0)], "g string, v double").cache()
    ranked = quantiles._ranked
    for q in (0.5, 0.999):
        expected = {g: _nearest_rank([v for gg, v in rows + [("c", 4.0)] if gg == g], q) for g in "abc"}
        for off in (0.0, -0.3, 0.3):
            tried = []

            def shifted(values, brackets, keys, q):
                tried.append(1)
                if len(tried) > 1:
                    return ranked(values, brackets, keys, q)
                return ranked(values, brackets.withColumns({c: F.col(c) + off for c in ("_low", "_high")}), keys, q)

            monkeypatch.setattr(quantiles, "_ranked", shifted)
            assert {r.g: r.value for r in nearest_rank_quantile(df, ["g"], "v", q).collect()} == expected
            assert len(tried) == (2 if off else 1)


def test_approx_quantiles_rank_error(spark):
    rng = random.Random(3)
    vals = [rng.randint(0, 1000) for _ in range(5000)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v long")
    for r in approx_quantiles(df, ["g"], "v", [0.01, 0.5, 0.999]).collect():
        below = sum(v < r.value for v in vals)
        at_most = sum(v <= r.value for v in vals)
        assert below <= (r.q + 0.001) * len(vals) and at_most >= (r.q - 0.001) * len(vals)


@pytest.mark.parametrize("bucket_bits", [1, 3, 14])
def test_previous_next_matches_sorting(spark, bucket_bits):
    rng = random.Random(bucket_bits)
    rows = []
    for g in ("a", "b"):
        keys = rng.sample(range(0, 200), 40)
        rows += [(g, k, float(k) / 2) for k in keys]
    df = spark.createDataFrame(rows, "g string, k long, v double")
    out = with_previous_next(df, ["g"], "k", ["v"], bucket_bits=bucket_bits).collect()
    for r in out:
        keys = sorted(k for g, k, _ in rows if g == r.g)
        i = keys.index(r.k)
        prev = keys[i - 1] if i > 0 else None
        nxt = keys[i + 1] if i + 1 < len(keys) else None
        assert (r.prev.key if r.prev else None) == prev
        assert (r.next.key if r.next else None) == nxt
        if r.prev:
            assert r.prev.v == prev / 2


def test_running_count(spark):
    rows = [("a", k, c) for k, c in [(1, 2), (5, 1), (70000, 4), (200000, 1)]] + [("b", 3, 7)]
    df = spark.createDataFrame(rows, "g string, k long, c long")
    got = {(r.g, r.k): r.cum for r in running_count(df, ["g"], "k", "c", "cum").collect()}
    assert got == {("a", 1): 2, ("a", 5): 3, ("a", 70000): 7, ("a", 200000): 8, ("b", 3): 7}
