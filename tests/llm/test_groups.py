"""Sharding, clustering and periodic runs against plain versions on small, awkward input."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from methylgrid.llm import clusters, runs, shards

DOCS = "doc_id long, text string, size int, runs string"


def _plain_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """Compare all words one period apart, for every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for place in range(len(words) - period + 1):
            if place == len(words) - period or words[place] != words[place + period]:
                if place + period - start >= max(least, 2 * period):
                    found.setdefault((start, place + period), period)
                start = place + 1
    return sorted(((a, b - a, period) for (a, b), period in found.items()), key=lambda run: (run[0], run[2]))


def _repetitive(source: random.Random) -> str:
    words = source.choices("abcd"[: source.randrange(1, 5)], k=source.randrange(60))
    for _ in range(source.randrange(3)):
        place, cycle = source.randrange(len(words) + 1), source.choices("abcxyz", k=source.randrange(1, 25))
        words[place:place] = (cycle * 6)[: source.randrange(6 * len(cycle))]
    return source.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("least", [3, 12])
def test_runs_match_a_plain_search(spark, least):
    source = random.Random(least)
    texts = [None, "", " \n", "one", "é " * 12, "for " * 5000, *(_repetitive(source) for _ in range(300))]
    rows = [(None if i == 9 else i, text, -1, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-3:], DOCS).repartition(3)
    found = runs.find_runs(docs, least).collect()
    assert len(found) == len(rows) + 3 and sum(len(row.runs) for row in found) > 200
    by_id = {row[0]: row[1] for row in rows}
    for row in found:
        words = (by_id[row.doc_id] or "").split()
        expected = _plain_runs(words, least) if len(words) < 5000 else [(0, 5000, 1)]
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), expected)
        repeated = {place for start, length, period in expected for place in range(start + period, start + length)}
        assert row.text == " ".join(word for place, word in enumerate(words) if place not in repeated)


def test_summary_names_the_longest_run(spark):
    # Equal lengths: the first run counts.
    docs = spark.createDataFrame([(1, "a b " * 6 + "c " * 12), (2, "a b c")], "doc_id long, text string")
    first, second = runs.summarise_runs(runs.find_runs(docs)).orderBy("doc_id").collect()
    assert first[1:6] == (2, 0, 12, 2, 6000)
    assert second[1:6] == (0, None, None, None, None)
    digest = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert first[6:] == (digest("0,12,2\n12,12,1\n"), digest("a b c")) and second[6:] == (digest(""), digest("a b c"))


def _shard_rows() -> list[tuple]:
    """A third of the rows are one text, some of them with one id; some texts are long, empty or null."""
    source = random.Random(5)
    rows = [(i, "copied text", 0, "x") for i in range(300)] + [(7, "copied text", 0, "x")] * 100
    rows += [(i, "w " * source.randrange(200), 0, "x") for i in range(700)]
    return rows + [(None, "no id", 0, "x"), (None, None, 0, "x"), (3, None, 0, "x"), (4, "é" * 3000, 0, "x")]


@pytest.mark.parametrize("ranges", [1024, 8])
def test_shards_are_equal_and_gapless(spark, monkeypatch, ranges):
    """Few ranges are overfull at first and get subdivided; the result stays the same."""
    monkeypatch.setattr(shards, "LEAST_RANGES", ranges)
    rows = _shard_rows()
    found = shards.shard_by_size(spark.createDataFrame(rows, DOCS).repartition(5), 7).toPandas()
    again = shards.shard_by_size(spark.createDataFrame(rows[::-1], DOCS).coalesce(2), 7).toPandas()
    order = ["shard", "slot"]
    assert found.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
    expected = sorted((len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for _, text, *_ in rows)
    assert sorted(zip(found["size"], found["text_crc32"])) == expected
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and (abs(sizes - sizes.mean()) <= found["size"].max()).all()


def test_few_and_no_rows_in_shards(spark):
    docs = spark.createDataFrame([(1, "a", 0, "x"), (2, "b", 0, "x")], DOCS)
    assert {row.slot for row in shards.shard_by_size(docs, 5).collect()} == {0}
    assert shards.shard_by_size(docs.limit(0), 5).count() == 0


def _plain_clusters(rows: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    for number in range(rounds + 1):
        squares = ((rows[:, None] - centroids[None]) ** 2).sum(2)
        nearest = squares.argmin(1)
        if number < rounds:
            centroids = np.array([rows[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else old for c, old in enumerate(centroids)])
    return nearest, squares.min(1), centroids


@pytest.mark.parametrize("spread", [2, 1000, 1 << 24])
def test_clusters_match_plain_rounds(spark, spread):
    """Few different values give many ties; some vectors can't take part."""
    source = np.random.default_rng(spread)
    values = source.integers(-spread, spread, (600, 4)) + source.integers(0, 3, (600, 1)) * 3 * spread
    rows = [(i, row, "x") for i, row in enumerate((values / 64).tolist())]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 5, "x"), (903, [1.0, None, 1.0, 1.0], "x"), (904, [float("nan")] * 4, "x"), (905, [float("inf")] * 4, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string").repartition(3)
    found = clusters.cluster_vectors(table, F.col("vec_id") % 7, clusters=9, rounds=6, dims=4)
    firsts = values[sorted(range(600), key=lambda i: (i % 7, i))[:9]]
    nearest, squares, centroids = _plain_clusters(values, firsts, 6)
    assert {row.vec_id: (row.cluster, row.distance) for row in found.vectors.collect()} == dict(enumerate(zip(nearest, squares)))
    sums = [(c, int((nearest == c).sum()), int(squares[nearest == c].sum()), centroids[c].tolist()) for c in range(9)]
    assert [tuple(row) for row in found.clusters.orderBy("cluster").collect()] == sums


def test_unmoved_vectors_are_not_compared_again():
    """Far from every border, a small drift of the centroids pops nothing."""
    vectors = np.repeat(np.array([[0, 0], [1000, 0]], np.int16), 50, 0)
    heaps = [[], [], [(float("-inf"), row) for row in range(100)]]
    centroids = np.array([[1, 0], [999, 0]])
    assert clusters.rescan(vectors, heaps, centroids, [0.0] * 3)[:2, -1].tolist() == [50, 50]
    before = [list(heap) for heap in heaps]
    assert not clusters.rescan(vectors, heaps, centroids + 1, [3.0, 3.0, 0.0]).any() and heaps == before


def test_few_equal_and_no_vectors(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0])] * 3 + [(5, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = clusters.cluster_vectors(table, F.lit(0), dims=2)
    assert sorted(map(tuple, found.vectors.collect()), key=str) == [(5, 0, 0), (None, 0, 0), (None, 0, 0), (None, 0, 0)]
    empty = clusters.cluster_vectors(table.limit(0), F.lit(0), dims=2)
    assert empty.vectors.count() == empty.clusters.count() == 0
    huge = spark.createDataFrame([(1, [1e30, 0.0])], table.schema)
    with pytest.raises(Exception, match="too large"):
        clusters.cluster_vectors(huge, F.lit(0), dims=2)
