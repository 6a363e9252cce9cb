"""Exact centroid clustering of whole-number vectors with heap-ordered bounds."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.config import materialize

# A block of vectors, its heaps (gaps and rows of each, one heap after the other), and what last moved between clusters.
_BLOCK = {
    "ids": pa.list_(pa.int64()),
    "vectors": pa.binary(),
    "gaps": pa.list_(pa.float64()),
    "rows": pa.list_(pa.int32()),
    "sizes": pa.list_(pa.int32()),
    "moved": pa.list_(pa.int64()),
}
_SCHEMA = "ids array<long>, vectors binary, gaps array<double>, rows array<int>, sizes array<int>, moved array<long>"


class Clustering(NamedTuple):
    """Every vector's cluster, and every cluster's final centroid."""

    vectors: DataFrame  # the id column, cluster, distance
    clusters: DataFrame  # cluster, size, inertia, centroid


def _whole(components: np.ndarray, dims: int, scale: int) -> np.ndarray:
    """Scaled components, rounded down, in the smallest integer type that holds them."""
    values = np.floor(components * scale).reshape(-1, dims)
    largest = float(np.abs(values).max(initial=0))
    if 4 * dims * largest**2 >= 2.0**62:
        raise ValueError(f"a component of {largest / scale:g} is too large for exact distances")
    return values.astype(np.min_scalar_type(-int(largest) - 1))


def _row(*values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values, _BLOCK.values())], names=list(_BLOCK))


def _vectors(packed: bytes, count: int, dims: int) -> np.ndarray:
    return np.frombuffer(packed, f"i{len(packed) // (count * dims)}").reshape(count, dims)


def rescan(vectors: np.ndarray, heaps: list[list[tuple[float, int]]], centroids: np.ndarray, drift: list[float]) -> np.ndarray:
    """Bring a block's heaps up to date with the centroids; returns what moved between clusters.

    Each cluster's heap is ordered by gap: how much farther a vector's second
    nearest centroid is than its nearest one, plus the cluster's drift when
    that was measured.  Since then the gap shrank by the drift that was added at most,
    so only vectors whose gap isn't above the drift may have changed cluster.
    They are popped, compared with all centroids and pushed to the heap of the
    nearest.  The last heap holds vectors without a cluster.
    """
    popped = []
    for number, heap in enumerate(heaps):
        while heap and heap[0][0] <= drift[number]:
            popped.append((heapq.heappop(heap)[1], number))
    moved = np.zeros((len(heaps), vectors.shape[1] + 1), np.int64)
    if popped:
        rows, before = np.array(popped).T
        points = vectors[rows].astype(np.int64)
        squares = (points**2).sum(1)[:, None] - 2 * (points @ centroids.T) + (centroids**2).sum(1)
        nearest = squares.argmin(1)
        lengths = np.sqrt(np.sort(squares, 1)[:, :2])
        # The margin covers rounding; a gap of nothing is measured again each time.
        gaps = lengths[:, 1] - lengths[:, 0] - 1e-6 * (1 + lengths[:, 1]) if len(centroids) > 1 else np.full(len(rows), np.inf)
        for row, number, gap in zip(rows.tolist(), nearest.tolist(), gaps.tolist()):
            heapq.heappush(heaps[number], (gap + drift[number], row))
        counted = np.column_stack((points, np.ones(len(points), np.int64)))
        changed = nearest != before
        np.add.at(moved, nearest[changed], counted[changed])
        np.subtract.at(moved, before[changed], counted[changed])
    return moved


def cluster_vectors(
    vectors: DataFrame,
    order: Column,
    clusters: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clustering:
    """Assign every vector to the nearest of ``clusters`` centroids after some rounds of moving them.

    Components are scaled and rounded down first; distances are squared
    Euclidean ones between whole numbers, so results are exact and the same
    for any partitioning.  Centroids start as the vectors that come first in
    ``order`` (ties: smaller id, then components).  A round assigns all vectors, ties to the
    smaller centroid, and then moves every centroid that has vectors to their
    mean, rounded down.  Vectors are assigned once more at the end.

    Vectors that are null, of other than ``dims`` components or hold a null or
    non-finite one take no part.  Repeated rows count each; rows without an id
    keep a null one.  Fewer vectors than ``clusters`` give fewer centroids, and
    no vectors an empty result.  Components too large for exact 64-bit
    distances raise an error.

    Vectors stay in blocks, one per batch, which carry their heaps from round to round; each
    round writes the blocks to the checkpoint folder and gathers only what moved between clusters.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) == dims)).where(usable)
    kept = kept.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), order.alias("order"))
    first = [row.vector for row in kept.orderBy("order", "id", "vector").limit(clusters).collect()]
    centroids = _whole(np.array(first, float), dims, scale).astype(np.int64)
    count = len(centroids)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if size := batch.num_rows:
                packed = _whole(batch.column(1).flatten().to_numpy(zero_copy_only=False), dims, scale).tobytes()
                yield _row(batch.column(0).to_pylist(), packed, [float("-inf")] * size, range(size), [0] * count + [size], [])

    blocks = kept.select("id", "vector").mapInArrow(pack, _SCHEMA)
    sums, drift = np.zeros((count + 1, dims + 1), np.int64), [0.0] * (count + 1)
    for number in range(rounds + 1 if count else 0):
        blocks = materialize(_assign(blocks, centroids, list(drift), dims))
        if number == rounds:
            break
        for place, change in blocks.select(F.posexplode("moved")).groupBy("pos").agg(F.sum("col")).collect():
            sums[divmod(place, dims + 1)] += change
        filled = np.flatnonzero(sums[:count, -1])
        before, centroids = centroids, centroids.copy()
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]
        steps = np.sqrt(((centroids - before) ** 2).sum(1)).tolist()
        for cluster, step in enumerate(steps):
            drift[cluster] += step + max(steps[:cluster] + steps[cluster + 1 :], default=0.0)
    return _result(blocks, centroids, dims, id_col)


def _assign(blocks: DataFrame, centroids: np.ndarray, drift: list[float], dims: int) -> DataFrame:
    """Bring every block's heaps up to date."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed, gaps, rows, sizes, _ in zip(*(column.to_pylist() for column in batch.columns)):
                ends = np.cumsum(sizes).tolist()
                entries = list(zip(gaps, rows))
                heaps = [entries[end - size : end] for size, end in zip(sizes, ends)]
                moved = rescan(_vectors(packed, len(ids), dims), heaps, centroids, drift)
                gaps, rows = zip(*(entry for heap in heaps for entry in heap))
                yield _row(ids, packed, gaps, rows, [len(heap) for heap in heaps], moved.ravel())

    return blocks.mapInArrow(run, _SCHEMA)


def _result(blocks: DataFrame, centroids: np.ndarray, dims: int, id_col: str) -> Clustering:
    """Unpack the blocks, and sum up distances by cluster."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed, _, rows, sizes, _ in zip(*(column.to_pylist() for column in batch.columns)):
                cluster = np.empty(len(ids), np.int32)
                cluster[rows] = np.repeat(np.arange(len(sizes)), sizes)
                distance = ((_vectors(packed, len(ids), dims).astype(np.int64) - centroids[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(cluster), pa.array(distance)], names=[id_col, "cluster", "distance"])

    vectors = materialize(blocks.mapInArrow(unpack, f"`{id_col}` long, cluster int, distance long"))
    totals = {row.cluster: row for row in vectors.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia")).collect()}
    rows = [(n, totals[n].size if n in totals else 0, totals[n].inertia if n in totals else 0, c) for n, c in enumerate(centroids.tolist())]
    clusters = blocks.sparkSession.createDataFrame(rows, "cluster int, size long, inertia long, centroid array<long>")
    return Clustering(vectors, clusters)
