"""Exact top-k inner-product search with a cover tree over queries and one over data."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
# Rows that a task holds of either side.
DATA_BLOCK = 4096
QUERY_BLOCK = 1024
# A node of this many vectors is compared as a whole instead of being split.
LEAF = 32

# Sums of products below these bounds are exact in double precision and in 64-bit numbers.
_EXACT = float(1 << 52)
_LONG = float(1 << 62)
# Stands for the score of a missing row, below all others.
_NONE = -(1 << 63)


class Node(NamedTuple):
    """A ball that covers ``rows``; its children cover the same rows with smaller balls."""

    centre: np.ndarray
    norm: float
    radius: float
    rows: np.ndarray
    children: list[Node]


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Cover the rows by nested balls whose radii halve from level to level.

    The centres of a node's children are rows of the node, each farther from
    the others than the children's radius, so siblings don't crowd together.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = vectors[rows[0]]
    away = np.linalg.norm(vectors[rows] - centre, axis=1)
    radius = float(away.max())
    children = []
    if len(rows) > LEAF and radius > 0:
        left = rows
        while len(left):
            near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= radius / 2
            children.append(left[near])
            left = left[~near]
        # Balls of few rows share a leaf: comparing them one by one costs more than it prunes.
        small = [group for group in children if len(group) <= LEAF // 4]
        children = [cover_tree(vectors, group) for group in children if len(group) > LEAF // 4]
        loose = np.concatenate(small) if small else rows[:0]
        children += [_leaf(vectors, loose[start : start + LEAF]) for start in range(0, len(loose), LEAF)]
    return Node(centre, float(np.linalg.norm(centre)), radius, rows, children)


def _leaf(vectors: np.ndarray, rows: np.ndarray) -> Node:
    centre = vectors[rows].mean(0)
    radius = float(np.linalg.norm(vectors[rows] - centre, axis=1).max())
    return Node(centre, float(np.linalg.norm(centre)), radius, rows, [])


class _Search:
    """The best ``k`` rows so far of every query, tightened while node pairs are visited."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.data_ids = queries, query_ids, data, data_ids
        self.rows = np.full((len(queries), k), -1)
        largest = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * queries.shape[1]
        # Larger numbers than 64-bit ones are slow, but as exact.
        self.kind = float if largest < _EXACT else np.int64 if largest < _LONG else object
        self.none = _NONE if self.kind is not object else -10**700
        self.scores = np.full((len(queries), k), self.none, object if self.kind is object else np.int64)

    def visit(self, query: Node, node: Node) -> None:
        """Compare two nodes, the most promising pairs of their children first."""
        if not query.children and not node.children:
            self._compare(query.rows, node.rows)
            return
        split_query = query.children and (not node.children or query.radius > node.radius)
        pairs = [(child, node) for child in query.children] if split_query else [(query, child) for child in node.children]
        for bound, _, pair in sorted(((_bound(*pair), -place, pair) for place, pair in enumerate(pairs)), key=lambda x: x[:2], reverse=True):
            # Equal scores can still win by a smaller id, so only lower bounds are pruned.
            if bound >= self.scores[pair[0].rows, -1].min():
                self.visit(*pair)

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = (self._numbers(self.queries[queries]) @ self._numbers(self.data[rows]).T).astype(self.scores.dtype)
        scores[self.query_ids[queries][:, None] == self.data_ids[rows]] = self.none
        useful = (scores >= self.scores[queries, -1:]).any(0)
        scores = np.concatenate((self.scores[queries], scores[:, useful]), 1)
        rows = np.concatenate((self.rows[queries], np.broadcast_to(rows[useful], (len(queries), useful.sum()))), 1)
        # The complement puts high scores first and, unlike the negative, always fits.
        best = np.lexsort((self.data_ids[rows], ~scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, best, 1)
        self.rows[queries] = np.take_along_axis(rows, best, 1)


    def _numbers(self, vectors: np.ndarray) -> np.ndarray:
        """Whole numbers in the type that keeps their products exact."""
        return np.vectorize(int, otypes=[object])(vectors) if self.kind is object else vectors.astype(self.kind)


def _bound(query: Node, node: Node) -> float:
    """No inner product between the two balls is larger (a margin covers rounding)."""
    reach = query.radius * node.norm + node.radius * query.norm + query.radius * node.radius
    return float(query.centre @ node.centre) + reach + 1e-9 * (query.norm * node.norm + reach) + 1e-6 if reach else np.inf


def search_block(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> Iterator[tuple[int, int, int]]:
    """Best ``k`` of the data rows for each query row, as (query id, row id, score)."""
    sides = [np.floor(np.stack(side["vector"]).astype(float) * SCALE) for side in (queries, data)]
    search = _Search(sides[0], queries["id"].to_numpy(), sides[1], data["id"].to_numpy(), k)
    search.visit(*map(cover_tree, sides))
    for number, (rows, scores) in enumerate(zip(search.rows, search.scores)):
        for row, score in zip(rows.tolist(), scores.tolist()):
            if score != search.none:
                yield int(search.query_ids[number]), int(search.data_ids[row]), score


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    Components are scaled by 1024 and rounded down first, so scores are whole
    numbers.  Returns ``query_id, rank, id_col, score``; ties go to the
    smaller id, and a query never finds rows of its own id.  Vectors that are
    null, empty or hold a null or non-finite component take no part; vectors
    are compared with those of equal length only.  Repeated rows count once.
    Scores are exact; one of the best that no 64-bit number holds raises an error.

    Both sides are cut into blocks of bounded size by a hash of their rows,
    and each task searches one pair of blocks.  What is shuffled is the data
    once per query block, the queries once per data block, and ``k`` rows per
    query and data block.
    """
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).where(usable)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.distinct().withColumn("width", F.size("vector"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    data_blocks, query_blocks = total // DATA_BLOCK + 1, asking // QUERY_BLOCK + 1
    code = F.xxhash64("id", "vector")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    data = rows.select("id", "vector", "width", F.pmod(code, F.lit(data_blocks)).cast("int").alias("part"), every(query_blocks).alias("ask_part"))
    queries = rows.where("asks").select("id", "vector", "width", F.pmod(code, F.lit(query_blocks)).cast("int").alias("ask_part"), every(data_blocks).alias("part"))

    def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = list(search_block(asked, held, k)) if len(asked) and len(held) else []
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype("int64")

    key = ("width", "ask_part", "part")
    found = queries.groupBy(*key).cogroup(data.groupBy(*key)).applyInPandas(run, "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = found.distinct().withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
