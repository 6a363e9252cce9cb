"""Text quality scores by votes of the most similar labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.llm.words import Words, mix, split_words

# Labelled documents that vote at most; the bound keeps the broadcast table small.
SAMPLE = 4000
# Latent dimensions, voters per document, and how steeply a vote grows with similarity.
DIMENSIONS = 64
VOTERS = 15
SHARPNESS = 8
# Documents turned into dense rows at once.
BLOCK = 512

# Kinds of characters; the first terms of a text are its runs of three kinds, which show how it is written:
# capitals, digits, separators, markup and symbol noise against running prose.  Everything else is a letter.
KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".", ",", "!?", ";:", "'\"`", "-_/\\", "()[]{}<>", "|", "%$&", "#*@", "+=~^"]
_KIND_OF = bytes(next((i for i, kind in enumerate(KINDS, 1) if chr(byte) in kind), 0) for byte in range(256))
_RUNS = (len(KINDS) + 1) ** 3
# Two more terms: words said twice in a row, and words said before.
_LAYOUT = _RUNS + 2
# The last terms are words and pairs of neighbouring words, by hash, which show what is said and in what order.
WORD_TERMS = 4096
TERMS = _LAYOUT + WORD_TERMS
# How much words count in a similarity, against how the text is written.
WORD_WEIGHT = 0.7


class Model(NamedTuple):
    weights: np.ndarray  # inverse document frequency of each term
    axes: np.ndarray  # terms x latent dimensions
    voters: np.ndarray  # unit vectors of the labelled documents
    labels: np.ndarray


def term_shares(words: Words) -> np.ndarray:
    """The share of each term in one text."""
    shares = np.zeros(TERMS, np.float32)
    kinds = np.frombuffer(words.data.translate(_KIND_OF), np.uint8).astype(np.int64)
    if len(kinds) > 2:
        size = len(KINDS) + 1
        runs = (kinds[:-2] * size + kinds[1:-1]) * size + kinds[2:]
        shares[:_RUNS] = np.bincount(runs, minlength=_RUNS) / len(runs)
    if len(words.hashes):
        shares[_RUNS] = (words.hashes[1:] == words.hashes[:-1]).sum() / len(words.hashes)
        shares[_RUNS + 1] = 1 - len(np.unique(words.hashes)) / len(words.hashes)
        pairs = mix(mix(words.hashes[:-1]) + words.hashes[1:])
        said = np.concatenate((words.hashes, pairs)) % np.uint64(WORD_TERMS)
        shares[_LAYOUT:] = np.bincount(said.astype(np.int64), minlength=WORD_TERMS) / len(said)
    return shares


def weighted(shares: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Rows of term shares as vectors to compare, in which layout and words have a fixed part each."""
    rows = np.sqrt(shares)
    rows *= weights
    for part, weight in ((rows[:, :_LAYOUT], 1), (rows[:, _LAYOUT:], WORD_WEIGHT)):
        part *= weight / np.maximum(np.sqrt(np.einsum("ij,ij->i", part, part)), 1e-9)[:, None]
    return rows


def _document_counts(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of documents, and in how many of them each term occurs."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for words in split_words(batch.column(0).to_pylist()):
                totals[:-1] += term_shares(words) > 0
                totals[-1] += 1
        yield pa.RecordBatch.from_pydict({"term": np.arange(TERMS + 1), "docs": totals})

    totals = np.zeros(TERMS + 1, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        totals[row[0]] = row[1]
    return int(totals[-1]), totals[:-1]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _main_axes(table: np.ndarray, dimensions: int) -> np.ndarray:
    """Leading right singular vectors, by subspace iteration from a fixed start."""
    held = np.random.default_rng(0).normal(size=(table.shape[1], dimensions + 10)).astype(np.float32)
    for _ in range(4):
        held = table.T @ np.linalg.qr(table @ held)[0]
    return np.linalg.svd(held, full_matrices=False)[0][:, :dimensions]


def fit(docs: DataFrame, labelled: DataFrame) -> Model:
    """Build the latent space and place the labelled documents in it.

    Term weights come from all documents.  The axes and the voters come from
    at most ``SAMPLE`` labelled ones, chosen by a hash of their ids.
    """
    total, counts = _document_counts(docs)
    weights = (np.log((1 + total) / (1 + counts)) + 0.2).astype(np.float32)
    known = labelled.where("label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words in split_words(batch.column(2).to_pylist()):
                shares = term_shares(words)
                terms = np.flatnonzero(shares)
                rows.append((terms.astype(np.int32).tobytes(), shares[terms].tobytes()))
            arrays = [pa.array([row[place] for row in rows], pa.binary()) for place in range(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], names=["doc_id", "label", "terms", "shares"])

    texts = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("label").cast("int"), "text")
    rows = sorted(texts.mapInArrow(read, "doc_id long, label int, terms binary, shares binary").collect())
    table = np.zeros((len(rows), TERMS), np.float32)
    for number, row in enumerate(rows):
        table[number, np.frombuffer(row["terms"], np.int32)] = np.frombuffer(row["shares"], np.float32)
    table = weighted(table, weights)
    axes = _main_axes(table, min(DIMENSIONS, len(rows))) if rows else np.zeros((TERMS, 1), np.float32)
    return Model(weights, axes, _unit(table @ axes), np.array([row["label"] for row in rows], np.float32))


def votes(model: Model, shares: np.ndarray) -> np.ndarray:
    """Share of the nearest voters with label 1, each weighted by its cosine similarity."""
    if not len(model.labels):
        return np.full(len(shares), 0.5)
    cosines = _unit(weighted(shares, model.weights) @ model.axes) @ model.voters.T
    count = min(VOTERS, len(model.labels))
    nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
    weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(float) ** SHARPNESS
    total = weight.sum(1)
    share = (weight * model.labels[nearest]).sum(1) / np.maximum(total, 1e-30)
    return np.where(total > 1e-12, np.clip(share, 0, 1), model.labels.mean())


def _scores(model: Model, texts: pa.Array) -> np.ndarray:
    return votes(model, np.stack([term_shares(words) for words in split_words(texts.to_pylist())]))


def _source(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def score_quality(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``id_col, score`` per document: how likely its label is 1.

    ``labelled`` has ``doc_id, label`` with labels 0 and 1; only the text of a
    document decides its score.  A text that resembles no voter, as an empty
    or null one does, gets the share of label 1 among the voters; without any
    labelled document every score is 0.5.
    """
    source = _source(docs, id_col, text_col)
    model = source.sparkSession.sparkContext.broadcast(fit(source, labelled))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                scores = pa.array(_scores(model.value, part.column(1)), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column(0), scores], names=[id_col, "score"])

    return source.mapInArrow(run, f"`{id_col}` long, score double")


def keep_good(
    docs: DataFrame, labelled: DataFrame, least: float, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns.

    Scores are those of ``score_quality``.  Every row is judged by its own
    text, so null and repeated ids make no difference.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(_source(docs, id_col, text_col), labelled))
    place = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                yield part.filter(pa.array(_scores(model.value, part.column(place)) >= least))

    return docs.mapInArrow(run, docs.schema)
