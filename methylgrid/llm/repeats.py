"""Removal of passages that already occurred earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from methylgrid.config import materialize
from methylgrid.llm.words import RangeHash, Words, mix, sliding_min, split_words

# Words in the short runs that stand for the windows holding them.
ANCHOR_WORDS = 6

# One text in so many shows which anchors are common: those seen so often there, and no more than so many of them.
SAMPLED_TEXTS = 64
COMMON = 8
MOST_COMMON = 100_000

_RUNS = "doc_id long, code long, start int, anchor long, context long, known int, size int, unsettled int"
_WINDOWS = "doc_id long, code long, start int, anchor long, window long, known int"

# Stands for a null id, which comes before all others.
_NO_ID = -(1 << 63)


def _anchors(words: Words, hashes: RangeHash, window: int) -> np.ndarray:
    """For every window, the smallest hash among the short word runs inside it."""
    return sliding_min(hashes.rolling(ANCHOR_WORDS), window - ANCHOR_WORDS + 1)


def _periodic(windows: np.ndarray, run_of: np.ndarray, runs: int) -> np.ndarray:
    """Which runs hold the same window twice, as in a word said over and over."""
    found = np.zeros(runs, bool)
    ordered = np.sort(windows)
    if (ordered[1:] == ordered[:-1]).any():
        order = np.lexsort((run_of, windows))
        same = (windows[order][1:] == windows[order][:-1]) & (run_of[order][1:] == run_of[order][:-1])
        found[run_of[order][1:][same]] = True
    return found


def _settle(parts: list[list[np.ndarray]], schema: str) -> pa.RecordBatch:
    """Join a batch's columns and mark, as ``known``, content that came earlier in it.

    ``parts`` holds doc_id, code, start, anchor, content and the columns after
    ``known``.  A known row needs no comparison with others any more, so its
    anchor is replaced by a number of its own: a passage in very many
    documents then sends few rows to the task that compares it.
    """
    doc, code, start, anchor, content, *others = (np.concatenate(part) if part else np.empty(0, np.uint64) for part in parts)
    place = mix(mix(doc.astype(np.uint64)) + code.astype(np.uint64)) + start.astype(np.uint64)
    order = np.lexsort((start, code, doc, content, anchor))
    same = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
    same &= place[order][1:] != place[order][:-1]
    known = np.zeros(len(order), np.int32)
    known[order[1:][same]] = 1
    anchor = np.where(known == 1, mix(place), anchor)
    arrays = []
    fields = [field.split() for field in schema.split(", ")]
    for (_, kind), values in zip(fields, (doc, code, start, anchor, content, known, *others)):
        values = values.view(np.int64) if values.dtype == np.uint64 else values
        arrays.append(pa.array(values.astype(np.int64 if kind == "long" else np.int32, copy=False)))
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


def _run_starts(anchors: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))


def common_anchors(docs: DataFrame, window: int) -> np.ndarray:
    """Anchors of very many runs, sorted, as a phrase has that most texts contain.

    They are estimated from a sample of the texts.  Which ones are found
    decides only where runs are compared, never the result.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for words in split_words(batch.column(0).to_pylist()):
                if len(words.hashes) >= window:
                    anchors = _anchors(words, RangeHash(words.hashes), window)
                    found.append(anchors[_run_starts(anchors)])
            yield pa.RecordBatch.from_pydict({"anchor": np.concatenate(found).view(np.int64)})

    sample = docs.where(F.pmod(F.xxhash64("doc_id", "code"), F.lit(SAMPLED_TEXTS)) == 0).select("text")
    counts = sample.mapInArrow(run, "anchor long").groupBy("anchor").count().where(F.col("count") >= COMMON)
    rows = counts.orderBy(F.desc("count"), "anchor").limit(MOST_COMMON).collect()
    return np.sort(np.array([row["anchor"] for row in rows], np.int64).view(np.uint64))


def _runs(docs: DataFrame, window: int) -> DataFrame:
    """Cut each text's windows into runs that share an anchor.

    ``context`` is the hash of all words that a run's windows cover, so two
    runs with equal anchor and context hold the same windows.  ``unsettled`` is
    1 where windows must be compared one by one even if no other context is
    found: where a run repeats a window of its own, and for common anchors.
    Runs of a common anchor meet only those of the same context here, so that
    no task receives all of them.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_anchors(docs, window))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), split_words(batch.column(2).to_pylist()))
            for doc, code, words in rows:
                if len(words.hashes) < window:
                    continue
                hashes = RangeHash(words.hashes)
                anchors = _anchors(words, hashes, window)
                starts = _run_starts(anchors)
                sizes = np.diff(starts, append=len(anchors))
                context = hashes(starts, starts + sizes + (window - 1))
                periodic = _periodic(hashes.rolling(window), np.repeat(np.arange(len(starts)), sizes), len(starts))
                is_common = np.isin(anchors[starts], common.value)
                anchor = np.where(is_common, mix(anchors[starts] ^ mix(context)), anchors[starts])
                found = (np.full(len(starts), doc), np.full(len(starts), code), starts, anchor, context, sizes, periodic | is_common)
                for column, values in zip(columns, found):
                    column.append(values)
            yield _settle(columns, _RUNS)

    return docs.mapInArrow(run, _RUNS)


def _windows(marked: DataFrame, window: int) -> DataFrame:
    """Hash every window of the runs that need a closer look."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for doc, code, words, runs in zip(*ids, split_words(batch.column(2).to_pylist()), batch.column(3).to_pylist()):
                hashes = RangeHash(words.hashes)
                starts = np.concatenate([np.arange(r["start"], r["start"] + r["size"]) for r in runs])
                place = (np.full(len(starts), doc), np.full(len(starts), code), starts)
                found = (*place, _anchors(words, hashes, window)[starts], hashes(starts, starts + window))
                for column, values in zip(columns, found):
                    column.append(values)
            yield _settle(columns, _WINDOWS)

    return marked.mapInArrow(run, _WINDOWS)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Runs ``doc_id, code, start, size`` of windows whose words also start earlier.

    ``docs`` holds ``doc_id, code, text``, where ``code`` tells texts of the same
    id apart.  Earlier means a smaller ``doc_id``, or an earlier start in the
    same document; rows equal in id and text are the same document.  Equal windows have equal anchors, so only runs whose anchor
    occurs more than once matter.  Where a run's whole context occurred
    before, all its windows did.  Windows are compared one by one only in the
    first run of each context, and only if its anchor has several contexts, is
    a common one or the run is periodic: that is, at the edges of shared
    passages.  There the window itself is part of the key, so a phrase that
    most documents contain in different surroundings spreads over all tasks.
    """
    in_context = Window.partitionBy("anchor").orderBy("context", "doc_id", "code", "start")
    contexts = Window.partitionBy("anchor").orderBy("context")
    whole = Window.partitionBy("anchor").orderBy("context").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    judged = _runs(docs, window).select(
        "doc_id",
        "code",
        "start",
        "size",
        ((F.col("known") == 1) | (F.rank().over(in_context) > F.rank().over(contexts))).alias("known"),
        ((F.first("context").over(whole) != F.last("context").over(whole)) | (F.col("unsettled") == 1)).alias("open"),
    )
    runs = materialize(judged.where("known or open").select("doc_id", "code", "start", "size", "known"))
    open_runs = runs.where("not known").groupBy("doc_id", "code").agg(F.collect_set(F.struct("start", "size")).alias("runs"))
    # Both joins with the texts need the same exchange, which Spark then makes once.
    found = _windows(docs.join(open_runs, ["doc_id", "code"]).select("doc_id", "code", "text", "runs"), window)
    in_order = Window.partitionBy("anchor", "window").orderBy("doc_id", "code", "start")
    later = found.withColumn("place", F.rank().over(in_order)).where("place > 1 or known = 1")
    return runs.where("known").select("doc_id", "code", "start", "size").union(later.select("doc_id", "code", "start", F.lit(1)))


def cut_spans(words: Words, covered: np.ndarray) -> bytes:
    """The text without its covered words; the layout around the rest stays."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False])).astype(np.int8)))
    kept, position = [], 0
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(words.data[position : words.starts[first]])
        position = int(words.starts[last]) if last < len(covered) else len(words.data)
    return b"".join([*kept, words.data[position:]])


def remove_repeats(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", carried: Sequence[str] = ()
) -> DataFrame:
    """Cut every word covered by a window of words that also starts earlier.

    Returns ``id_col, text, n_words, n_removed`` per document; ``n_words``
    counts the input.  Words are runs of characters other than ASCII white
    space.  Null texts have no words and come back empty; texts shorter than a
    window are unchanged.  Ids are integers and give the order of documents,
    null first.  Rows equal in id and text are one document, returned as often
    as they came; different texts of one id come in the order of a hash.
    Columns named in ``carried`` come back unchanged in a struct ``carried``.
    """
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))
    text = F.col(text_col).cast("string")
    others = [F.struct(*carried).alias("carried")] if carried else []
    rows = docs.select(number.alias("doc_id"), F.xxhash64(text).alias("code"), text.alias("text"), *others)
    source = rows.select("doc_id", "code", "text")
    repeats = repeated_windows(source, window).groupBy("doc_id", "code").agg(F.collect_list(F.struct("start", "size")).alias("runs"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for words, runs in zip(split_words(batch.column(1).to_pylist()), batch.column(2).to_pylist()):
                total = len(words.hashes)
                change = np.zeros(total + 1, np.int64)
                if runs:
                    starts = np.array([r["start"] for r in runs])
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + np.array([r["size"] for r in runs]) + (window - 1), -1)
                covered = np.cumsum(change)[:total] > 0
                texts.append(cut_spans(words, covered).decode("utf-8", "surrogatepass") if runs else words.data.decode("utf-8", "surrogatepass"))
                counts.append(total)
                removed.append(int(covered.sum()))
            arrays = [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([*arrays, *batch.columns[3:]], names=schema.names)

    joined = rows.join(repeats, ["doc_id", "code"], "left").select("doc_id", "text", "runs", *rows.columns[3:])
    schema = StructType().add(id_col, "long").add("text", "string").add("n_words", "long").add("n_removed", "long")
    schema = StructType([*schema, *joined.schema[3:]])
    cut = joined.mapInArrow(run, schema)
    return cut.withColumn(id_col, F.nullif(F.col(id_col), F.lit(_NO_ID)))
