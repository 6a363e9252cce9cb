"""Find stretches of words that repeat with a period, and collapse them to one period."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.llm.words import RangeHash, mix, split_words

LEAST_WORDS = 12
# Words of several texts searched together; a longer text is searched alone.
BATCH_WORDS = 1 << 16


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading values of two sequences are equal, looking ever farther ahead."""
    size, done, step = min(len(left), len(right)), 0, 32
    left, right = left[:size], right[:size]
    while done < size:
        differ = left[done : done + step] != right[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = min(size, done + step), step * 2
    return size


def _repeated(grams: np.ndarray) -> np.ndarray:
    """Places whose gram may occur again (few others slip through)."""
    cells = (grams & np.uint64((8 << len(grams).bit_length()) - 1)).view(np.int64)
    return np.flatnonzero(np.bincount(cells)[cells] > 1) if len(grams) else np.empty(0, np.int64)


def _seeds(places: np.ndarray, grams: np.ndarray, width: int, low: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of places with equal grams that lie ``low`` to ``2 * low - 1`` words apart.

    Only places that are multiples of ``width`` start a pair, so their number
    stays within twice the number of words.  Returns the first place and the
    distance of each pair, and all places whose gram occurs again.
    """
    if not len(places):
        return places, places, places
    order = np.argsort(grams, kind="stable")
    grams, places = grams[order], places[order]
    same = grams[1:] == grams[:-1]
    again = np.concatenate((same, [False])) | np.concatenate(([False], same))
    group = np.cumsum(np.concatenate(([True], ~same)))[again]
    places = places[again]
    # One ascending number holds both group and place, so a search finds the partners of a place.
    keys = group * (2 * size) + places
    anchors = np.flatnonzero(places % width == 0)
    first = np.searchsorted(keys, keys[anchors] + low)
    count = np.searchsorted(keys, np.minimum(keys[anchors] + 2 * low, group[anchors] * (2 * size) + size)) - first
    count = np.maximum(count, 0)
    start = np.repeat(places[anchors], count)
    partner = np.arange(len(start)) + np.repeat(first - (np.cumsum(count) - count), count)
    return start, places[partner] - start, np.sort(places)


def periodic_runs(codes: np.ndarray, owner: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs ``(start, end, period)`` in a sequence of word codes.

    ``owner`` is a random number for the text that each word belongs to, which
    keeps grams of different texts apart; the codes between two texts must
    occur once only.  Periods are searched in classes ``low`` to
    ``2 * low - 1``.  In a run of such a period, the words and those one period
    later agree over at least ``low`` and ``least / 2`` places, so an aligned
    gram of half that length occurs again one period later.  Each such pair is
    a seed on the diagonal of its distance; it is extended both ways unless a
    stretch already found on that diagonal covers it.
    """
    size, hashes, found = len(codes), RangeHash(codes), []
    # Diagonal, start and end of stretches that are known: multiples of the periods found.
    known = [np.empty((0, 3), np.int64)]
    overlap = (least + 1) // 2
    grams = hashes.rolling((overlap + 1) // 2)
    alive = _repeated(grams ^ owner[: len(grams)])
    low = 1
    while len(alive) and 2 * low <= size:
        width = (max(overlap, low) + 1) // 2
        alive = alive[alive <= size - width]
        start, lag, alive = _seeds(alive, hashes(alive, alive + width) ^ owner[alive], width, low, size)
        covered = np.concatenate(known)
        covered = covered[(covered[:, 0] >= low) & (covered[:, 0] < 2 * low)]
        if len(covered) and len(start):
            covered = covered[np.lexsort((covered[:, 1], covered[:, 0]))]
            place = np.searchsorted(covered[:, 0] * size + covered[:, 1], lag * size + start, "right") - 1
            new = (place < 0) | (covered[place, 0] != lag) | (covered[place, 2] <= start)
            start, lag = start[new], lag[new]
        order = np.lexsort((start, lag))
        diagonal, reach = 0, 0
        for period, seed in zip(lag[order].tolist(), start[order].tolist()):
            if period == diagonal and seed < reach:
                continue
            first = seed - _agreeing(codes[:seed][::-1], codes[: seed + period][::-1])
            reach = seed + _agreeing(codes[seed : size - period], codes[seed + period :])
            diagonal, end = period, reach + period
            if end - first >= max(least, 2 * period):
                found.append((first, end, period))
                multiples = np.arange(2 * period, end - first, period)
                known.append(np.column_stack((multiples, np.full(len(multiples), first), end - multiples)))
        low *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def _search(texts: list[np.ndarray], least: int) -> Iterator[list[tuple[int, int, int]]]:
    """The runs ``(start, length, period)`` of each text, searching all texts at once."""
    between = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    sizes = np.array([len(text) + 1 for text in texts])
    firsts = np.cumsum(sizes) - sizes
    codes = np.concatenate([part for text, code in zip(texts, between) for part in (text, [code])])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end, period in periodic_runs(codes, np.repeat(between, sizes), least):
        number = int(np.searchsorted(firsts, start, "right")) - 1
        runs[number].append((start - int(firsts[number]), end - start, period))
    return iter(runs)


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside the repeated part of every run, joined by one space."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    return b" ".join([words[place] for place in kept.tolist()])


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's runs, and the text with each run cut to its first period.

    Words are separated by ASCII white space.  A run is a longest stretch of
    at least ``least`` words, and of two periods, in which words one period
    apart are equal; its period is the smallest such distance.  Returns one
    row ``id_col, n_words, runs, text`` per input row: ``runs`` holds structs
    ``start, length, period`` by start, then period, with words numbered from
    0; ``text`` holds the words left, joined by one space.  Null and empty
    texts have no words and no runs.  Repeated rows and null ids are kept.  Each
    text is searched alone, as a whole, so memory grows with the longest text.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, left = [], [], []
            held: list = []

            def close() -> None:
                for (data, _), runs in zip(held, _search([codes for _, codes in held], least) if held else ()):
                    words = data.split()
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    left.append((_collapse(words, runs) if runs else b" ".join(words)).decode("utf-8", "surrogatepass"))
                held.clear()

            waiting = 0
            for words in split_words(batch.column(1).to_pylist()):
                counts.append(len(words.hashes))
                held.append((words.data, words.hashes))
                waiting += len(words.hashes)
                if waiting >= BATCH_WORDS:
                    close()
                    waiting = 0
            close()
            arrays = [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(run_type)), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=[id_col, "n_words", "runs", "text"])

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return source.mapInArrow(search, f"`{id_col}` long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")


def summarise_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per text: how many runs it has, its longest one, and digests of all runs and of the text left.

    The longest run is the first and shortest-period one among equals; a text
    without runs has nulls there.  The digest of runs covers a line
    ``start,length,period`` for each.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    top = found.withColumn("top", longest)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("top.length"), -F.col("top.col3")
    return top.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("(1000 * top.length) div -top.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("collapsed_sha256"),
    )
