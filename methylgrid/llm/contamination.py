"""Find benchmark passages inside documents with a prefix-filtered containment join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.llm.words import ALPHANUMERIC, RangeHash, Words, split_words

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
# Benchmark text held by a task at once, in about ten times its size; a larger benchmark takes several passes.
BLOCK_BYTES = 8 << 20

_SIEVE_BITS = 20


class Probe(NamedTuple):
    """The windows of one benchmark block, filed under their rarest shingle."""

    width: int  # words in the shingles of this probe
    keys: np.ndarray  # sorted shingle hashes
    sieve: np.ndarray  # a bit for each value of the low bits of a key
    firsts: np.ndarray  # keys[i] files the places firsts[i]:firsts[i + 1]
    offsets: np.ndarray  # where the shingle stands in its window
    windows: np.ndarray  # which window


class Block(NamedTuple):
    """A benchmark block: its distinct windows are stretches of one text, with the items that hold them."""

    probes: list[Probe]
    text: bytes  # all words, each followed by a space
    begins: np.ndarray  # where each window begins in the text
    ends: np.ndarray
    lengths: np.ndarray  # words in each window
    firsts: np.ndarray  # window i is held by the items holders[firsts[i]:firsts[i + 1]]
    holders: np.ndarray
    items: list[str]


def _sieve(keys: np.ndarray) -> np.ndarray:
    sieve = np.zeros(1 << _SIEVE_BITS, bool)
    sieve[keys & np.uint64(len(sieve) - 1)] = True
    return sieve


def _lookup(hashes: np.ndarray, keys: np.ndarray, sieve: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose hash is one of the sorted keys, and the index of that key."""
    likely = np.flatnonzero(sieve[hashes & np.uint64(len(sieve) - 1)])
    index = np.minimum(np.searchsorted(keys, hashes[likely]), len(keys) - 1)
    found = keys[index] == hashes[likely]
    return likely[found], index[found]


def _frequencies(docs: DataFrame, keys: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each benchmark shingle occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast({width: (own, _sieve(own)) for width, own in keys.items()})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {width: np.zeros(len(own), np.int64) for width, (own, _) in shared.value.items()}
        for batch in batches:
            for words in split_words(batch.column(1).to_pylist(), ALPHANUMERIC, lower=True):
                hashes = RangeHash(words.hashes)
                for width, (own, sieve) in shared.value.items():
                    np.add.at(totals[width], _lookup(hashes.rolling(width), own, sieve)[1], 1)
        for width, total in totals.items():
            seen = np.flatnonzero(total)
            arrays = [pa.array(np.full(len(seen), width, np.int32)), pa.array(seen), pa.array(total[seen])]
            yield pa.RecordBatch.from_arrays(arrays, names=["width", "key", "times"])

    counts = {width: np.zeros(len(own), np.int64) for width, own in keys.items()}
    found = docs.mapInArrow(count, "width int, key long, times long").groupBy("width", "key").agg(F.sum("times").alias("times")).toArrow()
    width, key, times = (found.column(name).to_numpy() for name in ("width", "key", "times"))
    for size, total in counts.items():
        total[key[width == size]] = times[width == size]
    return counts


def _index(docs: DataFrame, rows: list) -> Block:
    """File each window of the items under the shingle that documents use least.

    All of a window's words must be found, so one shingle is the whole
    necessary prefix of its shingles in order of rarity.
    """
    parts, codes, sizes = [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    starts, lengths, owners, place = [], [], [], 0
    for owner, words in enumerate(split_words((text for _, text in rows), ALPHANUMERIC, lower=True)):
        count = len(words.hashes)
        windows = min(count, max(1, count - WINDOW_WORDS + 1))
        parts += words[:]
        codes.append(words.hashes)
        sizes.append(words.ends - words.starts)
        starts.append(np.arange(place, place + windows))
        lengths.append(np.full(windows, min(count, WINDOW_WORDS)))
        owners.append(np.full(windows, owner))
        place += count
    offsets = np.concatenate(([0], np.cumsum(np.concatenate(sizes) + 1)))
    start, length, owner = (np.concatenate([np.empty(0, np.int64), *part]) for part in (starts, lengths, owners))
    hashes = RangeHash(np.concatenate(codes))
    _, chosen, number = np.unique(hashes(start, start + length), return_index=True, return_inverse=True)
    held = np.unique(number * max(1, len(rows)) + owner)
    firsts = np.searchsorted(held, np.arange(len(chosen) + 1) * max(1, len(rows)))
    start, length = start[chosen], length[chosen]
    return Block(
        _probes(docs, hashes, start, length),
        b" ".join([*parts, b""]),
        offsets[start],
        offsets[start + length] - 1,
        length,
        firsts,
        held % max(1, len(rows)),
        [str(item) for item, _ in rows],
    )


def _probes(docs: DataFrame, hashes: RangeHash, start: np.ndarray, length: np.ndarray) -> list[Probe]:
    """By shingle width: the windows filed under their rarest shingle, the first of equals."""
    widths = np.minimum(length, SHINGLE_WORDS)
    shingles, keys = {}, {}
    for width in np.unique(widths).tolist():
        shingles[width] = hashes.rolling(width)
        used = np.zeros(len(shingles[width]), bool)
        for offset in range(WINDOW_WORDS):
            used[start[(widths == width) & (offset <= length - width)] + offset] = True
        keys[width] = np.unique(shingles[width][used])
    probes = []
    for width, times in _frequencies(docs, keys).items():
        windows = np.flatnonzero(widths == width)
        rarest, best = np.zeros(len(windows), np.int64), np.full(len(windows), np.iinfo(np.int64).max)
        for offset in range(WINDOW_WORDS):
            fits = np.flatnonzero(offset <= length[windows] - width)
            seen = times[np.searchsorted(keys[width], shingles[width][start[windows[fits]] + offset])]
            better = seen < best[fits]
            rarest[fits[better]], best[fits[better]] = offset, seen[better]
        filed = shingles[width][start[windows] + rarest]
        order = np.argsort(filed, kind="stable")
        chosen, firsts = np.unique(filed[order], return_index=True)
        probes.append(Probe(width, chosen, _sieve(chosen), np.append(firsts, len(order)), rarest[order], windows[order]))
    return probes


def _occurrences(words: Words, block: Block) -> Iterator[tuple[int, int]]:
    """Start and window number of every window that the text contains."""
    hashes = RangeHash(words.hashes)
    for probe in block.probes:
        for position, key in zip(*map(np.ndarray.tolist, _lookup(hashes.rolling(probe.width), probe.keys, probe.sieve))):
            for place in range(probe.firsts[key], probe.firsts[key + 1]):
                number = int(probe.windows[place])
                start, length = position - int(probe.offsets[place]), int(block.lengths[number])
                if 0 <= start <= len(words.hashes) - length:
                    if b" ".join(words[start : start + length]) == block.text[block.begins[number] : block.ends[number]]:
                        yield start, number


def _hits(docs: DataFrame, block: Block) -> DataFrame:
    """Per document: its word count, the covered word ranges and the items found."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            counts, covered, items = [], [], []
            for words in split_words(batch.column(1).to_pylist(), ALPHANUMERIC, lower=True):
                hit, found = set(), set()
                for start, number in _occurrences(words, block):
                    hit.update(range(start, start + int(block.lengths[number])))
                    found.update(block.items[i] for i in block.holders[block.firsts[number] : block.firsts[number + 1]])
                counts.append(len(words.hashes))
                covered.append(sorted(hit))
                items.append(sorted(found))
            arrays = [batch.column(0), batch.column(2), pa.array(counts, pa.int64())]
            arrays += [pa.array(covered, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "code", "n_words", "hit", "items"])

    return docs.mapInArrow(run, "doc_id long, code long, n_words long, hit array<int>, items array<string>")


def text_code(text_col: str = "text") -> Column:
    """A hash that tells texts of the same id apart."""
    return F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Which documents repeat benchmark passages, and how much of them is repeated.

    Words are runs of letters a-z (upper case folded), digits and non-ASCII
    characters.  Any 13 consecutive words of an item are a window; an item of
    fewer words is one window.  Returns ``id_col, code, n_words, n_hit, items`` per
    document: its ``text_code``, its words, those inside any occurrence of a window,
    and the sorted ids of the items whose windows occur.  Null or empty texts have no
    words and hold no item; items without words never occur; an empty
    benchmark hits nothing.  Rows equal in id and text come back once.

    The benchmark is read in blocks of about ``BLOCK_BYTES``, each broadcast
    for one pass over the documents; one block serves any usual benchmark.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    source = source.withColumn("code", text_code())
    items = benchmark.where(F.col(text_col).isNotNull()).select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for number in range(blocks):
        rows = [tuple(row) for row in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()]
        hits = _hits(source, _index(source, rows))
        found = hits if found is None else found.union(hits)
    merged = found.groupBy("doc_id", "code").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.select(F.col("doc_id").alias(id_col), "code", "n_words", F.size("hit").cast("long").alias("n_hit"), "items")
