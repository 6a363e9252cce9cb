"""Vectorised word splitting and hashing over UTF-8 bytes, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])

# Bytes hashed at once: bounds the memory that one very long text needs.
BLOCK = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

# Translation tables from a byte to 1 inside a word and 0 outside.
VISIBLE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(chr(byte).isdigit() or 0x61 <= byte <= 0x7A for byte in range(128)) + bytes([1]) * 128


class Words(NamedTuple):
    """The words of one text: byte offsets into ``data`` and a hash of each."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def __getitem__(self, index) -> list[bytes]:
        """The words at a range of positions."""
        return [self.data[a:b] for a, b in zip(self.starts[index].tolist(), self.ends[index].tolist())]


def spans(data: bytes, word_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of word bytes."""
    inside = np.frombuffer(b"\0" + data.translate(word_bytes) + b"\0", np.bool_)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        length = 1 << (size - 1).bit_length()
        ladders = (np.full(length, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64)))
        _powers = tuple(np.concatenate((_powers[0][:1], np.cumprod(ladder[1:]))) for ladder in ladders)
    return _powers


class RangeHash:
    """Constant-time 64-bit hashes of any range of a sequence of values."""

    def __init__(self, values: np.ndarray):
        power, self._inverse = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def rolling(self, width: int) -> np.ndarray:
        """Hashes of every run of ``width`` consecutive values."""
        runs = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:-width]) * self._inverse[:runs]) if runs > 0 else np.empty(0, np.uint64)


def _word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, equal for equal words."""
    found = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + BLOCK, "right")))
        block = np.frombuffer(data, np.uint8, ends[last - 1] - origin, origin).astype(np.uint64)
        found[first:last] = RangeHash(block + np.uint64(1))(starts[first:last] - origin, ends[first:last] - origin)
        first = last
    return found


def split_words(texts: Iterable[str | None], word_bytes: bytes = VISIBLE, lower: bool = False) -> Iterator[Words]:
    """The hashed words of every text, in order; a null text has none.

    Short texts are joined and hashed together, which spreads the fixed cost
    of each array operation over many of them.
    """
    held: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        held.append(data.lower() if lower else data)
        size += len(data) + 1
        if size >= BLOCK:
            yield from _split_joined(held, word_bytes)
            held, size = [], 0
    yield from _split_joined(held, word_bytes)


def _split_joined(parts: list[bytes], word_bytes: bytes) -> Iterator[Words]:
    joined = b"\n".join(parts)
    starts, ends = spans(joined, word_bytes)
    hashes = _word_hashes(joined, starts, ends)
    offsets = np.cumsum([0, *(len(part) + 1 for part in parts)])
    firsts = np.searchsorted(starts, offsets)
    for part, offset, first, last in zip(parts, offsets.tolist(), firsts[:-1].tolist(), firsts[1:].tolist()):
        yield Words(part, starts[first:last] - offset, ends[first:last] - offset, hashes[first:last])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` consecutive values."""
    reach, lows = 1, values
    while 2 * reach <= width:
        lows = np.minimum(lows[:-reach], lows[reach:])
        reach *= 2
    return lows if reach == width else np.minimum(lows[: len(values) - width + 1], lows[width - reach :])
