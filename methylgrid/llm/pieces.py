"""Encode text into vocabulary pieces with a streaming Viterbi search, and decode it exactly."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Different words whose ids a task remembers.
MEMORY = 1 << 19
# Texts held at once while they are encoded.
BLOCK = 512
# Added to a piece's rank, so that the most frequent pieces don't dwarf the rest.
RANK_OFFSET = 100


class Vocabulary:
    """Pieces, their log-probabilities and the byte pieces that spell everything else."""

    def __init__(self, content: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.bytes: dict[int, int] = {}
        self.pieces: dict[str, tuple[float, int]] = {}
        self.texts: dict[int, str | bytes] = {}
        scores = [model.get_score(i) for i in range(model.get_piece_size())]
        # Merge vocabularies hold whole-numbered ranks instead of log-probabilities; by Zipf's law a
        # piece's frequency falls with its rank.
        ranked = all(score == int(score) for score in scores)
        for i, score in enumerate(scores):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.bytes[value], self.texts[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.pieces[piece] = (-math.log(RANK_OFFSET - score) if ranked else score, i)
                self.texts[i] = piece.replace(SPACE, " ")
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary can't spell every byte")
        self.longest = max(map(len, self.pieces))
        self.lowest = min(score for score, _ in self.pieces.values()) - 10
        # Every beginning of a piece; one that is no piece itself can't be chosen.
        unfinished = (-math.inf, -1)
        self.beginnings = {piece[:end]: unfinished for piece in self.pieces for end in range(1, len(piece))} | self.pieces
        # Characters that stand side by side in some piece; between others a piece always ends.
        self.pairs = {pair for piece in self.pieces for pair in zip(piece, piece[1:])}
        # Stretches of text that no piece runs across: words with the spaces before them, unless a piece
        # holds a space after a visible character, and line breaks, unless a piece holds one.
        apart = "".join(sign for sign in "\n\r\t" if not any(sign in piece for piece in self.pieces))
        joins = any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        word = f"[^{apart}]+" if joins else f"{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+"
        self.stretch = re.compile(f"{word}|[{apart}]+" if apart else word if not joins else "(?s:.+)")


def viterbi(vocabulary: Vocabulary, text: str) -> Iterator[int]:
    """Ids of the pieces with the highest total score, given out while the text is read.

    A piece reaches at most ``longest`` characters ahead.  When the best paths
    to all positions reached so far pass through one boundary, everything
    before it is final: its ids are committed and forgotten.  Ties go to the
    path whose last piece is longer.
    """
    beginning, pieces, longest, length = vocabulary.beginnings.get, vocabulary.pieces, vocabulary.longest, len(text)
    committed, review = 0, min(length, 4 * longest)
    # For each boundary from the committed one on: the best score, the boundary before it and the ids between.
    room = min(length, review + longest) + 1
    scores, origins, chosen = [0.0, *[-math.inf] * room], [0] * (room + 1), [0] * (room + 1)
    for start in range(length):
        place = start - committed
        here = scores[place]
        if text[start] not in pieces:
            # A character outside the vocabulary is spelled in bytes.
            spelled = tuple(vocabulary.bytes[byte] for byte in text[start].encode("utf-8", "surrogatepass"))
            total = here + vocabulary.lowest * len(spelled)
            if total > scores[place + 1]:
                scores[place + 1], origins[place + 1], chosen[place + 1] = total, start, spelled
        for end in range(start + 1, min(start + longest, length) + 1):
            found = beginning(text[start:end])
            if found is None:
                break
            place += 1
            total = here + found[0]
            if total > scores[place]:
                scores[place], origins[place], chosen[place] = total, start, found[1]
        if start + 1 == review:
            boundary = _meeting_point(scores, origins, committed, review)
            yield from _path(origins, chosen, committed, boundary)
            done, committed = boundary - committed, boundary
            review = min(length, review + 4 * longest)
            more = review + longest - committed + 1 - (len(scores) - done)
            scores = scores[done:] + [-math.inf] * more
            origins, chosen = origins[done:] + [0] * more, chosen[done:] + [0] * more


def _meeting_point(scores: list[float], origins: list[int], committed: int, first: int) -> int:
    """The last boundary shared by the best paths to all positions reached from ``first`` on."""
    live = {committed + place for place in range(first - committed, len(scores)) if scores[place] > -math.inf}
    while len(live) > 1:
        last = max(live)
        live.remove(last)
        live.add(origins[last - committed])
    return live.pop()


def _path(origins: list[int], chosen: list, first: int, last: int) -> list[int]:
    """The ids between two boundaries of a best path."""
    ids = []
    place = last
    while place > first:
        step = chosen[place - first]
        ids += reversed(step) if isinstance(step, tuple) else (step,)
        place = origins[place - first]
    return ids[::-1]


class Codec:
    """Encodes and decodes texts; decoding returns exactly what was encoded."""

    def __init__(self, content: bytes):
        self.vocabulary = Vocabulary(content)
        self._known: dict[str, list[int]] = {}
        # A space sign in the text itself is spelled in bytes, to tell it from a space.
        self._sign = [self.vocabulary.bytes[byte] for byte in SPACE.encode()]

    def encode(self, text: str) -> list[int]:
        """Ids of one text, which gets a leading space as the vocabulary expects."""
        if not text:
            return []
        ids: list[int] = []
        for number, part in enumerate((" " + text).split(SPACE)):
            if number:
                ids += self._sign
            for word in self.vocabulary.stretch.findall(part.replace(" ", SPACE)):
                ids += self._known.get(word) or self._encode_word(word)
        return ids

    def _encode_word(self, word: str) -> list[int]:
        """Encode the parts of a word that no piece connects, and remember them and the word."""
        pairs, start, ids = self.vocabulary.pairs, 0, []
        for end in [*(place for place, pair in enumerate(zip(word, word[1:]), 1) if pair not in pairs), len(word)]:
            part = word[start:end]
            ids += self._known.get(part) or self._remember(part, list(viterbi(self.vocabulary, part)))
            start = end
        return self._remember(word, ids)

    def _remember(self, text: str, ids: list[int]) -> list[int]:
        if len(text) <= 4 * self.vocabulary.longest:
            if len(self._known) >= MEMORY:
                self._known.clear()
            self._known[text] = ids
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text that :meth:`encode` got."""
        texts = self.vocabulary.texts
        parts = [texts[i] for i in ids]
        try:
            joined = "".join(parts)
        except TypeError:
            joined = b"".join(part if isinstance(part, bytes) else part.encode() for part in parts).decode("utf-8", "surrogatepass")
        return joined[1:]


@lru_cache(maxsize=1)
def shared_codec(content: bytes) -> Codec:
    """One codec per worker, so that later tasks find the words of earlier ones."""
    return Codec(content)


def _share(docs: DataFrame, model_file: str):
    """The vocabulary file's content, for workers that can't open it."""
    with open(model_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_and_verify(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns ``id_col, ids, exact``: the piece ids of every text, and whether they decode to it.

    An empty text has no ids and a null text has null ids.  Characters outside
    the vocabulary are spelled in bytes, so nothing is lost.
    """
    content = _share(docs, model_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(content.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                texts = part.column(1).to_pylist()
                ids = [None if text is None else codec.encode(text) for text in texts]
                exact = [text is None or codec.decode(found) == text for text, found in zip(texts, ids)]
                arrays = [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())]
                yield pa.RecordBatch.from_arrays(arrays, names=[id_col, "ids", "exact"])

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return source.mapInArrow(run, f"`{id_col}` long, ids array<int>, exact boolean")


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Returns ``id_col, text``: the texts that were encoded; null ids give a null text."""
    content = _share(encoded, model_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(content.value)
        for batch in batches:
            texts = [None if ids is None else codec.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    return encoded.select(F.col(id_col).cast("long"), ids_col).mapInArrow(run, f"`{id_col}` long, text string")
