"""Exact token counts, with very long texts encoded piece by piece."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters encoded at once, and by how much neighbouring chunks overlap at first.
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
# Different words whose counts a task remembers.
MEMORY = 1 << 19

# A space that doesn't stand alone between two visible characters.
_LOOSE_SPACE = re.compile(r" (?!\S)|(?<!\S) ")

# One encoded word: its offsets in the chunk and its token ids.
Word = tuple[int, int, tuple[int, ...]]


def _library_words(encode: Callable, text: str) -> list[Word]:
    """The text's words as the tokenizer splits it, with the tokens of each."""
    encoding = encode(text, add_special_tokens=False)
    words: list[Word] = []
    last = None
    for word, (start, end), token in zip(encoding.word_ids, encoding.offsets, encoding.ids):
        if word is not None and word == last:
            first, _, ids = words[-1]
            words[-1] = (first, end, (*ids, token))
        else:
            words.append((start, end, (token,)))
        last = word
    return words


def _common_word(left: list[Word], right: list[Word], shift: int, end: int) -> tuple[int, int] | None:
    """Index on both sides of a word after which the two encodings can be joined.

    The word and its successor must have the same place and the same tokens on
    both sides, and the left chunk must hold more text behind them.  Splitting
    into words only looks ahead, by less than a word, so from such a place on
    the right side continues exactly as the whole text would.
    """
    places = {(start + shift, stop + shift, ids): index for index, (start, stop, ids) in enumerate(right)}
    for index in range(len(left) - 3, 0, -1):
        match = places.get(left[index])
        if match and match + 1 < len(right) and left[index + 1][1] < end:
            start, stop, ids = right[match + 1]
            if left[index + 1] == (start + shift, stop + shift, ids):
                return index, match
        if left[index][1] <= shift:
            break
    return None


def count_long(encode: Callable, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Token count of a text of any length, holding the encoding of one chunk at a time.

    Chunks overlap, and neighbours are spliced at a word that both encode the
    same way.  Where they share none, as inside a very long word, the chunk on
    the left grows and the overlap with it.
    """
    total, start, end = 0, 0, min(chunk, len(text))
    words, first = _library_words(encode, text[:end]), 0
    while end < len(text):
        width = overlap
        while True:
            begin = max(start, end - width)
            stop = min(len(text), begin + max(chunk, 2 * width))
            ahead = _library_words(encode, text[begin:stop])
            joint = _common_word(words, ahead, begin - start, end - start)
            if joint:
                total += sum(len(ids) for _, _, ids in words[first : joint[0] + 1])
                words, first, start, end = ahead, joint[1] + 1, begin, stop
                break
            if begin == start:
                # The whole left chunk is inside the overlap: encode it together with what follows.
                end = min(len(text), end + max(chunk, end - start))
                words = _library_words(encode, text[start:end])
                if end == len(text):
                    break
            width *= 2
    return total + sum(len(ids) for _, _, ids in words[first:])


class Counter:
    """Counts tokens with one tokenizer file, which workers get by content."""

    def __init__(self, name: str, content: bytes):
        if name.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.count = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {}
        self.count = self._count

    def _count(self, texts: list[str]) -> list[int]:
        return [count_long(self._tokenizer.encode, text) if len(text) > CHUNK_CHARS else self._count_short(text) for text in texts]

    def _count_short(self, text: str) -> int:
        """Tokens start at single spaces and never run across them, so each word is encoded alone."""
        if _LOOSE_SPACE.search(text):
            return len(self._tokenizer.encode(text, add_special_tokens=False))
        known = self._known
        opening, *words = text.split(" ")
        new = [word for word in set(words) if word not in known]
        if new:
            if len(known) > MEMORY:
                known.clear()
                new = list(set(words))
            encoded = self._tokenizer.encode_batch_fast([" " + word for word in new], add_special_tokens=False)
            known.update(zip(new, map(len, encoded)))
        return len(self._tokenizer.encode(opening, add_special_tokens=False)) + sum(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def shared_counter(name: str, content: bytes) -> Counter:
    """One counter per worker, so that later tasks find the words of earlier ones."""
    return Counter(name, content)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``id_col, n_bytes, n_tokens`` per document, as the tokenizer's own library counts.

    ``tokenizer_file`` is a byte-level ``.json`` file or a ``.model`` file.  No
    begin, end or other special tokens are added; special strings inside a
    text count as the library reads them.  A null text counts as empty.
    """
    with open(tokenizer_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    name = os.path.basename(tokenizer_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(name, content.value)
        for batch in batches:
            counts = pa.array(counter.count(batch.column(2).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], names=[id_col, "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(F.col(id_col).cast("long"), F.octet_length(text).cast("long"), text.alias("text"))
    return source.mapInArrow(run, f"`{id_col}` long, n_bytes long, n_tokens long")
