"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from methylgrid.config import materialize
from methylgrid.llm.components import connected_components

BITS = 64
HASH_SEED = 42
# Shingles counted at once, which bounds the memory of a very long text.
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The majority bits over the hashes of all word shingles, as a signed 64-bit number.

    A text with fewer words than a shingle counts as one shingle; a text
    without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), "<u8", len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[start : start + BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``id_col, fingerprint`` per document; ids are integers or structs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=[id_col, "fingerprint"])

    kind = docs.select(id_col).schema[0].dataType
    kind = kind.simpleString() if isinstance(kind, StructType) else "long"
    source = docs.select(F.col(id_col).cast(kind), F.col(text_col).cast("string"))
    return source.mapInArrow(run, f"`{id_col}` {kind}, fingerprint long")


def distance(a: str | Column, b: str | Column) -> Column:
    """Number of differing bits of two fingerprints."""
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def near_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints that differ in at most ``max_bits`` bits.

    Every fingerprint is sent to each value within half the distance.  Two
    fingerprints within ``max_bits`` of each other meet at one of these
    values, and since only fingerprints near a value go there, no value
    gathers more of them than such a ball holds (65 for a distance of 2).
    """
    half = (max_bits + 1) // 2
    flips = [sum(1 << bit for bit in bits) for size in range(half + 1) for bits in combinations(range(BITS), size)]
    signed = [flip - (1 << BITS) if flip >> (BITS - 1) else flip for flip in flips]
    variants = distinct.select("fingerprint", F.explode(F.lit(signed)).alias("flip")).select(
        F.col("fingerprint").alias("a"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")
    )
    later = Window.partitionBy("variant").orderBy("a").rowsBetween(1, Window.unboundedFollowing)
    met = variants.select("a", F.collect_list("a").over(later).alias("others")).where(F.size("others") > 0)
    return met.select("a", F.explode("others").alias("b")).where(distance("a", "b") <= max_bits).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row ``id_col, fingerprint, component_id`` per document.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``max_bits`` differing bits, the document's own included.  Null and
    empty texts share fingerprint zero and link like any other; repeated rows
    are each returned.  Copies meet in one row of distinct fingerprints before
    any search, so a large group of copies costs no more than a single text.
    """
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    groups = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(near_pairs(groups.select("fingerprint"), max_bits))
    placed = groups.join(roots, groups.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = placed.join(named, "root").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")
