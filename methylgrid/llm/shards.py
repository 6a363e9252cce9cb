"""Split a table of texts into shards of equal size by sampled splitters."""

from __future__ import annotations

import json
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from methylgrid.config import materialize

# Bytes that a record takes besides its text.
OVERHEAD = 8
# Ranges that rows are put in order by: as few as this, more for larger tables, and never more than that.
LEAST_RANGES = 1024
RANGE_ROWS = 1_000_000
MOST_RANGES = 1 << 16
# Keys drawn for each range, and how many times its share a range may hold before it is subdivided.
DRAWS = 8
OVERFULL = 3

# Rows are put in this order: equal texts lie side by side, in the order of their ids.
_KEY = ["code", "id", "copy"]
_KEYS = "array<struct<code:long,id:long,copy:long>>"


def _range_of(splitters: list[tuple]) -> Column:
    """How many splitters aren't above a row's key, by binary search."""
    if not splitters:
        return F.lit(0)
    held = F.from_json(F.lit(json.dumps([dict(zip(_KEY, key)) for key in splitters])), _KEYS)
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    key = F.struct(*_KEY)

    def step(place: Column, size: Column) -> Column:
        fits = (place + size <= len(splitters)) & (F.get(held, place + size - 1) <= key)
        return F.when(fits, place + size).otherwise(place)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def _ordered(key: tuple) -> tuple:
    """A key as Spark orders it: null first."""
    return tuple((value is not None, value or 0) for value in key)


def _draw(rows: DataFrame, weight: Column, density: int, seed: int) -> list[tuple]:
    """Boundaries with ``1 / density`` of all weight between them, from keys drawn by weight.

    A hash of the key stands for chance, so a repeated task draws the same keys.
    """
    chance = F.pmod(F.xxhash64(*_KEY, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.select(*_KEY, F.floor(weight * (density * DRAWS) + chance).alias("times")).where("times > 0").collect()
    drawn.sort(key=lambda row: _ordered(row[:3]))
    ends = list(accumulate(row.times for row in drawn))
    marks = range(DRAWS, ends[-1] if ends else 0, DRAWS)
    return [tuple(drawn[bisect_right(ends, mark)][:3]) for mark in marks]


def shard_by_size(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards whose sizes in bytes are near equal.

    Returns ``id_col, size, text_crc32, shard, slot`` per row: its text's UTF-8
    bytes plus ``OVERHEAD``, the text's checksum, its shard and its place there,
    both from 0.  Rows are cut in the order of a hash of their text, then id, so a shard
    is at most one record larger or smaller than its share, copies of a text
    mostly share a shard, and the result doesn't depend on the partitioning.  A null text
    counts as an empty one; null ids come first among equal texts; repeated rows each have a
    slot.  An empty table gives an empty result; shards stay empty where there are too few rows.

    Keys drawn by size give splitters, and rows go to the ranges between them;
    a range that turns out overfull is subdivided by further draws.  Each range is then
    ordered by itself, and the totals of those before it place its rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(
        F.col(id_col).cast("long").alias("id"),
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("crc"),
        F.xxhash64(text).alias("code"),
        F.monotonically_increasing_id().alias("copy"),
    )
    rows = materialize(source)
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    # Half of the weight is size and half is the row itself, which bounds both in a range.
    weight = (F.col("size") / max(total, 1) + 1 / max(count, 1)) / 2
    ranges = min(MOST_RANGES, max(LEAST_RANGES, count // RANGE_ROWS))

    splitters = _draw(rows, weight, ranges, 0)
    for attempt in range(1, 20):
        placed = rows.withColumn("range", _range_of(splitters))
        filled = {row[0]: row[1:] for row in placed.groupBy("range").agg(F.count("*"), F.sum("size"), F.sum(weight)).collect()}
        overfull = [number for number, (held, _, share) in filled.items() if held > 1 and share * ranges > OVERFULL]
        more = _draw(placed.where(F.col("range").isin(overfull)), weight, ranges << attempt, attempt) if overfull else []
        if set(more) <= set(splitters):
            break
        splitters = sorted({*splitters, *more}, key=_ordered)

    numbers = range(len(splitters) + 1)
    before = [[0, *accumulate(filled.get(number, (0, 0))[part] for number in numbers)] for part in (0, 1)]
    earlier = [F.get(F.from_json(F.lit(json.dumps(sums)), "array<long>"), F.col("range")) for sums in before]
    in_range = Window.partitionBy("range").orderBy(*_KEY)
    so_far = F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = placed.select("id", "size", "crc", (earlier[0] + F.row_number().over(in_range)).alias("place"), (earlier[1] + so_far).alias("end"))
    # A row belongs where its middle byte lies.
    shard = F.expr(f"(2 * end - size) * {shards} div {2 * max(total, 1)}")
    numbered = materialize(numbered.withColumn("shard", shard.cast("int")))
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("place") - F.col("first")).alias("slot")
    )
