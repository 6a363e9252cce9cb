"""Running totals over an ordered integer key, computed block by block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Key values per block: a block holds at most this many distinct keys.
RUNNING_BLOCK_BITS = 16


def running_count(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    count_col: str,
    out_col: str,
    block_bits: int = RUNNING_BLOCK_BITS,
) -> DataFrame:
    """Add ``out_col``: the sum of ``count_col`` over rows of the group with key <= this key.

    ``df`` holds one row per (group, non-negative integer key).  A window runs
    inside each block of keys and a second one over the per-block totals, so
    no window sees more than one block or one row per block.
    """
    group_cols = list(group_cols)
    d = df.withColumn("_blk", F.shiftright(F.col(key_col), block_bits))
    inside = F.sum(count_col).over(
        Window.partitionBy(*group_cols, "_blk")
        .orderBy(key_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumn("_in", inside)
    totals = d.groupBy(*group_cols, "_blk").agg(F.sum(count_col).alias("_t"))
    before = F.sum("_t").over(
        Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(*group_cols, "_blk", F.coalesce(before, F.lit(0)).alias("_off"))
    return d.join(offsets, [*group_cols, "_blk"]).select(
        *df.columns, (F.col("_in") + F.col("_off")).cast("long").alias(out_col)
    )
