"""Previous and next row within an ordered partition, without one task per partition.

``lag``/``lead`` over ``Window.partitionBy(sample)`` would send a whole sample,
which may be a third of all rows, to one task.  Rows are instead cut into
buckets of the integer order key; ``lag``/``lead`` run inside a bucket, and the
first and last row of every non-empty bucket (the rows without a previous or
next row inside it) form a small summary table.  A
window over that summary (one row per bucket) yields, for every bucket, the
last row of the nearest earlier bucket and the first row of the nearest later
one, which are joined back as the carry-in for each bucket's edge rows.  The
result is exact for any gap between rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from methylgrid.config import store
from methylgrid.functions.joins import join_measured

# Order-key values per bucket: a bucket holds at most this many sites of a sample.
DEFAULT_BUCKET_BITS = 14


def with_previous_next(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    carry_cols: Sequence[str],
    prev_name: str = "prev",
    next_name: str = "next",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add struct columns with the previous and next row's ``order_col`` and ``carry_cols``.

    The struct fields are ``key`` (the order value) and the carried columns.
    A struct is null where there is no such row in the partition.  ``order_col``
    holds no nulls.  Rows are stored once they are linked inside their buckets.
    """
    partition_cols = list(partition_cols)
    record = F.struct(F.col(order_col).alias("key"), *[F.col(c) for c in carry_cols])
    w = Window.partitionBy(*partition_cols, "_bkt").orderBy(order_col)

    def beside(step: Callable[[str], Column]) -> Column:
        # Column by column: a struct would be shuffled beside the columns that it repeats.
        key = step(order_col).over(w)
        return F.when(key.isNotNull(), F.struct(key.alias("key"), *[step(c).over(w).alias(c) for c in carry_cols]))

    d = df.withColumn("_bkt", F.shiftright(F.col(order_col), bucket_bits))
    d = store(d.select("*", beside(F.lag).alias("_prev"), beside(F.lead).alias("_next")))

    # A bucket's first row has no previous row inside it, its last no next one;
    # only those (at most two per bucket) reach the summary aggregation.
    keys = [*partition_cols, "_bkt"]
    edge_rows = d.where(F.col("_prev").isNull() | F.col("_next").isNull())
    edges = edge_rows.groupBy(*keys).agg(
        F.max(F.when(F.col("_prev").isNull(), record)).alias("_first"),
        F.max(F.when(F.col("_next").isNull(), record)).alias("_last"),
    )
    ws = Window.partitionBy(*partition_cols).orderBy("_bkt")
    carry = edges.select(
        *partition_cols,
        "_bkt",
        F.lag("_last").over(ws).alias("_carry_prev"),
        F.lead("_first").over(ws).alias("_carry_next"),
    )
    d = join_measured(d, carry, [*partition_cols, "_bkt"], "left")
    return d.select(
        *[c for c in df.columns],
        F.coalesce("_prev", "_carry_prev").alias(prev_name),
        F.coalesce("_next", "_carry_next").alias(next_name),
    )
