"""Exact nearest-rank quantiles per group, without sorting a group in one task.

The quantile of ``n`` values at ``q`` is the value at 0-based index
``round((n - 1) * q)`` of the ascending order, an exact half rounding up.
Spark's ``percentile`` gathers each group's values in one buffer and
``percentile_disc`` uses another rank rule.  Here a mergeable sketch first
brackets the wanted rank between two values; then one exact pass counts what
lies below the bracket and ranks only the distinct values inside it.  Both
passes are partial aggregations, so one group may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from methylgrid.config import store
from methylgrid.functions.joins import join_measured

# Sketched ranks are off by at most this share of a group's rows.
SKETCH_ERROR = 1e-4
# Groups up to this size are ranked whole.
SMALL_GROUP = 20_000


def rank_index(n_col: str, q: float) -> Column:
    """``round((n - 1) * q)`` in exact decimal arithmetic, halves rounding up."""
    frac = Fraction(str(q))
    num, den = frac.numerator, frac.denominator
    return F.expr(f"cast((({n_col} - 1) * {2 * num} + {den}) div {2 * den} as bigint)")


def nearest_rank_quantile(df: DataFrame, group_cols: Sequence[str], value_col: str, q: float) -> DataFrame:
    """Per group: ``n`` (non-null values) and the exact nearest-rank quantile.

    Groups without a non-null value get no row.  Returns columns
    ``*group_cols, n, value``.  ``df`` is read twice, so pass a materialised
    table.
    """
    keys = list(group_cols)
    values = df.select(*keys, F.col(value_col).alias("_v")).where("_v is not null")
    around = [min(max(q + side * 4 * SKETCH_ERROR, 0.0), 1.0) for side in (-1, 1)]
    sketched = F.percentile_approx("_v", around, int(1 / SKETCH_ERROR))
    counted = values.groupBy(*keys).agg(F.count("*").alias("n"), F.min("_v").alias("_least"), F.max("_v").alias("_most"), sketched.alias("_s"))
    whole = F.col("n") <= SMALL_GROUP
    low, high = F.when(whole, F.col("_least")).otherwise(F.col("_s")[0]), F.when(whole, F.col("_most")).otherwise(F.col("_s")[1])
    found = _ranked(values, counted.select(*keys, "n", low.alias("_low"), high.alias("_high")), keys, q)
    # The sketch's bound makes a miss all but impossible; such a group would be ranked whole.
    missed = found.where("value is null").select(*keys)
    if missed.isEmpty():
        return found
    again = counted.join(missed, keys, "left_semi").select(*keys, "n", F.col("_least").alias("_low"), F.col("_most").alias("_high"))
    return store(found.where("value is not null").unionByName(_ranked(values, again, keys, q)))


def _ranked(values: DataFrame, brackets: DataFrame, keys: list[str], q: float) -> DataFrame:
    """Per group of ``brackets``: the value of the wanted rank, or null if it lies outside the bracket."""
    side = F.when(F.col("_v") < F.col("_low"), -1).when(F.col("_v") > F.col("_high"), 1).otherwise(0)
    sided = join_measured(values, brackets, keys).select(*keys, "n", "_v", side.alias("_side"))
    # All values on one side of the bracket count as one.
    counts = sided.groupBy(*keys, "n", "_side", F.when(F.col("_side") == 0, F.col("_v")).alias("_place")).agg(F.count("*").alias("_count"))
    in_order = Window.partitionBy(*keys).orderBy("_side", "_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counts.withColumn("_so_far", F.sum("_count").over(in_order))
    wanted = (F.col("_so_far") > rank_index("n", q)) & (F.col("_so_far") - F.col("_count") <= rank_index("n", q))
    # One row per group: kept, so later plans read it instead of ranking again.
    return store(reached.groupBy(*keys, "n").agg(F.max(F.when(wanted, F.col("_place"))).alias("value")))


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    qs: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group and ``q``: a value whose rank is within ``n / accuracy`` of the target.

    Uses Spark's mergeable quantile sketch, so the cost is one partial
    aggregation with bounded memory per group.
    """
    group_cols = list(group_cols)
    arr = F.percentile_approx(F.col(value_col), list(qs), accuracy).alias("_vals")
    agg = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(arr)
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(
        *group_cols, F.explode(F.arrays_zip(qarr.alias("q"), F.col("_vals").alias("value"))).alias("_z")
    ).select(*group_cols, F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))
