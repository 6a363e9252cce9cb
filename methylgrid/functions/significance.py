"""P-values of Welch's t-test and their adjustment for many tests."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Distinct p-values ranked by one task at once.
RANK_BLOCK = 100_000


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The continued fraction of the incomplete beta function, evaluated from the front."""
    tiny = 1e-300
    c = np.ones_like(x)
    d = 1 / np.where(np.abs(1 - (a + b) * x / (a + 1)) < tiny, tiny, 1 - (a + b) * x / (a + 1))
    value = d.copy()
    for m in range(1, 500):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        before = value
        for term in (even, odd):
            d = 1 + term * d
            d = 1 / np.where(np.abs(d) < tiny, tiny, d)
            c = 1 + term / c
            c = np.where(np.abs(c) < tiny, tiny, c)
            value = value * c * d
        if np.all(np.abs(value - before) <= 1e-15 * np.abs(value)):
            break
    return value


def two_sided_t(t: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Probability that Student's t with these degrees of freedom is at least as far from 0."""
    a, b = freedom / 2, np.full_like(freedom, 0.5)
    # Both shares come from t itself, so neither is lost to rounding near 0 or 1.
    x, rest = freedom / (freedom + t * t), t * t / (freedom + t * t)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    with np.errstate(divide="ignore"):
        front = np.exp(log_gamma(a + b) - log_gamma(a) - math.lgamma(0.5) + a * np.log(x) + b * np.log(rest))
    low = x < (a + 1) / (a + b + 2)
    fraction = _beta_fraction(np.where(low, a, b), np.where(low, b, a), np.where(low, x, rest))
    part = front * fraction / np.where(low, a, b)
    return np.clip(np.where(low, part, 1 - part), 0, 1)


@F.pandas_udf(DoubleType())
def _t_probability(t: pd.Series, freedom: pd.Series) -> pd.Series:
    found = np.full(len(t), np.nan)
    known = (t.notna() & freedom.notna()).to_numpy()
    if known.any():
        found[known] = two_sided_t(t.to_numpy(float)[known], freedom.to_numpy(float)[known])
    return pd.Series(found).astype(object).where(known, None)


def welch_p_value(n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column) -> Column:
    """Two-sided p-value for equal means of two groups with unequal variances; null where it isn't defined."""
    part_a, part_b = var_a / n_a, var_b / n_b
    spread = part_a + part_b
    t = F.try_divide(mean_a - mean_b, F.sqrt(spread))
    weights = F.try_divide(part_a * part_a, n_a - 1) + F.try_divide(part_b * part_b, n_b - 1)
    return _t_probability(t, F.try_divide(spread * spread, weights))


def adjust_p_values(tests: DataFrame, p_col: str = "p_value", q_col: str = "q_value") -> DataFrame:
    """Add the Benjamini-Hochberg adjusted p-value; null p-values don't count as tests.

    Distinct p-values are cut into ranges of similar size.  Ranks and minima
    run inside a range, and a table with one row per range links them, so no
    task sorts all tests.
    """
    counts = tests.where(F.col(p_col).isNotNull()).groupBy(F.col(p_col).alias("p")).agg(F.count("*").alias("times"))
    total, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    ranges = distinct // RANK_BLOCK + 1
    cuts = counts.approxQuantile("p", [i / ranges for i in range(1, ranges)], 0.25 / ranges) if ranges > 1 else []
    splits = [-math.inf, *sorted({*cuts, 1.0}), math.inf]  # at least one inner cut is required
    placed = Bucketizer(splits=splits, inputCol="p", outputCol="range").transform(counts)

    upto = Window.partitionBy("range").orderBy("p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = Window.partitionBy("range").orderBy("p").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("range").rowsBetween(1, Window.unboundedFollowing)
    sizes = placed.groupBy("range").agg(F.sum("times").alias("size"))
    offsets = sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    scaled = placed.join(offsets, "range").select(
        "range", "p", (F.col("p") * total / (F.col("offset") + F.sum("times").over(upto))).alias("scaled")
    )
    lows = scaled.groupBy("range").agg(F.min("scaled").alias("low"))
    later = lows.select("range", F.min("low").over(after).alias("later"))
    adjusted = scaled.join(later, "range").select("p", F.least(F.min("scaled").over(onward), "later").alias(q_col))
    return tests.join(adjusted, tests[p_col] == adjusted.p, "left").drop("p")
