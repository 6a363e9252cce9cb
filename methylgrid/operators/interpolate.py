"""Distance gate and distance-weighted interpolation of missing sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.operators.grid import interpolation_formula

RESULT_COLUMNS = ["sample_id", "chr", "start", "end", "strand", "sample", "avg"]

# Provenance label of a filled value.
IMPUTED = "imputed"


def within_distance(neighbours: DataFrame, max_distance: int) -> DataFrame:
    """Keep rows with both neighbour distances at most ``max_distance``.

    A null distance fails; observed rows (distance 0) always pass.  A
    ``max_distance`` of 0 or less turns the gate off.
    """
    if max_distance <= 0:
        return neighbours
    return neighbours.where(
        (F.col("b_dist") <= max_distance) & (F.col("f_dist") <= max_distance)
    )


def provenance(observed: Column) -> Column:
    """``sample`` column: the sample id on observed rows, ``imputed`` on filled ones."""
    return F.when(observed, F.col("sample_id")).otherwise(F.lit(IMPUTED))


def interpolate(neighbours: DataFrame, max_distance: int) -> DataFrame:
    """Fill null ``avg`` values from the neighbours, weighting each by the other's distance.

    Returns the result columns ``sample_id, chr, start, end, strand, sample,
    avg``.  Rows lacking a neighbour keep a null ``avg`` (only possible with
    the gate off).
    """
    gated = within_distance(neighbours, max_distance)
    observed = F.col("avg").isNotNull()
    return gated.select(
        "sample_id",
        "chr",
        "start",
        "end",
        "strand",
        provenance(observed).alias("sample"),
        F.coalesce(F.col("avg"), interpolation_formula()).alias("avg"),
    )


def interpolation_audit(neighbours: DataFrame, max_distance: int) -> DataFrame:
    """Filled sites of a gated run with the neighbours and distances behind each value."""
    gated = within_distance(neighbours, max_distance).where(F.col("avg").isNull())
    return gated.select(
        "sample_id",
        "chr",
        "start",
        "b_dist",
        "f_dist",
        "b_meth",
        "f_meth",
        interpolation_formula().alias("avg"),
    )
