"""Distance bins used by the correlation profile and the model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _round_up(d: Column, step: int) -> Column:
    """Round a positive integer up to a multiple of ``step``."""
    return (F.floor((d - 1) / step) + 1).cast("long") * step


def distance_bin(d: Column | str) -> Column:
    """Bin a neighbour distance.

    Up to 200 a distance is its own bin; 201-500 round up to a multiple of 10;
    501-2000 round up to a multiple of 100; anything further is -1.  Null
    stays null.  So 201 -> 210, 211 -> 220, 501 -> 600, 2001 -> -1.
    """
    d = F.col(d) if isinstance(d, str) else d
    return (
        F.when(d.isNull(), F.lit(None).cast("long"))
        .when(d <= 200, d.cast("long"))
        .when(d <= 500, _round_up(d, 10))
        .when(d <= 2000, _round_up(d, 100))
        .otherwise(F.lit(-1).cast("long"))
    )


def gap_range(g: Column | str) -> Column:
    """Label a distance with the range of its bin: 1-200, 201-500, 501-2000 or >2000."""
    g = F.col(g) if isinstance(g, str) else g
    return (
        F.when(g <= 200, "1-200")
        .when(g <= 500, "201-500")
        .when(g <= 2000, "501-2000")
        .otherwise(">2000")
    )
