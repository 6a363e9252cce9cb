"""Joins of very large tables with small ones whose size is measured first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.config import materialize

# A side table of more rows is joined by shuffling both sides.
MAX_BROADCAST_ROWS = 1_000_000


def join_measured(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner", most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join without shuffling ``big`` as long as ``small`` has few rows (``most``).

    The small side is computed and counted first, since an estimate made
    before it ran would often send the large side through a shuffle.
    """
    small = materialize(small)
    return big.join(F.broadcast(small) if small.count() <= most else small, on, how)
