"""Chromosome and sample names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a call-file field.
FIELD_WHITESPACE = " \t\r\n\f\u000b"

# Chromosomes left out of the imputation grid.
SEX_CHROMOSOMES = ("X", "Y")


def normalise_chromosome(c: Column | str) -> Column:
    """Remove every ``chr`` in any case: ``chr1`` -> ``1``, ``CHRX`` -> ``X``."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "(?i)chr", "")


def trim_field(c: Column) -> Column:
    """Strip surrounding white space, including a trailing carriage return."""
    return F.trim(c, F.lit(FIELD_WHITESPACE))


def file_name(path: Column | str) -> Column:
    """Last component of a slash-separated path."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"([^/]*)$", 1)


def sample_from_path(path: Column | str) -> Column:
    """Sample name: the file name without its last ``.suffix`` (``a.x.bed`` -> ``a.x``)."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")
