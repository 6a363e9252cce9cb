"""Landed call-file lines: current deliveries, call-file selection, parsing and quarantine.

Call files land as rows of text, one per line, tagged with the file's path and
the time its delivery arrived (``bed_lines``).  A path may be delivered again;
the latest delivery is the current file.  A loader retry may have written rows
twice.  Nothing here reads a whole file in one task: selection is a filter, the
current delivery is a per-path maximum joined back, and parsing is a
projection of built-in string expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from methylgrid.config import CALL_FOLDER, materialize
from methylgrid.functions.joins import join_measured
from methylgrid.functions.names import normalise_chromosome, sample_from_path, trim_field

LINE_COLUMNS = ["file_path", "line_no", "line", "arrived_at"]

CALL_COLUMNS = [
    "sample_id",
    "chr",
    "start",
    "end",
    "strand",
    "coverage",
    "percent",
    "file_path",
    "line_no",
]

# Minimum number of tab-separated fields of a call line (bedMethyl layout).
MIN_FIELDS = 11

# A valid call line, as one pattern: at least 11 tab-separated fields; fields
# 2, 3 and 10 non-negative integers and field 11 empty or a non-negative decimal,
# each allowed surrounding white space.
# No part can begin with what may end the part before it, so the quantifiers are possessive and nothing is tried twice.
_WS = r"[ \r\n\f\x0B]*+"
_INT = _WS + r"[0-9]++" + _WS
_DEC = _WS + r"(?:[0-9]++(?:\.[0-9]++)?+)?+" + _WS
VALID_LINE = r"^[^\t]*+\t" + _INT + r"\t" + _INT + r"\t[^\t]*+" * 6 + r"\t" + _INT + r"\t" + _DEC + r"(?:\t|\z)"
# The fields that hold numbers; an empty percentage is null.
_NUMBERS = ((2, "_start", "bigint"), (3, "_end", "bigint"), (10, "_coverage", "bigint"), (11, "_percent", "double"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed lines table (``file_path, line_no, line, arrived_at``)."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_call_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.bed`` files that lie directly in a folder as landed lines.

    ``folder`` is a full path with its file system.  Only a line feed ends a line.  Large files are read in several splits, so
    lines are numbered by their place in the split plus the lines of the
    file's earlier splits.  As in every Spark reader, empty files and names
    that begin with ``_`` or ``.`` don't count.
    """
    # Readers report paths as URLs, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    # The recursive lookup keeps Spark from taking sub-folders like ``run=1`` for partitions.
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.bed").option("recursiveFileLookup", True)
    lines = reader.text(folder).where(is_call_file(path, folder)).select(
        path.alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )
    splits = lines.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count("*").alias("n_lines"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "split", (F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = join_measured(lines, offsets, ["file_path", "split"])
    return numbered.select("file_path", (F.col("place") + F.col("shift")).alias("line_no"), "line", "arrived_at")


def is_call_file(path: Column, folder: str = CALL_FOLDER) -> Column:
    """A call file sits directly in ``folder`` and its name ends in ``.bed``."""
    prefix = folder.rstrip("/") + "/"
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    return path.startswith(prefix) & path.endswith(".bed") & ~rest.contains("/")


def call_file_lines(lines: DataFrame, folder: str = CALL_FOLDER) -> DataFrame:
    """Rows of call files only; the path tests reach the Parquet reader as filters."""
    return lines.where(is_call_file(F.col("file_path"), folder))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """One row per path: the arrival time of its latest delivery."""
    return lines.groupBy("file_path").agg(F.max("arrived_at").alias("arrived_at"))


def current_lines(lines: DataFrame) -> DataFrame:
    """Rows of each path's latest delivery, repeated rows included."""
    return join_measured(lines, latest_deliveries(lines), ["file_path", "arrived_at"], "left_semi")


def current_call_lines(lines: DataFrame, folder: str = CALL_FOLDER) -> DataFrame:
    """Current deliveries of call files, with ``sample_id``.

    The sample name is derived once per file on the small table of latest
    deliveries and joined on, not parsed from every line's path.
    """
    calls = call_file_lines(lines, folder)
    latest = latest_deliveries(calls).withColumn("sample_id", sample_from_path("file_path"))
    return join_measured(calls, latest, ["file_path", "arrived_at"])


def select_call_files(
    lines: DataFrame, pattern: str | None = None, folder: str = CALL_FOLDER
) -> DataFrame:
    """Call files of a run, optionally narrowed by comma-separated regular expressions.

    A file is kept when any expression is found anywhere in its whole path.
    Returns ``file_path, sample_id, arrived_at, n_lines`` (distinct line
    numbers of the current delivery, line 1 included).  Raises ``ValueError``
    when nothing matches.
    """
    calls = call_file_lines(lines, folder)
    if pattern:
        expressions = [p for p in pattern.split(",") if p]
        for p in expressions:
            re.compile(p)
        calls = calls.where(F.col("file_path").rlike("|".join(f"(?:{p})" for p in expressions)))
    current = current_lines(calls)
    files = current.groupBy("file_path", "arrived_at").agg(
        F.count_distinct("line_no").alias("n_lines")
    ).select(
        "file_path", sample_from_path("file_path").alias("sample_id"), "arrived_at", "n_lines"
    )
    if files.limit(1).count() == 0:
        raise ValueError(f"no call file matches pattern {pattern!r} in {folder}")
    return files


def _field(fields: Column, i: int) -> Column:
    """1-based field ``i`` of a split line, trimmed; null when absent."""
    return trim_field(F.try_element_at(fields, F.lit(i)))


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line on tabs and derive the typed fields and the reject reason.

    Adds ``n_fields, reason, raw_chr, chr, start, end, strand, coverage,
    percent``; ``reason`` is null for a valid line, else ``too_few_fields``
    or ``bad_number``.  Validity is one pattern match and each line is split
    once, so the expressions stay small enough for generated code.  An integer
    that 64 bits can't hold is a ``bad_number``.
    """
    ok = lines.select(*lines.columns, F.col("line").rlike(VALID_LINE).alias("_ok"), F.split("line", "\t", -1).alias("_f"))
    fields = ok.select(
        *lines.columns,
        "_ok",
        F.size("_f").alias("n_fields"),
        *[_field(F.col("_f"), i).alias(f"_f{i}") for i in (1, 6)],
        # Casts leave white space around a number out of account.
        *[F.when(F.col("_ok"), F.try_element_at("_f", F.lit(i)).try_cast(kind)).alias(name) for i, name, kind in _NUMBERS],
    )
    valid = F.col("_ok") & F.col("_start").isNotNull() & F.col("_end").isNotNull() & F.col("_coverage").isNotNull()
    return fields.select(
        *lines.columns,
        "n_fields",
        F.when(valid, F.lit(None).cast("string"))
        .when(F.col("n_fields") < MIN_FIELDS, "too_few_fields")
        .otherwise("bad_number")
        .alias("reason"),
        F.col("_f1").alias("raw_chr"),
        normalise_chromosome(F.col("_f1")).alias("chr"),
        F.when(valid, F.col("_start")).alias("start"),
        F.when(valid, F.col("_end")).alias("end"),
        F.col("_f6").alias("strand"),
        F.when(valid, F.col("_coverage")).alias("coverage"),
        F.when(valid, F.col("_percent")).alias("percent"),
    )


def data_lines(current: DataFrame, skip_first: bool = True) -> DataFrame:
    """Lines that may hold calls: all, or all but the first, which is then taken for a header."""
    return current.where(F.col("line_no") != 1) if skip_first else current


def keep_last_repeat(calls: DataFrame, extra_keys: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """When a file repeats ``(chr, start, strand)``, keep only its greatest line number.

    A per-key ``max_by`` over fixed-width values, so the aggregation is
    hash-based and partial: repeats and copies collapse before the shuffle.
    A sample has one call file, so ``file_path`` only rides along as a key for
    those who need it.  ``extra_keys`` (such as ``arrived_at``) keep deliveries apart.
    """
    keys = ["sample_id", *extra_keys, "chr", "start", "strand"]
    return calls.groupBy(*keys).agg(
        F.max("line_no").alias("line_no"),
        F.max_by("end", "line_no").alias("end"),
        F.max_by("coverage", "line_no").alias("coverage"),
        F.max_by("percent", "line_no").alias("percent"),
    )


def valid_calls(lines: DataFrame, extra_keys: tuple[str, ...] = ("file_path",), skip_first: bool = True) -> DataFrame:
    """Valid data lines of the given rows, after the repeat rule."""
    return calls_of(with_fields(data_lines(lines, skip_first)), extra_keys)


def calls_of(parsed: DataFrame, extra_keys: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """The calls among parsed lines, after the repeat rule."""
    return keep_last_repeat(parsed.where(F.col("reason").isNull()), extra_keys)


def rejects_of(parsed: DataFrame) -> DataFrame:
    """The lines among parsed ones that are no valid call; repeated identical rows give one row."""
    bad = parsed.where(F.col("reason").isNotNull())
    return bad.select("file_path", "line_no", "sample_id", "reason", "line").dropDuplicates(["file_path", "line_no"])


def parsed_lines(lines: DataFrame, folder: str = CALL_FOLDER, skip_first: bool = True) -> DataFrame:
    """Every data line of the current call files with its typed fields, or the reason why it has none."""
    return with_fields(data_lines(current_call_lines(lines, folder), skip_first))


def stage_parsed(parsed: DataFrame, path: str) -> DataFrame:
    """Store parsed lines once for all readers; the text is kept of rejected lines only."""
    text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    parsed.select("reason", text, *CALL_COLUMNS).write.option("compression", "zstd").parquet(path)
    return parsed.sparkSession.read.parquet(path)


def parse_calls(lines: DataFrame, folder: str = CALL_FOLDER, skip_first: bool = True) -> DataFrame:
    """Typed per-sample calls of the current call files, one row per valid line.

    Columns ``sample_id, chr, start, end, strand, coverage, percent, file_path,
    line_no``; key ``(sample_id, chr, start, strand)``.
    """
    return calls_of(parsed_lines(lines, folder, skip_first)).select(*CALL_COLUMNS)


def quarantine_bad_lines(lines: DataFrame, folder: str = CALL_FOLDER, skip_first: bool = True) -> DataFrame:
    """Every data line of a current call file that is not a valid call.

    Columns ``file_path, line_no, sample_id, reason, line`` (the stored text,
    untrimmed).  Repeated identical rows give one row.
    """
    return rejects_of(parsed_lines(lines, folder, skip_first))


def call_paths(lines: DataFrame, folder: str = CALL_FOLDER) -> DataFrame:
    """Distinct paths of call files, kept, so that what follows from a path isn't derived from every line."""
    return materialize(call_file_lines(lines, folder).select("file_path").distinct())


def sample_ids(lines: DataFrame, folder: str = CALL_FOLDER) -> DataFrame:
    """Distinct samples of the current call files (one per call file)."""
    return call_paths(lines, folder).select(sample_from_path("file_path").alias("sample_id")).distinct()
