"""Jobs over the landed call-file lines: selection, parsing, quarantine and delivery tracking.

Each job takes the session and the folder holding the input tables and
returns a DataFrame; jobs with side effects (tables written) perform them
before returning.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from methylgrid import config
from methylgrid.functions.names import sample_from_path
from methylgrid.plans.cohort import table_path
from methylgrid.sources import landing, tables

# The moment before which a stored result is taken to have been computed.
DEFAULT_SINCE = datetime(2026, 3, 1, tzinfo=timezone.utc)

# Calls that one task sorts at once when their spellings are compared.
CALLS_PER_TASK = 500_000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.read_lines(spark, table_path(tables_dir, "bed_lines"))


def parse_calls(spark: SparkSession, tables_dir: str, folder: str = config.CALL_FOLDER) -> DataFrame:
    """Typed per-sample calls of the current call files, chromosome names normalised."""
    return landing.parse_calls(_lines(spark, tables_dir), folder)


def select_call_files(
    spark: SparkSession,
    tables_dir: str,
    pattern: str | None = r"LAB1,rep\d",
    folder: str = config.CALL_FOLDER,
) -> DataFrame:
    """Current call files whose path matches any of the comma-separated expressions."""
    return landing.select_call_files(_lines(spark, tables_dir), pattern, folder)


def store_quarantine(rejects: DataFrame, samples: DataFrame, path: str) -> DataFrame:
    """Keep the unreadable lines of the given samples' call files as a table, and return it."""
    tables.replace_samples(rejects, path, samples)
    return tables.read_table(rejects.sparkSession, path, tables.QUARANTINE_SCHEMA)


def quarantine_bad_lines(
    spark: SparkSession, tables_dir: str, path: str | None = None, folder: str = config.CALL_FOLDER
) -> DataFrame:
    """Write lines of current call files that cannot be read as calls to a table, with the reason."""
    path = path or config.fresh_path(spark, "quarantine")
    lines = _lines(spark, tables_dir)
    return store_quarantine(landing.quarantine_bad_lines(lines, folder), landing.sample_ids(lines, folder), path)


def ingest_call_files(
    spark: SparkSession,
    tables_dir: str,
    calls_path: str | None = None,
    quarantine_path: str | None = None,
    folder: str = config.CALL_FOLDER,
) -> DataFrame:
    """Load every current call file into a sample-partitioned calls table.

    Valid calls and rejected lines of every current call file replace what the
    two tables held of its sample.  By default each source has tables of its
    own.  Returns the calls table as stored.
    """
    base = config.source_folder(spark, "ingest", table_path(tables_dir, "bed_lines"))
    calls_path = calls_path or f"{base}/calls"
    lines = _lines(spark, tables_dir)
    samples = landing.sample_ids(lines, folder)
    parsed = landing.stage_parsed(landing.parsed_lines(lines, folder), config.fresh_path(spark, "parsed-lines"))
    tables.replace_samples(landing.calls_of(parsed).select(*landing.CALL_COLUMNS), calls_path, samples)
    store_quarantine(landing.rejects_of(parsed), samples, quarantine_path or f"{base}/quarantine")
    return tables.read_table(spark, calls_path, tables.CALLS_SCHEMA)


def last_spellings(calls: DataFrame, n_lines: int) -> DataFrame:
    """``sample_id, chr, raw_chr`` of every call, a repeated call counting as its greatest ``line_no``.

    An aggregate that holds strings sorts its rows, so every task gets a bounded number of them, however many there are.
    """
    keys = ["sample_id", "chr", "start", "strand"]
    dealt = calls.select(*keys, "raw_chr", "line_no").repartition(n_lines // CALLS_PER_TASK + 1, "sample_id", "chr", "start")
    return dealt.groupBy(*keys).agg(F.max_by("raw_chr", "line_no").alias("raw_chr")).select("sample_id", "chr", "raw_chr")


def normalise_chromosomes(spark: SparkSession, tables_dir: str, folder: str = config.CALL_FOLDER) -> DataFrame:
    """How raw chromosome spellings of valid calls map to catalogue names, with counts."""
    lines = _lines(spark, tables_dir)
    current = landing.current_call_lines(lines, folder)
    parsed = landing.with_fields(landing.data_lines(current)).where(F.col("reason").isNull())
    winners = last_spellings(parsed, lines.count())
    return winners.groupBy("raw_chr").agg(
        F.first("chr").alias("chr"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("sample_id").alias("n_samples"),
    )


def file_format_profile(spark: SparkSession, tables_dir: str, folder: str = config.CALL_FOLDER) -> DataFrame:
    """Per current call file: first-line kind, field-count classes and carriage returns."""
    current = landing.current_call_lines(_lines(spark, tables_dir), folder)
    n_fields = F.size(F.split("line", "\t", -1))
    kind = F.when(F.col("line").startswith("track"), 1).when(F.col("line").startswith("#"), 2).otherwise(3)
    per_line = current.groupBy("file_path", "line_no").agg(
        F.max(F.when(F.col("line_no") == 1, kind)).alias("_kind"),
        F.max(n_fields).alias("_nf"),
        F.max(F.col("line").endswith("\r").cast("int")).alias("_cr"),
    )
    body = F.col("line_no") != 1
    profile = per_line.groupBy("file_path").agg(
        F.max("_kind").alias("_kind"),
        F.sum(body.cast("long")).alias("n_data_lines"),
        F.sum((body & (F.col("_nf") == 11)).cast("long")).alias("n_fields_11"),
        F.sum((body & (F.col("_nf") == 18)).cast("long")).alias("n_fields_18"),
        F.sum((body & ~F.col("_nf").isin(11, 18)).cast("long")).alias("n_fields_other"),
        F.sum((body & (F.col("_cr") == 1)).cast("long")).alias("n_cr"),
    )
    kind_name = F.when(F.col("_kind") == 1, "track").when(F.col("_kind") == 2, "comment").when(
        F.col("_kind") == 3, "data"
    )
    return profile.select(
        "file_path",
        sample_from_path("file_path").alias("sample_id"),
        kind_name.alias("first_line_kind"),
        "n_data_lines",
        "n_fields_11",
        "n_fields_18",
        "n_fields_other",
        "n_cr",
    )


def _deliveries(lines: DataFrame) -> DataFrame:
    """One row per (file_path, arrived_at) with ``n_lines``, its distinct line numbers."""
    return lines.groupBy("file_path", "arrived_at").agg(F.count_distinct("line_no").alias("n_lines"))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed paths delivered more than once, with first and last arrival."""
    per_delivery = _deliveries(_lines(spark, tables_dir))
    files = per_delivery.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.max_by("n_lines", "arrived_at").alias("last_lines"),
    )
    return files.where(F.col("deliveries") >= 2)


def _ranked_deliveries(lines: DataFrame) -> DataFrame:
    """Distinct deliveries per path, ranked newest first, with the path's delivery count."""
    d = lines.select("file_path", "arrived_at").distinct()
    newest = Window.partitionBy("file_path").orderBy(F.col("arrived_at").desc())
    return d.select(
        "file_path",
        "arrived_at",
        F.row_number().over(newest).alias("_rank"),
        F.count(F.lit(1)).over(Window.partitionBy("file_path")).alias("_deliveries"),
    )


def delivery_diff(spark: SparkSession, tables_dir: str, folder: str = config.CALL_FOLDER) -> DataFrame:
    """For each re-delivered call file: calls added, removed, changed and unchanged."""
    lines = landing.call_file_lines(_lines(spark, tables_dir), folder)
    ranked = _ranked_deliveries(lines).where((F.col("_deliveries") >= 2) & (F.col("_rank") <= 2))
    both = lines.join(ranked.select("file_path", "arrived_at", "_rank"), ["file_path", "arrived_at"])
    both = both.withColumn("sample_id", sample_from_path("file_path"))
    calls = landing.keep_last_repeat(
        landing.with_fields(landing.data_lines(both)).where(F.col("reason").isNull()),
        extra_keys=("file_path", "arrived_at", "_rank"),
    )
    latest = F.col("_rank") == 1
    prev = F.col("_rank") == 2
    per_key = calls.groupBy("file_path", "chr", "start", "strand").agg(
        F.max(latest.cast("int")).alias("in_l"),
        F.max(prev.cast("int")).alias("in_p"),
        F.max(F.when(latest, F.col("end"))).alias("end_l"),
        F.max(F.when(prev, F.col("end"))).alias("end_p"),
        F.max(F.when(latest, F.col("coverage"))).alias("cov_l"),
        F.max(F.when(prev, F.col("coverage"))).alias("cov_p"),
        F.max(F.when(latest, F.col("percent"))).alias("pct_l"),
        F.max(F.when(prev, F.col("percent"))).alias("pct_p"),
    )
    in_l = F.col("in_l") == 1
    in_p = F.col("in_p") == 1
    same = (
        F.col("end_l").eqNullSafe(F.col("end_p"))
        & F.col("cov_l").eqNullSafe(F.col("cov_p"))
        & F.col("pct_l").eqNullSafe(F.col("pct_p"))
    )
    counts = per_key.groupBy("file_path").agg(
        F.sum((in_l & ~in_p).cast("long")).alias("added"),
        F.sum((~in_l & in_p).cast("long")).alias("removed"),
        F.sum((in_l & in_p & ~same).cast("long")).alias("changed"),
        F.sum((in_l & in_p & same).cast("long")).alias("unchanged"),
    )
    times = ranked.groupBy("file_path").agg(
        F.max(F.when(F.col("_rank") == 2, F.col("arrived_at"))).alias("previous_arrived_at"),
        F.max(F.when(F.col("_rank") == 1, F.col("arrived_at"))).alias("latest_arrived_at"),
    )
    out = times.join(counts, "file_path", "left")
    return out.select(
        "file_path",
        sample_from_path("file_path").alias("sample_id"),
        "previous_arrived_at",
        "latest_arrived_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("added", "removed", "changed", "unchanged")],
    )


def changed_since(lines: DataFrame, since: datetime, folder: str = config.CALL_FOLDER) -> DataFrame:
    """Call files whose latest delivery arrived strictly after ``since``, with the one before."""
    ranked = _ranked_deliveries(landing.call_file_lines(lines, folder))
    per_file = ranked.groupBy("file_path").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("arrived_at"))).alias("arrived_at"),
        F.max(F.when(F.col("_rank") == 2, F.col("arrived_at"))).alias("previous_arrived_at"),
    )
    return per_file.where(F.col("arrived_at") > F.lit(since)).select(
        sample_from_path("file_path").alias("sample_id"), "file_path", "arrived_at", "previous_arrived_at"
    )


def samples_to_refresh(
    spark: SparkSession, tables_dir: str, since: datetime = DEFAULT_SINCE, folder: str = config.CALL_FOLDER
) -> DataFrame:
    """Samples whose call file changed after ``since``; only their results need recomputing."""
    return changed_since(_lines(spark, tables_dir), since, folder)


def delivery_qc(lines: DataFrame, folder: str = config.CALL_FOLDER) -> DataFrame:
    """Per delivery of a call file: distinct lines, and valid and invalid data lines."""
    calls = landing.call_file_lines(lines, folder)
    checked = landing.with_fields(calls)
    per_line = checked.groupBy("file_path", "arrived_at", "line_no").agg(
        F.max(F.col("reason").isNull().cast("int")).alias("_ok")
    )
    body = F.col("line_no") != 1
    return per_line.groupBy("file_path", "arrived_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((body & (F.col("_ok") == 1)).cast("long")).alias("valid"),
        F.sum((body & (F.col("_ok") == 0)).cast("long")).alias("invalid"),
    )
