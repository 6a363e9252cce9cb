"""Incremental processing of call-file lines as deliveries land.

Landed lines are read with Structured Streaming.  Each micro-batch is handled
in ``foreachBatch``:

1. its rows are written to a *landed* table partitioned by a hash bucket of
   the path and by the batch id, replacing that batch's partitions, so a
   replayed batch after a restart writes the same rows again instead of
   doubling them;
2. the paths the batch touched are recomputed from every landed row of those
   paths (read with bucket pruning), so rows of a delivery split across
   batches, copies, and old deliveries arriving after newer ones all end in
   the same state as a single pass over the whole table;
3. the recomputed samples (or deliveries) replace their partitions of the
   output tables.

Progress is kept in the stream's checkpoint folder, so a stopped stream
restarts where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from methylgrid import config
from methylgrid.plans.cohort import Cohort, table_path
from methylgrid.plans.ingest import delivery_qc
from methylgrid.sources import catalogue as cat
from methylgrid.sources import landing, tables

# Hash buckets of the landed table; a batch rereads only the buckets it touched.
LANDED_BUCKETS = 64

QC_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("valid", T.LongType()),
        T.StructField("invalid", T.LongType()),
    ]
)


def _bucket(path_col: str = "file_path"):
    return F.pmod(F.xxhash64(path_col), F.lit(LANDED_BUCKETS)).cast("int")


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream of Parquet files.

    ``path`` is a folder that receives files, or a single file, which is then
    watched as the only matching name in its folder.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path).select(*landing.LINE_COLUMNS)


class LandedTable:
    """The landed lines seen so far, partitioned by path bucket and batch id."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's rows, replacing a replay of the same batch."""
        rows = batch.withColumn("_bucket", _bucket()).withColumn("_batch", F.lit(batch_id).cast("long"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_bucket", "_batch")
            .parquet(self.path)
        )

    def rows_of(self, touched: DataFrame) -> DataFrame:
        """Every stored row of the touched paths, read from their buckets only."""
        buckets = [bucket for (bucket,) in touched.select(_bucket()).distinct().collect()]
        stored = self.spark.read.parquet(self.path).where(F.col("_bucket").isin(buckets))
        return stored.join(touched, "file_path", "left_semi").select(*landing.LINE_COLUMNS)


def _run_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    handle: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None,
) -> None:
    stream = read_line_stream(spark, source, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{folder}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    folder_name: str = config.CALL_FOLDER,
    max_files_per_trigger: int | None = None,
    on_samples: Callable[[DataFrame, DataFrame, DataFrame], None] | None = None,
) -> None:
    """Keep ``calls`` and ``quarantine`` tables under ``folder`` equal to the latest deliveries.

    ``on_samples`` gets the landed lines of a batch's files, the same lines
    parsed, and the files' samples.
    """
    landed = LandedTable(spark, f"{folder}/landed")

    def handle(batch: DataFrame, batch_id: int) -> None:
        calls_only = landing.call_file_lines(batch, folder_name)
        touched = landing.call_paths(batch, folder_name)
        if touched.isEmpty():
            return
        landed.add_batch(calls_only, batch_id)
        lines = landed.rows_of(touched)
        samples = landing.sample_ids(touched, folder_name)
        # The text is read and parsed once for all tables.
        parsed = landing.stage_parsed(landing.parsed_lines(lines, folder_name), config.fresh_path(spark, "parsed-lines"))
        tables.replace_samples(landing.calls_of(parsed).select(*landing.CALL_COLUMNS), f"{folder}/calls", samples)
        tables.replace_samples(landing.rejects_of(parsed), f"{folder}/quarantine", samples)
        if on_samples is not None:
            on_samples(lines, parsed, samples)

    _run_stream(spark, source, folder, handle, max_files_per_trigger)


def stream_ingest_calls(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest landed lines continuously; the calls table follows each file's latest delivery."""
    source = table_path(tables_dir, "bed_lines")
    folder = config.source_folder(spark, "stream-calls", source)
    ingest_stream(spark, source, folder, max_files_per_trigger=max_files_per_trigger)
    return tables.read_table(spark, f"{folder}/calls", tables.CALLS_SCHEMA)


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table kept by ``stream_ingest_calls``."""
    source = table_path(tables_dir, "bed_lines")
    folder = config.source_folder(spark, "stream-calls", source)
    return tables.read_table(spark, f"{folder}/quarantine", tables.QUARANTINE_SCHEMA)


def stream_delivery_qc(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines, valid and invalid counts per call-file delivery, kept current as lines stream in."""
    source = table_path(tables_dir, "bed_lines")
    folder = config.source_folder(spark, "stream-qc", source)
    landed = LandedTable(spark, f"{folder}/landed")

    def handle(batch: DataFrame, batch_id: int) -> None:
        calls_only = landing.call_file_lines(batch)
        touched = landing.call_paths(batch)
        if touched.isEmpty():
            return
        landed.add_batch(calls_only, batch_id)
        qc = delivery_qc(landed.rows_of(touched))
        tables.replace_samples(qc, f"{folder}/qc", touched, "file_path")

    _run_stream(spark, source, folder, handle, max_files_per_trigger)
    return tables.read_table(spark, f"{folder}/qc", QC_SCHEMA, "file_path")


def stream_impute_on_arrival(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep a result table current: a sample's rows are recomputed when its file arrives again."""
    source = table_path(tables_dir, "bed_lines")
    folder = config.source_folder(spark, "stream-impute", source)
    catalogue = cat.read_catalogue(spark, table_path(tables_dir, "cpg_catalogue"))

    def refresh(lines: DataFrame, parsed: DataFrame, samples: DataFrame) -> None:
        run = Cohort(spark, lines, catalogue)
        run.parsed, run.samples = parsed, samples
        tables.replace_samples(run.fast_result(), f"{folder}/results", run.samples)

    ingest_stream(spark, source, folder, max_files_per_trigger=max_files_per_trigger, on_samples=refresh)
    return tables.read_table(spark, f"{folder}/results", tables.RESULT_SCHEMA)
