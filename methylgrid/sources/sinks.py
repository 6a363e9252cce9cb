"""Per-sample tab-separated result files, ``imputed_<sample_id>.bed``.

Spark writes the rows of every sample into its own partition folder of a
fresh staging folder.  A file has one writer, so all tasks first format the
rows and join them to blocks of text, which the writer passes on in order; each sample's single part file is then renamed over ``imputed_<sample>.bed``
with the Hadoop file-system API, which replaces an existing file instead of
appending to it.  A rerun after a stop rewrites every file completely.  The
staging folder is made by the same call and removed at the end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_FILE_COLUMNS = ["chr", "start", "end", "strand", "sample", "avg"]

# Places per block of text: a block joins the lines of at most this many of them.
TEXT_BLOCK_BITS = 16


def result_file_name(sample_id: str) -> str:
    """Name of a sample's result file."""
    return f"imputed_{sample_id}.bed"


class _Hadoop:
    """Thin access to the Hadoop file system of a path, through the session's JVM."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.root = self.jvm.org.apache.hadoop.fs.Path(root)
        self.fs = self.root.getFileSystem(self.conf)
        self.fc = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.root.toUri(), self.conf)

    def path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def list_files(self, folder: str) -> list[str]:
        statuses = self.fs.listStatus(self.path(folder))
        return [s.getPath().getName() for s in statuses if s.isFile()]

    def replace(self, src: str, dst: str) -> None:
        rename = self.jvm.org.apache.hadoop.fs.Options.Rename
        opts = self.spark.sparkContext._gateway.new_array(rename, 1)
        opts[0] = rename.OVERWRITE
        self.fc.rename(self.path(src), self.path(dst), opts)

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def remove_tree(self, p: str) -> None:
        self.fs.delete(self.path(p), True)

    def escape(self, value: str) -> str:
        utils = self.jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        return utils.escapePathName(value)


def full_path(spark: SparkSession, path: str) -> str:
    """The path as Spark's readers report it, with its file system."""
    hadoop = _Hadoop(spark, path)
    return hadoop.fs.makeQualified(hadoop.root).toString()


def write_ordered_text(lines: DataFrame, folder: str, key: str, order: list[str]) -> None:
    """Write each ``key``'s ``line`` values as one text file in a partition folder of its own.

    Lines follow the columns ``order``, nulls first; the last of these columns is an integer.
    """
    *outer, last = order
    block = F.shiftright(last, TEXT_BLOCK_BITS).alias("_block")
    line = F.struct(last, F.coalesce("line", F.lit("")).alias("line"))
    blocks = lines.groupBy(key, *outer, block).agg(F.sort_array(F.collect_list(line)).alias("_lines"))
    texts = blocks.select(key, *outer, "_block", F.array_join("_lines.line", "\n").alias("text"))
    in_order = texts.repartition(key).sortWithinPartitions(key, *outer, "_block")
    in_order.select(key, "text").write.option("maxRecordsPerFile", 0).partitionBy(key).text(folder)


def write_sample_files(result: DataFrame, output_dir: str, sample_ids: list[str]) -> None:
    """Write ``imputed_<sample_id>.bed`` for every listed sample, replacing existing files.

    ``result`` holds ``sample_id`` and the result columns.  A file has a
    header line and one tab-separated line per row in ``(chr, start)``
    order, null written as an empty field; a listed sample without rows gets
    a header-only file.
    """
    spark = result.sparkSession
    output_dir = output_dir.rstrip("/")
    staging = f"{output_dir}/_staging-{uuid.uuid4().hex}"
    hadoop = _Hadoop(spark, output_dir)
    line = F.to_csv(F.struct(*RESULT_FILE_COLUMNS), {"sep": "\t", "nullValue": "", "emptyValue": ""})
    # Without a place, the header comes before all rows.
    header = F.lit("\t".join(RESULT_FILE_COLUMNS)).alias("line")
    headers = spark.createDataFrame([(sample,) for sample in sample_ids], "sample_id string").select("sample_id", header)
    rows = result.select("sample_id", "chr", "start", line.alias("line"))
    write_ordered_text(rows.unionByName(headers, allowMissingColumns=True), staging, "sample_id", ["chr", "start"])
    for sample in sample_ids:
        folder = f"{staging}/sample_id={hadoop.escape(sample)}"
        parts = [n for n in hadoop.list_files(folder) if n.startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"sample {sample!r} was written in {len(parts)} parts instead of one")
        hadoop.replace(f"{folder}/{parts[0]}", f"{output_dir}/{result_file_name(sample)}")
    hadoop.remove_tree(staging)


def read_sample_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one result file back with its declared column types."""
    schema = "chr string, start long, end long, strand string, sample string, avg double"
    return spark.read.schema(schema).option("header", True).option("sep", "\t").csv(path)


def file_report(result: DataFrame, samples: DataFrame) -> DataFrame:
    """``sample_id, file_name, n_rows, n_imputed`` of the files ``write_sample_files`` makes."""
    counts = result.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("sample") == "imputed").cast("long")).alias("n_imputed"),
    )
    return samples.join(counts, "sample_id", "left").select(
        "sample_id",
        F.concat(F.lit("imputed_"), F.col("sample_id"), F.lit(".bed")).alias("file_name"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_imputed", F.lit(0)).cast("long").alias("n_imputed"),
    )
