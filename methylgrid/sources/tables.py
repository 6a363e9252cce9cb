"""Result tables kept as Parquet folders partitioned by sample.

A table is replaced sample by sample: a write names the samples it replaces
and carries their complete rows, and Spark's dynamic partition overwrite swaps
exactly those partitions at commit, leaving other samples untouched.  Every
partition also holds one row without values, so a sample that has no rows any
more is replaced like the others; ``read_table`` leaves these rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def replace_samples(df: DataFrame, path: str, samples: DataFrame, partition_col: str = "sample_id") -> None:
    """Make ``df`` the rows of the given samples (or other partition values) in the table.

    ``samples`` must name every sample that ``df`` holds; those without rows
    in ``df`` end up empty.
    """
    marks = samples.select(partition_col).distinct()
    (
        df.unionByName(marks, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType, partition_col: str = "sample_id") -> DataFrame:
    """Read a partitioned table with its declared schema (names stay strings)."""
    values = [name for name in schema.fieldNames() if name != partition_col]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames()).dropna("all", subset=values)


CALLS_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("chr", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("strand", T.StringType()),
        T.StructField("coverage", T.LongType()),
        T.StructField("percent", T.DoubleType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("sample_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("chr", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("strand", T.StringType()),
        T.StructField("sample", T.StringType()),
        T.StructField("avg", T.DoubleType()),
    ]
)
