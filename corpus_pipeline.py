"""Turn raw documents into encoded training data, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from methylgrid.config import fresh_path
from methylgrid.llm import jobs

STAGES = [
    ("quality", jobs.keep_accepted),
    ("near duplicates", jobs.keep_one_of_each_group),
    ("repeated passages", jobs.cut_repeated_passages),
    ("contamination", jobs.drop_contaminated),
    ("encoding", jobs.encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
