"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.config import fresh_path
from methylgrid.llm import clusters, contamination, nearest, pieces, quality, repeats, shards, simhash, tokens, warc, webpage

CONTAMINATED_SHARE = 20  # a document is contaminated from one hit word in this many
TOKEN_LIMIT = 512
SHINGLE_WORDS = 3
MAX_BITS = 2
REPEAT_WORDS = 20
ACCEPTED_SCORE = 0.3
SHARDS = 24
CLUSTERING_SEED = 1
TOKEN_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    """A vocabulary file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_contaminated() -> Column:
    """True for documents with hits that make up at least a twentieth of their words."""
    return (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = contamination.find_contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    return nearest.top_k(_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return webpage.extract_text(_table(spark, tables, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds the context limit."""
    counted = tokens.count_tokens(_table(spark, tables, "documents"), _tokenizer(TOKEN_FILE, tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all web pages, repeated payloads once, and report every record as read back."""
    folder = fresh_path(spark, "pages-warc")
    return warc.archive_and_read(spark, _table(spark, tables, "pages"), folder).drop("payload")


def encode_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its exact text."""
    return _encoded(_table(spark, tables, "documents"), _tokenizer(PIECE_FILE, tokenizer_dir))


def _encoded(docs: DataFrame, model_file: str) -> DataFrame:
    return pieces.encode_and_verify(docs, model_file).withColumn("n_ids", F.coalesce(F.size("ids"), F.lit(0)).cast("long"))


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document when passages seen earlier are cut out."""
    left = repeats.remove_repeats(_table(spark, tables, "documents"), REPEAT_WORDS)
    words = F.btrim(F.regexp_replace("text", "[ \\t-\\r]+", " "), F.lit(" "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))


def is_held_out() -> Column:
    """A fifth of all documents, chosen by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _known_quality(labels: DataFrame) -> DataFrame:
    """The labels to learn from: those that aren't held out."""
    return labels.where(~is_held_out()).select("doc_id", F.col("quality").alias("label"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score of every document, learnt from labels that aren't held out."""
    scored = quality.score_quality(docs, _known_quality(labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How good each document's text is, and whether it is accepted."""
    return score_documents(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shards of near equal size over all documents, and each document's place in its shard."""
    placed = shards.shard_by_size(_table(spark, tables, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def cluster_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding, with its distance and that of all vectors together."""
    order = F.sha2(F.concat_ws(":", F.lit(CLUSTERING_SEED), F.col("vec_id").cast("long")), 256)
    found = clusters.cluster_vectors(_table(spark, tables, "embeddings"), order)
    sums = found.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    total = found.clusters.agg(F.sum("inertia")).first()[0]
    return found.vectors.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )


# Stages of the corpus pipeline: each takes the documents that the one before kept.


def keep_accepted(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, _known_quality(_table(spark, tables, "labels")), ACCEPTED_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Documents without an id come last.  Rows equal in all columns are one document.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", F.xxhash64(*docs.columns).alias("code"))
    # The user's columns travel in one, so none clashes with those added here.
    keyed = docs.select(key.alias("row_key"), "text", F.struct("*").alias("doc"))
    groups = simhash.near_duplicates(keyed, SHINGLE_WORDS, MAX_BITS, id_col="row_key")
    firsts = groups.where("row_key = component_id")
    return keyed.dropDuplicates(["row_key"]).join(firsts, "row_key", "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that occurred earlier; documents with nothing left are dropped."""
    others = docs.drop("text", "n_chars").columns
    left = repeats.remove_repeats(docs, REPEAT_WORDS, carried=others).where("n_removed = 0 or n_removed < n_words")
    return left.select("text", F.char_length("text").cast("long").alias("n_chars"), "carried.*").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    found = contamination.find_contamination(docs, _table(spark, tables, "benchmark")).where(is_contaminated())
    # Structs with null fields are equal, so documents without an id match too.
    hit = found.select(F.struct("doc_id", "code").alias("row_key"))
    key = F.struct(F.col("doc_id").cast("long"), contamination.text_code().alias("code"))
    return docs.select(key.alias("row_key"), F.struct("*").alias("doc")).join(hit, "row_key", "left_anti").select("doc.*")


def encode_corpus(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The training data: piece ids of every document that is left."""
    return _encoded(docs, _tokenizer(PIECE_FILE, None))
