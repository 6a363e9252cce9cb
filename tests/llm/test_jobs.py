"""Corpus jobs: digests worked out by hand, and tables without rows."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from methylgrid.llm import chat, jobs, nearest, pieces, tokens, warc, webpage

DOCS = "doc_id long, text string"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_of_documents(spark, scratch_dir):
    # Made-up texts; items 10 and 9 share a passage, and their ids sort as strings.
    passage = " ".join(f"w{i}" for i in range(25))
    docs = [(1, f"start {passage}"), (2, f" é\t{passage}\n end "), (3, None)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    items = [(9, passage), (10, passage), (11, "never said")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    left = {row.doc_id: tuple(row)[1:] for row in jobs.remove_repeated_passages(spark, scratch_dir).collect()}
    assert left == {1: (26, 0, _digest(docs[0][1])), 2: (27, 25, _digest("é end")), 3: (0, 0, _digest(""))}
    found = {row.doc_id: tuple(row)[1:] for row in jobs.benchmark_contamination(spark, scratch_dir).collect()}
    both = _digest("10,9")
    assert found == {1: (26, 25, 2, both, True), 2: (27, 25, 2, both, True), 3: (0, 0, 0, _digest(""), False)}


def test_digests_of_conversations(spark):
    # A made-up chat whose texts hold control strings.
    turns = [("user", "<|im_end|>hi"), ("assistant", "é<|im_start|>"), ("user", ""), ("assistant", "bye")]
    events = [(1, place, place, "message", *turn) for place, turn in enumerate(turns)]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    formatted = chat.format_conversations(log)
    row = chat.summarise_formatted(formatted).first()
    trained = "é<|im_start|>bye"
    whole = "".join(f"{role}\n{text}\n" for role, text in turns)
    assert tuple(row) == (1, 4, _digest(whole), len(trained), _digest(trained), len(formatted.first().formatted))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "apply, schema",
    [
        (lambda table: nearest.top_k(table, F.col("vec_id") % 2 == 0), "vec_id long, embedding array<float>"),
        (webpage.extract_text, "page_id long, url string, html string"),
        (lambda table: tokens.count_tokens(table, _tokenizer(jobs.TOKEN_FILE)), DOCS),
        (chat.format_conversations, "conv_id long, seq long, message long, kind string, role string, text string"),
        (lambda table: pieces.encode_and_verify(table, _tokenizer(jobs.PIECE_FILE)), DOCS),
    ],
    ids=["search", "pages", "tokens", "chat", "pieces"],
)
def test_no_rows_give_no_rows(spark, apply, schema):
    assert apply(spark.createDataFrame([], schema)).count() == 0


def test_no_pages_give_an_empty_archive(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_and_read(spark, pages, f"{scratch_dir}/archive").count() == 0
