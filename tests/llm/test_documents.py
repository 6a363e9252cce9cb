"""Operators on documents against plain versions, on small texts built to be awkward."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from methylgrid.llm import contamination, jobs, quality, repeats, simhash

SCHEMA = "doc_id long, text string, n_words long, fingerprint string"


def _texts(seed: int) -> list[str | None]:
    """Texts from few words, so that passages repeat inside and between them."""
    source = random.Random(seed)
    passage = [f"w{source.randrange(50)}" for _ in range(60)]
    texts: list[str | None] = [None, "", " \n\t", "one", "One two", "for " * 70, "for " * 50, "é ü 日本 " * 30]
    for _ in range(60):
        words = [source.choice(["a", "b", "c", "D.", "e\n"]) for _ in range(source.randrange(80))]
        place = source.randrange(40)
        words[10:10] = passage[place : place + source.randrange(45)]
        texts.append(source.choice([" ", "  ", "\t"]).join(words))
    return texts + texts[-5:]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beside id and text have names that the operators use themselves."""
    rows = [(i, text, -1, "x") for i, text in enumerate(_texts(3))]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("sampled", [1, 64])
def test_repeats_match_a_plain_scan(docs, monkeypatch, sampled):
    """With every text sampled, some anchors are common and take the other way."""
    monkeypatch.setattr(repeats, "SAMPLED_TEXTS", sampled)
    expected, seen = {}, set()
    for row in sorted(docs.collect()):
        words = (row.text or "").encode().split()
        covered = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                covered[start : start + 20] = [True] * 20
            seen.add(window)
        expected[row.doc_id] = (len(words), sum(covered), [w for w, c in zip(words, covered) if not c])
    found = {r.doc_id: (r.n_words, r.n_removed, r.text.encode().split()) for r in repeats.remove_repeats(docs).collect()}
    assert found == expected
    assert sum(removed for _, removed, _ in found.values()) > 500


def test_a_phrase_in_all_documents_is_spread(spark, monkeypatch):
    """No anchor gets more than a small share of the runs, and nothing is cut."""
    monkeypatch.setattr(repeats, "SAMPLED_TEXTS", 4)
    phrase = " ".join(f"p{i}" for i in range(12))
    rows = [(i, i, " ".join([*(f"a{i}x{j}" for j in range(15)), phrase, *(f"b{i}x{j}" for j in range(15))])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, code long, text string").repartition(3)
    assert len(repeats.common_anchors(docs, 20)) > 0
    largest = repeats._runs(docs, 20).groupBy("anchor").count().agg(F.max("count")).first()[0]
    assert largest < 40
    assert repeats.repeated_windows(docs, 20).count() == 0


def test_near_duplicates_match_all_pairs(docs):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {row.doc_id: plain(row.text) for row in docs.collect()}
    groups = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    groups[a] = min(groups[a], groups[b])
    found = simhash.near_duplicates(docs, 3, 2).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in found} == prints
    assert {row.doc_id: row.component_id for row in found} == groups


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_near_pairs_lose_nothing(spark, max_bits):
    source = random.Random(max_bits)
    values = {source.getrandbits(64) for _ in range(10)}
    values |= {value ^ 1 << source.randrange(64) ^ 1 << source.randrange(64) for value in values for _ in range(8)}
    signed = sorted(value - (value >> 63 << 64) for value in values)
    pairs = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and (a % 2**64 ^ b % 2**64).bit_count() <= max_bits}
    assert len(pairs) == len(expected) and {tuple(pair) for pair in pairs} == expected


def test_long_chains_are_one_component(spark):
    from methylgrid.llm.components import connected_components

    links = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 500, 500 union all select 900, 700"))
    found = {row.node: row.root for row in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, 700: 700, 900: 700}


def test_contamination_matches_a_plain_search(spark, docs):
    items = [(1, " ".join(_texts(3)[20].split()[5:40])), (2, "ONE!"), (3, None), (4, "--"), (10, "a b c"), (10, "a b c"), (5, _texts(3)[30])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = split(text)
        for start in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[start : start + 13]), set()).add(str(item))
    found = {row.doc_id: row for row in contamination.find_contamination(docs, benchmark).collect()}
    for row in docs.collect():
        words, hit, held = split(row.text), set(), set()
        for window, owners in windows.items():
            for start in range(len(words) - len(window) + 1):
                if tuple(words[start : start + len(window)]) == window:
                    hit.update(range(start, start + len(window)))
                    held |= owners
        got = found[row.doc_id]
        assert (got.n_words, got.n_hit, got["items"]) == (len(words), len(hit), sorted(held))


def test_quality_of_unseen_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    labels = spark.read.parquet(f"{small_tables}/labels.parquet")
    scored = jobs.score_documents(docs, labels).join(labels, "doc_id").where("held_out and quality is not null")
    right, total = scored.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert total > 5 and right / total >= 0.9


def _sentence(source: random.Random) -> list[str]:
    """Made-up prose with an order of words."""
    adjective, noun = ["small", "green", "quiet", "heavy", "early"], ["house", "river", "farmer", "garden", "letter", "winter"]
    thing = lambda: [source.choice(["the", "this", "every"]), source.choice(adjective), source.choice(noun)]
    return [*thing(), source.choice(["sees", "holds", "leaves", "follows"]), *thing(), *source.choice([[], ["with", *thing()]])]


def test_quality_sees_wording(spark):
    """Made-up keyword spam and shuffled prose are written like good texts, and only their words tell them apart."""
    source = random.Random(2)
    keywords = ["cheap", "pills", "casino", "bonus", "loans", "credit", "offer", "shipping", "poker", "winner", "deal", "price"]
    rows = []
    for number in range(900):
        sentences = [_sentence(source) for _ in range(source.randrange(6, 15))]
        if number % 3 == 1:
            sentences = [source.choices(keywords, k=len(sentence)) for sentence in sentences]
        elif number % 3 == 2:
            said = [word for sentence in sentences for word in sentence]
            source.shuffle(said)
            sentences = [[said.pop() for _ in sentence] for sentence in sentences]
        rows.append((number, " ".join(" ".join(words).capitalize() + "." for words in sentences), int(number % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    known = docs.where("doc_id < 600").select("doc_id", "label")
    scores = {row.doc_id: row.score for row in quality.score_quality(docs, known).collect()}
    for kind in range(3):
        held_out = [scores[number] >= 0.5 for number in range(600 + kind, 900, 3)]
        assert held_out.count(kind == 0) >= 0.9 * len(held_out)


def test_votes_match_a_plain_search():
    source = np.random.default_rng(4)
    shares = source.random((60, quality.TERMS), np.float32) ** 8
    weights = source.random(quality.TERMS, np.float32)
    axes = source.normal(size=(quality.TERMS, 5)).astype(np.float32)
    unit = lambda row: row / np.linalg.norm(row)
    placed = [unit(row @ axes) for row in quality.weighted(shares, weights)]
    labels = source.integers(0, 2, 40).astype(np.float32)
    found = quality.votes(quality.Model(weights, axes, np.stack(placed[:40]), labels), shares)
    for row, score in zip(placed, found):
        nearest = sorted(((float(row @ voter), label) for voter, label in zip(placed[:40], labels)), reverse=True)[: quality.VOTERS]
        total = sum(max(cosine, 0) ** quality.SHARPNESS for cosine, _ in nearest)
        assert score == pytest.approx(sum(max(cosine, 0) ** quality.SHARPNESS * label for cosine, label in nearest) / total, abs=1e-4)


def test_quality_without_texts_or_labels(spark, docs):
    labels = spark.createDataFrame([(1, 1), (4, None)], "doc_id long, label int")
    assert {row.score for row in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    scores = [row.score for row in quality.score_quality(docs, labels).collect()]
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert repeats.remove_repeats(none).count() == 0
    assert simhash.near_duplicates(none, 3, 2).count() == 0
    assert contamination.find_contamination(none, benchmark).count() == 0
    assert {row.n_hit for row in contamination.find_contamination(docs, benchmark).collect()} == {0}
    assert quality.score_quality(none, spark.createDataFrame([], "doc_id long, label int")).count() == 0


def test_repeats_with_equal_and_null_ids(spark):
    """Equal rows are one document; other texts of the same id, null included, are compared with each other."""
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, passage), (1, passage), (1, "short"), (None, passage + " end"), (None, None), (None, "x " * 30), (2, "a " + passage)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    left = sorted((row.doc_id or 0, row.n_words, row.n_removed) for row in found)
    # The null id comes first, so its passage stays and all later copies go.
    assert left == [(0, 0, 0), (0, 30, 29), (0, 31, 0), (1, 1, 0), (1, 30, 30), (1, 30, 30), (2, 31, 30)]


ROWS = "doc_id long, text string, lang string, source string, n_chars long"


def _rows(table):
    return sorted((tuple(row) for row in table.select("doc_id", "text", "lang").collect()), key=str)


def test_one_row_is_left_of_each_group(spark, small_tables):
    """Copies go whether or not they share an id; another text under the same id stays with its own columns."""
    # Made-up documents.
    copy, other = (7, "the same words in every copy", "en", "a", 28), (7, "quite another text lies here", "de", "b", 28)
    rows = [copy, copy, copy, (9, *copy[1:]), other]
    docs = spark.createDataFrame(rows, ROWS).repartition(3)
    assert _rows(jobs.keep_one_of_each_group(spark, docs, small_tables)) == sorted([other[:3], copy[:3]], key=str)


def test_stages_keep_columns_with_clashing_names(spark, small_tables):
    """Columns of the user's come back as they were, whatever the stages call their own."""
    names = ["row_key", "doc", "code", "runs", "carried", "label", "score", "fingerprint", "n_words", "items", "hit"]
    # Made-up documents.
    rows = [(i, f"some words that differ {i} times " * (i + 1), "en", "a", 9, *(f"{name} {i}" for name in names)) for i in range(3)]
    docs = spark.createDataFrame(rows, f"{ROWS}, " + ", ".join(f"{name} string" for name in names))
    for stage in (jobs.keep_accepted, jobs.keep_one_of_each_group, jobs.cut_repeated_passages, jobs.drop_contaminated):
        kept = stage(spark, docs, small_tables)
        assert kept.columns == docs.columns
        for row in kept.collect():
            assert [row[name] for name in names] == [f"{name} {row.doc_id}" for name in names]
        assert stage is jobs.keep_accepted or kept.count() == 3


def test_repeated_rows_do_not_multiply(spark, small_tables):
    # Made-up documents.
    rows = [(7, "a b c", "en", "a", 5)] * 3 + [(7, "d e f", "de", "b", 5)]
    docs = spark.createDataFrame(rows, ROWS).repartition(3)
    assert _rows(jobs.cut_repeated_passages(spark, docs, small_tables)) == sorted((row[:3] for row in rows), key=str)


def test_only_the_contaminated_text_of_an_id_goes(spark, small_tables):
    item = spark.read.parquet(f"{small_tables}/benchmark.parquet").where("text is not null").first().text
    clean = (7, "zzyx " * 40, "en", "a", 200)
    docs = spark.createDataFrame([(7, item, "en", "a", len(item)), clean], ROWS)
    assert _rows(jobs.drop_contaminated(spark, docs, small_tables)) == [clean[:3]]


def test_stages_judge_documents_without_an_id(spark, small_tables):
    """A null id neither drops a document nor saves it."""
    source = spark.read.parquet(f"{small_tables}/documents.parquet")
    kept = jobs.keep_accepted(spark, source, small_tables)
    good = kept.orderBy("doc_id").first()
    bad = source.join(kept, "doc_id", "left_anti").where("text is not null").orderBy("doc_id").first()
    mixed = source.union(spark.createDataFrame([(None, *row[1:]) for row in (good, bad)], source.schema))
    accepted = jobs.keep_accepted(spark, mixed, small_tables).where("doc_id is null")
    assert [row.text for row in accepted.collect()] == [good.text]

    item = spark.read.parquet(f"{small_tables}/benchmark.parquet").where("text is not null").first().text
    # Made-up documents.
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(None, passage, "en", "a", 0), (None, passage, "en", "a", 0), (3, passage, "en", "a", 0), (None, "x y z", "en", "a", 0)]
    docs = spark.createDataFrame(rows, ROWS).repartition(2)
    assert _rows(jobs.keep_one_of_each_group(spark, docs, small_tables)) == [(3, passage, "en"), (None, "x y z", "en")]
    assert _rows(jobs.cut_repeated_passages(spark, docs, small_tables)) == sorted((row[:3] for row in (*rows[:2], rows[3])), key=str)
    docs = docs.union(spark.createDataFrame([(None, item, "en", "a", 0)], ROWS))
    assert _rows(jobs.drop_contaminated(spark, docs, small_tables)) == sorted((row[:3] for row in rows), key=str)
