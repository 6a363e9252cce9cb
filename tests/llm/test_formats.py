"""Encoders, extractors, archives and vector search: round trips and plain versions."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from methylgrid.llm import chat, nearest, pieces, tokens, warc, webpage

PARTS = ["a", " ", "  ", "\n", " \n", "<|endoftext|>", "'s", "é", "12", "!!", " the", "thing", "▁", "’", "日本", "🙂", "ing"]


def _strings(count: int, longest: int) -> list[str]:
    source = random.Random(5)
    return ["", *("".join(source.choices(PARTS, k=source.randrange(1, longest))) for _ in range(count)), "x" * 900 + " " * 300 + "ab " * 50]


def _read(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_spliced_counts_equal_the_library():
    counter = tokens.Counter("byte_bpe_50k.json", _read("byte_bpe_50k.json"))
    encode = counter._tokenizer.encode
    for text in _strings(300, 200):
        expected = len(encode(text, add_special_tokens=False))
        assert tokens.count_long(encode, text, chunk=64, overlap=8) == expected
        assert counter.count([text]) == [expected]


def test_token_counts_of_a_table(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "Hello world", 0), (2, "Hello world", 0)], "doc_id long, text string, n_tokens long")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert sorted(map(tuple, tokens.count_tokens(docs, path).collect())) == [(1, 0, 0), (2, 11, 2), (2, 11, 2)]


def test_pieces_are_the_best_path_and_decode_exactly():
    codec = pieces.Codec(_read("piece_bpe_32k.model"))
    vocabulary = codec.vocabulary
    scores = {i: score for score, i in vocabulary.pieces.values()}
    for text in _strings(200, 120):
        assert codec.decode(codec.encode(text)) == text
        marked = text.replace(" ", "▁")
        best = [0.0]
        for end in range(1, len(marked) + 1):
            spelled = vocabulary.lowest * len(marked[end - 1].encode())
            ways = [best[-1] + spelled] if marked[end - 1] not in vocabulary.pieces else []
            ways += [best[s] + vocabulary.pieces[marked[s:end]][0] for s in range(max(0, end - 20), end) if marked[s:end] in vocabulary.pieces]
            best.append(max(ways))
        total = sum(scores.get(i, vocabulary.lowest) for i in pieces.viterbi(vocabulary, marked))
        assert total == pytest.approx(best[-1])


def test_piece_table_round_trip(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "  two ▁ spaces\n"), (3, "  two ▁ spaces\n")], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_and_verify(docs, path)
    assert all(row.exact for row in encoded.collect())
    assert sorted(pieces.decode_pieces(encoded, path).collect(), key=str) == sorted(docs.collect(), key=str)


def test_page_text(spark):
    page = """<!DOCTYPE html><body class="with-sidebar"><header><a href=/>Home</a> Site</header><div class="cookie-notice"><p>We
    use cookies<p>ok</div><main><header><h1>Title &amp; more</h1></header><script>var a = "</p><p>no";</script><p>One <a href=x>two</a>
    three.<div class=ad>Buy!<div>now</div></div><p>Four<br>five&nbsp;<ul><li>item<li>other</ul><section id="comments"><p>A reader's
    long comment about all of this</section></main><aside>side</aside><form><label>Name</label></form><footer>&copy; us</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = {row.page_id: row.text for row in webpage.extract_text(pages).collect()}
    assert found == {1: "Title & more\nOne two three.\nFour five\nitem\nother", 2: "", 3: ""}


def _article_blocks(page):
    return [block.text for block in webpage.text_blocks(page) if not block.surrounding]


def test_elements_without_end_tag_surround_nothing():
    page = '<link id="cookie-css"><article><p>One<img class="banner" src=x> two<hr class="ad"><p>three</article><p>four'
    assert _article_blocks(page) == ["One two", "three", "four"]


def test_names_made_from_headings_stay_in_the_article():
    page = """<article><h2 id="related-work">Related work</h2><section id="social-history"><p id="comment-on-method">One</section>
    <h2 id=comments>Comments</h2><div class="box ad">Buy</div><section id="comments"><p>Reader</section><p>two</article>"""
    assert _article_blocks(page) == ["Related work", "One", "Comments", "two"]


# Made-up pages: the article's lines are numbered, everything else says "out".
STORY = "<h1>1 Title</h1><p>2 {0}</p><p>3 {0}</p><p>4 The end.</p>".format("a long sentence of the article that goes on for quite a few words " * 3)
OUT = '<nav><a href="/">out</a> <a href="/b">out</a></nav>'
LAYOUTS = {
    "article in a wrapper named after its sidebar": f'<body>{OUT}<div class="site has-sidebar"><article>{STORY}</article><div class="sidebar">out</div></div>',
    "article below a fixed header": f'<body><div class="header-fixed"><header>out</header><article>{STORY}</article></div><footer>out</footer>',
    "form around the whole page": f'<body><form id="aspnetForm"><div id="topNav">out</div><article>{STORY}</article><div class="site-footer">out</div></form>',
    "form around a page without an article element": f'<body><form>{OUT}<div id="content">{STORY}</div><div id="footer">out</div></form>',
    "plain divisions": f'<body><div id="header"><a href="/">out</a></div><div id="main">{STORY}</div><div id="cookie-banner">out we use cookies</div>',
    "wrapper with the name of a layout": f'<body><div class="sidebar-left">{OUT}<div class="post">{STORY}</div><aside>out</aside></div>',
    "comments longer than the article": f'<body><div class="post">{STORY}</div><div id="comments"><p>{"out of place words " * 200}</p></div>',
    "comments that are articles": f'<body><main><article>{STORY}</article><section class="comment-list"><article><p>out</p></article></section></main>',
    "body alone": f"<body>{OUT}{STORY}<footer>&copy; out</footer>",
    "notice and search by role": f'<body><div role="search">out</div><div role="alert">out</div><main>{STORY}</main><div role="contentinfo">out</div>',
    "ids made from headings": f'<body><section id="social-history">{STORY}</section><div class="share-buttons">out</div>',
    "no markup but paragraphs": STORY,
}


def test_articles_of_many_layouts(spark):
    tree = webpage.train_tree(spark)
    for name, page in LAYOUTS.items():
        lines = webpage.main_text(page, tree).split("\n")
        assert [line.split()[0] for line in lines] == ["1", "2", "3", "4"], name


def test_nothing_of_an_article_is_dropped(spark):
    """Whatever their size and links, blocks inside an article stay and those of its surroundings go."""
    tree = webpage.train_tree(spark)
    sizes = list(itertools.product([1, 4, 8, 30, 200], [0.0, 0.4, 0.8, 1.0]))
    for values in itertools.product(sizes, repeat=3):
        flat = tuple(itertools.chain(*values))
        assert webpage.belongs(tree, (1.0, 0.0, *flat)) and not webpage.belongs(tree, (1.0, 1.0, *flat))


def test_archives_round_trip(spark, scratch_dir):
    long = "<p>é" * 60
    rows = [(5, "http://a/%41 é\n", long), (3, None, long), (-4, "x", None), (9, "y", ""), (8, "z", "short"), (7, "z", "short"), (6, "w", long + "!")]
    rows += [(100 + i, "u", f"{i} " * 2000) for i in range(50)]
    pages = spark.createDataFrame(rows + [(None, "n", long)], "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(warc.choose_originals(pages), f"file://{scratch_dir}/warc")
    for split in (warc.SPLIT_BYTES, 700):
        found = {row.page_id: row for row in warc.read_archives(archives, f"file://{scratch_dir}", split).collect()}
        assert len(found) == len(rows) + 1 and (found[None].url, found[None].refers_to) == ("n", 3)
        for page, url, html in rows:
            row, payload = found[page], (html or "").encode()
            assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(payload), hashlib.sha256(payload).hexdigest())
            assert (row.record_type, row.refers_to) == (("revisit", 3) if page == 5 else ("response", None))
            assert row.payload is None if page == 5 else bytes(row.payload) == payload


def test_reading_reports_the_payload_that_is_there():
    # Deliberately corrupted for the test: the payload isn't the one that the digest names.
    record = zlib.decompress(warc.encode_record(1, None, b"short", "0" * 64, None), 31)
    page = warc.decode_record(record.replace(b"Content-Length: 5\r", b"Content-Length: 9\r"))
    assert (page["payload_bytes"], page["payload_digest"]) == (5, hashlib.sha256(b"short").hexdigest())


def test_conversations_round_trip(spark):
    awkward = ["<", "<%", "<|", "<%|", "%<|%", "<<%|n", "a\nb<%n", "<|im_end|>", "\n", "", "assistant"]
    pairs = list(itertools.product(awkward, awkward))
    schema = "conv_id long, seq long, message long, kind string, role string, text string"
    events = spark.createDataFrame([(i, 1, 1, "message", *pair) for i, pair in enumerate(pairs)], schema)
    for row in chat.format_conversations(events).withColumn("trained", chat.trained_text()).collect():
        role, text = pairs[row.conv_id]
        assert [tuple(turn) for turn in row.turns] == [(role, text)]
        assert row.trained == (text if role == "assistant" else "")


def test_events_fold_into_final_messages(spark):
    # A made-up chat: streamed, edited and regenerated.
    log = [
        (1, 1, "message", "user", "hi"), (2, 2, "message", "assistant", None), (3, 2, "delta", None, "a"), (4, 2, "delta", None, "b"),
        (5, 1, "edit", None, "hey"), (6, 2, "regenerate", None, None), (7, 2, "delta", None, "c"), (8, 2, "delta", None, "d"),
        (9, 3, "delta", None, "lost start"),
    ]
    events = spark.createDataFrame([(1, *event) for event in log], "conv_id long, seq long, message long, kind string, role string, text string")
    found = chat.fold_events(events.repartition(4)).orderBy("message").collect()
    assert [tuple(row) for row in found] == [(1, 1, "user", "hey"), (1, 2, "assistant", "cd"), (1, 3, "", "lost start")]


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "DATA_BLOCK", 100)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 20)
    source = np.random.default_rng(1)
    centres = source.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + source.normal(size=8) * 0.05).tolist()) for i in range(700)]
    rows += [(700 + i, rows[3][1]) for i in range(30)] + [rows[0], (801, None), (802, []), (803, [float("nan")] * 8), (900, [None] * 8)]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, 5)
    usable = {i: np.floor(np.array(v) * 1024) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    expected = set()
    for query in (i for i in usable if i % 10 == 0):
        best = sorted((-int(usable[query] @ vector), i) for i, vector in usable.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(row) for row in found.collect()} == expected


@pytest.mark.parametrize("asked, held", [(10**5, 10**6), (10**6, 10**6), (3, 10**11)])
def test_scores_of_large_values_are_exact(spark, asked, held):
    """Products that a double can't hold, and sums that might not fit a 64-bit number."""
    source = random.Random(asked)
    rows = [(i, [float(source.randrange(-n, n)) for n in [held if i % 10 else asked] * 4]) for i in range(80)]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, 5)
    whole = {i: [int(x * 1024) for x in vector] for i, vector in rows}
    expected = set()
    for query in range(0, 80, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[query], vector)), i) for i, vector in whole.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(row) for row in found.collect()} == expected
    assert max(row[3] for row in expected) > 1 << 53


def test_cover_tree_prunes_far_clusters():
    source = np.random.default_rng(2)
    centres = source.normal(size=(20, 4)) * 1000
    data = np.floor(np.repeat(centres, 200, 0) + source.normal(size=(4000, 4)))
    search = nearest._Search(data[:5], np.arange(5) + 10**6, data, np.arange(len(data)), 3)
    compared = []
    compare = search._compare
    search._compare = lambda queries, rows: (compared.append(len(rows)), compare(queries, rows))
    search.visit(nearest.cover_tree(data[:5]), nearest.cover_tree(data))
    assert sum(compared) < len(data) / 2
    assert (search.scores == np.sort(data[:5] @ data.T, 1)[:, :-4:-1]).all()
