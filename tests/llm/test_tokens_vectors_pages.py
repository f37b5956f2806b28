"""Token files, embeddings and web pages against the tokenizer library and brute force."""

import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reviewlens.llm import html_text, token_shards, url_filter, vector_dedup, word_bpe

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts(n=3000):
    """Random mixtures of letters, marks, white space and special tokens."""
    rng = random.Random(1)
    parts = [*"aAbBéÉßΣςİK '’s \t\n\x0b\x1c\x1f\x85\xa0 ​　﻿中かな각🎉1²Ⅷ_-#\0ЖǅﬁΑ", "é",
             "<|endoftext|>", "<|startoftext|>", "'s", "'LL", "the", "ing"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(n)] + ["", " ", "ab" * 50_000]


def test_encoding_equals_the_library(spark):
    library, texts = Tokenizer.from_file(TOKENIZER), odd_texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(-1, None)], "doc_id long, text string")
    codec = word_bpe.corpus_encoder(docs, TOKENIZER, lexicon_words=500)
    rows = docs.select("doc_id", word_bpe.encoded(docs.text, codec).alias("ids")).select(
        "doc_id", "ids", word_bpe.decoded(F.col("ids"), codec).alias("back")).collect()
    for row in rows:
        ids = library.encode(texts[row.doc_id] if row.doc_id >= 0 else "", add_special_tokens=False).ids
        assert (row.ids, row.back) == (ids, library.decode(ids, skip_special_tokens=False))


def test_every_character_is_encoded_like_the_library_does():
    with open(TOKENIZER, encoding="utf-8") as file:
        codec = word_bpe.WordBpe(file.read()).open()
    library = Tokenizer.from_file(TOKENIZER)
    texts = [" ".join(f"a{chr(c)}b" for c in range(start, start + 256) if not 0xD800 <= c < 0xE000)
             for start in [*range(0, 0x20000, 256), 0x2FF00, 0xE0000, 0x10FF00]]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert codec.encode(text).tolist() == expected.ids


def test_long_pieces_are_not_remembered():
    found = word_bpe.Remembered(str.upper)
    assert found["short"] == "SHORT" and found["x" * 1000] == "X" * 1000 and list(found) == ["short"]


def test_encoded_rows_tell_what_they_decode_to(spark):
    library, texts = Tokenizer.from_file(TOKENIZER), odd_texts(300)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in corpus_pipeline.token_ids(spark, docs.withColumn("source", F.lit("x")), "").collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        assert (row.ids, row.decoded_sha256) == (ids, hashlib.sha256(back.encode()).hexdigest())


def test_lexicon_holds_exactly_its_words(tmp_path):
    rng = random.Random(2)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 7))): [rng.randrange(99) for _ in range(rng.randint(1, 4))]
             for _ in range(2000)}
    path = tmp_path / "lexicon"
    path.write_bytes(word_bpe.compile_lexicon(words))
    lexicon = word_bpe.Lexicon(str(path))
    assert all(lexicon.get(word) == ids for word, ids in words.items())
    assert not any(lexicon.get(word + x) for word in words for x in ("z", "ab") if word + x not in words)


def test_shards_round_trip(spark):
    texts = odd_texts(400)
    rows = [(i * 7 - 300, t) for i, t in enumerate(texts)] + [(None, "no id"), (5, None), (5, "again"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    catalogue, folder = token_shards.write_corpus(docs, TOKENIZER, end_id=1, docs_per_shard=100)
    found = token_shards.read_corpus(catalogue, folder, lambda ids: (ids.tolist(),), "ids array<long>").collect()
    assert catalogue.select("name").distinct().count() > 2
    library, at = Tokenizer.from_file(TOKENIZER), 0
    expected = sorted((-10**9 if i is None else i, library.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows)
    assert sorted((-10**9 if r.doc_id is None else r.doc_id, r.ids) for r in found) == expected
    for row in sorted(found, key=lambda r: r.start):
        assert (row.start, row.n_tokens) == (at, len(row.ids))
        at += row.n_tokens


def test_shards_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    catalogue, folder = token_shards.write_corpus(none, TOKENIZER, end_id=1)
    assert token_shards.read_corpus(catalogue, folder, lambda ids: (len(ids),), "n long").count() == 0
    assert word_bpe.encoded_rows(none.withColumn("source", F.lit("x")), word_bpe.corpus_encoder(none, TOKENIZER)).count() == 0


def test_perfect_hash_and_strangers(tmp_path):
    ids = np.random.default_rng(1).choice(10**12, 5000, replace=False)
    name, *_ = token_shards.ShardWriter(str(tmp_path), False).write((int(i), b"\1\0\0\0") for i in ids)
    reader = token_shards.ShardReader(str(tmp_path), name)
    assert (reader.find(ids)[0] == np.arange(5000)).all()
    assert (reader.find(-1 - ids)[0] == -1).mean() > 0.999


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 64))
    near = centres[rng.integers(0, 60, 500)] + rng.standard_normal((500, 64)) * rng.choice([0.05, 0.2, 0.25], (500, 1))
    vectors = np.vstack([rng.standard_normal((900, 64)), near, near[:40], near[:40] * 3])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    group = np.arange(len(units))
    for _ in range(50):
        group = np.where(linked, group[None, :], len(units)).min(axis=1)
    odd = [None, [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [], [1.0, 2.0], [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(5000 + i, v, "x") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, copies string")
    got = {r.id: (r.n_links, r.component) for r in vector_dedup.near_duplicate_vectors(df).collect()}
    found = sum(n for i, (n, _) in got.items() if i < 5000)
    assert 0.995 * (linked.sum() - len(units)) <= found <= linked.sum() - len(units)
    assert np.mean([got[i][1] == g for i, g in enumerate(group)]) > 0.99
    assert [got[5000 + i] for i in range(8)] == [(0, 5000 + i) for i in range(6)] + [(1, 5006), (1, 5006)]
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("width, rows", [(8, 2_000), (64, 2_000), (64, 10_000)])
def test_vectors_right_at_the_limit_are_found_at_any_size(spark, width, rows):
    rng = np.random.default_rng(width)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    first = unit(rng.standard_normal((rows // 2, width)))
    aside = rng.standard_normal(first.shape)
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    vectors = np.vstack([first, 0.951 * first + np.sqrt(1 - 0.951 ** 2) * aside])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = sum(r.n_links for r in vector_dedup.near_duplicate_vectors(df).select("n_links").collect())
    linked = (vectors @ vectors.T >= 0.95).sum() - rows
    assert 0.995 * linked <= found <= linked


# Made-up pages for the test.
@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav>Menu</nav><article><h1>Title</h1><p>One,\n two.<p>Three <b>four</b>.</article><footer>End</footer>",
     "Title\nOne, two.\nThree four."),
    ("<div class='sidebar'><p>Other, news, here.</p></div><div id=story><p>The story, told.</p><p>More.</p></div>"
     "<div id='comments'><p>Nice, really nice, post!</p></div><script>var a = '</p>';</script>", "The story, told.\nMore."),
    ("<article><p>Body.</p><div class='ad-box'>Buy</div><form><p>Mail</p></form></article>", "Body."),
    # Wrappers named after furniture hold the content, real furniture beside or in them does not.
    ("<div class='content has-sidebar'><article><p>The story, told.</p></article><div class='sidebar'>Other news of today</div>"
     "</div>", "The story, told."),
    ("<div class='no-sidebar'><div class='post social'><p>The story, told at length.</p></div><div class='widget'>Other</div>"
     "</div><div id='comments'><article class='comment'><p>A comment that is far longer than the whole story.</p></article>"
     "</div>", "The story, told at length."),
    ("<div class='row no-sidebar'><p>First part, long enough.</p></div><div class='row no-sidebar'><p>Second, short.</p></div>",
     "First part, long enough.\nSecond, short."),
    # Title, lead, bare text and short sections around the longest part stay, a list of links does not.
    ("<div><h1><a href='/1'>Title</a></h1><p>Lead</p>Bare <a href='/2'>text</a> here<div><p>Body, one.</p><p>Body, two.</p>"
     "</div><ul><li><a href='/3'>Other story</a></li></ul></div>", "Title\nLead\nBare text here\nBody, one.\nBody, two."),
    ("<section><div><p>Short.</p></div></section><section><div>" + "<p>A long, long part.</p>" * 10 + "</div></section>",
     "\n".join(["Short."] + ["A long, long part."] * 10)),
    # End tags that are left out: of the head, a menu, a button, a comment, a tag at the end of the page.
    ("<html><head><title>T</title><meta charset=utf-8><body><p>The story, told.</p></body></html>", "The story, told."),
    ("<head><title>T</title><p>The story, told.</p>", "The story, told."),
    ("<nav><ul><li>Home</li></ul><article><p>The story, told.</p></article>", "The story, told."),
    ("<div><p>Before.</p><div><button>Go <b>on</b></div><p>The story, told.</p></div>", "Before.\nThe story, told."),
    ("<nav>One<nav>Two</nav><main><p>The story, told.</p></main>", "The story, told."),
    ("<aside><article><p>Teaser</p></article></aside><article><p>The story, told.</p></article>", "The story, told."),
    ("<p>The story, told.</p><!-- x <p>", "The story, told."), ("<p>Told &amp; 1 < 2</p> <a href='x", "Told & 1 < 2"),
    ("<p>The story, told.</p><script>if (a > b) { c", "The story, told."),
    # A form around the whole page, and one in it.
    ("<form id='page'><div class='menu'>Home</div><div><p>The story, told at length.</p></div><input value='x'></form>",
     "The story, told at length."),
    ("<p>The story, told at length.</p><form><p>Your mail, please.</p></form>", "The story, told at length."),
    # An article's own header holds its title.
    ("<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By x</p></header><p>The story, told.</p></article>",
     "Title\nThe story, told."),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("html", ["<b>" * 8000 + "</i>" * 8000, "<a " * 20_000, "<a <p>" * 8000, "<nav>" * 8000,
                                  "<p>" * 8000, "<li><b>" * 8000, "</p>" * 20_000, "<!--" * 20_000, "<div>" * 8000 + "x"])
def test_broken_pages_take_no_long_time(html):
    start = time.process_time()
    html_text.main_text(html)
    assert time.process_time() - start < 1


def test_addresses(spark):
    urls = ["http://a.net/en/x", "https://EXAMPLE.net/en/1?q", "http://www.example.com/de/2#x", "http://x.org/fr/", None,
            "no scheme", "http://bets.example.com/en/5", "http://news.example.com/en/6", "http://a.net", "http://notnet/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://{'bets' if i % 4 == 0 else 'news'}.example.com/en/{i}", i % 4 == 0)
                                      for i in range(80)] + [(None, True), ("http://x.org", None)], "url string, blocked boolean")
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    rows = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(pages, labelled, rules).collect()}
    assert rows == {
        0: ("a.net", "/en/x", "net/", "block"), 1: ("example.net", "/en/1", "example.net/en/", "allow"),
        2: ("www.example.com", "/de/2", "example.com/de/", "block"), 3: ("x.org", "/fr/", "org/fr/", "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("bets.example.com", "/en/5", None, "block"),
        7: ("news.example.com", "/en/6", None, "allow"), 8: ("a.net", "", None, "allow"), 9: ("notnet", "/x", None, "allow")}
    assert url_filter.judged(pages.limit(0), labelled.limit(0), rules).count() == 0


def test_many_sure_rules_hide_no_other(spark):
    # Made-up addresses: eleven tokens that always come together, and a host that is blocked nearly always.
    urls = ([("http://a.b.c.d.e.f.g.h.i.j.k/", True)] * 60 + [("http://shady.example.com/", i > 4) for i in range(50)]
            + [("http://news.example.com/", False)] * 200)
    labelled = spark.createDataFrame(urls, "url string, blocked boolean")
    pages = spark.createDataFrame([(i, f"http://{host}/") for i, host in enumerate(
        ["shady.example.com", "news.example.com", "k.org"])], "page_id long, url string")
    assert {r.id: r.verdict for r in url_filter.judged(pages, labelled, []).collect()} == {0: "block", 1: "allow", 2: "block"}


def test_shortest_rules_fit_the_same_addresses(spark):
    sets = [["a", "b"], ["b", "a", "c"], ["c"], ["c", "d"], ["d", "e", "f"], ["b", "d", "e", "f"], ["a", "d"]]
    rules = spark.createDataFrame([(x, 1.0) for x in sets], "antecedent array<string>, confidence double")
    assert sorted(r.antecedent for r in url_filter.shortest_rules(rules).collect()) == [["a", "b"], ["a", "d"], ["c"], ["d", "e", "f"]]


def test_hosts_with_digits_can_be_blocked(spark):
    # Made-up addresses.
    labelled = spark.createDataFrame([(f"http://{'bet365' if i % 4 == 0 else 'news'}.example.com/{i}", i % 4 == 0)
                                      for i in range(80)], "url string, blocked boolean")
    pages = spark.createDataFrame([(0, "http://bet365.example.com/900"), (1, "http://news.example.com/900")],
                                  "page_id long, url string")
    assert {r.id: r.verdict for r in url_filter.judged(pages, labelled, []).collect()} == {0: "block", 1: "allow"}


def test_tokens_that_always_come_together_are_mined_as_one(spark):
    # Made-up addresses: thirty tokens in every blocked one.
    constant = ".".join(f"w{i}" for i in range(30))
    labelled = spark.createDataFrame([(f"http://{constant}/{i}", True) for i in range(60)]
                                     + [(f"http://news.example.com/{i}", False) for i in range(180)], "url string, blocked boolean")
    pages = spark.createDataFrame([(0, f"http://{constant}/x"), (1, "http://w7.org/"), (2, "http://news.example.com/900"), (3, None)],
                                  "page_id long, url string")
    start = time.monotonic()
    assert {r.id: r.verdict for r in url_filter.judged(pages, labelled, []).collect()} == {0: "block", 1: "block", 2: "allow", 3: "allow"}
    assert time.monotonic() - start < 60
