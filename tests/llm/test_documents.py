"""Operators on documents against brute force, on small made-up rows with odd ones among them."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm import language_id, line_dedup, quality_rules, simhash_dedup, source_mix
from reviewlens.llm.components import component_roots

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint int, size string"


def made_up_documents(seed=3, n=120):
    """Random words, copies, copies with one word changed, shared lines, odd texts and an odd column or two."""
    rng = random.Random(seed)
    syllables = {"en": ["th", "ing", "ea", "wo", "st"], "fr": ["eau", "oi", "que", "é", "aux"],
                 "de": ["sch", "ung", "ei", "ü", "ß"], "es": ["ción", "que", "ado", "ñ", "la"]}
    texts = []
    for i in range(n):
        lang = sorted(syllables)[i % 4]
        word = lambda: "".join(rng.choices(syllables[lang], k=rng.randint(1, 3)))
        text = "\n".join(" ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(5))
        if i % 10 == 7:
            text = texts[-4][0]
        elif i % 10 == 8:
            words = texts[-4][0].split(" ")
            words[len(words) // 2] = "changed"
            text = " ".join(words)
        texts.append((text, lang))
    texts += [(None, "en"), ("", None), (" \n\t", "en"), ("word", None), ("###", None), ("a b a b a b a b", "de"),
              ("long " * 30_000, "en"), ("x" * 50_000, None)]
    rows = [(i, t, lang, rng.choice(["s1", "s2", None, "ä"]), len(t or ""), i, "x") for i, (t, lang) in enumerate(texts)]
    return rows + [rows[0], (None, "no id here", "en", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_text_measures(docs):
    for row in quality_rules.text_measures(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).join(
            docs.dropDuplicates(["doc_id"]).selectExpr("doc_id as id", "text"), "id").collect():
        words, text = words_of(row.text), row.text or ""
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_rules_that_agree_outvote_the_odd_one(spark):
    good, bad = [(1, 1, 1)] * 80 + [(1, 1, -1)] * 4, [(-1, -1, 1)] * 10 + [(-1, -1, 0)] * 10
    votes = spark.createDataFrame(good + bad, "a int, b int, c int")
    kept = {(r.a, r.c): r.quality > 0.5 for r in quality_rules.scored(votes, ["a", "b", "c"]).collect()}
    assert kept == {(1, 1): True, (1, -1): True, (-1, 1): False, (-1, 0): False}


def test_near_duplicate_groups(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [simhash_dedup.text_fingerprint(r.text, 4) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4)
                 for i in range(len(rows))]
    ids = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = Counter((r.doc_id, ids[g]) for r, g in zip(rows, group))
    assert Counter((r.id, r.component) for r in simhash_dedup.near_duplicate_groups(docs).collect()) == expected
    kept = [r.doc_id for r in simhash_dedup.keep_one_per_group(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted({c for i, c in expected if c is not None})


def test_long_chains_have_one_root(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(1, 41), 0), 101: 100, 102: 100}


def test_repeated_lines(docs):
    rows = sorted({(r.doc_id if r.doc_id is not None else -1, r.text) for r in docs.collect() if r.text is not None})
    seen, exact, expected = [], set(), {}
    for doc_id, text in rows:
        kept = []
        for line in text.split("\n"):
            words = " ".join(words_of(line))
            near = words not in exact and any(line_dedup.one_edit_apart(words, old) for old in seen
                                              if max(words.count(" "), old.count(" ")) >= 4)
            if not words or not (words in exact or near):
                kept.append(line)
            if words and words not in exact:
                exact.add(words)
                seen.append(words)
        expected[doc_id] = "\n".join(kept)
    got = {r.doc_id if r.doc_id is not None else -1: r.text for r in line_dedup.drop_repeated_lines(docs).collect()
           if r.text is not None}
    assert got == expected


def test_short_lines_one_edit_apart(spark):
    texts = ["p q r s t u\na b c d\nx y\none two three four five six seven eight nine", "p q r s t v\na b c d e\nx z\na b c z",
             "one two three four five six seven eight nine ten"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "x z\na b c z", 2: ""}


@pytest.mark.parametrize("a, b, apart", [("a b c", "a x c", True), ("a b c", "a c", True), ("a b c", "a b c d", True),
                                         ("a b c", "a b c", True), ("a b c", "b c a", False), ("a b", "a b c d", False)])
def test_one_edit_apart(a, b, apart):
    assert line_dedup.one_edit_apart(a, b) == line_dedup.one_edit_apart(b, a) == apart


def test_language_of_held_out_texts(docs, spark):
    model = language_id.train(docs.where("doc_id % 3 <> 1"))
    found = docs.where("doc_id % 3 = 1").select("text", "lang", language_id.identify(docs.text, model).alias("found")).collect()
    worded = [r for r in found if r.text and len(r.text) > 20 and r.lang]
    assert sum(r.found.lang == r.lang for r in worded) >= 0.9 * len(worded)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("été",)], "text string")
    got = [r[0] for r in odd.select(language_id.identify(odd.text, model)).collect()]
    assert [r.lang for r in got[:3]] == ["und"] * 3 and got[3].lang != "und"
    assert all(0 <= r.score <= 1 for r in got)


def test_close_languages_form_families():
    # Made-up phrases: two pairs of close languages, and one with letters of its own.
    phrases = {"hr": "tko je vidio bijelo mlijeko i lijepo dijete", "sr": "ko je video belo mleko i lepo dete",
               "es": "la ciudad donde nadie puede dormir esta noche", "pt": "a cidade onde nada pode dormir esta noite",
               "el": "η πόλη κοιμάται"}
    profiles = {name: language_id.trigram_frequencies(text) for name, text in phrases.items()}
    found = language_id.language_families(profiles)
    assert found == {"hr": "hr", "sr": "hr", "es": "es", "pt": "es", "el": "el"}
    assert language_id.language_families({"en": profiles["es"]}) == {"en": "en"}


def test_mix_reaches_its_targets(docs):
    rows = source_mix.mixed(docs, [3, 1, 2]).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r.size
    assert sum(r.size for r in rows) == sum(len(words_of(r.text)) for r in docs.collect())
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [3, 1, 2, 3]))
    low, high = 0.0, 1e9  # bisect the level at which all targets together are the budget
    for _ in range(200):
        level = (low + high) / 2
        full = sum(min(2 * sizes[s], level * weights[s]) for s in sizes)
        low, high = (level, high) if full < 1.5 * sum(sizes.values()) else (low, level)
    for source in sizes:
        own = [r for r in rows if r.source == source]
        target = min(2 * sizes[source], low * weights[source])
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own)
    assert source_mix.mixed(docs, [3, 1, 2]).exceptAll(source_mix.mixed(docs, [3, 1, 2])).count() == 0


def test_empty_tables(no_docs):
    assert quality_rules.document_quality(no_docs).count() == 0
    assert simhash_dedup.keep_one_per_group(no_docs).count() == 0
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0
    assert source_mix.mix_documents(no_docs, [1]).count() == 0
    assert no_docs.select(language_id.identify(no_docs.text, language_id.train(no_docs))).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs):
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = spark.createDataFrame(stage(spark, now, "").collect(), SCHEMA)
        assert now.columns == docs.columns and now.count() > 0, name
    final = corpus_pipeline.STAGES[-1][1](spark, now, "").collect()
    assert len(final) == now.count() and all(len(r.ids) for r in final)


def test_stages_keep_columns_named_like_their_own(spark):
    names = ["_language", "dropped_lines", "of", "dropped", "copies", "round", "first_finish", "turn", "finish", "size", "id",
             "fingerprint", "a", "b", "best"]
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue", "grey")]
    docs = spark.createDataFrame([(i, text, "en" if i % 2 else "fr", "s", *[f"{name}{i}" for name in names])
                                  for i, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    given = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and {tuple(r) for r in found.collect()} == given, name


def test_serving_ends_with_the_budget(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(1, 400) / 100, rng.randint(1, 30)) for _ in range(500)]
    served = spark.createDataFrame(rows, "finish double, size long").repartition(6)
    for budget in (0.0, 1.0, 700.5, 4000.0, 1e9):
        end = source_mix.serving_end(served, budget)
        latest = max((finish for finish, _ in rows if finish <= end), default=None)
        before = sum(size for finish, size in rows if latest is not None and finish < latest)
        after = sum(size for finish, size in rows if finish <= min((f for f, _ in rows if f > end), default=end))
        assert before <= budget <= after or budget > sum(size for _, size in rows)


def test_unlabelled_documents_pass(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, "").collect()
    expected = [r for r in unlabelled.collect() if any(c.isalpha() for c in r.text or "")]
    assert len(expected) > 100 and Counter(kept) == Counter(expected)


def test_one_document_stays_of_each_group_whatever_the_ids(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(300)) for name in "abcd"}
    near = lambda name: texts[name] + " more"
    rows = [(1, texts["a"]), (2, near("a")), (2, texts["b"]), (3, texts["c"]), (3, near("c")), (None, texts["d"]),
            (None, near("d")), (None, near("b")), (3, texts["c"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(simhash_dedup.near_duplicate_groups(docs.where(F.col("text").startswith(f"{name}0 "))).select(
        "component").distinct().count() == 1 for name in texts)
    kept = simhash_dedup.keep_one_per_group(docs).collect()
    assert sorted((r.text[0], r.doc_id or 0) for r in kept) == [("a", 1), ("b", 2), ("c", 3), ("d", 0)]


def test_comparing_fingerprints_sends_no_keys_through_the_driver(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash_dedup.close_fingerprints(prints, 4, 7)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "SortMergeJoin" in plan


def test_near_duplicates_of_many_documents_need_no_large_broadcast(spark):
    # Made-up texts, every other one a copy; the limit is above what any small table takes, and below their fingerprints' keys.
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.md5((F.col("id") / 2).cast("long").cast("string")).alias("text"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "24m")
    try:
        assert simhash_dedup.keep_one_per_group(docs).count() == 10_000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_kept_documents_are_not_sent_through_the_driver(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.md5(F.col("id").cast("string")).alias("text"))
    kept = simhash_dedup.keep_one_per_group(docs)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "SortMergeJoin" in plan
    assert kept.count() == 1000
