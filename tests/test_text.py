"""Text cleaning functions on hand-made rows, including odd ones."""

import time
from html.entities import html5

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import functions as F

from reviewlens.functions import text as tx

STOP = ["a", "and", "not", "of", "the", "it", "i", "s", "t", "didn"]


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("good<br>film", "goodfilm"),
        ('<script>var t="</p>";</script>fine', "fine"),
        ("1 < 2 &amp;lt; x", "1 < 2 &lt; x"),
        ("it&apos;s", "it's"),
        ("a<!-- gone -->b<STYLE x>p{}</style >c", "abc"),
        ("&AMP; &QUOT;x&QUOT; &HELLIP; &bogus;", '& "x" &HELLIP; &bogus;'),
        ("caf&eacute; &#233; &#xE9;", "café é é"),
        ("", ""),
        (None, None),
    ],
)
def test_strip_html(spark, raw, expected):
    assert one(spark, tx.strip_html("t"), raw) == expected


def test_every_standard_name_is_decoded_in_its_exact_case(spark):
    names = sorted(name for name in html5 if name.endswith(";"))
    rows = spark.createDataFrame([(name, f"a&{name}b&amp;{name}") for name in names], "name string, t string")
    for row in rows.select("name", tx.decode_entities("t").alias("out")).collect():
        assert row.out == f"a{html5[row.name]}b&{row.name}"


def test_numbers_of_no_character_stay_text(spark):
    texts = ["&#xD800;", "&#xdfff;", "&#55296;", "&#1114112;x", "&#x110000;", "&#99999999999;", "&#;", "&#x;", "&#12a;",
             "&;", "&", "&&;", "& amp;", "&amp", "&lt &gt", "&" + "a" * 99 + ";"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.out for r in rows.select(tx.decode_entities("t").alias("out")).collect()] == texts
    known = {"&#xD7FF;": "\ud7ff", "&#57344;": "\ue000", "&#x1F600;&#0000065;": "😀A", "&&amp;": "&&", "x&lt;": "x<"}
    rows = spark.createDataFrame([(t,) for t in known], "t string")
    assert [r.out for r in rows.select(tx.decode_entities("t").alias("out")).collect()] == list(known.values())


def test_letters_only_keeps_length_and_is_idempotent(spark):
    out = one(spark, tx.letters_only("t"), "café 10/10")
    assert out == "caf" + " " * 7
    assert one(spark, tx.letters_only("t"), out) == out
    # A character outside the basic plane is one code point, so one space.
    assert one(spark, tx.letters_only("t"), "a😀b") == "a b"


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("The BEST film.<br /><br />Great acting!", "best film great acting"),
        ("Best plot &amp; great music", "best plot great music"),
        ("Not the best: a waste", "best waste"),
        ("Waste, waste of 90 minutes", "waste waste minutes"),
        ("I didn't like it", "like"),
        ("the and of", ""),
        ("", ""),
        (None, ""),
    ],
)
def test_clean_text(spark, raw, expected):
    assert one(spark, tx.clean_text("t", STOP), raw) == expected


@pytest.mark.parametrize(
    "raw",
    [" A  b\tC. ", "a\n\nb", "", "  ", "x\u000by\u000cz\r", "İstanbul x", "tail\n\n", "\tlead"],
)
def test_tokenize_matches_spark_ml_tokenizer(spark, raw):
    df = spark.createDataFrame([(raw,)], "t string")
    expected = Tokenizer(inputCol="t", outputCol="o").transform(df).first().o
    assert one(spark, tx.tokenize("t"), raw) == expected


def test_tokenize_examples(spark):
    assert one(spark, tx.tokenize("t"), " A  b\tC. ") == ["", "a", "", "b", "c."]
    assert one(spark, tx.tokenize("t"), "") == [""]
    assert one(spark, tx.tokenize("t"), "  ") == []
    assert one(spark, tx.tokenize("t"), None) == []


def test_split_words(spark):
    assert one(spark, tx.split_words("t"), "  Ab cD  e ") == ["ab", "cd", "e"]
    assert one(spark, tx.split_words("t"), None) == []


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["a", "The", "film", "", "not", "NOT", "x"]), max_size=12))
def test_remove_words_is_idempotent_subsequence(spark, tokens):
    df = spark.createDataFrame([(tokens,)], "t array<string>")
    once = df.select(tx.remove_words("t", STOP).alias("o")).first().o
    twice = spark.createDataFrame([(once,)], "t array<string>").select(
        tx.remove_words("t", STOP).alias("o")).first().o
    assert once == twice
    assert once == [t for t in tokens if t.lower() not in STOP]


def test_bigrams(spark):
    assert one(spark, tx.bigrams("t"), ["a", "b", "c"], "t array<string>") == ["a b", "b c"]
    assert one(spark, tx.bigrams("t"), ["a"], "t array<string>") == []
    assert one(spark, tx.bigrams("t"), [], "t array<string>") == []


def test_hashing_buckets_of_known_words():
    h = HashingTF(numFeatures=1000)
    got = {w: h.indexOf(w) for w in ["best", "waste", "good", "bad", "movie", "terrible"]}
    assert got == {"best": 763, "waste": 12, "good": 168, "bad": 956, "movie": 439, "terrible": 932}


def test_clean_path_has_no_python_evaluation(spark):
    df = spark.createDataFrame([("x<br>y",)], "t string").select(tx.clean_text("t", STOP).alias("o"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aZ <>&;!-/éİK\n\tsS")), max_size=30))
def test_ascii_words_equals_split_of_letters_only(spark, raw):
    df = spark.createDataFrame([(raw,)], "t string")
    row = df.select(tx.ascii_words("t").alias("a"), tx.split_words(tx.letters_only("t")).alias("b")).first()
    assert row.a == row.b


def test_references_beyond_the_last_code_point_stay_text(spark):
    texts = ["&#1114112;x", "&#x110000;", "&#99999999999;", "&#1114111;", "&#x10FFFF;", "a &amp; b", "&#0000065;"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(tx.strip_html("t")).collect()
    assert [r[0] for r in rows] == ["&#1114112;x", "&#x110000;", "&#99999999999;", "\U0010ffff", "\U0010ffff", "a & b", "A"]


def test_cleaning_time_does_not_explode_on_long_odd_reviews(spark):
    # Made-up reviews of 60,000 characters: unclosed markup and one long run of blanks.
    texts = ["<!-- " * 12_000, "<a " * 20_000, "x" + " " * 60_000 + "y"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    start = time.perf_counter()
    rows = df.select(F.length(tx.strip_html("t")), F.size(tx.tokenize("t"))).collect()
    assert time.perf_counter() - start < 5
    assert [r[0] for r in rows] == [len(t) for t in texts]
    assert rows[2][1] == 60_001
