"""Approximate reports stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.sketches import heavy_hitters
from reviewlens.plans import reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    import os

    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def test_vocabulary_size_within_two_percent(spark, data_dir):
    docs = reports.clean_corpus(spark, data_dir, reports.STANDARD)
    exact = docs.select(F.explode("tokens")).distinct().count()
    estimate = reports.approx_vocabulary_size(spark, data_dir).first().distinct_words
    assert abs(estimate - exact) <= 0.02 * exact


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    docs = reports.load_corpus(spark, data_dir).select("label", F.size(reports.words_of("text")).alias("n"))
    q = {r.label: r for r in reports.review_length_quantiles(spark, data_dir).collect()}
    for label, row in q.items():
        counts = sorted(r.n for r in docs.where(F.col("label") == label).collect())
        n = len(counts)
        for p, value in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            assert value in counts
            ranks = [i + 1 for i, c in enumerate(counts) if c == value]
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1
        assert row.q50 <= row.q90 <= row.q99


def test_binned_auc_close_to_exact(spark, data_dir):
    exact = reports.roc_auc(spark, data_dir).first().auc
    binned = reports.binned_roc_auc(spark, data_dir).first().auc
    assert abs(exact - binned) <= 0.005


def test_top_terms_counts_and_coverage(spark, data_dir):
    docs = reports.clean_corpus(spark, data_dir, reports.STANDARD)
    tokens = docs.select(F.explode("tokens").alias("term"))
    n = tokens.count()
    exact = {r.term: r.c for r in tokens.groupBy("term").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.term: r.approx_count for r in reports.approx_top_terms(spark, data_dir).collect()}
    assert len(got) <= 100
    for term, c in got.items():
        assert abs(c - exact[term]) <= 0.001 * n
    hundredth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    for term, c in exact.items():
        if c > hundredth + 0.002 * n:
            assert term in got


@pytest.mark.parametrize("parts", [1, 7, 40])
@pytest.mark.parametrize("slack", [0.0001, 0.01])
def test_heavy_hitters_keep_their_bounds_however_the_corpus_is_divided(spark, data_dir, parts, slack):
    docs = reports.clean_corpus(spark, data_dir, reports.STANDARD).select("tokens").repartition(parts)
    exact = {r.t: r.n for r in docs.select(F.explode("tokens").alias("t")).groupBy("t").agg(F.count("*").alias("n")).collect()}
    check_heavy_hitters(exact, heavy_hitters(docs, 10 * slack, slack), 10 * slack, slack)


def check_heavy_hitters(exact, found, share, slack):
    total = sum(exact.values())
    rows = {r.term: r for r in found.collect()}
    for term, row in rows.items():
        assert row.min_count <= exact[term] <= row.max_count
        assert row.max_count - row.min_count <= slack * total
        assert exact[term] >= (share - slack) * total
    assert {term for term, n in exact.items() if n >= share * total} <= set(rows)
    assert len(rows) == found.count()


def test_heavy_hitters_of_a_flood_of_rare_terms(spark):
    # Made-up tokens: 60,000 terms that occur once between repeats of a few; 100 counters must do.
    docs = spark.range(0, 600, 1, 6).select(F.flatten(F.array(
        F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.concat(F.lit("rare"), F.col("id") * 100 + i)),
        F.array_repeat(F.lit("often"), 20), F.array_repeat(F.lit("seldom"), 1),
        F.array(F.lit(None).cast("string")))).alias("tokens"))
    exact = {f"rare{i}": 1 for i in range(60_000)} | {"often": 12_000, "seldom": 600}
    check_heavy_hitters(exact, heavy_hitters(docs, 0.05, 0.01), 0.05, 0.01)
    assert heavy_hitters(docs.limit(0)).count() == 0
    assert heavy_hitters(spark.createDataFrame([([],), (None,)], "tokens array<string>")).count() == 0
