"""Physical plans: pruning, pre-shuffle limits, broadcast of bounded tables."""

from reviewlens.plans import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_corpus_limits_versions_before_the_shuffle(spark, sf001):
    p = plan(reports.load_corpus(spark, sf001))
    assert "WindowGroupLimit" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(reports.holdout_split(spark, sf001))
    assert "ReadSchema: struct<review_id:string,sentiment:int,loaded_at:timestamp_ntz>" in p


def test_bag_of_words_broadcasts_the_bounded_vocabulary(spark, sf001):
    _docs, _vocab, counts = reports.bag_of_words_counts(spark, sf001)
    p = plan(counts)
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_word_statistics_aggregate_partially(spark, sf001):
    p = plan(reports.word_label_probability(spark, sf001))
    assert "partial_count" in p
