"""Curation, quarantine, change feed and incremental ingest on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import corpus as cp
from reviewlens.plans import ingest as ing
from reviewlens.session import run_folder
from reviewlens.sources.tables import REVIEW_UPDATES, REVIEWS


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Made-up landed rows: a repeat, a corrected version, invalid and missing labels.
LANDED = [
    ("r1", 10, 1, "Great film", ts(1), ts(1, 5), "f1"),
    ("r1", 10, 1, "Great film", ts(1), ts(1, 5), "f1"),          # file loaded twice
    ("r2", 11, 0, "Bad <b>film</b>", ts(1), ts(2, 1), "f2"),
    ("r2", 11, 1, "Good film after all", ts(1), ts(9, 1), "f3"),  # corrected version
    ("r3", None, 9, "odd label", None, ts(2, 2), "f2"),           # invalid label
    ("r4", 12, 1, "was valid", ts(1), ts(2, 3), "f2"),
    ("r4", 12, None, "label lost", ts(1), ts(9, 2), "f3"),        # latest has no label
    ("r5", 12, 0, None, ts(1), ts(9, 3), "f3"),                   # null text
    ("r6", 12, 1, " \t\n", ts(1), ts(9, 4), "f3"),                # blank text
]


def landed(spark):
    return spark.createDataFrame(LANDED, REVIEWS)


def test_curated_keeps_latest_valid_version(spark):
    rows = {r.review_id: r for r in cp.curated_reviews(landed(spark)).collect()}
    assert set(rows) == {"r1", "r2", "r5", "r6"}
    assert rows["r2"].sentiment == 1 and rows["r2"].review == "Good film after all"
    assert rows["r5"].review is None and rows["r6"].review == " \t\n"


def test_quarantine_lists_every_bad_row_once(spark):
    got = sorted((r.review_id, r.reason) for r in cp.quarantine(landed(spark)).collect())
    assert got == [("r3", "invalid_label"), ("r4", "missing_label")]


def test_conflicting_review_ids(spark):
    rows = {r.review_id: r for r in cp.conflicting_review_ids(landed(spark)).collect()}
    assert set(rows) == {"r2", "r4"}
    assert rows["r2"].versions == 2 and rows["r2"].label_changed is True
    assert rows["r4"].label_changed is True   # null counts as a value


def test_load_quality_report(spark):
    rows = {r.source_file: r for r in cp.load_quality_report(landed(spark)).collect()}
    assert rows["f1"].rows == 2 and rows["f1"].repeated_rows == 1 and rows["f1"].distinct_ids == 1
    assert rows["f2"].invalid_labels == 1 and rows["f2"].null_movies == 1
    assert rows["f3"].missing_labels == 1 and rows["f3"].null_texts == 1
    assert rows["f3"].blank_texts == 1 and rows["f3"].late_rows == 4


def test_apply_changes_and_idempotence(spark):
    curated = cp.curated_reviews(landed(spark))
    # Made-up change feed: redelivered update, messy op spellings, invalid op.
    updates = spark.createDataFrame([
        (1, "r1", " Delete ", None, None, ts(20)),
        (2, "r2", "UPSERT", 0, "changed", ts(20)),
        (3, "r2", "upsert", 1, "older", ts(19)),
        (3, "r2", "upsert", 1, "older", ts(19)),
        (4, "r9", "upsert", 1, None, ts(20)),
        (5, "r5", "merge", 1, "x", ts(20)),
        (6, "r6", "upsert", 7, "bad label", ts(21)),
    ], REVIEW_UPDATES)
    once = cp.apply_changes(curated, updates)
    rows = {r.review_id: r for r in once.collect()}
    assert "r1" not in rows
    assert rows["r2"].sentiment == 0 and rows["r2"].review == "changed"
    assert rows["r9"].movie_id is None and rows["r9"].review is None and rows["r9"].sentiment == 1
    assert rows["r5"].updated_at is None and rows["r6"].sentiment == 1
    twice = cp.apply_changes(once.drop("updated_at"), updates)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_ingest_is_incremental_and_idempotent(spark):
    rows = landed(spark)
    store_a = run_folder(spark, "test_ingest_a")
    ing.ingest(spark, rows.where("source_file in ('f1', 'f2')"), store_a)
    ing.ingest(spark, rows, store_a)          # f1, f2 already processed: skipped
    v = ing.ingest(spark, rows, store_a)      # nothing new
    store_b = run_folder(spark, "test_ingest_b")
    w = ing.ingest(spark, rows, store_b)
    a, b = ing.read_curated(spark, v), ing.read_curated(spark, w)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert ing.read_quarantine(spark, v).count() == 2


def test_loads_write_only_what_they_add_and_compaction_changes_nothing(spark):
    store, rows = run_folder(spark, "test_compacted_store"), landed(spark)
    said = lambda version: (sorted(ing.read_curated(spark, version).collect()),
                            sorted(tuple(r) for r in ing.read_quarantine(spark, version).collect()))
    first, second, third = (ing.ingest(spark, rows.where(F.col("source_file") <= f), store) for f in ("f1", "f2", "f3"))
    assert {r.review_id for r in spark.read.parquet(f"{second}/latest").collect()} == {"r2", "r3", "r4"}
    before = [said(v) for v in (first, second, third)]
    full = ing.compact(spark, store)
    assert ing.parts_of(spark, full) == [full] and said(full) == before[2]
    assert [said(v) for v in (first, second, third)] == before          # earlier versions stay readable
    again = ing.ingest(spark, rows, store)                              # all files known
    assert spark.read.parquet(f"{again}/latest").count() == 0 and said(again) == before[2]
    own = ing.ingest(spark, rows, store, compact_after=2)               # compacts by itself
    assert ing.parts_of(spark, own) == [own] and said(own) == before[2]


@pytest.mark.parametrize("compact_after", [1, 32])
def test_later_loads_keep_merged_changes(spark, compact_after):
    store = run_folder(spark, "test_merge_store")
    day = lambda n: dt.datetime(2024, 1, n)
    # Made-up landed reviews and changes.
    land = lambda *rows: ing.ingest(spark, spark.createDataFrame(
        [(i, 1, label, text, day(1), day(loaded), f"f{loaded}") for i, label, text, loaded in rows], REVIEWS), store, compact_after)
    merge = lambda *rows: ing.merge_changes(spark, spark.createDataFrame(
        [(n, i, op, label, text, day(when)) for n, i, op, label, text, when in rows], REVIEW_UPDATES), store, compact_after)
    current = lambda: {r.review_id: (r.sentiment, r.review) for r in ing.read_current(spark, store).collect()}
    land(("a", 1, "good", 1), ("b", 0, "bad", 1))
    assert current() == {"a": (1, "good"), "b": (0, "bad")}
    first = (1, "a", "upsert", 0, "poor", 3), (2, "b", " Delete ", None, None, 3), (3, "a", "merge", 1, "x", 4)
    version = merge(*first)
    assert current() == {"a": (0, "poor")}
    assert [r.update_id for r in spark.read.parquet(f"{version}/rejected").collect()] == [3]
    land(("c", 1, "new", 5), ("b", 0, "bad again", 5))
    assert current() == {"a": (0, "poor"), "c": (1, "new")}
    merge(*first)                                               # the same feed again
    assert current() == {"a": (0, "poor"), "c": (1, "new")}
    merge((4, "b", "upsert", 1, "back", 6), (5, "a", "upsert", 1, "older", 2))
    assert current() == {"a": (0, "poor"), "b": (1, "back"), "c": (1, "new")}


def test_index_labels_matches_string_indexer(spark, sf001):
    from pyspark.ml.feature import StringIndexer

    from reviewlens.plans import reports

    ours = reports.index_labels(spark, sf001)
    docs = ours.select("review_id", "sentiment")
    theirs = StringIndexer(inputCol="sentiment", outputCol="idx").fit(docs).transform(docs)
    joined = ours.join(theirs, ["review_id", "sentiment"])
    assert joined.count() == ours.count()
    assert joined.where(F.col("label_index") != F.col("idx")).count() == 0


def test_duplicate_texts(spark):
    from reviewlens.operators.insights import duplicate_texts

    # Made-up cleaned reviews: one text repeated with both labels, one twice with one label.
    docs = spark.createDataFrame(
        [(1, "great film"), (0, "great film"), (1, "fine cast"), (1, "fine cast"), (0, "solo"), (1, "")],
        "label int, clean_text string",
    )
    rows = sorted((r.words, r.reviews, r.positive, r.label_conflict) for r in duplicate_texts(docs).collect())
    assert rows == [(2, 2, 1, True), (2, 2, 2, False)]
