"""Sinks checked by round trips through fresh folders."""

from pyspark.sql import functions as F

from reviewlens.plans.exports import export_bag_of_words, export_tag_free
from reviewlens.plans.reports import EXTENDED, clean_corpus, load_corpus
from reviewlens.session import run_folder
from reviewlens.sources.delimited import load_tsv, read_tsv


def test_bag_of_words_matrix_round_trip(spark, sf001):
    folder = run_folder(spark, "test_bag_of_words")
    docs = clean_corpus(spark, sf001, EXTENDED)
    long_form = export_bag_of_words(docs, folder, k=50)
    matrix = spark.read.option("header", True).option("inferSchema", True).csv(f"{folder}/matrix.csv")
    assert matrix.columns == [str(i) for i in range(50)] + ["sentiment"]
    assert matrix.count() == docs.count()
    total_matrix = matrix.select(sum(F.col(f"`{i}`") for i in range(50)).alias("s")).agg(F.sum("s")).first()[0]
    total_long = long_form.agg(F.sum("count")).first()[0]
    assert total_matrix == total_long
    vocab = spark.read.option("header", True).csv(f"{folder}/vocabulary.csv")
    assert vocab.count() == 50


def test_tag_free_tsv_round_trip(spark, odd):
    path = f"{run_folder(spark, 'test_tag_free')}/reviews.tsv"
    written = export_tag_free(load_corpus(spark, odd), path)
    back, bad = read_tsv(spark, path, quoted=True)
    assert bad.count() == 0
    expected = written.select("review_id", "sentiment",
                              F.when(F.col("review") == "", None).otherwise(F.col("review")).alias("review"))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_tsv_reader_sends_misfit_rows_to_bad_records(spark):
    folder = f"{run_folder(spark, 'test_bad_records')}/in.tsv"
    # Made-up file: one row whose label is not an integer, one with quoted tab and newline.
    lines = ["review_id\tsentiment\treview", "a\t1\tfine", "b\tabc\tbad label",
             'c\t0\t"tab\there\nand ""quotes"""']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    good, bad = read_tsv(spark, folder, quoted=True)
    assert sorted((r.review_id, r.sentiment, r.review) for r in good.collect()) == [
        ("a", 1, "fine"), ("c", 0, 'tab\there\nand "quotes"')]
    assert [(r.review_id, r.sentiment, r.reason) for r in bad.collect()] == [("b", "abc", "schema_mismatch")]


def test_bad_records_are_kept_in_a_table(spark):
    folder = run_folder(spark, "test_bad_record_table")
    # Made-up file: a wrong type, a missing field and a line that fits.
    lines = ["sentiment\treview_id\treview", "1\ta\tfine", "x\tb\tbad label", "0\tc"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{folder}/in")
    good = load_tsv(spark, f"{folder}/in", f"{folder}/bad")
    assert [tuple(r) for r in good.collect()] == [("a", 1, "fine")]
    bad = spark.read.parquet(f"{folder}/bad").collect()
    assert sorted((r.review_id, r.sentiment, r.reason) for r in bad) == [
        ("b", "x", "schema_mismatch"), ("c", "0", "schema_mismatch")]


def test_misshapen_lines_are_bad_records(spark):
    folder = run_folder(spark, "test_misshapen")
    lines = ["review_id\tsentiment\treview", "r1\t1\tgood", "r2\t0", "r3\t1\tgood\textra", "r4\tabc\tbad type"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(folder)
    for quoted in (True, False):
        good, bad = read_tsv(spark, folder, quoted=quoted)
        assert [r.review_id for r in good.collect()] == ["r1"]
        assert sorted(r.review_id for r in bad.collect()) == ["r2", "r3", "r4"]
