"""Export jobs: tag-free text as TSV, the bag-of-words count matrix as CSV and search documents as JSON."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators import vocabulary as voc
from reviewlens.plans.reports import EXTENDED, STANDARD, clean_corpus, load_corpus, merge_review_updates
from reviewlens.session import run_folder
from reviewlens.sources.delimited import write_feature_csv, write_tsv
from reviewlens.sources.tables import read_stop_words, read_table


def tag_free_reviews(docs: DataFrame) -> DataFrame:
    """``review_id, sentiment, review`` with markup and non-letters removed.

    Case and runs of spaces are kept; null text counts as empty.
    """
    text = tx.letters_only(tx.strip_html(F.coalesce(F.col("text"), F.lit(""))))
    return docs.select("review_id", F.col("label").alias("sentiment"), text.alias("review"))


def export_tag_free(docs: DataFrame, path: str) -> DataFrame:
    """Write the tag-free reviews of ``docs`` as TSV at ``path`` (a new folder); return them."""
    out = tag_free_reviews(docs)
    write_tsv(out, path)
    return out


def tag_free_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tag-free corpus as TSV (new folder, never the input); return it."""
    path = f"{run_folder(spark, 'tag_free_export')}/reviews.tsv"
    return export_tag_free(load_corpus(spark, data_dir), path)


def count_matrix(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per document, a sparse count vector over the vocabulary (index order).

    The vocabulary is small and bounded (see ``bounded_vocabulary``); the
    counting runs map-side in each task with no shuffle.
    """
    terms = [r.term for r in vocabulary.orderBy("term_index").collect()]
    model = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="counts")
    return model.transform(docs)


def export_bag_of_words(docs: DataFrame, folder: str, k: int = 1000) -> DataFrame:
    """Write the count matrix and vocabulary of ``docs`` (clean ``tokens``) below ``folder``.

    ``matrix.csv``: header ``0..k-1`` then ``sentiment``, one line per review,
    zeros included.  ``vocabulary.csv``: term, term_index.  The clean tokens
    are first written to ``folder/clean_tokens`` and read back, so the
    vocabulary, the matrix and the long form do not each redo the cleaning.
    Returns the long form: one row per review and vocabulary term it holds.
    """
    spark = docs.sparkSession
    docs.write.mode("errorifexists").parquet(f"{folder}/clean_tokens")
    docs = spark.read.parquet(f"{folder}/clean_tokens")
    vocab = voc.bounded_vocabulary(voc.top_vocabulary(docs, k=k))
    width = vocab.count()
    matrix = count_matrix(docs, vocab).select("counts", F.col("label").alias("sentiment"))
    write_feature_csv(matrix, "counts", width, "sentiment", f"{folder}/matrix.csv")
    vocab.write.mode("errorifexists").option("header", True).csv(f"{folder}/vocabulary.csv")
    return voc.bag_of_words(docs, vocab).select("review_id", "term_index", "term", "count")


def bag_of_words_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matrix of the 1,000 most frequent clean words, written as CSV; long form returned."""
    folder = run_folder(spark, "bag_of_words_export")
    return export_bag_of_words(clean_corpus(spark, data_dir, EXTENDED), folder)


def search_documents(reviews: DataFrame, movies: DataFrame, stop_words: list[str]) -> DataFrame:
    """A search document for each review: label, movie and distinct clean words, both lists sorted and never null."""
    genres = F.filter(F.transform("genres", lambda g: F.lower(F.trim(g))), lambda g: g != "")
    listed = lambda values: F.coalesce(F.array_sort(F.array_distinct(values)), F.array().cast("array<string>"))
    named = movies.select("movie_id", "title", listed(genres).alias("genres"))
    return reviews.join(named, "movie_id", "left").select(
        "review_id", "movie_id", "sentiment", "title", listed(F.col("genres")).alias("genres"),
        listed(tx.clean_tokens("review", stop_words)).alias("words"))


def search_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every current review as a JSON search document, one per line; return what was written."""
    documents = search_documents(merge_review_updates(spark, data_dir), read_table(spark, data_dir, "movies"),
                                 read_stop_words(spark, data_dir, STANDARD))
    path = f"{run_folder(spark, 'search_index')}/reviews.json"
    documents.write.option("ignoreNullFields", False).json(path)
    return spark.read.schema(documents.schema).json(path)
