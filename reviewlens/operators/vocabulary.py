"""Vocabulary, bag-of-words, n-gram and word-statistics operators.

All of these explode token arrays and aggregate by term.  Aggregation is
two-phase (map-side partial counts, then a shuffle keyed by term), so a term
that occurs in most documents costs one partial row per task, not one row per
occurrence.  Top-k steps use ``orderBy(...).limit(k)``, which Spark runs as a
per-task top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import bigrams

# The vocabulary is joined to token rows as a broadcast table; it is bounded
# by its ``k`` and refused beyond this many terms.
MAX_BROADCAST_VOCABULARY = 2_000_000


def term_counts(docs: DataFrame, tokens_col: str = "tokens", min_length: int = 1) -> DataFrame:
    """``term, term_count``: occurrences of each token over all documents."""
    t = docs.select(F.explode(tokens_col).alias("term"))
    if min_length > 1:
        t = t.where(F.length("term") >= min_length)
    return t.groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))


def top_vocabulary(docs: DataFrame, k: int = 1000, tokens_col: str = "tokens",
                   min_length: int = 2) -> DataFrame:
    """The k most frequent terms, ties by term; indexed alphabetically from 0.

    Output ``term, term_index, term_count``; fewer rows when fewer terms exist.
    """
    top = (
        term_counts(docs, tokens_col, min_length)
        .orderBy(F.col("term_count").desc(), F.col("term").asc())
        .limit(k)
    )
    # At most k rows remain: the alphabetical index is a window over k rows.
    return top.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"),
        "term_count",
    )


def bounded_vocabulary(vocabulary: DataFrame, max_terms: int = MAX_BROADCAST_VOCABULARY) -> DataFrame:
    """The vocabulary as a small local table, after checking its size.

    The terms are collected once (at most ``max_terms`` of them) so that the
    table is computed a single time and can be broadcast safely.
    """
    rows = vocabulary.select("term", "term_index").limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(f"vocabulary exceeds {max_terms} terms")
    spark = vocabulary.sparkSession
    return spark.createDataFrame(rows, "term string, term_index int")


def bag_of_words(docs: DataFrame, vocabulary: DataFrame, key: str = "review_id",
                 tokens_col: str = "tokens", max_terms: int = MAX_BROADCAST_VOCABULARY) -> DataFrame:
    """Per document and vocabulary term it contains: ``key, term_index, term, count``.

    Terms outside the vocabulary are ignored.  The vocabulary is broadcast
    (its size is bounded by the k it was built with); the count per document
    is fully combined inside the task that holds the document, so the shuffle
    moves only the output rows.
    """
    vocab = bounded_vocabulary(vocabulary, max_terms)
    occurrences = docs.select(key, F.explode(tokens_col).alias("term")).join(
        F.broadcast(vocab), "term"
    )
    return occurrences.groupBy(key, "term_index", "term").agg(
        F.count(F.lit(1)).cast("int").alias("count")
    )


def word_document_stats(docs: DataFrame, tokens_col: str = "tokens",
                        label_col: str = "label") -> DataFrame:
    """Per word: ``documents`` containing it and ``positive`` among them (label 1)."""
    words = docs.select(
        F.explode(F.array_distinct(tokens_col)).alias("word"),
        (F.col(label_col) == 1).cast("long").alias("_pos"),
    )
    return words.groupBy("word").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("_pos").alias("positive")
    )


def word_label_probability(docs: DataFrame, tokens_col: str = "tokens",
                           label_col: str = "label") -> DataFrame:
    """Chance that a review containing a word is positive (and negative).

    Each review counts once per distinct word.  Output ``word, documents,
    positive, p_positive, p_negative``.
    """
    stats = word_document_stats(docs, tokens_col, label_col)
    p = F.col("positive") / F.col("documents")
    return stats.select(
        "word", "documents", "positive",
        p.alias("p_positive"), (F.lit(1.0) - p).alias("p_negative"),
    )


def polar_words(word_probability: DataFrame, k: int = 20, min_documents: int = 3) -> DataFrame:
    """The k most positive and k most negative words with enough support.

    Positive side: p_positive descending; negative side: ascending; both
    then documents descending and word ascending.  Output ``side, rank, word,
    documents, p_positive``.
    """
    eligible = word_probability.where(F.col("documents") >= min_documents).select(
        "word", "documents", "p_positive"
    )
    sides = []
    for side, p_order in (("positive", F.col("p_positive").desc()),
                          ("negative", F.col("p_positive").asc())):
        order = [p_order, F.col("documents").desc(), F.col("word").asc()]
        top = eligible.orderBy(*order).limit(k)
        # k rows at most: ranking them is a window over k rows.
        sides.append(
            top.select(
                F.lit(side).alias("side"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                "word", "documents", "p_positive",
            )
        )
    return sides[0].unionByName(sides[1])


def top_terms(counts: DataFrame, k: int, term_col: str, count_col: str) -> DataFrame:
    """The k rows with most ``count_col``, ties by term; ``rank`` from 1."""
    order = [F.col(count_col).desc(), F.col(term_col).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), term_col, count_col
    )


def top_bigrams(docs: DataFrame, k: int = 100, tokens_col: str = "tokens") -> DataFrame:
    """The k most frequent adjacent word pairs: ``rank, bigram, occurrences``."""
    pairs = docs.select(F.explode(bigrams(tokens_col)).alias("bigram"))
    counts = pairs.groupBy("bigram").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_terms(counts, k, "bigram", "occurrences")


def approx_distinct_terms(docs: DataFrame, tokens_col: str = "tokens",
                          rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (one row).

    Each task keeps a fixed-size sketch (about 2^16 registers at the default
    error); sketches merge in the final aggregation.
    """
    return docs.select(F.explode(tokens_col).alias("t")).agg(
        F.approx_count_distinct("t", rsd).alias("distinct_words")
    )


def approx_top_terms(docs: DataFrame, k: int = 100, tokens_col: str = "tokens") -> DataFrame:
    """The k most frequent tokens with their counts: ``term, approx_count``.

    Counts come from Spark's hash aggregation, which keeps a bounded map per
    task and spills sorted runs to disk beyond it; the returned counts are
    exact, which is within any stated error bound.
    """
    counts = term_counts(docs, tokens_col)
    return counts.orderBy(F.col("term_count").desc(), F.col("term").asc()).limit(k).select(
        "term", F.col("term_count").alias("approx_count")
    )
