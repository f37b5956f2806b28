"""Descriptive reports over the labelled corpus: labels, lengths, movies.

Grouping keys here are low-cardinality (label, split, movie); one movie can
hold a large share of all reviews.  Every aggregate used is algebraic or a
mergeable sketch, so Spark combines rows map-side and a hot group costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def index_labels(docs: DataFrame, label_col: str = "label", output_col: str = "label_index") -> DataFrame:
    """Map label values to 0.0, 1.0, ... by falling frequency, ties by text.

    Same order as Spark ML's ``StringIndexer`` (frequencyDesc).  The label
    table has one row per distinct label, so it is broadcast to the rows.
    """
    counts = docs.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(F.col("_n").desc(), F.col(label_col).cast("string").asc())
    index = counts.select(
        label_col, (F.row_number().over(order) - 1).cast("double").alias(output_col)
    )
    return docs.join(F.broadcast(index), label_col)


def label_balance(docs_with_split: DataFrame, label_col: str = "label",
                  train_col: str = "is_train") -> DataFrame:
    """Reviews per split and label, with the share within the split."""
    split = F.when(F.col(train_col), F.lit("train")).otherwise(F.lit("test")).alias("split")
    counts = docs_with_split.groupBy(split, F.col(label_col).alias("label")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    return counts.select(
        "split", "label", "reviews",
        (F.col("reviews") / F.sum("reviews").over(Window.partitionBy("split"))).alias("share"),
    )


def movie_sentiment_summary(docs: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie with reviews: title, reviews, positive, positive_share, avg_chars."""
    per_movie = docs.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum((F.col("label") == 1).cast("long")).alias("positive"),
        F.avg(F.coalesce(F.char_length("text"), F.lit(0))).alias("avg_chars"),
    )
    return per_movie.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "movie_id", "title", "reviews", "positive",
        (F.col("positive") / F.col("reviews")).alias("positive_share"), "avg_chars",
    )


def review_length_profile(docs: DataFrame, words_col: str = "words") -> DataFrame:
    """Per label: reviews, total/avg/max words, avg characters, reviews without words."""
    n_words = F.size(words_col)
    return docs.groupBy("label").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(n_words).cast("long").alias("total_words"),
        F.avg(n_words).alias("avg_words"),
        F.max(n_words).cast("int").alias("max_words"),
        F.avg(F.coalesce(F.char_length("text"), F.lit(0))).alias("avg_chars"),
        F.sum((n_words == 0).cast("long")).alias("empty_reviews"),
    )


def review_length_quantiles(docs: DataFrame, words_col: str = "words",
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of word counts per label.

    Greenwald-Khanna summaries per task, merged per label; relative rank
    error 1/accuracy.  Returned values are observed word counts.
    """
    q = F.percentile_approx(F.size(words_col), [0.5, 0.9, 0.99], accuracy)
    return docs.groupBy("label").agg(q.alias("_q")).select(
        "label",
        F.col("_q")[0].cast("int").alias("q50"),
        F.col("_q")[1].cast("int").alias("q90"),
        F.col("_q")[2].cast("int").alias("q99"),
    )


def duplicate_texts(docs: DataFrame, text_col: str = "clean_text") -> DataFrame:
    """Clean texts shared by two or more reviews, and whether their labels disagree.

    Keyed by the SHA-256 of the non-empty clean text; per text only counts
    are kept (never the list of reviews), and the counts combine map-side, so
    a text repeated across a large share of the corpus costs one partial row
    per task.  Output ``text_sha256, words, reviews, positive, label_conflict``.
    """
    keyed = docs.where(F.col(text_col) != "").select(
        F.sha2(F.col(text_col), 256).alias("text_sha256"),
        (F.size(F.split(F.col(text_col), " "))).alias("_words"),
        (F.col("label") == 1).cast("long").alias("_pos"),
    )
    per_text = keyed.groupBy("text_sha256").agg(
        F.max("_words").cast("int").alias("words"),
        F.count(F.lit(1)).alias("reviews"),
        F.sum("_pos").alias("positive"),
    )
    return per_text.where(F.col("reviews") >= 2).select(
        "text_sha256", "words", "reviews", "positive",
        ((F.col("positive") > 0) & (F.col("positive") < F.col("reviews"))).alias("label_conflict"),
    )


def letter_mix(texts: DataFrame) -> DataFrame:
    """``texts`` without ``text``, with the share of its letters that are not A-Z, by row and by movie.

    Letters are Unicode letters, each code point for itself.  ``emptied``
    marks texts of which letters-only cleaning leaves nothing.  Shares are null
    where there is no letter, ``movie_share`` also without a movie; null texts
    count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    counted = texts.withColumns({
        "letters": F.regexp_count(text, F.lit(r"\p{L}")).cast("long"),
        "non_ascii_letters": F.regexp_count(text, F.lit(r"[\p{L}&&[^a-zA-Z]]")).cast("long"),
        "emptied": text.rlike(r"\P{IsWhite_Space}") & ~text.rlike("[a-zA-Z]"),
    }).drop("text")
    share = lambda part, whole: F.when(whole > 0, part / whole)
    movies = counted.where("movie_id is not null").groupBy("movie_id").agg(
        share(F.sum("non_ascii_letters"), F.sum("letters")).alias("movie_share"))
    return counted.withColumn("non_ascii_share", share(F.col("non_ascii_letters"), F.col("letters"))).join(
        movies, "movie_id", "left")


def reception_turns(reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """The day that divides a movie's reviews best into two periods of different reception.

    ``reviews`` are current and labelled.  A cut before each day but the first
    is weighed by the chi-squared statistic of label against period
    (``strength``); of equal ones the earliest counts.  Movies with reviews on
    one day only, or with one label only, have no turn.  Reviews are added up
    by day first, so a movie's window holds its days and not its reviews.
    """
    days = reviews.where("movie_id is not null and posted_at is not null").groupBy(
        "movie_id", F.col("posted_at").cast("date").alias("day")).agg(
        F.count("*").alias("n"), F.sum(F.col("sentiment").cast("long")).alias("s"))
    movie = Window.partitionBy("movie_id")
    earlier = movie.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    cuts = days.select(
        "movie_id", "day", F.sum("n").over(earlier).alias("n1"), F.sum("s").over(earlier).alias("s1"),
        F.sum("n").over(movie).alias("n"), F.sum("s").over(movie).alias("s")).where("n1 is not null and s > 0 and s < n")
    cuts = cuts.withColumns({"n2": F.col("n") - F.col("n1"), "s2": F.col("s") - F.col("s1")})
    # Whole numbers until the one division, so that equal cuts are equal.
    shift = (F.col("s1") * F.col("n2") - F.col("s2") * F.col("n1")).cast("double")
    weight = shift * shift / (F.col("n1") * F.col("n2"))
    best = cuts.groupBy("movie_id").agg(F.max_by(
        F.struct("day", "n1", "s1", "n2", "s2", (weight * F.col("n") / (F.col("s") * (F.col("n") - F.col("s")))).alias("strength")),
        F.struct(weight, -F.unix_date("day"))).alias("cut"))
    return best.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "movie_id", "title", F.col("cut.day").alias("turn_day"), F.col("cut.n1").alias("reviews_before"),
        F.col("cut.s1").alias("positive_before"), F.col("cut.n2").alias("reviews_after"),
        F.col("cut.s2").alias("positive_after"), "cut.strength")
