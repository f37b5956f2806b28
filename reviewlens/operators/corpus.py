"""From landed review rows to the labelled corpus.

Landed files repeat rows (a file loaded twice) and bring corrected versions
of a review later.  The curated table keeps, per review id, the row with the
latest ``loaded_at`` and accepts it only when its label is valid; the corpus
is that table reduced to ``(review_id, movie_id, label, text)``.

Picking the latest row is a ``row_number() = 1`` window: Spark inserts a
partial ``WindowGroupLimit`` before the shuffle, so each task forwards at
most one row per id it holds, and the shuffle is keyed by review id, which is
never hot (a review has a handful of versions at most).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALID_LABELS = (0, 1)
REVIEW_COLUMNS = (
    "review_id", "movie_id", "sentiment", "review", "posted_at", "loaded_at", "source_file",
)


def valid_label(c) -> F.Column:
    return c.isin(*VALID_LABELS) & c.isNotNull()


def latest_versions(reviews: DataFrame, key: str = "review_id",
                    order: str = "loaded_at") -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    Rows that tie on (key, order) are identical copies, so any one of them
    is the answer.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (
        reviews.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def curated_reviews(reviews: DataFrame) -> DataFrame:
    """Latest version of each review, kept only when its label is 0 or 1.

    A review whose latest version has an invalid label is absent, even when
    an older version was valid.  Text is kept byte for byte, null included.
    """
    latest = latest_versions(reviews.select(*REVIEW_COLUMNS))
    return latest.where(valid_label(F.col("sentiment")))


def corpus(reviews: DataFrame) -> DataFrame:
    """The labelled corpus: ``review_id, movie_id, label, text`` (text may be null)."""
    return curated_reviews(reviews).select(
        "review_id", "movie_id", F.col("sentiment").alias("label"), F.col("review").alias("text")
    )


def corpus_view(reviews: DataFrame) -> DataFrame:
    """The corpus under canonical names: ``doc_id, label, text``."""
    return corpus(reviews).select(F.col("review_id").alias("doc_id"), "label", "text")


def quarantine(reviews: DataFrame) -> DataFrame:
    """Distinct landed rows with a missing or invalid label, with the reason.

    Every such row is listed, latest version or not.  Rows equal in
    (review_id, loaded_at) are copies, so that pair identifies a row.
    """
    bad = reviews.where(~valid_label(F.col("sentiment")) | F.col("sentiment").isNull())
    return (
        bad.select("review_id", "loaded_at", "source_file", "sentiment")
        .dropDuplicates(["review_id", "loaded_at"])
        .withColumn(
            "reason",
            F.when(F.col("sentiment").isNull(), F.lit("missing_label")).otherwise(
                F.lit("invalid_label")
            ),
        )
    )


def conflicting_review_ids(reviews: DataFrame) -> DataFrame:
    """Reviews landed in two or more versions, and whether their labels differ.

    A version is a distinct ``loaded_at`` of a review id; a null label counts
    as a value of its own.
    """
    versions = reviews.select("review_id", "loaded_at", "sentiment").dropDuplicates(
        ["review_id", "loaded_at"]
    )
    per_id = versions.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("sentiment").alias("_labels"),
        F.max(F.col("sentiment").isNull().cast("int")).alias("_has_null"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_id.where(F.col("versions") >= 2).select(
        "review_id",
        "versions",
        ((F.col("_labels") + F.col("_has_null")) > 1).alias("label_changed"),
        "first_loaded_at",
        "last_loaded_at",
    )


def load_quality_report(reviews: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Per landing file: rows, distinct ids, repeats and data-quality counts.

    Three aggregation steps: per distinct row (file, review id, load time),
    per (file, review id), then per file.  Every step holds only counts and
    combines map-side, so neither a file nor a review that holds a large
    share of all rows loads one task with its rows.
    """
    s = F.col("sentiment")
    text = F.col("review")
    flags = reviews.select(
        "source_file",
        "review_id",
        "loaded_at",
        s.isNull().cast("long").alias("missing"),
        (s.isNotNull() & ~s.isin(*VALID_LABELS)).cast("long").alias("invalid"),
        text.isNull().cast("long").alias("null_text"),
        (text.isNotNull() & (F.translate(text, " \t\n\r", "") == "")).cast("long").alias("blank"),
        F.coalesce(
            F.col("loaded_at") > F.col("posted_at") + F.expr(f"INTERVAL {late_after_hours} HOURS"),
            F.lit(False),
        ).cast("long").alias("late"),
        F.col("movie_id").isNull().cast("long").alias("null_movie"),
    )
    flag_cols = ["missing", "invalid", "null_text", "blank", "late", "null_movie"]
    per_row = flags.groupBy("source_file", "review_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies"), *[F.sum(c).alias(c) for c in flag_cols]
    )
    per_id = per_row.groupBy("source_file", "review_id").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        *[F.sum(c).alias(c) for c in flag_cols],
    )
    per_file = per_id.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("versions").alias("distinct_rows"),
        *[F.sum(c).alias(c) for c in flag_cols],
    )
    return per_file.select(
        "source_file",
        "rows",
        "distinct_ids",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.col("missing").alias("missing_labels"),
        F.col("invalid").alias("invalid_labels"),
        F.col("null_text").alias("null_texts"),
        F.col("blank").alias("blank_texts"),
        F.col("late").alias("late_rows"),
        F.col("null_movie").alias("null_movies"),
    )


def valid_changes(updates: DataFrame) -> DataFrame:
    """The change feed with each update once, op normalised, invalid changes removed.

    Valid changes are ``delete`` and ``upsert`` with a label of 0 or 1.
    """
    once = updates.dropDuplicates(["update_id"])
    op = F.lower(F.trim(F.col("op")))
    return once.withColumn("op", op).where(
        (op == "delete") | ((op == "upsert") & valid_label(F.col("sentiment")))
    )


def rejected_changes(updates: DataFrame) -> DataFrame:
    """Changes set aside by ``valid_changes``, each update once."""
    once = updates.dropDuplicates(["update_id"])
    op = F.lower(F.trim(F.col("op")))
    ok = (op == "delete") | ((op == "upsert") & valid_label(F.col("sentiment")))
    return once.where(~ok)


def winning_changes(updates: DataFrame) -> DataFrame:
    """The change that counts for each review: the latest valid one, ties by larger ``update_id``."""
    w = Window.partitionBy("review_id").orderBy(F.col("changed_at").desc(), F.col("update_id").desc())
    ranked = valid_changes(updates).withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def apply_changes(curated: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a change feed of upserts and deletes to the curated reviews.

    Per review the valid change with the latest ``changed_at`` wins (ties by
    larger ``update_id``), whatever its time relative to the load.  Delete
    removes the review; upsert sets label and text and inserts the review if
    absent (movie unknown).  Applying the same feed twice gives the same
    result.  Output: ``review_id, movie_id, sentiment, review, updated_at``.
    """
    winners = winning_changes(updates).select(
        "review_id",
        F.col("op").alias("_op"),
        F.col("sentiment").alias("_new_sentiment"),
        F.col("review").alias("_new_review"),
        F.col("changed_at").alias("_changed_at"),
    )
    base = curated.select("review_id", "movie_id", "sentiment", "review")
    merged = base.join(winners, "review_id", "full_outer")
    upsert = F.col("_op") == "upsert"
    return merged.where(F.col("_op").isNull() | upsert).select(
        "review_id",
        "movie_id",
        F.when(upsert, F.col("_new_sentiment")).otherwise(F.col("sentiment")).alias("sentiment"),
        F.when(upsert, F.col("_new_review")).otherwise(F.col("review")).alias("review"),
        F.col("_changed_at").alias("updated_at"),
    )
