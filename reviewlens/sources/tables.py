"""Readers for the review tables, each under an explicit schema.

Reading with a declared schema skips inference (an extra scan) and fails fast
when a landed file drifts from the expected layout.  Only the columns a plan
uses are read: Spark prunes the Parquet scan to the projected columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("sentiment", T.IntegerType()),
        T.StructField("review", T.StringType()),
        T.StructField("posted_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

UNLABELED_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("review", T.StringType()),
        T.StructField("posted_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

REVIEW_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("sentiment", T.IntegerType()),
        T.StructField("review", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

STOP_WORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("list_name", T.StringType()),
    ]
)

SCHEMAS = {
    "reviews": REVIEWS,
    "unlabeled_reviews": UNLABELED_REVIEWS,
    "foreign_reviews": UNLABELED_REVIEWS,
    "review_updates": REVIEW_UPDATES,
    "movies": MOVIES,
    "stop_words": STOP_WORDS,
}

# A stop list is a small, fixed word set that every task holds in memory.
# Lists beyond this size are refused rather than shipped to every task.
MAX_STOP_WORDS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the review tables from ``data_dir`` under its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stop_word_list(stop_words: DataFrame, list_name: str) -> list[str]:
    """The words of one stop list, lower-cased, sorted, size-checked.

    The list is small by construction; it is collected once and shipped to
    tasks inside the plan as a literal set, which Spark evaluates as a hash
    set lookup.
    """
    rows = (
        stop_words.where(F.col("list_name") == list_name)
        .select(F.lower(F.col("word")).alias("word"))
        .where(F.col("word").isNotNull())
        .distinct()
        .limit(MAX_STOP_WORDS + 1)
        .collect()
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list {list_name!r} exceeds {MAX_STOP_WORDS} words")
    return sorted(r.word for r in rows)


def read_stop_words(spark: SparkSession, data_dir: str, list_name: str) -> list[str]:
    return stop_word_list(read_table(spark, data_dir, "stop_words"), list_name)
