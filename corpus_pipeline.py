"""From raw documents to token ids of a clean, mixed corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run``
writes every stage's result to the shared folder and reads it for the next.
All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import jobs, language_id, line_dedup, simhash_dedup, source_mix, word_bpe
from reviewlens.llm.staging import staged


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and such without a letter.

    If no document is labelled there is no model to ask, and the letters alone decide.
    """
    model = language_id.train(docs)
    if model is None:
        return docs.where(language_id.has_letter(F.col("text")))
    return docs.where(language_id.identify(F.col("text"), model)["lang"] != language_id.UNDETERMINED)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that came earlier; every document stays, if only with an empty text."""
    cleaned = line_dedup.drop_repeated_lines(docs, count_col=None)
    sized = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return cleaned.withColumns(sized).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_dedup.keep_one_per_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents so that the sources reach their target weights."""
    return source_mix.mix_documents(docs, jobs.SOURCE_WEIGHTS)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: ``ids``, and the digest of the normalised text they stand for."""
    codec = word_bpe.corpus_encoder(docs, jobs.tokenizer_path())
    return word_bpe.encoded_rows(docs.select("doc_id", "source", "text"), codec)


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", distinct_documents),
    ("mixture", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
