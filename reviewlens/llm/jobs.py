"""The operators of this package over the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row per row of its table.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm import (html_text, importance_sample, language_id, line_dedup, quality_rules, simhash_dedup,
                            source_mix, token_counts, token_shards, url_filter, vector_clusters, vector_dedup, word_bpe)
from reviewlens.llm.staging import staged

#: Curated rules for web addresses: verdict, host (with subdomains), start of the path.
ADDRESS_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
#: Weights that the sources of a mix take in turn.
SOURCE_WEIGHTS = [3, 1, 2]
#: Ends each document in token shards.
END_OF_DOCUMENT = 1
#: Most tokens that fit a model's window.
CONTEXT_TOKENS = 1024
#: Components of the embeddings, and the steps into which 1.0 is divided to cluster them.
DIMENSIONS = 64
STEPS = 64


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names; the word-level one by default."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth training on: counts, base rules and the verdict of the voting rules."""
    found = quality_rules.document_quality(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "quality")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash, each named by its smallest id."""
    groups = simhash_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stood in it or in an earlier one before."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def held_out(doc_id: Column) -> Column:
    """Documents kept from language training, to measure accuracy on: one in three by id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"))
    model = language_id.train(docs.where(~out))
    found = docs.select("doc_id", out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", html_text.article_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def page_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address.

    A page's path ends in the number of the document it shows; documents
    labelled toxic or of low quality are the examples of what to block.
    """
    pages = _table(spark, data_dir, "pages")
    number = F.regexp_extract(url_filter.path_of(F.col("url")), r"(\d{1,18})\D*$", 1)
    labels = _table(spark, data_dir, "labels").select(
        "doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    labelled = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id")).join(labels, "doc_id")
    return url_filter.judged(pages, labelled, ADDRESS_RULES).withColumnRenamed("id", "page_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources to target weights takes from each document."""
    mix = source_mix.mixed(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "finish")


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and describe each from what the shards hold."""

    def checksum(ids: np.ndarray) -> tuple[int]:
        return (zlib.crc32(ids.astype("<u4").tobytes()),)

    catalogue, folder = token_shards.write_corpus(_table(spark, data_dir, "documents"), tokenizer_path(), END_OF_DOCUMENT)
    return token_shards.read_corpus(catalogue, folder, checksum, "ids_crc32 long")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of the ids and of the decoded text."""
    docs = _table(spark, data_dir, "documents")
    codec = word_bpe.corpus_encoder(docs, tokenizer_path())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        opened = codec.open()
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for texts in batches:
            rows = ((len(ids), sha(" ".join(map(str, ids.tolist()))), sha(opened.decode(ids)))
                    for ids in map(opened.encode, texts))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that are nearly the same; the smallest id of each is kept."""
    found = vector_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings around 16 centroids, and measure how tight the clusters are."""
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * STEPS)))
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", steps.alias("steps"))
    found, centroids = vector_clusters.clustered(vectors, DIMENSIONS, id_col="vec_id", vector_col="steps")
    found = staged(found, "vector_clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for i, centroid in enumerate(centroids.tolist())]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # a row for each cluster
    per_cluster = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(per_cluster), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's window."""
    counted = token_counts.counted_documents(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                             CONTEXT_TOKENS)
    return counted.withColumnRenamed("id", "doc_id")


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the documents that resemble the benchmark texts: every document's weight and score, and its rank if drawn."""
    ranked = importance_sample.ranked_by_importance(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return ranked.withColumnRenamed("id", "doc_id")
