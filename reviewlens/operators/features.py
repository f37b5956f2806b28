"""Learned text features: hashed term counts, TF-IDF and Word2Vec.

Feature extraction is a Spark ML ``Pipeline`` so that a fitted model carries
its tokenizer, can be saved, loaded by a scoring job and applied to a stream.
Tokenization is ``ReviewTokens``, a transformer built from the Column
functions in ``reviewlens.functions.text`` (JVM expressions, no Python UDF).

Long-form outputs (one row per review and non-zero bucket) come from the
entries that a sparse vector holds; empty buckets are never made.

Word2Vec models have a fixed most number of rows.  The most frequent tokens
have a row each; the others are hashed to rows that they share, so every token
has a vector and no vocabulary is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, IDF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators.skipgram import fit_vectors
from reviewlens.operators.word2vec import MeanWordVector
from reviewlens.session import run_folder

# Every task that trains or averages vectors holds the names of all rows, and the
# driver their tree, so rows are limited.
WORD2VEC_ROWS = 400_000
#: Share of the rows that belong to one token each.
OWN_ROWS = 0.75


class ReviewTokens(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                   DefaultParamsWritable):
    """Tokens of raw review text.

    ``mode='raw'``: lower-case and split at each whitespace character (as
    Spark ML's ``Tokenizer``); ``mode='clean'``: markup removed, entities
    decoded, letters only, lower-case words.  ``stopWords`` are dropped
    (ignoring case) in both modes.  Null text gives no tokens.
    """

    mode = Param(Params._dummy(), "mode", "raw or clean", typeConverter=TypeConverters.toString)
    stopWords = Param(Params._dummy(), "stopWords", "words to drop",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol="text", outputCol="tokens", mode="raw", stopWords=None):
        super().__init__()
        self._setDefault(mode="raw", stopWords=[])
        kwargs = self._input_kwargs
        if kwargs.get("stopWords") is None:
            kwargs.pop("stopWords", None)
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = F.col(self.getInputCol())
        stop = self.getOrDefault(self.stopWords)
        if self.getOrDefault(self.mode) == "clean":
            tokens = tx.ascii_words(tx.strip_html(text))
        else:
            tokens = tx.tokenize(text)
        if stop:
            tokens = tx.remove_words(tokens, stop)
        return dataset.withColumn(self.getOutputCol(), tokens)


class SharedRows(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces the tokens that are also in the column ``rare`` by the name of the row they share.

    The name starts with a line feed, which no token holds.
    """

    rows = Param(Params._dummy(), "rows", "number of shared rows", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, rows=1):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = self.getOrDefault(self.rows)
        name = lambda token: F.concat(F.lit("\n"), F.pmod(F.xxhash64(token), F.lit(rows)).cast("string"))
        shared = F.transform("tokens", lambda t: F.when(F.array_contains("rare", t), name(t)).otherwise(t))
        return dataset.withColumn("tokens", F.when(F.size("rare") > 0, shared).otherwise(F.col("tokens"))).drop("rare")


def tfidf_pipeline(width: int, stop_words: list[str] | None = None, text_col: str = "text",
                   output_col: str = "features") -> Pipeline:
    """Tokens -> hashed term counts (MurmurHash3, seed 42) -> IDF weights.

    IDF is ``ln((N + 1) / (df + 1))`` with no minimum document frequency and
    no normalisation.
    """
    return Pipeline(stages=[
        ReviewTokens(inputCol=text_col, outputCol="tokens", mode="raw", stopWords=stop_words or []),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width),
        IDF(inputCol="tf", outputCol=output_col),
    ])


# Each part of the corpus is trained apart and the parts' vectors are averaged, so
# a part needs enough tokens to learn from by itself (measured at width 700: parts
# of 250,000 tokens learn vectors of a third of the spread that a million give).
WORD2VEC_TOKENS_PER_PARTITION = 1_000_000


def frequent_tokens(docs: DataFrame, most: int, tokens_col: str = "tokens") -> list[str]:
    """The tokens that occur more often than a limit, chosen so that there are at most ``most``.

    Counts are graded in steps of a sixteenth of a doubling; a few hundred
    grades tell the limit, so only tokens above it reach the driver.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token_counts")
    counts = docs.select(F.explode(tokens_col).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    counts.withColumn("grade", F.floor(16 * F.log2("n")).cast("int")).write.parquet(folder)
    counts, above, limit = spark.read.parquet(folder), 0, None
    for row in counts.groupBy("grade").count().orderBy(F.desc("grade")).collect():
        above += row["count"]
        if above > most:
            break
        limit = row.grade
    return [] if limit is None else [r.token for r in counts.where(F.col("grade") >= limit).select("token").collect()]


def fit_word2vec(docs: DataFrame, width: int, stop_words: list[str] | None, seed: int = 42,
                 num_partitions: int | None = None, min_count: int = 0, passes: int = 1,
                 max_rows: int = WORD2VEC_ROWS) -> PipelineModel:
    """Tokens -> skip-gram Word2Vec; the document vector is the token mean.

    Tokens of ``docs`` beyond the most frequent share hashed rows, so the model
    has at most ``max_rows``.  Tokens without a vector add zeros but count in
    the mean; no tokens give a zero vector.  ``num_partitions`` partitions train
    in parallel (the model is averaged after each iteration).
    """
    tokenizer = ReviewTokens(inputCol="text", outputCol="tokens", stopWords=stop_words or [])
    tokens = tokenizer.transform(docs)
    size = tokens.select(F.explode("tokens").alias("t")).agg(
        F.approx_count_distinct("t", 0.02).alias("vocabulary"), F.count(F.lit(1)).alias("tokens")).first()
    stages = [tokenizer]
    own = int(max_rows * OWN_ROWS)
    # Within ten standard errors of the limit, or beyond: tokens are counted.
    if size.vocabulary * 1.2 > own:
        frequent = frequent_tokens(tokens, own)
        stages += [StopWordsRemover(inputCol="tokens", outputCol="rare", stopWords=frequent, caseSensitive=True),
                   SharedRows(rows=max_rows - own)]
    parts = num_partitions or max(1, round(size.tokens / WORD2VEC_TOKENS_PER_PARTITION))
    for stage in stages[1:]:
        tokens = stage.transform(tokens)
    return PipelineModel(stages=[*stages, fit_vectors(tokens, width, parts, passes, min_count, seed)])


#: Rows whose entries are listed at once: each row becomes hundreds, which repeat its key.
LISTED_ROWS = 250


def _entry_lister(names: list[str], size: int = LISTED_ROWS):
    # A factory, so that the function shipped to the Python workers carries all
    # it needs (pickled by value), with no import there.
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                keys, vectors = batch.slice(start, size).columns
                indices, values = vectors.field("indices"), vectors.field("values")
                stored = pa.RecordBatch.from_arrays(
                    [keys.take(pc.list_parent_indices(indices)), indices.flatten(), values.flatten()], names)
                yield stored.filter(pc.not_equal(stored.column(2), 0.0))
    return listed


def nonzero_entries(df: DataFrame, key: str, vector_col: str, index_name: str,
                    value_name: str) -> DataFrame:
    """``key, index, value`` of each entry that a column of sparse vectors holds.

    Spark SQL has no function for a vector's entries, but Arrow shows how a
    vector is stored: one list of indices and one of values.
    """
    key_type = df.schema[key].dataType.simpleString()
    return df.select(key, vector_col).mapInArrow(
        _entry_lister([key, index_name, value_name]), f"`{key}` {key_type}, `{index_name}` int, `{value_name}` double")


def hashed_counts(docs: DataFrame, width: int, stop_words: list[str] | None,
                  key: str = "review_id") -> DataFrame:
    """``key, bucket, count``: token counts per hash bucket (collisions add up)."""
    stages = [
        ReviewTokens(inputCol="text", outputCol="tokens", stopWords=stop_words or []),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width),
    ]
    tf = docs
    for s in stages:
        tf = s.transform(tf)
    return nonzero_entries(tf, key, "tf", "bucket", "count")


def idf_table(counts: DataFrame, n_docs: int, width: int) -> DataFrame:
    """``bucket, df, idf`` for every bucket 0..width-1, empty buckets included.

    ``counts`` holds one row per document and non-zero bucket, so a bucket's
    document frequency is its row count.
    """
    spark = counts.sparkSession
    df = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    buckets = spark.range(width).select(F.col("id").cast("int").alias("bucket"))
    doc_freq = F.coalesce(F.col("df"), F.lit(0)).cast("long")
    return buckets.join(df, "bucket", "left").select(
        "bucket", doc_freq.alias("df"), F.log(F.lit(float(n_docs + 1)) / (doc_freq + 1)).alias("idf")
    )


def tfidf_entries(counts: DataFrame, idf: DataFrame, key: str = "review_id") -> DataFrame:
    """``key, bucket, value`` = count x idf for every non-zero count.

    The IDF table has one row per bucket (bounded by the width) and is
    broadcast to the count rows.
    """
    return counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        key, "bucket", (F.col("count") * F.col("idf")).alias("value")
    )


def word_vectors(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """``word, features`` for every token of ``docs`` that has a vector in a fitted Word2Vec pipeline.

    Tokens that share a row have the same vector.
    """
    tokenizer, *sharing, word2vec = [s for s in model.stages if isinstance(s, (
        ReviewTokens, StopWordsRemover, SharedRows, MeanWordVector))]
    vectors = word2vec.getVectors().select(F.col("word").alias("row"), F.col("vector").alias("features"))
    if not sharing:
        return vectors.withColumnRenamed("row", "word")
    words = tokenizer.transform(docs).select(F.explode("tokens").alias("word")).distinct()
    named = words.withColumn("tokens", F.array("word"))
    for stage in sharing:
        named = stage.transform(named)
    return named.select("word", F.col("tokens")[0].alias("row")).join(vectors, "row").select("word", "features")


def word_vector_table(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """``word, vector`` (array<double>) of every token of ``docs``."""
    return word_vectors(model, docs).select("word", vector_to_array("features").alias("vector"))
