"""Frequent terms from summaries that merge, for corpora with more terms than can be counted.

Each task keeps a limited number of counters (the Misra-Gries summary).  When
there are too many, the same amount is taken from all and the empty ones go.
What was taken in total is the most by which any count can be too low, and at
most one part in ``counters`` of the tokens summarised.  Summaries merge by
adding counts and adding what was taken, so the bounds hold however the
corpus is divided.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import run_folder

TOKENS_AT_ONCE = 1 << 18

# The summaries travel to the executors, which need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TermSummary:
    """Counts of the most frequent terms of a stream, each too low by at most ``taken``."""

    def __init__(self, counters: int):
        self.counters, self.tokens, self.taken = counters, 0, 0
        self.terms, self.counts = pa.array([], pa.string()), np.zeros(0, np.int64)

    def add(self, tokens: pa.Array) -> None:
        """Count more tokens; memory stays within the counters and one call's tokens."""
        found = pc.value_counts(tokens)
        self.tokens += len(tokens)
        merged = pa.table({"term": pa.concat_arrays([self.terms, found.field("values")]),
                           "n": pa.concat_arrays([pa.array(self.counts), found.field("counts")])})
        merged = merged.group_by("term", use_threads=False).aggregate([("n", "sum")]).combine_chunks()
        counts = merged["n_sum"].to_numpy()
        if len(counts) > self.counters:
            excess = int(np.partition(counts, -self.counters - 1)[-self.counters - 1])
            self.taken += excess
            counts = counts - excess
        held = counts > 0
        column = merged["term"].combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        self.terms, self.counts = column.filter(pa.array(held)), counts[held]


def term_summaries(docs: DataFrame, counters: int, tokens_col: str = "tokens") -> DataFrame:
    """A summary of each part of ``docs``: rows ``term, n``, and one without a term that has ``tokens`` and ``taken``."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = TermSummary(counters)
        for batch in batches:
            tokens = batch.column(0).flatten().cast(pa.string())
            for start in range(0, len(tokens), TOKENS_AT_ONCE):
                summary.add(tokens.slice(start, TOKENS_AT_ONCE))
        none = pa.nulls(len(summary.terms), pa.int64())
        names = ["term", "n", "tokens", "taken"]
        yield pa.RecordBatch.from_arrays([summary.terms, pa.array(summary.counts), none, none], names)
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.string()), pa.array([None], pa.int64()),
                                          pa.array([summary.tokens]), pa.array([summary.taken])], names)

    return docs.select(tokens_col).mapInArrow(summarise, "term string, n long, tokens long, taken long")


def heavy_hitters(docs: DataFrame, share: float = 0.001, slack: float = 0.0001, tokens_col: str = "tokens") -> DataFrame:
    """All terms that make up at least ``share`` of the tokens: ``term, min_count, max_count``.

    The true count lies between the two, which differ by at most ``slack`` of
    all tokens.  No term below ``share - slack`` appears; those between may.
    Null tokens are not counted, and no tokens give no rows.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "term_summaries")
    present = docs.select(F.filter(tokens_col, lambda t: t.isNotNull()).alias("tokens"))
    term_summaries(present, math.ceil(1 / slack)).write.parquet(folder)
    parts = spark.read.parquet(folder)
    tokens, taken = parts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("taken"), F.lit(0))).first()
    merged = parts.where("term is not null").groupBy("term").agg(F.sum("n").alias("min_count"))
    return merged.withColumn("max_count", F.col("min_count") + taken).where(F.col("max_count") >= share * tokens)
