"""Draw the documents that look most like a target corpus, by hashed n-gram importance.

Features are runs of consecutive words, hashed into buckets by the CRC-32 of
their text.  A bucket's gain says how much likelier the target is to produce
it than the corpus; a document's weight is the sum over its features.  Adding
Gumbel noise to the weights and taking the highest scores samples without
replacement, in proportion to the weights.

A text is scanned once: its words are joined by single spaces, and the running
CRC is kept before and after every word.  The CRC of any run of words follows
from the two at its ends: appending n bytes multiplies a CRC by x^8n over
GF(2), so the earlier one, moved by the run's length, cancels out of the later.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.staging import staged

#: Digits, ASCII letters (lower-cased before) and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
POLYNOMIAL = 0xEDB88320


def _shift_tables(powers: int = 40) -> np.ndarray:
    """``tables[k, i, b]``: what byte i of a CRC, being b, becomes when 2^k zero bytes are appended."""
    bits = np.left_shift(np.uint32(1), np.arange(32, dtype=np.uint32))
    moved = bits  # images of the 32 single bits
    for _ in range(8):
        moved = (moved >> np.uint32(1)) ^ np.where(moved & np.uint32(1), np.uint32(POLYNOMIAL), np.uint32(0))
    values, tables = np.arange(256), []
    for _ in range(powers):
        table = np.zeros((4, 256), np.uint32)
        for bit in range(32):
            table[bit // 8] ^= np.where(values >> (bit % 8) & 1, moved[bit], np.uint32(0)).astype(np.uint32)
        tables.append(table)
        moved = _through(table, moved)
    return np.stack(tables)


def _through(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """Apply one shift to many CRCs."""
    return (table[0][crcs & np.uint32(255)] ^ table[1][crcs >> np.uint32(8) & np.uint32(255)]
            ^ table[2][crcs >> np.uint32(16) & np.uint32(255)] ^ table[3][crcs >> np.uint32(24)])


def run_crcs(before: np.ndarray, after: np.ndarray, lengths: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """CRC-32 of pieces of a byte string, from the running CRCs at their ends and their lengths in bytes."""
    moved = before.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(lengths >> power & 1)
        moved[chosen] = _through(tables[power], moved[chosen])
    return after ^ moved


def feature_buckets(text: str | None, longest: int, buckets: int, tables: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the buckets of all runs of 1 to ``longest`` words, repeats included."""
    words = WORD.findall((text or "").encode().lower())
    n = len(words)
    if not n:
        return 0, np.zeros(0, np.int32)
    # Running CRCs of " w1 w2 ...": after each space and after each word.
    pieces = (piece for word in words for piece in (b" ", word))
    crcs = np.fromiter(accumulate(pieces, lambda crc, piece: zlib.crc32(piece, crc), initial=0), np.uint32, 2 * n + 1)[1:]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1)
    starts = np.concatenate([[0], ends[:-1]]) + 1
    runs = [run_crcs(crcs[:2 * (n - size + 1):2], crcs[2 * size - 1::2], ends[size - 1:] - starts[:n - size + 1], tables)
            for size in range(1, min(longest, n) + 1)]
    return n, (np.concatenate(runs) % np.uint32(buckets)).astype(np.int32)


def _features(text: Column, longest: int, buckets: int) -> Column:
    """``n_words`` and ``buckets`` of each text."""

    @F.pandas_udf("n_words long, buckets array<int>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = _shift_tables()
        for texts in batches:
            found = [feature_buckets(text, longest, buckets, tables) for text in texts]
            yield pd.DataFrame({"n_words": pd.Series([n for n, _ in found], dtype="int64"),
                                "buckets": pd.Series([features for _, features in found], dtype=object)})

    return scan(text)


def _counts(features: DataFrame, name: str) -> DataFrame:
    return features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias(name))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> DataFrame:
    """``bucket, gain``: 1000 times the log of how much likelier the target is to have a feature in the bucket.

    Both tables hold ``buckets``, the features of a text.  Every bucket counts
    one more than it has, so none is impossible.
    """
    every = corpus.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    counted = every.join(_counts(corpus, "s"), "bucket", "left").join(_counts(target, "t"), "bucket", "left").select(
        "bucket", *(F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in "st"))
    total = Window.partitionBy()  # a row for each bucket, whatever the corpus
    likelier = ((F.col("t") + 1) * (F.sum("s").over(total) + float(buckets))
                / ((F.col("s") + 1) * (F.sum("t").over(total) + float(buckets))))
    return counted.select("bucket", F.floor(1000 * F.log(likelier)).alias("gain"))


def _weight(features: Column, gains: np.ndarray) -> Column:
    @F.pandas_udf("long")
    def weigh(rows: pd.Series) -> pd.Series:
        return pd.Series([int(gains[row].sum()) for row in rows], dtype="int64")

    return weigh(features)


def gumbel(key: Column) -> Column:
    """1000 times standard Gumbel noise, rounded down and fixed by a string key."""
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def ranked_by_importance(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000,
                         percent: int = 10, least_words: int = 20, seed: int = 2024, id_col: str = "doc_id",
                         text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """One row per document: ``id, n_features, weight, score`` and ``rank``, its turn in the draw.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn: those with the highest scores, ties to the smaller id.
    All others have no rank.  Null texts have no words.  Repeated rows take
    part each; a null id comes first among ties and has a fixed noise too.  An
    empty target makes rare features the likely ones, an empty corpus gives no rows.
    """
    features = staged(docs.select(F.col(id_col).alias("id"), _features(F.col(text_col), longest, buckets).alias("f"))
                      .select("id", "f.*"), "features")
    wanted = target.select(_features(F.col(target_text_col), longest, buckets).alias("f")).select("f.buckets")
    gains = np.zeros(buckets, np.int64)
    for row in bucket_gains(features, wanted, buckets).collect():  # a row for each bucket
        gains[row.bucket] = row.gain
    weight = _weight(F.col("buckets"), gains)
    noise = gumbel(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null"))))
    scored = features.select("id", F.size("buckets").cast("long").alias("n_features"), weight.alias("weight"),
                             noise.alias("noise"), (F.col("n_words") >= least_words).alias("eligible"))
    scored = scored.select("id", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"), "eligible",
                           F.monotonically_increasing_id().alias("row"))
    # Candidates first, then by score: sorted partitions of known sizes tell each row's place in the whole.
    order = [F.desc("eligible"), F.desc("score"), F.asc("id"), F.asc("row")]
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = staged(scored.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "scored_documents")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"), F.count_if("eligible").alias("candidates"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"),
                          F.floor(F.sum("candidates").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), part == starts.part).select(
        "id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
