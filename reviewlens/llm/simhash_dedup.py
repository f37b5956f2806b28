"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint takes, bit by bit, the majority of its shingles'
hashes, so texts that share most shingles differ in few bits.  To find all
fingerprints within ``max_bits`` without comparing everything, the 64 bits are
cut into more blocks than bits may differ: close fingerprints then agree on at
least ``blocks - max_bits`` whole blocks.  Fingerprints are joined on every
choice of that many blocks, and the bit distance is verified in the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import component_roots
from reviewlens.llm.staging import staged

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 15


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of one text; no words (or null) give 0.

    Words are runs without ASCII white space, A-Z in lower case; a text with
    fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    set_bits, total = np.zeros(64, np.int64), len(words) - width + 1
    for start in range(0, total, HASHES_AT_ONCE):
        part = words[start:start + HASHES_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a long (null text counts as empty)."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def _block_masks(max_bits: int, blocks: int) -> list[int]:
    """Signed masks of every choice of ``blocks - max_bits`` of the blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(block, blocks - max_bits)]


def close_fingerprints(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct longs in ``fingerprint`` within ``max_bits``."""
    masks = _block_masks(max_bits, blocks)
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "shared"))
    left = keyed.withColumnRenamed("fingerprint", "a")
    right = keyed.withColumnRenamed("fingerprint", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # Spark takes a side for as small as the fingerprints it comes from, and would send all their keys through the driver.
    return (left.join(right.hint("merge"), (left.choice == right.choice) & (left.shared == right.shared) & near)
            .select("a", "b").distinct())


def _rooted(rows: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """``fingerprint, least, root`` per distinct fingerprint: its smallest id, and its group."""
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = component_roots(close_fingerprints(prints, max_bits, blocks))
    return prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_bits: int = 4, blocks: int = 7) -> DataFrame:
    """One row ``id, fingerprint, component`` per row of ``docs``.

    ``component`` is the smallest id that can be reached over documents whose
    fingerprints differ in at most ``max_bits`` bits (its own included).
    Equal fingerprints are merged before the join, so any number of copies
    costs one comparison.  Rows with a null id take part in linking but never
    name a group, unless all its ids are null; null texts count as empty, and
    all texts without words link with each other.
    """
    rows = staged(docs.select(F.col(id_col).alias("id"),
                              fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "simhash")
    rooted = _rooted(rows, max_bits, blocks)
    named = rooted.groupBy("root").agg(F.min("least").alias("component"))
    # Written first, so that Spark may split a fingerprint that many rows share when it joins them.
    classes = staged(rooted.join(named, "root").select("fingerprint", "component"), "simhash_groups")
    return rows.join(classes, "fingerprint").select("id", "fingerprint", "component")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 4, max_bits: int = 4, blocks: int = 7) -> DataFrame:
    """``docs`` with only one document of each near-duplicate group.

    The smallest id stays, a null id only if the group has no other.  Where
    texts of a group share that id, one of them is chosen by its hashes, so
    ids need not be unique.  Exact repeats of a row's id and text go as well.
    """
    hashes = lambda text: (F.xxhash64(text), F.xxhash64(text, F.lit(1)))
    first, second = hashes(F.col(text_col))
    rows = staged(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
                              first.alias("a"), second.alias("b")), "simhash")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "fingerprint", "a", "b")
    best = rows.groupBy("fingerprint").agg(F.min(order).alias("best"))
    kept = staged(_rooted(rows, max_bits, blocks).join(best, "fingerprint").groupBy("root").agg(F.min("best").alias("best"))
                  .select("best.id", "best.a", "best.b"), "kept_documents")
    first, second = hashes(docs[text_col])
    same = docs[id_col].eqNullSafe(kept.id) & (first == kept.a) & (second == kept.b)
    # A row per group: its file is small enough to be sent through the driver, where its rows take many times that.
    return docs.join(kept.hint("merge"), same, "left_semi").dropDuplicates([id_col, text_col]).select(docs.columns)
