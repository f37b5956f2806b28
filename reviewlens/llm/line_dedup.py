"""Remove lines that occurred before, exactly or with one word edited.

Lines are compared by their words.  Two lines are one edit apart if a word was
inserted, deleted or replaced, and then they become equal once a word is left
out: of both at the same place, or of the longer one.  So every variant of a
line with one word left out is emitted as a hashed key, equal keys are joined,
and the edit is verified on the words.

Only lines that can have such a partner get that far: lines one edit apart
also agree in their first half or in their last, which three keys a line tell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from reviewlens.llm.staging import staged

BLANKS = " \t\x0b\f\r"
HASH_SEED = 42
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
REPLACED, WHOLE, SHORTENED = 0, 1, 2


def _words(line: Column) -> Column:
    return F.split(F.btrim(line, F.lit(BLANKS)), r"[\x20\x09-\x0D]+")


def _half_keys(words: Column, near_words: int) -> Column:
    """Keys that lines one edit apart share at least one of; null if even a longer partner is too short."""
    n, keys = F.size(words), []
    for shorter in (n, n - 1):  # the length of the shorter line of a pair
        half = F.floor(shorter / 2).cast("int")
        keys += [F.xxhash64(F.lit(0), F.slice(words, 1, half)),
                 F.xxhash64(F.lit(1), F.slice(words, n - (shorter - half) + 1, shorter - half))]
    return F.when(n >= near_words - 1, F.array_distinct(F.array(*keys)))


def _line_keys(text: Column) -> list[Column]:
    """Two hashes that together name a line's words."""
    return [F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b")]


def _lines(docs: DataFrame, near_words: int) -> DataFrame:
    """Place and keys of every line that has a word."""
    split = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    worded = split.where(F.btrim("line", F.lit(BLANKS)) != "").select("doc", "at", _words(F.col("line")).alias("words"))
    return worded.select(F.struct("doc", "at").alias("place"), *_line_keys(F.array_join("words", " ")),
                         _half_keys(F.col("words"), near_words).alias("halves"))


def left_out_hashes(words: list[bytes]) -> tuple[int, np.ndarray, np.ndarray]:
    """Hash of a word list, and of the list without each of its words.

    The second array also tells which place was left out.  The hash is a
    polynomial of the words' hashes, so each variant costs one step.
    """
    n = len(words)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, HASH_SEED) for w in words), np.uint64, n)
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, BASE, np.uint64)]))
    sums = np.concatenate([[np.uint64(0)], np.add.accumulate(hashes * powers[:-1])])
    inverse = np.uint64(pow(BASE, -1, 1 << 64))
    without = sums[:-1] + (sums[-1] - sums[1:]) * inverse + powers[n - 1]
    at_place = (without ^ powers[n]) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(n, dtype=np.uint64)
    return (int(sums[-1]) + int(powers[n])) % (1 << 64), without, at_place


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``line, key, kind`` for each line: itself, and with each word left out in both meanings."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            lines, keys, kinds = [], [], []
            for number, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                whole, without, at_place = left_out_hashes(text.encode().split(b" "))
                keys += [np.array([whole], np.uint64), without, at_place]
                kinds += [np.array([WHOLE]), np.full(len(without), SHORTENED), np.full(len(without), REPLACED)]
                lines.append(np.full(1 + 2 * len(without), number))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(lines)), pa.array(np.concatenate(keys).view(np.int64)),
                 pa.array(np.concatenate(kinds).astype(np.int32))], ["line", "key", "kind"])


def one_edit_apart(first: str, second: str) -> bool:
    """Whether one word inserted, deleted or replaced turns one line into the other (or none)."""
    a, b = sorted((first.split(" "), second.split(" ")), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


@F.pandas_udf(BooleanType())
def _one_edit_apart(first: pd.Series, second: pd.Series) -> pd.Series:
    return pd.Series([one_edit_apart(a, b) for a, b in zip(first, second)], dtype=bool)


def _near_repeats(docs: DataFrame, firsts: DataFrame, near_words: int) -> DataFrame:
    """Keys ``a, b`` of lines that are one edit from a line whose first place is earlier.

    ``firsts`` has the first place of each distinct line, and numbers them.
    """
    keyed = firsts.where("halves is not null").select("number", F.explode("halves").alias("half"))
    shared = keyed.groupBy("half").count().where("count > 1").select("half")
    chosen = firsts.select("number", "place").join(keyed.join(shared, "half").select("number").distinct(), "number")
    places = staged(chosen.groupBy(F.col("place.doc").alias("of")).agg(F.collect_list("place.at").alias("ats")), "line_places")
    taken = docs.join(places, docs.doc.eqNullSafe(places.of)).select(
        "doc", F.split("text", "\n").alias("lines"), F.explode("ats").alias("at"))
    found = staged(taken.select(F.struct("doc", "at").alias("place"),
                                F.array_join(_words(F.get("lines", F.col("at"))), " ").alias("text")).where("text <> ''"),
                   "lines_to_compare")
    # Numbered in order of place, so that a line's number alone tells which of two came first.
    lines = staged(found.orderBy("place").withColumn("line", F.monotonically_increasing_id()), "numbered_lines")

    variants = staged(lines.select("line", "text").mapInArrow(_variants, "line long, key long, kind int"), "line_variants")
    earliest = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("line")))
    groups = staged(variants.groupBy("key").agg(
        F.count("*").alias("n"), earliest(REPLACED).alias("replaced"), earliest(WHOLE).alias("whole"),
        earliest(SHORTENED).alias("shortened")).where("n > 1").drop("n"), "shared_variants")
    # A whole line meets shortened ones and the reverse; shortened ones may be two edits apart.
    other = (F.when(F.col("kind") == REPLACED, F.col("replaced")).when(F.col("kind") == WHOLE, F.col("shortened"))
             .otherwise(F.col("whole")))
    pairs = variants.join(groups, "key").select("line", other.alias("earlier")).where("earlier < line").distinct()
    earlier = lines.select(F.col("line").alias("earlier"), F.col("text").alias("earlier_text"), F.col("place").alias("earlier_place"))
    longer = F.greatest(*(F.size(F.split(text, " ")) for text in ("text", "earlier_text")))
    near = pairs.join(lines, "line").join(earlier, "earlier").where(
        (longer >= near_words) & (F.col("earlier_place") < F.col("place")) & _one_edit_apart("text", "earlier_text"))
    return near.select(*_line_keys(F.col("text"))).distinct()


def without_lines(text: str | None, dropped) -> str | None:
    """``text`` without the lines named by position and key."""
    if dropped is None or text is None:
        return text
    gone = {(d["at"], d["a"]) for d in dropped}
    key = lambda line: xxhash.xxh64_intdigest(b" ".join(line.encode().split()), HASH_SEED)
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    places = {at for at, _ in gone}
    return "\n".join(line for at, line in enumerate(text.split("\n"))
                     if at not in places or (at, signed(key(line))) not in gone)


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    return pd.Series([without_lines(t, d) for t, d in zip(text, dropped)], dtype=object)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        near_words: int = 5, count_col: str | None = "dropped_lines") -> DataFrame:
    """``docs`` with repeated lines taken out of the texts, and their number in ``count_col``.

    A column of that name in ``docs`` is replaced; without a name there is no count.

    Of lines with equal words only the first stays, over all documents in
    order of id and then of place.  A line also goes if it is one word edit
    from a line that came earlier and the longer of both has at least
    ``near_words`` words: with five, four fifths of the words agree.  Lines
    without words stay, and so do documents that lose all their lines.  Null
    ids come first and null texts stay null.  Documents that share an id count
    as copies of one: a line at the same place in both is not a repeat.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text is not null")
    lines = staged(_lines(texts, near_words), "lines")
    firsts = staged(lines.groupBy("a", "b").agg(F.min("place").alias("place"), F.max("halves").alias("halves"), F.count("*").alias("n"))
                    .withColumn("number", F.monotonically_increasing_id()), "first_lines")
    # Lines of which something goes: all but the first place, or every place where none is named.
    repeated = firsts.where("n > 1").select("a", "b", F.col("place").alias("first"))
    near = _near_repeats(texts, firsts, near_words).withColumn("first", F.lit(None).cast(firsts.schema["place"].dataType))
    going = staged(repeated.unionByName(near), "repeated_lines")
    gone = lines.join(going, ["a", "b"]).where(F.col("first").isNull() | (F.col("place") > F.col("first"))).select(
        F.col("place.doc").alias("of"), F.struct(F.col("place.at").alias("at"), "a").alias("dropped"))
    by_doc = staged(gone.groupBy("of").agg(F.collect_set("dropped").alias("dropped")), "dropped_lines")
    joined = docs.join(by_doc, docs[id_col].eqNullSafe(by_doc.of), "left")
    kept = [_without_lines(docs[c], by_doc.dropped).alias(c) if c == text_col else docs[c]
            for c in docs.columns if c != count_col]
    count = [F.coalesce(F.size(by_doc.dropped), F.lit(0)).alias(count_col)] if count_col else []
    return joined.select(*kept, *count)
