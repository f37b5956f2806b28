"""Token ids of a corpus in binary shards, with constant-time access by document.

A shard is two files.  ``.ids`` holds nothing but token ids, one document
after the other in ascending id order, as little-endian unsigned integers of
16 or 32 bits.  ``.index`` maps a document's id to its place: a minimal
perfect hash gives every document its own slot without storing the id, and a
fingerprint in the slot tells strangers from members.

Writing tasks name their files anew at each attempt, and only the catalogue
that Spark commits says which files count, so retries and lost executors leave
at most unused files behind.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm.staging import staged
from reviewlens.llm.word_bpe import WordEncoder, WordSplitter
from reviewlens.session import run_folder

MAGIC = b"TOKSHARD"
#: Bits of a hash level for each key that is still without a slot.
SPARSENESS = 1.5
#: Stands for a null document id, which real ids may not use.
NULL_ID = -(1 << 63)
IDS_AT_ONCE = 1 << 20


def _mix(keys: np.ndarray, salt: int) -> np.ndarray:
    """Scramble 64-bit keys one to one, differently for each salt."""
    x = keys.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def document_keys(doc_ids: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """A key for the nth document of an id (0 for all if ids are unique)."""
    return _mix(doc_ids.view(np.uint64), 0) ^ np.where(nth == 0, np.uint64(0), _mix(nth.astype(np.uint64), 1))


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1 with about three bits a key.

    Keys that are alone in their place of a bit array are settled there; the
    others go on to a next, smaller array.  A key's number is the count of set
    bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            if len(sizes) > 200:
                raise ValueError("document keys are not distinct")
            size = -(-max(64, int(len(keys) * SPARSENESS)) // 64) * 64
            place = _mix(keys, len(sizes) + 2) % np.uint64(size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[place.astype(np.int64)]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, np.uint64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for some strangers, a stranger's slot for the rest."""
        found, start, open_ = np.full(len(keys), -1, np.int64), 0, np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            place = start + (_mix(keys[open_], level + 2) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[open_[here]] = (self._before[place >> 6] + np.bitwise_count(below))[here]
            open_, start = open_[~here], start + size
        return found


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as path or URI (``file:/x`` too)."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[5:]
    return fs.FileSystem.from_uri(folder)


@dataclass
class ShardWriter:
    """Writes one shard in a stream; only the index is held in memory."""

    folder: str
    wide: bool

    def write(self, documents: Iterator[tuple[int, bytes]]) -> tuple[str, np.ndarray, np.ndarray, int]:
        """Write ``(doc_id, ids as 32-bit integers)`` in the given order.

        Equal ids must follow each other; they are told apart by their turn.
        Returns the shard's name, the ids and turns, and the number of tokens.
        """
        files, root = _open(self.folder)
        files.create_dir(root, recursive=True)
        name = f"shard-{uuid.uuid4().hex}"
        doc_ids, nth, starts, last = [], [], [0], None
        with files.open_output_stream(f"{root}/{name}.ids") as out:
            for doc_id, ids in documents:
                nth.append(nth[-1] + 1 if doc_ids and doc_id == last else 0)
                doc_ids.append(last := doc_id)
                starts.append(starts[-1] + len(ids) // 4)
                out.write(ids if self.wide else np.frombuffer(ids, "<u4").astype("<u2").tobytes())
        doc_ids, nth = np.array(doc_ids, np.int64), np.array(nth, np.int64)
        keys = document_keys(doc_ids, nth)
        hashed = PerfectHash.build(keys)
        slots = hashed.slots(keys)
        places = np.empty(len(keys), [("start", "<u8"), ("length", "<u8"), ("fingerprint", "<u4")])
        places["start"][slots], places["length"][slots] = starts[:-1], np.diff(starts)
        places["fingerprint"][slots] = (keys >> np.uint64(32)).astype(np.uint32)
        with files.open_output_stream(f"{root}/{name}.index") as out:
            out.write(MAGIC + struct.pack("<5Q", 4 if self.wide else 2, starts[-1], len(keys), len(hashed.sizes),
                                          len(hashed.bits)))
            for part in (np.array(hashed.sizes, "<u8"), hashed.bits, places):
                out.write(part.tobytes())
        return name, doc_ids, nth, starts[-1]


class ShardReader:
    """Keyed access to one shard."""

    def __init__(self, folder: str, name: str):
        files, root = _open(folder)
        with files.open_input_file(f"{root}/{name}.index") as file:
            index = file.read()
        if index[:8] != MAGIC:
            raise ValueError(f"{name}.index is not a shard index")
        width, self.n_tokens, n_keys, n_levels, n_words = struct.unpack_from("<5Q", index, 8)
        sizes = np.frombuffer(index, "<u8", n_levels, 48)
        self._hash = PerfectHash(sizes.tolist(), np.frombuffer(index, "<u8", n_words, 48 + 8 * n_levels))
        self._places = np.frombuffer(index, [("start", "<u8"), ("length", "<u8"), ("fingerprint", "<u4")], n_keys,
                                     48 + 8 * (n_levels + n_words))
        self._dtype = np.dtype(f"<u{width}")
        self._ids = files.open_input_file(f"{root}/{name}.ids")

    def find(self, doc_ids: np.ndarray, nth: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Start and length in tokens of each document; -1 for those that are not in the shard."""
        keys = document_keys(doc_ids.astype(np.int64), np.zeros(len(doc_ids), np.int64) if nth is None else nth)
        slots = self._hash.slots(keys)
        if not len(self._places):
            return np.full(len(keys), -1), np.full(len(keys), -1)
        places = self._places[np.maximum(slots, 0)]
        known = (slots >= 0) & (places["fingerprint"] == (keys >> np.uint64(32)))
        return (np.where(known, places["start"].astype(np.int64), -1),
                np.where(known, places["length"].astype(np.int64), -1))

    def ids(self, start: int, length: int) -> np.ndarray:
        """``length`` token ids from ``start``."""
        width = self._dtype.itemsize
        return np.frombuffer(self._ids.read_at(length * width, start * width), self._dtype)


def write_corpus(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 docs_per_shard: int = 10_000) -> tuple[DataFrame, str]:
    """Encode all texts, end each with ``end_id`` and write them as shards.

    Returns the catalogue and the folder of the shards.  The catalogue has a
    row for each document: ``shard`` (ascending with the ids), ``name`` (of
    its files), ``doc_id, nth`` and ``shard_tokens``.  Ids are longs; null
    comes first, null texts are empty, and documents that share an id follow
    each other in the order of their texts.  Spark deals the documents to the
    shards in ranges of ids.
    """
    folder = run_folder(docs.sparkSession, "token_shards")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    wide = Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True) > 1 << 16 or end_id >= 1 << 16
    ending = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = Tokenizer.from_str(tokenizer_json).model
        encoder = WordEncoder(WordSplitter(tokenizer_json), lambda word: [token.id for token in model.tokenize(word)])

        def documents() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).fill_null(NULL_ID).to_pylist(), batch.column(1)):
                    yield doc_id, encoder.encode(text.as_py()).tobytes() + ending

        shard = TaskContext.get().partitionId()
        name, doc_ids, nth, tokens = ShardWriter(folder, wide).write(documents())
        for start in range(0, len(doc_ids), IDS_AT_ONCE):
            part = doc_ids[start:start + IDS_AT_ONCE]
            n = len(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * n, pa.int32()), pa.array([name] * n), pa.array(part),
                 pa.array(nth[start:start + n]), pa.array([tokens] * n, pa.int64())],
                ["shard", "name", "doc_id", "nth", "shard_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    shards = max(1, -(-docs.count() // docs_per_shard))
    dealt = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    written = dealt.mapInArrow(write, "shard int, name string, doc_id long, nth long, shard_tokens long")
    return staged(written, "token_catalogue"), folder


def read_corpus(catalogue: DataFrame, folder: str, describe, schema: str) -> DataFrame:
    """Look every document of the catalogue up in its shard.

    ``describe(ids)`` turns a document's token ids into the columns of
    ``schema``.  Each row also has ``doc_id``, ``start`` (tokens of all
    documents before it in the corpus) and ``n_tokens``.
    """
    shards = catalogue.select("shard", "name", "shard_tokens").distinct()
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("name", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_start"))
    # A task for each shard, whatever the size of its rows in the catalogue.
    rows = (catalogue.join(starts, "name").repartitionById(1 + (shards.agg(F.max("shard")).first()[0] or 0), "shard")
            .select("name", "doc_id", "nth", "shard_start"))
    names = [part.split()[0] for part in schema.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[str, ShardReader] = {}
        for batch in batches:
            shard_names = np.array(batch.column(0).to_pylist(), dtype=object)
            for name in dict.fromkeys(shard_names):
                if name not in opened:
                    opened = {name: ShardReader(folder, name)}
                part = batch.filter(pa.array(shard_names == name))
                doc_ids, nth, base = (part.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))
                starts, lengths = opened[name].find(doc_ids, nth)
                if (starts < 0).any():
                    raise ValueError(f"{name} lacks documents of the catalogue")
                found = [describe(opened[name].ids(start, length)) for start, length in zip(starts.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == NULL_ID), pa.array(base + starts), pa.array(lengths),
                     *map(pa.array, zip(*found))], ["doc_id", "start", "n_tokens", *names])

    return rows.mapInArrow(read, f"doc_id long, start long, n_tokens long, {schema}")
