"""Word-level byte-pair encoding, exact to the tokenizer file it is given.

Words are never split across white space, so a text is encoded word by word.
Frequent words of the corpus are compiled, with their ids, into a minimal
acyclic automaton: words share prefixes and suffixes, and each arc knows how
many words are passed by taking it, so a walk ends at the word's number, which
selects its ids.  Executors memory-map that file.  Every other word is merged
pair by pair, as the tokenizer's rules say.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import mmap
import re
import struct
import unicodedata
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from reviewlens.operators.features import frequent_tokens
from reviewlens.session import run_folder

#: White space as the tokenizer files' patterns mean it, for use in a character class.
BLANKS = r"\t-\r \x85\xa0  -     　"
#: What Python's split() takes for white space beyond that.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Words remembered by one task before it starts anew; longer ones are rare, or a language without spaces.
REMEMBERED = 1_000_000
REMEMBERED_LETTERS = 32
#: Letters from which on a word is merged with a queue.
LONG_WORD = 50
#: Sorts after any merge.
NO_MERGE = 1 << 62
TOKEN_BITS = (1 << 32) - 1


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself where it prints, else the next free one."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _is_unassigned(character: str) -> bool:
    return unicodedata.category(character) == "Cn"


class WordSplitter:
    """The parts of a text that are encoded on their own, from a tokenizer file's content."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        pattern = next(p["pattern"]["Regex"] for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._words = regex.compile(pattern.replace(r"[^\s", f"[^{BLANKS}"))
        # ASCII text, by far the most, takes the faster engine.
        self._ascii = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9").replace(r"[^\s", r"[^\t-\r "))
        self._letters = _byte_letters()
        self._blanks = re.compile(f"[{BLANKS}]+")
        self._tokenizer_json = tokenizer_json

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._tokenizer_json)

    def pieces(self, text: str) -> list[str]:
        """``text`` cut at white space."""
        if any(c in text for c in SEPARATORS):
            return [piece for piece in self._blanks.split(text) if piece]
        return text.split()

    def words(self, piece: str) -> list[str]:
        """The words of a piece in byte letters; special tokens stay as they are."""
        if self._special and "<" in piece and self._special.search(piece):
            return [word for part in self._special.split(piece) if part
                    for word in ([part] if part in self.special else self.words(part))]
        if piece.isascii():
            return self._ascii.findall(piece.lower()) if piece.isprintable() else self._lettered(
                self._ascii.findall(piece.lower()))
        if any(map(_is_unassigned, piece)):
            # Letters newer than Python's tables: the library may know them.
            return [word for word, _ in self._library.pre_tokenizer.pre_tokenize_str(
                self._library.normalizer.normalize_str(piece))]
        # Letters are lowered one by one, so a final sigma is like any other.
        return self._lettered(self._words.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()))

    def _lettered(self, words: Iterable[str]) -> list[str]:
        return [word.encode().decode("latin-1").translate(self._letters) for word in words]


class Merges:
    """Byte-pair merges by rank."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.ending = model["end_of_word_suffix"] or ""
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        #: Pair of ids to the merge's rank, with the id it makes in the low bits.
        self.merges = {(self.ids[a], self.ids[b]): rank << 32 | self.ids[a + b] for rank, (a, b) in enumerate(pairs)}

    def encode(self, word: str) -> list[int]:
        """Merge the neighbours of lowest rank, leftmost first, until none can be merged."""
        ids = [self.ids[letter] for letter in word[:-1]] + [self.ids[word[-1] + self.ending]]
        if len(ids) > LONG_WORD:
            return self._encode_long(ids)
        merge_of = self.merges.get
        merges = [merge_of(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while merges and (best := min(merges)) != NO_MERGE:
            i = merges.index(best)
            ids[i:i + 2] = [best & TOKEN_BITS]
            del merges[i]
            if i:
                merges[i - 1] = merge_of((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(merges):
                merges[i] = merge_of((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def _encode_long(self, ids: list[int]) -> list[int]:
        """The same with a queue, in time nearly proportional to the length."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(self.merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(waiting)
        while waiting:
            merge, i, pair = heapq.heappop(waiting)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = merge & TOKEN_BITS, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(ids) and (new := (ids[left], ids[after[left]])) in self.merges:
                    heapq.heappush(waiting, (self.merges[new], left, new))
        return [x for x in ids if x >= 0]


def compile_lexicon(entries: dict[str, list[int]]) -> bytes:
    """The automaton of ``entries``, word to ids, as one block of bytes.

    Words are added in order; whatever can't change any more is merged with
    an equal state, so the automaton is minimal at every step.
    """
    words = sorted(word.encode() for word in entries)
    states: list[list] = [[False, {}]]  # final, byte to state
    known: dict[tuple, int] = {}
    path, last = [0], b""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            shape = (states[state][0], tuple(states[state][1].items()))
            states[path[-1]][1][last[len(path) - 1]] = known.setdefault(shape, state)

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        settle(shared)
        for byte in word[shared:]:
            states.append([False, {}])
            states[path[-1]][1][byte] = len(states) - 1
            path.append(len(states) - 1)
        states[path[-1]][0] = True
        last = word
    settle(0)

    number, order, below = {}, [], {}
    stack = [0]
    while stack:  # children before parents
        state = stack[-1]
        open_ = [s for s in states[state][1].values() if s not in below]
        if open_:
            stack.extend(open_)
            continue
        stack.pop()
        if state not in below:
            below[state] = states[state][0] + sum(below[s] for s in states[state][1].values())
            number[state] = len(order)
            order.append(state)
    codes = np.zeros(256, np.uint8)
    used = sorted({byte for word in words for byte in word})
    codes[used] = np.arange(1, len(used) + 1)
    arcs = np.zeros((len(order), len(used) + 1), np.uint64)  # column 0: bytes that no word has
    for state in order:
        passed = int(states[state][0])
        for byte, target in states[state][1].items():
            arcs[number[state], codes[byte]] = ((number[target] * arcs.shape[1] + 1) << 32) | passed
            passed += below[target]
    ids = [entries[word.decode()] for word in words]
    final = np.array([states[state][0] for state in order], np.uint8)
    parts = [codes, final, arcs.ravel(), np.cumsum([0, *map(len, ids)]).astype(np.uint32),
             np.array([i for word in ids for i in word], np.uint32)]
    head = struct.pack("<7Q", number[0], arcs.shape[1], *map(len, parts))
    return head + b"".join(part.tobytes().ljust(-(-part.nbytes // 8) * 8, b"\0") for part in parts)


class Lexicon:
    """Look words up in a compiled automaton without reading it whole."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            content = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        root, self._width, *sizes = struct.unpack_from("<7Q", content)
        at, views = struct.calcsize("<7Q"), []
        for size, kind in zip(sizes, "BBQII"):
            length = size * struct.calcsize(kind)
            views.append(memoryview(content)[at:at + length].cast(kind))
            at += -(-length // 8) * 8
        codes, self._final, self._arcs, self._offsets, self._ids = views
        self._codes, self._start = bytes(codes), root * self._width

    def get(self, word: str) -> list[int] | None:
        """The ids of ``word``, or None if it is not in the lexicon."""
        row, number, arcs = self._start, 0, self._arcs
        for code in word.encode().translate(self._codes):
            arc = arcs[row + code]
            if not arc:
                return None
            number += arc & 0xFFFFFFFF
            row = (arc >> 32) - 1
        if self._final[row // self._width]:
            return self._ids[self._offsets[number]:self._offsets[number + 1]].tolist()
        return None


class Remembered(dict):
    """What ``find`` gives for each key, kept for one task."""

    def __init__(self, find):
        super().__init__()
        self._find = find

    def __missing__(self, key):
        found = self._find(key)
        if len(key) <= REMEMBERED_LETTERS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


class WordEncoder:
    """Encodes texts piece by piece; ids are kept as bytes, which join fastest."""

    def __init__(self, splitter: WordSplitter, encode_word):
        self._splitter = splitter
        words = Remembered(lambda word: np.array(
            [splitter.special[word]] if word in splitter.special else encode_word(word), np.uint32).tobytes())
        # Nothing here refers back to the encoder, so its tables go as soon as a task ends.
        self._pieces = Remembered(lambda piece: b"".join([words[word] for word in splitter.words(piece)]))

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of a text as unsigned 32-bit integers; null counts as empty."""
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, self._splitter.pieces(text or ""))), np.uint32)


class WordBpe:
    """Encoder and decoder of one tokenizer file, to be used on executors.

    ``lexicon`` names a file that Spark has sent to the executors.
    """

    def __init__(self, tokenizer_json: str, lexicon: str | None = None):
        self.tokenizer_json, self.lexicon = tokenizer_json, lexicon

    def __reduce__(self):
        return type(self), (self.tokenizer_json, self.lexicon)

    def open(self) -> WordBpe:
        """Load the tables; call once a task, before encoding or decoding."""
        merges = Merges(self.tokenizer_json)
        splitter = WordSplitter(self.tokenizer_json)
        known = Lexicon(SparkFiles.get(self.lexicon)) if self.lexicon else None
        self._encoder = WordEncoder(splitter, (lambda word: known.get(word) or merges.encode(word)) if known else merges.encode)
        names = {i: name for name, i in (merges.ids | splitter.special).items()}
        self._names = np.array([names.get(i, "") for i in range(max(names) + 1)], dtype=object)
        return self

    def encode(self, text: str | None) -> np.ndarray:
        return self._encoder.encode(text)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' names joined by spaces, as the library does for files without decoder."""
        return " ".join(self._names[ids].tolist())


def frequent_words(texts: DataFrame, text_col: str, limit: int) -> list[str]:
    """The most frequent runs of lower-case letters over all texts, at most ``limit``."""
    words = texts.select(F.split(F.lower(text_col), r"[^\p{L}]+").alias("words"))
    return [word for word in frequent_tokens(words, limit, "words") if word]


def corpus_encoder(docs: DataFrame, tokenizer_path: str, text_col: str = "text", lexicon_words: int = 50_000) -> WordBpe:
    """An encoder for the tokenizer file, with the corpus's most frequent words compiled.

    The file is read on the driver.  The lexicon, a few megabytes for
    ``lexicon_words`` words, is written to the shared folder and sent to all
    executors.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    merges, splitter = Merges(tokenizer_json), WordSplitter(tokenizer_json)
    words = {w for word in frequent_words(docs, text_col, lexicon_words) for w in splitter.words(word)}
    compiled = compile_lexicon({word: merges.encode(word) for word in words})
    return WordBpe(tokenizer_json, _send(docs.sparkSession, compiled))


def _send(spark: SparkSession, content: bytes) -> str:
    """Give every executor a local copy of ``content``; returns its file name."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{run_folder(spark, 'lexicon')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encoded(text: Column, codec: WordBpe) -> Column:
    """Token ids of a text column; null counts as empty."""

    @F.pandas_udf("array<int>")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        opened = codec.open()
        for texts in batches:
            yield pd.Series([opened.encode(t).astype(np.int32) for t in texts], dtype=object)

    return of_texts(text)


def encoded_rows(rows: DataFrame, codec: WordBpe, text_col: str = "text") -> DataFrame:
    """``rows`` with the text column replaced by ``ids`` and ``decoded_sha256``, a few texts in memory at a time.

    The digest is of the text that the ids decode to, so that a reader can
    check what it decodes.
    """
    kept = [c for c in rows.columns if c != text_col]
    schema = StructType([*(rows.schema[c] for c in kept), StructField("ids", ArrayType(IntegerType())),
                         StructField("decoded_sha256", StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = codec.open()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [opened.encode(text.as_py()).astype(np.int32) for text in part.column(0)]
                digests = [hashlib.sha256(opened.decode(x).encode()).hexdigest() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(ids, pa.list_(pa.int32())), pa.array(digests, pa.string())],
                    [*kept, "ids", "decoded_sha256"])

    return rows.select(text_col, *kept).mapInArrow(encode, schema)


def decoded(ids: Column, codec: WordBpe) -> Column:
    """The text that token ids stand for; null ids count as none."""

    @F.pandas_udf("string")
    def of_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        opened = codec.open()
        for rows in batches:
            yield pd.Series(["" if row is None else opened.decode(row) for row in rows], dtype=object)

    return of_ids(ids)
