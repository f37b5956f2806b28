"""Count the tokens of texts with a byte-level BPE tokenizer, without making the tokens.

Two deterministic transducers do the work.

* The splitter reads classes of characters and marks where the tokenizer would
  start a new piece.  It has eight states, so what a chunk of text does to it
  is a map from state to state.  The maps of all chunks are found at once and
  composed by a parallel prefix scan; that gives every chunk its true first
  state, however long a text is.
* The counter reads the bytes of a piece, and every transition carries the
  number of tokens by which the piece's encoding grows (it shrinks where
  tokens merge).  Its states are compiled when a text first needs them.

The counter rests on a property of BPE: the encoding of a piece is that of a
shorter one plus a last token, and that token is the only one which ends there
and may follow the token before it.  So it is enough to remember the last
token at each place where a longer token could still begin.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters handled together; longer texts are cut where a blank follows a visible character.
SLICE_CHARS = 1 << 18
CHUNK = 128
#: Transitions that the counter remembers; pieces that need others are then counted one at a time.
MAX_STEPS = 1 << 19
NEVER = 1 << 62

# Classes of characters, and the symbols made from them by looking ahead.
LETTER, NUMBER, OTHER, SPACE, BLANK, UNKNOWN = range(6)
LAST_SPACE, LAST_BLANK, SHORT_ENDING, LONG_ENDING, PADDING = range(5, 10)
SYMBOLS = 10
# States of the splitter; IN_SPACE is a space that belongs to the word behind it.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, IN_BLANKS, ONE_LEFT, TWO_LEFT = range(8)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a piece starts here" by state and symbol.

    The second half of the symbols is for the first character of a text.
    """
    to, starts = np.zeros((8, 2 * SYMBOLS), np.uint8), np.ones((8, 2 * SYMBOLS), bool)
    for state in range(8):
        for symbol, inside in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
            to[state, symbol], starts[state, symbol] = inside, state not in (inside, IN_SPACE)
        for symbol in (SPACE, BLANK):
            to[state, symbol], starts[state, symbol] = IN_BLANKS, state != IN_BLANKS
        # The last of several blanks is a piece of its own, or opens the next word if it is a space.
        to[state, LAST_SPACE], to[state, LAST_BLANK] = IN_SPACE, FRESH
        for symbol, left in ((SHORT_ENDING, ONE_LEFT), (LONG_ENDING, TWO_LEFT)):
            joined = state in (IN_OTHERS, IN_SPACE)
            to[state, symbol], starts[state, symbol] = (IN_OTHERS if joined else left), not joined
        to[state, PADDING], starts[state, PADDING] = state, False
    for state, after in ((ONE_LEFT, FRESH), (TWO_LEFT, ONE_LEFT)):
        to[state, LETTER], starts[state, LETTER] = after, False
    to[:, SYMBOLS:], starts[:, SYMBOLS:] = to[FRESH, :SYMBOLS], starts[FRESH, :SYMBOLS]
    return to.ravel(), starts.ravel()


NEXT_STATE, STARTS_PIECE = _splitter()


def piece_starts(symbols: np.ndarray) -> np.ndarray:
    """Which symbols start a piece; chunks are run side by side and joined by a prefix scan."""
    n = len(symbols)
    lanes = -(-n // CHUNK)
    padded = np.full(lanes * CHUNK, PADDING, np.intp)
    padded[:n] = symbols
    steps = np.ascontiguousarray(padded.reshape(lanes, CHUNK).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (lanes, 1))
    for step in steps:
        maps = NEXT_STATE.take(maps * np.intp(2 * SYMBOLS) + step[:, None])
    reach = 1
    while reach < lanes:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), axis=1)
        reach *= 2
    state = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.intp)
    found = np.empty((CHUNK, lanes), bool)
    for i, step in enumerate(steps):
        at = state * (2 * SYMBOLS) + step
        found[i], state = STARTS_PIECE.take(at), NEXT_STATE.take(at).astype(np.intp)
    return found.T.ravel()[:n]


class CharacterClasses:
    """Classes of characters as the tokenizer's own splitter sees them, asked once for each character."""

    def __init__(self, tokenizer: Tokenizer):
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._known = np.full(0x110000, UNKNOWN, np.uint8)
        self._known[[*map(ord, " ")]] = SPACE

    def __call__(self, points: np.ndarray) -> np.ndarray:
        classes = self._known.take(points)
        if (classes == UNKNOWN).any():
            for point in np.unique(points[classes == UNKNOWN]).tolist():
                joins = [len(self._split(like + chr(point))) == 1 for like in "a1!"]
                self._known[point] = joins.index(True) if any(joins) else BLANK
            classes = self._known.take(points)
        return classes


def _symbols(points: np.ndarray, classes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Symbols of the splitter: classes that know what follows in the same text."""
    def ahead(values: np.ndarray, by: int, nothing: int) -> np.ndarray:
        moved = np.full(len(values), nothing, values.dtype)
        moved[:-by] = values[by:]
        for back in range(1, by + 1):
            moved[np.maximum(firsts[firsts >= back] - back, 0)] = nothing
        return moved

    symbols = classes.astype(np.intp)
    visible = ahead(classes, 1, BLANK) <= OTHER
    symbols[visible & (classes == SPACE)] = LAST_SPACE
    symbols[visible & (classes == BLANK)] = LAST_BLANK
    marks = np.flatnonzero(points == ord("'"))
    if len(marks):
        one, two = ahead(points, 1, 0)[marks], ahead(points, 2, 0)[marks]
        symbols[marks[np.isin(one, [*map(ord, "stmd")])]] = SHORT_ENDING
        for first, second in ("re", "ve", "ll"):
            symbols[marks[(one == ord(first)) & (two == ord(second))]] = LONG_ENDING
    symbols[firsts] += SYMBOLS
    return symbols


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


#: The counter's state before a piece: a token may begin here, none came before.
START = (0, None, 0)


class TokenCounter:
    """The transducer over bytes: how many tokens a piece has.

    A state is a flat tuple of ``trie node, token before, tokens since`` for each
    place where a token that is not complete yet may have begun.
    """

    def __init__(self, model: dict, max_steps: int | None = None):
        letters = _byte_characters()
        self._rank, self._parts, self._born = {}, {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._rank[left, right] = rank
            self._born.setdefault(left + right, rank)
            self._parts.setdefault(left + right, (left, right))
        # Trie over bytes: node * 256 + byte leads to a node; node 0 is the root.
        self._trie, self._tokens, nodes = {}, {}, 1
        for token in model["vocab"]:
            if len(token) > 1 and token not in self._parts:
                continue  # never made by merging
            node = 0
            for letter in token:
                key = node << 8 | letters[letter]
                if key not in self._trie:
                    self._trie[key], nodes = nodes, nodes + 1
                node = self._trie[key]
            self._tokens[node] = token
        self._edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self._ids, self._states = {START: 0}, [START]
        # Open addressing: a transition's key, where it leads and by how many tokens the encoding grows.
        self._keys = np.full(2 * MAX_STEPS, -1, np.int64)
        self._next, self._growth = np.zeros(2 * MAX_STEPS, np.int32), np.zeros(2 * MAX_STEPS, np.int16)
        self._room = MAX_STEPS if max_steps is None else max_steps

    @staticmethod
    def _slots(keys):
        return (keys * 0x9E3779B1 >> 7) & (2 * MAX_STEPS - 1)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each transition (state * 256 + byte), or the empty slot where it belongs."""
        slots = self._slots(keys)
        held = self._keys.take(slots)
        astray = np.flatnonzero((held != keys) & (held >= 0))
        while len(astray):
            slots[astray] = (slots[astray] + 1) & (2 * MAX_STEPS - 1)
            held = self._keys.take(slots[astray])
            astray = astray[(held != keys[astray]) & (held >= 0)]
        return slots

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at one end of a token while it is merged, and the rank of the merge that takes it."""
        if (token, side) not in self._edges:
            chain, taken, part = [], NEVER, token
            while True:
                chain.append((part, taken))
                if part not in self._parts:
                    break
                part, taken = self._parts[part][side], self._born[part]
            self._edges[token, side] = chain[::-1]
        return self._edges[token, side]

    def may_follow(self, first: str, second: str) -> bool:
        """Whether two neighbouring tokens stay as they are: no merge crosses the border before theirs are done."""
        left, right, i, j = self._edge(first, 1), self._edge(second, 0), 0, 0
        while True:
            (a, a_taken), (b, b_taken) = left[i], right[j]
            rank = self._rank.get((a, b), NEVER)
            if rank < a_taken and rank <= b_taken and rank != NEVER:
                return False
            if a_taken == b_taken == NEVER:
                return True
            i, j = (i + 1, j) if a_taken <= b_taken else (i, j + 1)

    def step(self, state: tuple, byte: int) -> tuple[tuple, int]:
        """The state after one more byte, and by how many tokens the encoding grew."""
        begun, last, growth, entries = [], None, 0, iter(state)
        for node, before, since in zip(entries, entries, entries):
            node = self._trie.get(node << 8 | byte)
            if node is None:
                continue
            token = self._tokens.get(node)
            if last is None and token is not None and (before is None or self.may_follow(before, token)):
                last, growth = token, 1 - since
            begun += (node, before, since)
        begun[2::3] = [since + growth for since in begun[2::3]]
        return (*begun, 0, last, 0), growth

    def _compile(self, keys: np.ndarray) -> None:
        """Remember transitions, as long as there is room."""
        for key in keys[:self._room].tolist():
            state, growth = self.step(self._states[key >> 8], key & 255)
            if state not in self._ids:
                self._ids[state] = len(self._states)
                self._states.append(state)
            slot = self._slots(key)
            while self._keys[slot] >= 0:
                slot = (slot + 1) & (2 * MAX_STEPS - 1)
            self._keys[slot], self._next[slot], self._growth[slot] = key, self._ids[state], growth
            self._room -= 1

    def _count_alone(self, piece: bytes) -> int:
        """Tokens of one piece, for long ones and those without compiled states."""
        state, total, known = START, 0, {}
        for byte in piece:
            key = state, byte
            if key not in known:
                if len(known) == 1 << 12:
                    known.clear()
                known[key] = self.step(state, byte)
            state, growth = known[key]
            total += growth
        return total

    def counts(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, long: int = 256) -> np.ndarray:
        """Tokens of each piece, given by start and length in bytes; all advance together."""
        totals = np.zeros(len(starts), np.int64)
        alone = [np.flatnonzero(lengths > long)]
        rows = np.flatnonzero(lengths <= long)
        rows = rows[np.argsort(-lengths[rows].astype(np.int16), kind="stable")]
        states = np.zeros(len(rows), np.int64)
        for place in range(long):
            n = int(np.searchsorted(-lengths[rows], -place))
            if not n:
                break
            rows, states = rows[:n], states[:n]
            keys = (states << 8) + data.take(starts[rows] + place)
            slots = self._find(keys)
            missing = self._keys.take(slots) < 0
            if missing.any():
                self._compile(np.unique(keys[missing]))
                slots = self._find(keys)
                known = self._keys.take(slots) >= 0
                alone.append(rows[~known])
                rows, slots = rows[known], slots[known]
            totals[rows] += self._growth.take(slots)
            states = self._next.take(slots).astype(np.int64)
        for row in np.concatenate(alone).tolist():
            totals[row] = self._count_alone(data[starts[row]:starts[row] + lengths[row]].tobytes())
        return totals


class TextCounter:
    """Token counts of whole texts by a tokenizer file, equal to the library's."""

    def __init__(self, tokenizer_json: str, max_steps: int | None = None):
        settings = json.loads(tokenizer_json)
        splitter = settings["pre_tokenizer"] or {}
        if (splitter.get("type"), splitter.get("use_regex", True), splitter.get("add_prefix_space")) != (
                "ByteLevel", True, False) or settings["normalizer"] or settings["model"]["type"] != "BPE":
            raise ValueError("not a byte-level BPE tokenizer with the standard splitter")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings are not supported")
        self._special = re.compile("|".join(
            re.escape(t["content"]) for t in sorted(settings["added_tokens"], key=lambda t: -len(t["content"]))) or r"(?!)")
        self._classes = CharacterClasses(Tokenizer.from_str(tokenizer_json))
        self._counter = TokenCounter(settings["model"], max_steps)

    def _parts(self, text: str) -> Iterator[str]:
        """The text without its special tokens, in parts that don't influence each other."""
        for part in self._special.split(text):
            start = 0
            while len(part) - start > SLICE_CHARS:
                cut = BEFORE_BLANK.search(part, start + SLICE_CHARS)
                if not cut:
                    break
                yield part[start:cut.start()]
                start = cut.start()
            if start < len(part):
                yield part[start:]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        totals, parts, owners, held = np.zeros(len(texts), np.int64), [], [], 0
        for i, text in enumerate(texts):
            totals[i] = sum(1 for _ in self._special.finditer(text))
            for part in self._parts(text):
                parts.append(part)
                owners.append(i)
                held += len(part)
                if held >= SLICE_CHARS:
                    np.add.at(totals, owners, self._count_parts(parts))
                    parts, owners, held = [], [], 0
        if parts:
            np.add.at(totals, owners, self._count_parts(parts))
        return totals

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        firsts = np.concatenate([[0], np.cumsum([len(part) for part in parts])[:-1]])
        marked = np.flatnonzero(piece_starts(_symbols(points, self._classes(points), firsts)))
        places = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
        starts = places[marked]
        tokens = self._counter.counts(data, starts, np.diff(starts, append=len(data)))
        return np.add.reduceat(tokens, np.searchsorted(marked, firsts))


#: Where a text may be cut: what is before a blank never depends on what follows it.
BEFORE_BLANK = re.compile(r"(?<=[!-~])(?=[ \n])")


def token_counts(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text (long); a null or empty text has none.

    Equal to the length of the library's encoding without added special
    tokens; names of special tokens inside a text count as those tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TextCounter(tokenizer_json)
        for texts in batches:
            yield pd.Series(counter.count([text or "" for text in texts]), dtype="int64")

    return count(text)


def counted_documents(docs: DataFrame, tokenizer_path: str, limit: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: ``id, n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, more tokens than ``limit``.

    Null texts count as empty; repeated rows and ids are each counted.
    """
    counted = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts(F.col(text_col), tokenizer_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
