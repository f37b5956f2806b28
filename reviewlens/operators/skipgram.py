"""Skip-gram word vectors learned by the tasks, with no matrix of all words in one place.

Each part of the corpus is trained by one task, which holds the vectors of the
part's own words only.  A word's vector is then the mean of those that the
parts learned.  Further passes start from the means, read from the shared folder.

As in Word2Vec, a word's vector learns to predict each word near it by the turns
to take down a Huffman tree of all words, whose inner nodes have vectors too.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.word2vec import MeanWordVector, VectorFiles, keep_table, vector_lists

# Tasks get these functions with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 5
RATE = 0.025
#: Neighbouring words that are learned in one step.
STEP = 16
#: Vectors in a batch that a task returns.
ROWS = 2_000

Tree = tuple[np.ndarray, np.ndarray]


def word_tree(counts: list[int]) -> Tree:
    """Huffman tree of words: the parent of each node, and 1 for a first child, 0 for a second.

    The words come first, then the inner nodes; the root is last.
    """
    size = 2 * len(counts) - 1
    parent, first = np.zeros(size, np.int64), np.zeros(size, np.float32)
    heap = [(n, node) for node, n in enumerate(counts)]
    heapq.heapify(heap)
    for node in range(len(counts), size):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[[left, right]], first[left] = node, 1
        heapq.heappush(heap, (a + b, node))
    return parent, first


def paths(words: np.ndarray, tree: Tree) -> Tree:
    """A row for each word: the nodes above it, filled up with -1, and which child of each leads to it."""
    parent, first = tree
    root, node = len(parent) - 1, words
    above, child = [np.full(len(words), -1)], [np.zeros(len(words), np.float32)]
    while (node < root).any():
        child.append(first[node])
        above.append(np.where(node < root, parent[node], -1))
        node = np.where(node < root, parent[node], root)
    return np.stack(above, 1), np.stack(child, 1)


def _distinct(values: np.ndarray, seat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of a few numbers, and the place of each number among them; ``seat`` is scratch space."""
    order = np.arange(len(values))
    seat[values] = order
    last = seat[values]
    used = last == order
    return values[used], (np.cumsum(used) - 1)[last]


def learn(words: np.ndarray, texts: np.ndarray, above: np.ndarray, child: np.ndarray, vectors: np.ndarray,
          nodes: np.ndarray, rates: np.ndarray, rng: np.random.Generator) -> None:
    """Train ``vectors`` of words and ``nodes`` of the tree in place on the running ``words`` of ``texts``."""
    reach = WINDOW - rng.integers(0, WINDOW, len(words))
    word_seat, node_seat, places = np.zeros(len(vectors), np.int64), np.zeros(len(nodes), np.int64), np.arange(len(words))
    for start in range(0, len(words), STEP):
        end, low, high = start + STEP, max(0, start - WINDOW), start + STEP + WINDOW
        apart = np.abs(places[low:high, None] - places[start:end])
        pairs = (apart <= reach[start:end]) & (apart > 0) & (texts[low:high, None] == texts[start:end])
        near, at = _distinct(words[low:high], word_seat)
        pairs = (at == np.arange(len(near))[:, None]).astype(np.float32) @ pairs.astype(np.float32)
        path = above[words[start:end]]
        row, depth = np.nonzero(path >= 0)
        inner, at = _distinct(path[row, depth], node_seat)
        passed, turned = np.zeros((2, len(path), len(inner)), np.float32)
        passed[row, at] = 1
        turned[row, at] = child[words[start:end]][row, depth]
        x, m = vectors[near], nodes[inner]
        score = x @ m.T
        # Scores beyond 6 count as learned.
        step = (pairs @ turned - pairs @ passed / (1 + np.exp(-score))) * (rates[start] * (np.abs(score) < 6))
        vectors[near] = x + step @ m
        nodes[inner] = m + step.T @ x


def _node_names(nodes: np.ndarray) -> pa.Array:
    """Inner nodes are kept like words, under names that no token has."""
    return pa.array([f"\n\n{node}" for node in nodes.tolist()], pa.string())


def _means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean vector of each word; the rows of a word follow each other."""
    rest = None
    for batch in batches:
        rows = pa.concat_batches([rest, batch]) if rest else batch
        if not len(rows):
            continue
        word = rows["word"].dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        rest = rows.slice(starts[-1])
        if len(starts) > 1:
            yield _mean_rows(rows.slice(0, starts[-1]), starts[:-1])
    if rest:
        yield _mean_rows(rest, np.array([0]))


def _mean_rows(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    vectors = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
    count = np.diff(starts, append=len(rows))[:, None].astype(np.float32)
    return pa.RecordBatch.from_arrays(
        [rows["word"].take(pa.array(starts)), vector_lists(np.add.reduceat(vectors, starts) / count)], ["word", "vector"])


def fit_vectors(tokens: DataFrame, width: int, parts: int, passes: int = 1, min_count: int = 0,
                seed: int = 42) -> MeanWordVector:
    """Learn a vector for each word of the column ``tokens`` that occurs ``min_count`` times.

    Only the words and their counts reach the driver.
    """
    counts = (tokens.select(F.explode("tokens").alias("word")).groupBy("word").count()
              .where(F.col("count") >= min_count).toArrow().sort_by([("count", "descending"), ("word", "ascending")]))
    vocabulary, total = counts["word"].combine_chunks(), pc.sum(counts["count"]).as_py() or 0
    tree = word_tree(counts["count"].to_pylist()) if total else None
    shards = tokens.select("tokens").repartition(parts).withColumn("part", F.spark_partition_id()).persist(StorageLevel.DISK_ONLY)

    def trained(turn: int, folders: tuple[str, ...]):
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, lengths, part = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
            for batch in batches:
                texts = batch["tokens"]
                coded = texts.flatten().dictionary_encode()
                known = pc.fill_null(pc.index_in(coded.dictionary, vocabulary), -1).to_numpy()
                words.append(known[coded.indices.to_numpy()].astype(np.int64))
                lengths.append(pc.fill_null(pc.list_value_length(texts), 0).to_numpy())
                part = batch["part"][0].as_py() if len(batch) else part
            words, lengths = np.concatenate(words), np.concatenate(lengths)
            texts = np.repeat(np.arange(len(lengths)), lengths)[words >= 0]
            own, words = np.unique(words[words >= 0], return_inverse=True)
            if not len(own):
                return
            above, child = paths(own, tree)
            inner, at = np.unique(np.append(above, -1), return_inverse=True)
            inner, above = inner[1:], at[:-1].reshape(above.shape) - 1
            names = vocabulary.take(pa.array(own)), _node_names(inner)
            if folders:
                vectors, nodes = (VectorFiles(folders[0], width).of(some) for some in names)
            else:
                vectors = np.stack([np.random.default_rng([seed, word]).random(width, np.float32) for word in own.tolist()])
                vectors, nodes = (vectors - np.float32(0.5)) / width, np.zeros((len(inner), width), np.float32)
            done = (turn + np.arange(len(words)) / len(words)) / passes
            rates = (RATE * np.maximum(1 - done, 1e-4)).astype(np.float32)
            learn(words, texts, above, child, vectors, nodes, rates, np.random.default_rng([seed, turn, part]))
            for name, learned in zip(names, (vectors, nodes) if turn + 1 < passes else (vectors,)):
                for start in range(0, len(name), ROWS):
                    rows = vector_lists(learned[start:start + ROWS])
                    yield pa.RecordBatch.from_arrays(
                        [name.slice(start, ROWS), pa.array([part] * len(rows), pa.int32()), rows], ["word", "part", "vector"])
        return task

    try:
        folders = ()
        for turn in range(passes):
            learned = shards.mapInArrow(trained(turn, folders), "word string, part int, vector array<float>")
            means = learned.repartition("word").sortWithinPartitions("word", "part").select("word", "vector")
            folders = (keep_table(means.mapInArrow(_means, "word string, vector array<float>")),)
    finally:
        shards.unpersist()
    return MeanWordVector(folder=folders[0], width=width)
