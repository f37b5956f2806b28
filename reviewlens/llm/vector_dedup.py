"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; it takes the vectors that point close enough to it.
Directions come from a structured random code: each joins one random codeword
for the first half of the dimensions with one for the second, so the few
directions near a vector are listed from two short sorted lists instead of
being searched among all.

Every vector is stored under its best direction and looks for neighbours under
all directions that score nearly as high.  Vectors at the wanted cosine mostly
agree that far, and each of the two may find the other.  A few independent codes
catch the rest, for much less work than one code searched widely.  What meets in
a filter is compared exactly, in double precision; a pair that meets under
several codes counts for the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import component_roots
from reviewlens.llm.staging import staged

#: Distinct vectors stored under one direction, on average.
PER_FILTER = 64
#: Vectors compared at once: those stored under a direction and those looking there.
STORED_AT_ONCE, LOOKING_AT_ONCE = 512, 2048


class ProductCode:
    """The directions for vectors of one width; equal arguments give equal codes."""

    def __init__(self, width: int, words: int, seed: int):
        self.split = (width + 1) // 2
        random = np.random.default_rng([seed, width, words])
        self.halves = []
        for size in (self.split, width - self.split):
            book = random.standard_normal((words, size))
            self.halves.append(book / np.maximum(np.linalg.norm(book, axis=1, keepdims=True), 1e-300) / np.sqrt(2))
        self.words = words

    def direction(self, filters: np.ndarray) -> np.ndarray:
        return np.hstack([self.halves[0][filters // self.words], self.halves[1][filters % self.words]])

    def decode(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best direction of each unit vector; then row and direction of all that score within ``reach`` of it."""
        first, second = units[:, :self.split] @ self.halves[0].T, units[:, self.split:] @ self.halves[1].T
        highest = second.max(axis=1)
        enough = first.max(axis=1) + highest - reach
        rows, words = np.nonzero(first + highest[:, None] >= enough[:, None])
        pairs, others = np.nonzero(first[rows, words][:, None] + second[rows] >= enough[rows][:, None])
        return (first.argmax(axis=1) * self.words + second.argmax(axis=1),
                rows[pairs], words[pairs] * self.words + others)

    def looks(self, units: np.ndarray, best: np.ndarray, others: np.ndarray, reach: float) -> np.ndarray:
        """Whether each unit vector, stored under ``best``, looks under each of the directions ``others``."""
        own = np.einsum("ij,ij->i", units, self.direction(best))
        return own[:, None] - units @ self.direction(others).T <= reach


def product_codes(width: int, words: int, seed: int, number: int) -> list[ProductCode]:
    return [ProductCode(width, words, seed + i) for i in range(number)]


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def search_reach(cosine: float, width: int, certainty: float) -> float:
    """How much lower than its best direction a vector has to look.

    Vectors at ``cosine`` differ by a step of length s, which moves the score
    difference of two directions by about s * sqrt(2 / width) on average, and
    by s * sqrt(2) at most; ``certainty`` counts standard deviations.
    """
    return float(np.sqrt(2 - 2 * cosine) * np.sqrt(2) * min(1.0, certainty / np.sqrt(width)))


def _linked(stored: np.ndarray, looking: np.ndarray, codes: list[ProductCode], cosine: float, reach: float):
    """Compare two blocks of records that met under the last of ``codes``.

    Returns class, root and links of all that have a link, None if none has.
    Pairs that meet under an earlier code are left to it.  The others are met
    once from either side; where the stored vector would not look in the other's
    filter, the link is counted for both here.
    """
    members, seekers = unit_vectors(stored["vector"]), unit_vectors(looking["vector"])
    hits = (members @ seekers.T >= cosine) & (stored["class"][:, None] != looking["class"][None, :])
    rows, columns = hits.any(axis=1), hits.any(axis=0)
    hits = hits[np.ix_(rows, columns)]
    stored, members, looking, seekers = stored[rows], members[rows], looking[columns], seekers[columns]
    for i, code in enumerate(codes):
        if not hits.any():
            return None
        of_stored, of_looking = stored["best"][:, i], looking["best"][:, i]
        back = code.looks(members, of_stored, of_looking, reach)
        if i < len(codes) - 1:
            hits &= ~(back | code.looks(seekers, of_looking, of_stored, reach).T)
    alone = hits & ~back
    links = np.concatenate([alone @ looking["copies"], stored["copies"] @ hits])
    classes = np.concatenate([stored["class"], looking["class"]])
    # The smallest class that each can reach within the block stands for its links.
    roots, of_stored = looking["class"].copy(), None
    far = np.iinfo(np.int64).max
    while of_stored is None or (roots != last).any():
        last = roots
        of_stored = np.minimum(stored["class"], np.where(hits, roots[None, :], far).min(axis=1))
        roots = np.minimum(roots, np.where(hits, of_stored[:, None], far).min(axis=0))
    met = np.concatenate([hits.any(axis=1), hits.any(axis=0)])
    return classes[met], np.concatenate([of_stored, roots])[met], links[met]


def _blocks(records: DataFrame, most: int) -> DataFrame:
    """Records of each filter packed into blocks of about ``most`` at the most."""
    key = ["width", "code", "filter"]
    sizes = records.groupBy(*key).agg(F.ceil(F.count("*") / most).alias("blocks"))
    return (records.join(sizes, key)
            .groupBy(*key, F.pmod(F.xxhash64("class"), F.col("blocks")).alias("block"))
            .agg(F.collect_list("record").alias("records")).drop("block"))


def vector_links(classes: DataFrame, cosine: float, certainty: float, codes: int, seed: int) -> DataFrame:
    """Links among distinct vectors: ``class, root, links`` rows, several for a class.

    ``classes`` has ``class`` (long), ``vector`` and ``copies``.  The links of
    a class add up to the vectors it is linked with; class and root are linked
    over others if not directly.
    """
    kind = "<f8" if classes.schema["vector"].dataType.elementType.typeName() == "double" else "<f4"
    words = max(2, round(np.sqrt(classes.count() / PER_FILTER)))

    def layout(width: int) -> np.dtype:
        return np.dtype([("class", "<i8"), ("copies", "<i8"), ("best", "<i8", (codes,)), ("vector", kind, (width,))])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books: dict[int, list[ProductCode]] = {}
        for batch in batches:
            widths = np.array([len(v) for v in batch.column(1)])
            for width in np.unique(widths).tolist():
                if width not in books:
                    books[width] = product_codes(width, words, seed, codes)
                book = books[width]
                chosen = batch.filter(pa.array(widths == width))
                for start in range(0, chosen.num_rows, 512):
                    part = chosen.slice(start, 512)
                    records = np.empty(part.num_rows, layout(width))
                    records["class"], records["copies"] = part.column(0).to_numpy(), part.column(2).to_numpy()
                    records["vector"] = part.column(1).flatten().to_numpy().reshape(-1, width)
                    units, near = unit_vectors(records["vector"]), []
                    for i, code in enumerate(book):
                        records["best"][:, i], *found = code.decode(units, search_reach(cosine, width, certainty))
                        near.append(found)
                    packed = pa.array([record.tobytes() for record in records], pa.binary())
                    everyone = np.arange(len(records))
                    for i, (rows, filters) in enumerate(near):
                        rows = np.concatenate([everyone, rows])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), width, np.int32)), pa.array(np.full(len(rows), i, np.int32)),
                             pa.array(np.concatenate([records["best"][:, i], filters])),
                             pa.array(np.arange(len(rows)) < len(records)), pa.array(records["class"][rows]),
                             packed.take(pa.array(rows))],
                            ["width", "code", "filter", "stored", "class", "record"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books: dict[int, list[ProductCode]] = {}
        for batch in batches:
            for width, code, stored, looking in zip(*(batch.column(i) for i in range(4))):
                width = width.as_py()
                if width not in books:
                    books[width] = product_codes(width, words, seed, codes)
                book = books[width]
                blocks = [np.frombuffer(b"".join(x.as_py()), layout(width)) for x in (stored, looking)]
                found = _linked(*blocks, book[:code.as_py() + 1], cosine, search_reach(cosine, width, certainty))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["class", "root", "links"])

    records = staged(classes.select("class", "vector", "copies").mapInArrow(
        decode, "width int, code int, filter long, stored boolean, class long, record binary"), "vector_filters")
    stored = _blocks(records.where("stored"), STORED_AT_ONCE)
    looking = _blocks(records.where("not stored"), LOOKING_AT_ONCE).withColumnRenamed("records", "seekers")
    return (stored.join(looking, ["width", "code", "filter"]).select("width", "code", "records", "seekers")
            .mapInArrow(compare, "class long, root long, links long"))


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           cosine: float = 0.95, certainty: float = 0.5, codes: int = 4, seed: int = 7) -> DataFrame:
    """``id, n_links, component`` for each row.

    ``n_links`` counts the other vectors whose cosine is at least ``cosine``,
    ``component`` is the smallest id reachable over such links.  Equal vectors
    are compared once, however many there are.  Null and zero vectors and such
    with null or non-finite components link with nothing, and vectors of
    different width never link.  Higher ``certainty`` and more ``codes`` find still
    more of the pairs right at the limit, for more work.
    """
    usable = (F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector_col, lambda x: x != 0))
    given = rows.select(F.col(id_col).alias("id"), F.when(usable, F.col(vector_col)).alias("vector"))
    classes = staged(given.where("vector is not null").groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("id").alias("least")).withColumn("class", F.monotonically_increasing_id()),
        "vectors")
    links = staged(vector_links(classes, cosine, certainty, codes, seed), "vector_links")
    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    roots = component_roots(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    rooted = (classes.join(counts, "class", "left").join(roots, F.col("class") == F.col("node"), "left")
              .select("vector", "least", F.coalesce("root", "class").alias("root"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component"))
    return given.join(rooted.join(named, "root").drop("root", "least"), "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))
