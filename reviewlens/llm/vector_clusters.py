"""Cluster vectors around centroids with a vector-approximation file.

Every vector is kept twice: in full, in files of fixed-width records, and as
an approximation of four bits a dimension, in a table.  A cell bounds its
component, so a lookup table for each centroid turns a vector's cells into an
interval that holds its distance.  Where one centroid's interval lies below
all others, the nearest is known from the approximation alone; only vectors
whose intervals overlap are fetched.

The centroids move by what changes: a vector is read again when it joins
another cluster, and its components leave one sum and enter another.

All arithmetic is on integers and therefore exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.staging import staged
from reviewlens.session import run_folder

CELLS = 16
ROWS_AT_ONCE = 2048
#: Components at or beyond this have squared distances that 64 bits can't hold in up to 128 dimensions.
LARGEST = 1 << 27
#: Fetched together although rows between them are not needed: one read costs more than these rows.
GAP = 64


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as path or URI (``file:/x`` too)."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[5:]
    return fs.FileSystem.from_uri(folder)


class VectorFile:
    """Fixed-width records of one file, fetched by row number."""

    def __init__(self, folder: str, name: str, dimensions: int):
        files, root = _files(folder)
        self._file, self._dimensions = files.open_input_file(f"{root}/{name}"), dimensions

    def fetch(self, rows: np.ndarray) -> np.ndarray:
        """The vectors of ascending row numbers; neighbours are read in one go."""
        width, found = 4 * self._dimensions, []
        for group in np.split(rows, np.flatnonzero(np.diff(rows) > GAP) + 1) if len(rows) else []:
            data = self._file.read_at((int(group[-1] - group[0]) + 1) * width, int(group[0]) * width)
            found.append(np.frombuffer(data, "<i4").reshape(-1, self._dimensions)[group - group[0]])
        return np.concatenate(found).astype(np.int64) if found else np.zeros((0, self._dimensions), np.int64)


def pack_cells(vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two cells a byte.  ``bounds[d]`` holds the first value of each cell but the first."""
    cells = np.stack([np.searchsorted(bound, column, side="right") for bound, column in zip(bounds, vectors.T)], axis=1)
    if cells.shape[1] % 2:
        cells = np.pad(cells, ((0, 0), (0, 1)))
    return (cells[:, ::2] << 4 | cells[:, 1::2]).astype(np.uint8)


def unpack_cells(packed: np.ndarray, dimensions: int) -> np.ndarray:
    return np.stack([packed >> 4, packed & 15], axis=2).reshape(len(packed), -1)[:, :dimensions]


def distance_tables(centroids: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared difference to each centroid, by dimension and cell: ``[dimension * CELLS + cell, centroid]``."""
    below, above = low[:, :, None] - centroids.T[:, None, :], centroids.T[:, None, :] - high[:, :, None]
    least = np.maximum(np.maximum(below, above), 0) ** 2
    greatest = np.maximum(np.abs(below), np.abs(above)) ** 2
    return least.reshape(-1, len(centroids)), greatest.reshape(-1, len(centroids))


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


def nearest(cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid by intervals alone, and where it is certain."""
    places = cells + np.arange(cells.shape[1]) * CELLS
    least, greatest = (table[places].sum(axis=1) for table in tables)
    possible = least <= greatest.min(axis=1)[:, None]
    return possible.argmax(axis=1), possible.sum(axis=1) == 1


@dataclass
class Approximations:
    """The approximation file: a table ``id, file, row, cells``, the folder of the full vectors, and the cells' bounds."""

    table: DataFrame
    folder: str
    low: np.ndarray
    high: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.low)


def approximate(vectors: DataFrame, dimensions: int) -> Approximations:
    """Write the full vectors of ``id, vector`` (array<long>) and approximate them.

    Cells hold about equally many components each; their bounds come from
    mergeable quantile summaries over all vectors.
    """
    folder = run_folder(vectors.sparkSession, "vectors")
    cuts = [i / CELLS for i in range(1, CELLS)]
    stats = vectors.agg(*(F.struct(F.min(v).alias("least"), F.max(v).alias("most"),
                                   F.percentile_approx(v, cuts, 200).alias("cuts")).alias(f"d{d}")
                          for d in range(dimensions) for v in [F.get("vector", F.lit(d))])).first()
    least, most = (np.array([s[key] or 0 for s in stats], np.int64) for key in ("least", "most"))
    bounds = np.array([s["cuts"] or [0] * len(cuts) for s in stats], np.int64).reshape(dimensions, len(cuts))
    low = np.concatenate([least[:, None], bounds], axis=1)
    high = np.concatenate([bounds - 1, most[:, None]], axis=1)
    high = np.maximum(high, low)  # cells that hold nothing

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)
        name, written, out = f"{uuid.uuid4().hex}.vectors", 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{name}")
            full = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
            out.write(full.astype("<i4").tobytes())
            rows = np.arange(written, written + len(full))
            written += len(full)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name] * len(full)), pa.array(rows),
                 pa.array([cells.tobytes() for cells in pack_cells(full, bounds)], pa.binary())],
                ["id", "file", "row", "cells"])
        if out is not None:
            out.close()

    id_type = vectors.schema["id"].dataType.simpleString()
    table = vectors.select("id", "vector").mapInArrow(write, f"id {id_type}, file string, row long, cells binary")
    return Approximations(staged(table, "approximations"), folder, low, high)


def assign(known: Approximations, assigned: DataFrame, centroids: np.ndarray, measure: bool) -> DataFrame:
    """Give each vector of ``id, file, row, cells, cluster`` its nearest centroid; ties go to the smaller number.

    Adds ``left``, the cluster before, and ``vector`` where the cluster
    changed.  With ``measure`` the exact ``distance`` of every vector is added.
    """
    tables = distance_tables(centroids, known.low, known.high)
    folder, dimensions = known.folder, known.dimensions

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[str, VectorFile] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            turns = np.flatnonzero(names[1:] != names[:-1]) + 1
            for first, last in zip([0, *turns], [*turns, batch.num_rows]):
                for start in range(first, last, ROWS_AT_ONCE):
                    part = batch.slice(start, min(ROWS_AT_ONCE, last - start))
                    if names[start] not in opened:
                        opened = {names[start]: VectorFile(folder, names[start], dimensions)}
                    yield of_one_file(part, opened[names[start]])

    def of_one_file(part: pa.RecordBatch, file: VectorFile) -> pa.RecordBatch:
        rows, before = part.column(2).to_numpy(), part.column(4).to_numpy()
        packed = np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint8).reshape(len(rows), -1)
        cluster, certain = nearest(unpack_cells(packed, dimensions), tables)
        needed = np.ones(len(rows), bool) if measure else ~certain | (cluster != before)
        full = np.zeros((len(rows), dimensions), np.int64)
        full[needed] = file.fetch(rows[needed])
        open_ = np.flatnonzero(~certain)
        cluster[open_] = distances(full[open_], centroids).argmin(axis=1)
        moved = cluster != before
        distance = ((full - centroids[cluster]) ** 2).sum(axis=1) if measure else np.zeros(len(rows), np.int64)
        vector = pa.array([v if m else None for v, m in zip(full, moved & (not measure))], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays(
            [*part.columns[:4], pa.array(cluster.astype(np.int32)), pa.array(before), vector, pa.array(distance)],
            ["id", "file", "row", "cells", "cluster", "left", "vector", "distance"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in assigned.schema)
    return assigned.mapInArrow(search, f"{schema}, left int, vector array<bigint>, distance bigint")


def _moves(assigned: DataFrame, dimensions: int) -> tuple[DataFrame, list[str]]:
    """Per cluster: how many vectors it gained, and by how much each of its sums grew."""
    moved = assigned.where("vector is not null").select(
        "vector", F.explode(F.array(F.struct(F.col("cluster").alias("of"), F.lit(1).alias("sign")),
                                    F.struct(F.col("left").alias("of"), F.lit(-1).alias("sign")))).alias("side"))
    sums = [F.sum(F.get("vector", F.lit(d)) * F.col("side.sign")).alias(f"s{d}") for d in range(dimensions)]
    return moved.where("side.of >= 0").groupBy("side.of").agg(F.sum("side.sign").alias("n"), *sums), [f"s{d}" for d in range(dimensions)]


def clustered(vectors: DataFrame, dimensions: int, k: int = 16, rounds: int = 3, seed: int = 1, id_col: str = "id",
              vector_col: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``k`` centroids, after ``rounds`` of moving them to their vectors' mean.

    Returns ``id, cluster, distance`` (squared) and the final centroids, k rows
    at most.  ``vector_col`` holds arrays of integers; vectors that are null,
    hold nulls, have another length or components of 2^27 or more are left
    out.  The first centroids are the vectors whose ``seed:id`` has the
    smallest SHA-256, so fewer vectors than ``k`` give fewer clusters; means
    are rounded down, and a centroid without vectors stays where it is.
    Repeated rows count each.  No vectors give no rows.
    """
    usable = (F.size(vector_col) == dimensions) & F.forall(
        vector_col, lambda x: F.coalesce(x.between(1 - LARGEST, LARGEST - 1), F.lit(False)))
    kept = vectors.where(usable).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
    drawn = kept.withColumn("draw", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
    firsts = drawn.orderBy(F.asc_nulls_last("draw"), "vector").limit(k).collect()
    centroids = np.array([row.vector for row in firsts], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    known = approximate(kept, dimensions)
    assigned = known.table.withColumn("cluster", F.lit(-1))
    counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
    for _ in range(rounds):
        found = staged(assign(known, assigned, centroids, measure=False), "assigned_vectors")
        moves, names = _moves(found, dimensions)
        for row in moves.collect():  # a row for each centroid
            counts[row["of"]] += row["n"]
            sums[row["of"]] += np.array([row[name] for name in names], np.int64)
        filled = counts > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled] // counts[filled, None]
        assigned = found.select(*assigned.columns)
    return assign(known, assigned, centroids, measure=True).select("id", "cluster", "distance"), centroids
