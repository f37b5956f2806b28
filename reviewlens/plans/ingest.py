"""Incremental load of landed review files into a curated, versioned store.

Layout of a store folder::

    <store>/v-<stamp>-<id>/latest/           of the reviews this version adds, the latest row of each
    <store>/v-<stamp>-<id>/quarantine/       rows rejected for their label
    <store>/v-<stamp>-<id>/processed_files/  landing files already loaded
    <store>/v-<stamp>-<id>/bad_records/      rows that don't fit the schema
    <store>/_committed/v-<stamp>-<id>/       commit marker, written last
    <store>/changes/                         changes merged into the store, versioned alike

A load writes only what it adds, so it costs what has landed and not what the
store holds.  Readers bring the committed versions together.  Now and then
(``compact``) they are written anew as one version, named ``...-full``, from
which readers then start; the older ones stay readable.

The commit marker is written only after all tables of a version are.  A run
that stops half way leaves an uncommitted folder that readers ignore, so
rerunning loses and repeats nothing, and loading the same file twice changes
nothing.  A store has one writer at a time.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.corpus import (
    REVIEW_COLUMNS, apply_changes, latest_versions, quarantine, rejected_changes, valid_label, winning_changes,
)
from reviewlens.sources.tables import REVIEWS
from reviewlens.storage import child_names

COMMITTED = "_committed"
CHANGES = "changes"
#: Ends the names of versions that hold all that came before them.
FULL = "-full"
#: Versions that readers bring together before they are written as one.
COMPACT_AFTER = 32


def _new_version_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v-{stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, store: str) -> list[str]:
    """Committed version names of a store, oldest first."""
    return child_names(spark, f"{store}/{COMMITTED}")


def latest_committed(spark: SparkSession, store: str) -> str | None:
    versions = committed_versions(spark, store)
    return f"{store}/{versions[-1]}" if versions else None


def parts_of(spark: SparkSession, version_folder: str) -> list[str]:
    """The committed folders that together hold a store as of a version, oldest first."""
    store, last = version_folder.rsplit("/", 1)
    names = [name for name in committed_versions(spark, store) if name <= last]
    start = max((i for i, name in enumerate(names) if name.endswith(FULL)), default=0)
    return [f"{store}/{name}" for name in names[start:]]


def _read(spark: SparkSession, parts: list[str], table: str) -> DataFrame:
    return spark.read.parquet(*[f"{part}/{table}" for part in parts])


def commit(spark: SparkSession, store: str, version_name: str, info: dict) -> None:
    """Write the commit marker of a version (after its tables are written)."""
    marker = spark.createDataFrame([tuple(str(v) for v in info.values())], [*info.keys()])
    marker.coalesce(1).write.mode("errorifexists").json(f"{store}/{COMMITTED}/{version_name}")


def conform(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into (rows fitting the schema, rows that do not).

    A row fits when its key columns are present and every value has the
    column's type; nulls are data.  Rows that do not fit keep their values as
    text.
    """
    fits = F.lit(True)
    for f in REVIEWS.fields:
        fits = fits & (F.col(f.name).isNull() | F.col(f.name).try_cast(f.dataType).isNotNull())
    for key in ("review_id", "loaded_at", "source_file"):
        fits = fits & F.col(key).isNotNull()
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in REVIEWS.fields]
    as_text = [F.col(f.name).cast("string").alias(f.name) for f in REVIEWS.fields]
    return landed.where(fits).select(*typed), landed.where(~fits).select(*as_text)


def ingest(spark: SparkSession, landed: DataFrame, store: str, compact_after: int = COMPACT_AFTER) -> str:
    """Load landed rows into ``store``; returns the new committed version folder.

    Files that an earlier load has processed are left out.  Once readers have to
    bring more than ``compact_after`` versions together, the store is compacted.
    """
    previous = latest_committed(spark, store)
    parts = parts_of(spark, previous) if previous else []
    new_rows, rejected = conform(landed)
    if parts:
        new_rows = new_rows.join(_read(spark, parts, "processed_files"), "source_file", "left_anti")
    name = _new_version_name()
    folder = f"{store}/{name}"
    latest_versions(new_rows.select(*REVIEW_COLUMNS)).write.mode("errorifexists").parquet(f"{folder}/latest")
    quarantine(new_rows).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    new_rows.select("source_file").distinct().write.mode("errorifexists").parquet(f"{folder}/processed_files")
    rejected.write.mode("errorifexists").parquet(f"{folder}/bad_records")
    commit(spark, store, name, {"version": name, "previous": previous or ""})
    return compact(spark, store) if len(parts) >= compact_after else folder


def compact(spark: SparkSession, store: str) -> str:
    """Write all that a store holds as one version, which readers then start from; returns its folder.

    What the store says does not change, and earlier versions can still be read.
    """
    previous = latest_committed(spark, store)
    name = _new_version_name() + FULL
    folder = f"{store}/{name}"
    _latest(spark, previous).write.mode("errorifexists").parquet(f"{folder}/latest")
    read_quarantine(spark, previous).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    files = _read(spark, parts_of(spark, previous), "processed_files").distinct()
    files.write.mode("errorifexists").parquet(f"{folder}/processed_files")
    commit(spark, store, name, {"version": name, "previous": previous})
    return folder


def _latest(spark: SparkSession, version_folder: str) -> DataFrame:
    parts = parts_of(spark, version_folder)
    rows = spark.read.schema(REVIEWS).parquet(*[f"{part}/latest" for part in parts])
    return latest_versions(rows) if len(parts) > 1 else rows


def read_curated(spark: SparkSession, version_folder: str) -> DataFrame:
    """The curated table as of a version: latest rows whose label is valid."""
    return _latest(spark, version_folder).where(valid_label(F.col("sentiment")))


def read_quarantine(spark: SparkSession, version_folder: str) -> DataFrame:
    """Rows set aside for their label as of a version, each once."""
    parts = parts_of(spark, version_folder)
    held = _read(spark, parts, "quarantine")
    return held.dropDuplicates(["review_id", "loaded_at"]) if len(parts) > 1 else held


def merge_changes(spark: SparkSession, updates: DataFrame, store: str, compact_after: int = COMPACT_AFTER) -> str:
    """Apply a change feed to the store; returns the new committed version of its changes.

    The store keeps, beside the landed reviews, the change that counts for each
    review.  Both together are its current state (``read_current``), so later
    loads keep what was merged, and merging a feed twice changes nothing.
    Invalid changes are set aside as ``rejected``.  Like loads, a merge writes only
    what it adds, until ``compact_after`` versions have come together.
    """
    changes = f"{store}/{CHANGES}"
    previous = latest_committed(spark, changes)
    parts = parts_of(spark, previous) if previous else []
    name, known = _new_version_name(), updates
    if len(parts) >= compact_after:
        name += FULL
        known = _read(spark, parts, "winning").select(*updates.columns).unionByName(updates)
    winning_changes(known).write.mode("errorifexists").parquet(f"{changes}/{name}/winning")
    rejected_changes(updates).write.mode("errorifexists").parquet(f"{changes}/{name}/rejected")
    commit(spark, changes, name, {"version": name, "previous": previous or ""})
    return f"{changes}/{name}"


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The current reviews of a store: ``review_id, movie_id, sentiment, review, updated_at``."""
    curated = read_curated(spark, latest_committed(spark, store))
    changes = latest_committed(spark, f"{store}/{CHANGES}")
    if changes is None:
        return curated.select("review_id", "movie_id", "sentiment", "review",
                              F.lit(None).cast("timestamp_ntz").alias("updated_at"))
    return apply_changes(curated, _read(spark, parts_of(spark, changes), "winning"))
