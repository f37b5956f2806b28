"""A folder of saved Spark ML pipeline models, versioned and committed.

    <store>/<name>/<version>/model       the saved PipelineModel
    <store>/<name>/_committed/<version>  commit marker, written last

``save`` writes a new version and commits it; ``stage`` writes without
committing, so a job can check a new model (for example, score with it)
before ``commit`` makes it the current one.  Readers only see committed
versions, so a stopped job never leaves a half-written current model.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from reviewlens.plans.ingest import commit as _commit
from reviewlens.plans.ingest import committed_versions
from reviewlens.session import job_folder


def store_root(spark: SparkSession) -> str:
    return job_folder(spark, "models")


# Part of every key: raise it when the layout of stored pipelines changes, so
# that models saved in the old layout are not picked up.
MODEL_FORMAT = 2


def model_key(name: str, data_dir: str, **params) -> str:
    """A store entry name for a model trained on ``data_dir`` with ``params``."""
    text = repr((MODEL_FORMAT, data_dir.rstrip("/"), sorted(params.items())))
    return f"{name}-{hashlib.sha1(text.encode()).hexdigest()[:12]}"


def _version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v-{stamp}-{uuid.uuid4().hex[:8]}"


def stage(spark: SparkSession, key: str, model: PipelineModel) -> str:
    """Write ``model`` as an uncommitted version; returns the version name."""
    version = _version()
    model.write().save(f"{store_root(spark)}/{key}/{version}/model")
    return version


def commit(spark: SparkSession, key: str, version: str) -> None:
    _commit(spark, f"{store_root(spark)}/{key}", version, {"version": version})


def save(spark: SparkSession, key: str, model: PipelineModel) -> str:
    version = stage(spark, key, model)
    commit(spark, key, version)
    return version


def load_version(spark: SparkSession, key: str, version: str) -> PipelineModel:
    return PipelineModel.load(f"{store_root(spark)}/{key}/{version}/model")


def load_current(spark: SparkSession, key: str) -> PipelineModel | None:
    versions = committed_versions(spark, f"{store_root(spark)}/{key}")
    if not versions:
        return None
    return load_version(spark, key, versions[-1])


def get_or_fit(spark: SparkSession, key: str, fit) -> PipelineModel:
    """The current model under ``key``; fits, saves and commits one if absent."""
    model = load_current(spark, key)
    if model is None:
        model = fit()
        save(spark, key, model)
        model = load_current(spark, key)
    return model
