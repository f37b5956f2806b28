"""Session helpers: the shared working folder and per-run output folders.

Every job that writes (models, exports, stream sinks) writes below the folder
that the cluster names in ``spark.checkpoint.dir``.  That folder is shared by
all executors, so written tables survive the loss of any one of them.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "reviewlens"


def workspace(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: jobs must not fall back to a
    machine-local folder, which executors on other hosts cannot see.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{workspace(spark)}/{PACKAGE_FOLDER}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def job_folder(spark: SparkSession, job: str) -> str:
    """The stable folder of ``job`` (for stores that later runs reuse)."""
    return f"{workspace(spark)}/{PACKAGE_FOLDER}/{job}"
