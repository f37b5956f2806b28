"""Small file-system helpers on the cluster's Hadoop FileSystem.

Paths may be on any file system Spark is configured for (HDFS, object
stores, local); listing goes through Hadoop so that it sees what executors
wrote.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file that is complete as soon as it exists.

    It is written under a hidden name beside ``path`` and then renamed.
    Returns False, and changes nothing, if ``path`` exists already.
    """
    fs, target = _fs_and_path(spark, path)
    if fs.exists(target):
        return False
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        target.getParent(), f"_{target.getName()}-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    return bool(fs.rename(draft, target))


def shared_files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it, for tasks that read or write plain files there."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[5:]
    return fs.FileSystem.from_uri(folder)
