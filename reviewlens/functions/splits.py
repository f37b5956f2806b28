"""Deterministic, seeded hash splits keyed by a row's id.

A split computed from the id alone does not depend on partitioning, row
order or the number of executors, and every version of a record lands on
the same side.  It needs no shuffle: each row decides for itself.

    h = first 8 hex digits of md5('<seed>:' || id), read as an integer
    bucket = h mod 100; training when bucket < train_percent
    fold = (first 8 hex digits of md5('<seed>:fold:' || id)) mod k
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_TRAIN_PERCENT = 80
DEFAULT_FOLDS = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_prefix_int(text: Column) -> Column:
    """The first 8 hex digits of md5(text) as a non-negative bigint."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_bucket(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """0..99 bucket of the holdout split."""
    return (md5_prefix_int(F.concat(F.lit(f"{seed}:"), _col(key))) % 100).cast("int")


def is_train(key: Column | str, seed: int = DEFAULT_SEED,
             train_percent: int = DEFAULT_TRAIN_PERCENT) -> Column:
    return split_bucket(key, seed) < train_percent


def fold_of(key: Column | str, folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED) -> Column:
    """Cross-validation fold 0..folds-1, salted apart from the holdout split."""
    return (md5_prefix_int(F.concat(F.lit(f"{seed}:fold:"), _col(key))) % folds).cast("int")
