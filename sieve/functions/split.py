"""Repeatable train/test assignment from a row key.

A row is a training row for seed ``s`` when the first 8 hex digits of
``md5('<s>:<key>')``, read as an unsigned integer, modulo 10000 are below
``10000 * train_fraction``. The assignment depends only on the key and the
seed, never on partitioning or file order, so reruns and retries agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def split_bucket(key: Column, seed: int | Column) -> Column:
    """The 0..9999 bucket of a key under a seed."""
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(BUCKETS))


def train_cut(train_fraction: float) -> int:
    if not 0.0 < train_fraction < 1.0:
        raise ValueError(f"train_fraction must lie in (0, 1), got {train_fraction}")
    return int(round(BUCKETS * train_fraction))


def is_train(key: Column, seed: int | Column, train_fraction: float = 0.7) -> Column:
    return split_bucket(key, seed) < F.lit(train_cut(train_fraction))
