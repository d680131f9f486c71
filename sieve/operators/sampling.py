"""Train/test splits and checks on them.

Keyed splits use ``sieve.functions.split`` and are independent of
partitioning. Per-seed reports are computed in one pass over the data with
one conditional aggregate per seed (no per-seed rescans and no row
explosion), then unpivoted to one row per seed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.functions.split import is_train

SEEDS = tuple(range(10))

#: So many seeds' flags fit into one number.
MASK_BITS = 60


def hash_split(df: DataFrame, key: str, seed: int, train_fraction: float = 0.7
               ) -> tuple[DataFrame, DataFrame]:
    flag = is_train(F.col(key), seed, train_fraction)
    return df.where(flag), df.where(~flag)


def assign_splits(df: DataFrame, key: str, seeds: Sequence[int] = SEEDS,
                  train_fraction: float = 0.7) -> DataFrame:
    """One row per key and seed: ``key, seed, split`` ('train' or 'test')."""
    seed_col = F.explode(F.array(*[F.lit(int(s)).cast("bigint") for s in seeds])).alias("seed")
    per_seed = df.select(key, seed_col)
    return per_seed.select(
        key, "seed",
        F.when(is_train(F.col(key), F.col("seed"), train_fraction), F.lit("train"))
        .otherwise(F.lit("test")).alias("split"))


def random_split_assign(df: DataFrame, key: str, seed: int = 0,
                        weights: tuple[float, float] = (0.7, 0.3)) -> DataFrame:
    """Spark's seeded ``randomSplit``, labelled per row (depends on partitioning)."""
    train, test = df.select(key).randomSplit(list(weights), seed)
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test"))))


def _unpivot_seeds(wide: DataFrame, seeds: Sequence[int], fields: list[str]) -> DataFrame:
    rows = [F.struct(F.lit(int(s)).cast("bigint").alias("seed"),
                     *[F.col(f"{f}_{s}").alias(f) for f in fields]) for s in seeds]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def split_class_balance(valid: DataFrame, key: str, seeds: Sequence[int] = SEEDS,
                        train_fraction: float = 0.7) -> DataFrame:
    """Per seed: n_train, n_test, n_train_anomaly, n_test_anomaly."""
    anomaly = F.col("label") == 0.0
    aggs = []
    for s in seeds:
        tr = is_train(F.col(key), s, train_fraction)
        aggs += [
            F.count(F.when(tr, 1)).cast("bigint").alias(f"n_train_{s}"),
            F.count(F.when(~tr, 1)).cast("bigint").alias(f"n_test_{s}"),
            F.count(F.when(tr & anomaly, 1)).cast("bigint").alias(f"n_train_anomaly_{s}"),
            F.count(F.when(~tr & anomaly, 1)).cast("bigint").alias(f"n_test_anomaly_{s}"),
        ]
    wide = valid.agg(*aggs)
    return _unpivot_seeds(wide, seeds, ["n_train", "n_test", "n_train_anomaly", "n_test_anomaly"])


def holdout_overlap(valid: DataFrame, key: str, seeds: Sequence[int] = SEEDS,
                    train_fraction: float = 0.7) -> DataFrame:
    """Per seed: test rows whose (label, features) record also occurs in training,
    and test rows whose features occur in training only under the other label.

    Rows are grouped once by their exact feature vector (map-side combined,
    so repeated flood records collapse early). A task holds the sums of every
    record it meets, so the seeds whose training rows have the record are the bits
    of one number per label and ``MASK_BITS`` seeds.
    """
    y = F.col("label")
    place = {s: (f"_mask_{i // MASK_BITS}", F.lit(1 << i % MASK_BITS).cast("bigint")) for i, s in enumerate(seeds)}
    masks = sorted({m for m, _ in place.values()})
    flagged = valid.where(F.col(key).isNotNull()).select("features", "label", *[
        reduce(Column.bitwiseOR, [F.when(is_train(F.col(key), s, train_fraction), bit).otherwise(F.lit(0).cast("bigint"))
                                  for s, (own, bit) in place.items() if own == m]).alias(m) for m in masks])
    aggs = [F.bit_or(F.when(y == label, F.col(m))).alias(f"{m}_{k}") for m in masks for k, label in enumerate((0.0, 1.0))]
    for s, (m, bit) in place.items():
        test = F.col(m).bitwiseAND(bit) == 0
        aggs += [F.count_if(test & (y == 0.0)).alias(f"t0_{s}"), F.count_if(test & (y == 1.0)).alias(f"t1_{s}")]
    per_record = flagged.groupBy("features").agg(*aggs)
    totals = []
    for s in seeds:
        t0, t1 = F.col(f"t0_{s}"), F.col(f"t1_{s}")
        m, bit = place[s]
        h0, h1 = (F.when(F.col(f"{m}_{k}").bitwiseAND(bit) != 0, 1).otherwise(0) for k in (0, 1))
        totals += [
            F.sum(t0 + t1).cast("bigint").alias(f"n_test_{s}"),
            F.sum(t0 * h0 + t1 * h1).cast("bigint").alias(f"n_test_seen_{s}"),
            F.sum(t0 * h1 * (1 - h0) + t1 * h0 * (1 - h1)).cast("bigint")
            .alias(f"n_test_seen_other_label_{s}"),
        ]
    wide = per_record.agg(*totals)
    out = _unpivot_seeds(wide, seeds, ["n_test", "n_test_seen", "n_test_seen_other_label"])
    return out.select("seed", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                                for c in ("n_test", "n_test_seen", "n_test_seen_other_label")])
