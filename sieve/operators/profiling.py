"""Profiles of the valid labelled lines: class mix, feature statistics.

Per-position statistics explode the feature vector into (pos, value) rows
and aggregate by position. Spark combines each task's rows map-side before
the shuffle, so a position (one of 41 keys) never gathers raw rows in one
task. Distinct counts first group by (pos, value), spreading the work over
all distinct values, then count per position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.operators.parsing import feature_long_form


def class_balance(valid: DataFrame, by: str = "sensor_id") -> DataFrame:
    """Per group: valid lines, anomalies (label 0.0), normals and anomaly share."""
    return valid.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_valid"),
        F.count(F.when(F.col("label") == 0.0, 1)).cast("bigint").alias("n_anomaly"),
        F.count(F.when(F.col("label") == 1.0, 1)).cast("bigint").alias("n_normal"),
    ).withColumn("anomaly_share", F.col("n_anomaly") / F.col("n_valid"))


def feature_stats(valid: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Per position: n, mean, sample stddev, min, max and distinct values.

    ``names`` is an optional ``(pos, name)`` table joined on ``pos``.
    """
    long = feature_long_form(valid)
    stats = long.groupBy("pos").agg(
        F.count("value").cast("bigint").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    distinct = (long.groupBy("pos", "value").agg(F.lit(1).alias("_one"))
                .groupBy("pos").agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct")))
    out = stats.join(distinct, "pos", "left")
    if names is not None:
        out = out.join(F.broadcast(names), "pos", "left")
    else:
        out = out.withColumn("name", F.lit(None).cast("string"))
    return out.select("pos", "name", "n", "mean",
                      F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"),
                      "min_value", "max_value",
                      F.coalesce("n_distinct", F.lit(0).cast("bigint")).alias("n_distinct"))


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def feature_quantiles(valid: DataFrame, names: DataFrame | None = None,
                      accuracy: int = 10000) -> DataFrame:
    """Approximate p01, p25, p50, p75, p99 per position (Greenwald-Khanna
    summaries merged across tasks; rank error about n / accuracy)."""
    long = feature_long_form(valid)
    q = long.groupBy("pos").agg(
        F.count("value").cast("bigint").alias("n"),
        F.percentile_approx("value", list(QUANTILES), accuracy).alias("q"),
    )
    cols = [F.col("q")[i].alias(f"p{int(round(p * 100)):02d}") for i, p in enumerate(QUANTILES)]
    out = q.select("pos", "n", *cols)
    if names is not None:
        out = out.join(F.broadcast(names), "pos", "left")
    else:
        out = out.withColumn("name", F.lit(None).cast("string"))
    return out.select("pos", "name", "n", "p01", "p25", "p50", "p75", "p99")


def distinct_records_approx(valid: DataFrame, by: str = "sensor_id",
                            rsd: float = 0.01) -> DataFrame:
    """Per group: exact valid count and HyperLogLog++ distinct (label, features)."""
    record = F.xxhash64(F.col("label"), F.col("features"))
    return valid.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_valid"),
        F.approx_count_distinct(record, rsd).cast("bigint").alias("n_distinct_approx"),
    )


def share_by_feature_code(valid: DataFrame, pos: int, name: str) -> DataFrame:
    """Per whole-number value of one feature: valid lines and anomaly share."""
    code = F.col("features")[pos].cast("bigint")
    return valid.groupBy(code.alias(name)).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_valid"),
        F.count(F.when(F.col("label") == 0.0, 1)).cast("bigint").alias("n_anomaly"),
    ).withColumn("anomaly_share", F.col("n_anomaly") / F.col("n_valid"))
