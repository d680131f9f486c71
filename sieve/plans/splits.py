"""Jobs that assign and check the seeded train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sieve.operators import sampling
from sieve.plans.context import valid_conn_lines
from sieve.plans.ingest import PARSED_LINES_SQL
from sieve.sources import tables

# Training when md5('<seed>:<line_id>')'s first 8 hex digits mod 10000 < 7000.
_SPLIT_SQL = PARSED_LINES_SQL + """
, seeds AS (SELECT range AS seed FROM range(0, 10)),
split AS (
  SELECT p.line_id, p.label, p.nums, s.seed::BIGINT AS seed,
         (('0x' || substr(md5(s.seed::VARCHAR || ':' || p.line_id::VARCHAR), 1, 8))::BIGINT
            % 10000) < 7000 AS is_train
  FROM parsed p, seeds s WHERE p.reason IS NULL)
"""

HASH_SPLIT_ASSIGN_SQL = _SPLIT_SQL + """
SELECT line_id, seed, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split FROM split
"""

SPLIT_CLASS_BALANCE_SQL = _SPLIT_SQL + """
SELECT seed, count(*) FILTER (WHERE is_train)::BIGINT AS n_train,
       count(*) FILTER (WHERE NOT is_train)::BIGINT AS n_test,
       count(*) FILTER (WHERE is_train AND label = 0.0)::BIGINT AS n_train_anomaly,
       count(*) FILTER (WHERE NOT is_train AND label = 0.0)::BIGINT AS n_test_anomaly
FROM split GROUP BY seed
"""

HOLDOUT_OVERLAP_CHECK_SQL = _SPLIT_SQL + """
, tr AS (SELECT seed, nums, bool_or(label = 0.0) AS h0, bool_or(label = 1.0) AS h1
         FROM split WHERE is_train GROUP BY seed, nums)
SELECT s.seed, count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE (s.label = 0.0 AND tr.h0) OR (s.label = 1.0 AND tr.h1))::BIGINT
         AS n_test_seen,
       count(*) FILTER (WHERE (s.label = 0.0 AND tr.h1 AND NOT tr.h0)
                           OR (s.label = 1.0 AND tr.h0 AND NOT tr.h1))::BIGINT
         AS n_test_seen_other_label
FROM split s LEFT JOIN tr ON tr.seed = s.seed AND tr.nums = s.nums
WHERE NOT s.is_train GROUP BY s.seed
"""


def hash_split_assign(spark: SparkSession, base: str) -> DataFrame:
    return sampling.assign_splits(valid_conn_lines(spark, base), "line_id")


def random_split_assign(spark: SparkSession, base: str) -> DataFrame:
    """Spark's seeded random 70/30 split of every labeled_points row (seed 0)."""
    return sampling.random_split_assign(tables.labeled_points(spark, base), "point_id", 0)


def split_class_balance(spark: SparkSession, base: str) -> DataFrame:
    return sampling.split_class_balance(valid_conn_lines(spark, base), "line_id")


def holdout_overlap_check(spark: SparkSession, base: str) -> DataFrame:
    return sampling.holdout_overlap(valid_conn_lines(spark, base), "line_id")
