"""Loader rules on hand-made lines, and the line jobs against SQL."""

from __future__ import annotations

import pytest
from frame_checks import assert_same, duck

from sieve.operators import parsing
from sieve.plans import ingest

# Made-up capture lines of width 2 covering the loader's edge cases.
CASES = [
    ("1,2.5,anomaly", None, 0.0, [1.0, 2.5]),
    ("1,2.5,normal", None, 1.0, [1.0, 2.5]),
    ("1,2,Anomaly", None, 1.0, [1.0, 2.0]),
    ("1,2, anomaly", None, 1.0, [1.0, 2.0]),
    ("1e3, 2 ,normal", None, 1.0, [1000.0, 2.0]),
    ("+3,\t.5\x01,anomaly.", None, 1.0, [3.0, 0.5]),
    ("1,2,anomaly,,", None, 0.0, [1.0, 2.0]),
    ("1,2,", "width", None, None),
    ("1,2,3,normal", "width", None, None),
    ("", "blank", None, None),
    ("  \t ", "blank", None, None),
    (",,", "width", None, None),
    ("1,tcp,normal", "not_numeric", None, None),
    ("1,,normal", "not_numeric", None, None),
    ("1,1d,normal", "not_numeric", None, None),
    ("1,0x1p3,normal", "not_numeric", None, None),
    ("1, 7,normal", "not_numeric", None, None),
    ("1,７,normal", "not_numeric", None, None),
    ("NaN,2,normal", "not_finite", None, None),
    ("1,-Infinity,normal", "not_finite", None, None),
    ("1e400,2,normal", "not_finite", None, None),
    ("a,b,class", "not_numeric", None, None),
]


@pytest.fixture(scope="module")
def annotated(spark):
    rows = [(i, v) for i, (v, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "line_id long, value string")
    out = parsing.annotate_lines(df, width=2).collect()
    return {r["line_id"]: r for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_line_rules(annotated, i):
    value, reason, label, feats = CASES[i]
    r = annotated[i]
    assert r["reason"] == reason, value
    if reason is None:
        assert r["label"] == label
        assert list(r["features"]) == feats


def test_strict_mode_raises(spark):
    df = spark.createDataFrame([(1, "1,2,normal"), (2, "x,2,normal")], "line_id long, value string")
    with pytest.raises(parsing.InvalidLineError):
        parsing.parse_lines(df, width=2, mode="strict")
    valid, bad = parsing.parse_lines(df, width=2, mode="permissive")
    assert [r["line_id"] for r in valid.collect()] == [1]
    assert [r["reason"] for r in bad.collect()] == ["not_numeric"]


def test_infer_width_ties_to_smaller(spark):
    df = spark.createDataFrame([(1, "1,a"), (2, "1,2,a"), (3, " "), (4, "1,2,3,a"),
                                (5, "1,2,3,a"), (6, "1,a")], "line_id long, value string")
    r = parsing.infer_width(df).first()
    assert (r["width"], r["n_lines"], r["n_other"]) == (1, 2, 3)


LINE_JOBS = ["parse_labeled_lines", "quarantine_bad_lines", "reject_summary_by_file",
             "infer_feature_width", "encode_class_label", "class_token_inventory",
             "class_balance_by_sensor", "feature_stats", "anomaly_share_by_service",
             "redelivered_files", "late_file_report", "split_line_tokens"]


@pytest.mark.parametrize("name", LINE_JOBS)
def test_line_jobs_match_sql(spark, odd, name):
    df = getattr(ingest, name)(spark, odd)
    assert_same(df, duck(odd), getattr(ingest, name.upper() + "_SQL"))


def test_every_line_once(spark, sf001):
    good = ingest.parse_labeled_lines(spark, sf001).select("line_id")
    bad = ingest.quarantine_bad_lines(spark, sf001).select("line_id")
    both = good.unionByName(bad)
    total = spark.read.parquet(f"{sf001}/conn_lines.parquet").count()
    assert both.count() == total == both.distinct().count()


def test_quantiles_within_rank_error(spark, sf001):
    q = {r["pos"]: r for r in ingest.feature_quantiles_approx(spark, sf001).collect()}
    long = ingest.split_line_tokens(spark, sf001)
    for pos in (4, 22, 33):
        vals = sorted(r["value"] for r in long.where(f"pos = {pos}").collect())
        n = len(vals)
        for col, p in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            v = q[pos][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (pos, col)


def test_distinct_records_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F
    got = {r["sensor_id"]: r for r in ingest.distinct_records_approx(spark, sf001).collect()}
    from sieve.plans.context import valid_conn_lines
    valid = valid_conn_lines(spark, sf001, keep=("line_id", "sensor_id"))
    exact = valid.groupBy("sensor_id").agg(
        F.count_distinct("label", "features").alias("d")).collect()
    for r in exact:
        assert abs(got[r["sensor_id"]]["n_distinct_approx"] - r["d"]) <= 0.05 * r["d"]
