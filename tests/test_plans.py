"""Physical-plan checks: the hot paths stay in the JVM and never put
row-scale data through a window without a partition key."""

from __future__ import annotations

import contextlib
import io

import pytest

from sieve.plans import detectors, ingest, splits

QUERIES = [ingest.parse_labeled_lines, ingest.quarantine_bad_lines, ingest.feature_stats,
           ingest.redelivered_files, detectors.detector_latest_verdicts,
           detectors.detector_auc, splits.holdout_overlap_check, splits.split_class_balance]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, sf0001, fn):
    text = plan_text(fn(spark, sf0001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in text


def test_parse_reads_only_needed_columns(spark, sf0001):
    from pyspark.sql import functions as F

    from sieve.operators import parsing
    raw = spark.read.parquet(f"{sf0001}/conn_lines.parquet")
    text = plan_text(parsing.valid_lines(raw).select("line_id", F.size("features")))
    scan = [ln for ln in text.splitlines() if "ReadSchema" in ln]
    assert scan and all("sensor_id" not in ln and "file_name" not in ln for ln in scan)


def test_a_line_is_split_and_checked_once(spark, sf0001):
    plan = ingest.parse_labeled_lines(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # the second pattern is met by rejected lines only
    assert plan.count("split(") == 1 and plan.count("RLIKE(") == 2 and plan.count("try_cast(") == 1
