"""Weekly drift against SQL and against a direct comparison of distributions."""

from __future__ import annotations

import datetime as dt

import pytest
from frame_checks import assert_same, duck
from pyspark.sql import functions as F
from sieve.plans import drift as reports


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_threshold_drift_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(reports.detector_threshold_drift(spark, base), duck(base), reports.DETECTOR_THRESHOLD_DRIFT_SQL)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "at string, features array<double>").withColumn(
        "at", F.to_timestamp_ntz("at"))
