"""Detector jobs against SQL on the dirty tables."""

from __future__ import annotations

import pytest
from frame_checks import assert_same, duck

from sieve.plans import detectors

JOBS = ["detector_latest_verdicts", "detector_roc_curve", "detector_auc",
        "detector_f_measure_curve", "detector_max_f_rows", "detector_best_threshold",
        "detector_confusion_counts", "detector_daily_auc", "detector_label_agreement"]


@pytest.mark.parametrize("name", JOBS)
def test_detector_jobs_match_sql(spark, odd, name):
    df = getattr(detectors, name)(spark, odd)
    assert_same(df, duck(odd), getattr(detectors, name.upper() + "_SQL"))


def test_approx_auc_close_to_exact(spark, sf001):
    exact = {r["detector"]: r["auc"] for r in detectors.detector_auc(spark, sf001).collect()}
    for r in detectors.detector_auc_approx(spark, sf001).collect():
        assert r["n_bins"] <= 1000
        assert abs(r["auc_approx"] - exact[r["detector"]]) <= 0.005


def test_binned_roc_is_exact_at_kept_points(spark, sf001):
    full = {(r["detector"], r["threshold"]): (r["fpr"], r["tpr"])
            for r in detectors.detector_roc_curve(spark, sf001).collect()}
    binned = detectors.detector_roc_binned(spark, sf001).collect()
    per = {}
    for r in binned:
        assert full[(r["detector"], r["threshold"])] == (r["fpr"], r["tpr"])
        per[r["detector"]] = per.get(r["detector"], 0) + 1
    assert max(per.values()) <= 1000
