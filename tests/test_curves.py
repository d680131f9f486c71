"""Curves, AUC and threshold choice on hand-computed and random inputs."""

from __future__ import annotations

import random

import pytest

from sieve.operators import curves


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("a", 0.9, 1.0), ("a", 0.7, 0.0), ("a", 0.4, 0.0), ("a", 0.2, 1.0)]
    return spark.createDataFrame(rows, "g string, score double, label double")


def test_hand_computed_curve(scored):
    pts = {r["threshold"]: r for r in curves.curve_points(scored, ["g"]).collect()}
    want = {0.9: (0.0, 0.5, 2 / 3), 0.7: (0.5, 0.5, 0.5), 0.4: (1.0, 0.5, 0.4),
            0.2: (1.0, 1.0, 2 / 3)}
    for t, (fpr, tpr, f1) in want.items():
        assert pts[t]["fpr"] == pytest.approx(fpr)
        assert pts[t]["tpr"] == pytest.approx(tpr)
        assert pts[t]["f_measure"] == pytest.approx(f1)


def test_hand_computed_auc_and_threshold(scored):
    auc = curves.area_under_roc(scored, ["g"]).first()
    assert (auc["n_pos"], auc["n_neg"]) == (2, 2)
    assert auc["auc"] == pytest.approx(0.5)
    best = curves.best_threshold(curves.f_measure_curve(scored, ["g"]), ["g"]).first()
    assert best["threshold"] == 0.9 and best["n_at_max"] == 2
    from pyspark.sql import functions as F
    acc = curves.accuracy_at_cut(scored.withColumn("t", F.lit(0.9)), ["g"], F.col("t")).first()
    assert acc["n_correct_strict"] == 2 and acc["n_correct_inclusive"] == 3


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_pair_count(spark):
    rng = random.Random(7)
    rows = [(round(rng.random(), 2), float(rng.random() < 0.5)) for _ in range(600)]
    df = spark.createDataFrame([("x", s, y) for s, y in rows], "g string, score double, label double")
    got = curves.area_under_roc(df, ["g"], ).first()["auc"]
    assert got == pytest.approx(_brute_auc(rows), abs=1e-12)


def test_running_sums_cross_slices(spark):
    rng = random.Random(3)
    rows = [("x" if i % 3 else "y", rng.random(), float(rng.random() < 0.4)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, score double, label double")
    cum = curves.cumulative_counts(curves.score_label_counts(df, ["g"]), ["g"], n_slices=7)
    for g in ("x", "y"):
        mine = sorted(((r["score"], r["tp"], r["fp"]) for r in cum.where(f"g = '{g}'").collect()),
                      reverse=True)
        data = sorted(((s, y) for gg, s, y in rows if gg == g), reverse=True)
        tp = fp = 0
        for (s, y), (ms, mtp, mfp) in zip(data, mine):
            tp += y == 1.0
            fp += y == 0.0
            assert (s, tp, fp) == (ms, mtp, mfp)


def test_thinned_and_approx_bounds(spark):
    rng = random.Random(11)
    rows = [("x", round(rng.random(), 4), float(rng.random() < 0.5 + 0.0)) for _ in range(20000)]
    rows = [(g, s, 1.0 if rng.random() < s else 0.0) for g, s, _ in rows]
    df = spark.createDataFrame(rows, "g string, score double, label double")
    pts = curves.curve_points(df, ["g"])
    kept = sorted(((r["threshold"], r["fpr"], r["tpr"]) for r in
                   curves.thinned_points(pts, ["g"]).collect()), reverse=True)
    allp = sorted(((r["threshold"], r["fpr"], r["tpr"]) for r in pts.collect()), reverse=True)
    assert len(kept) <= 1000
    assert kept[0][0] == allp[0][0] and kept[-1][0] == allp[-1][0]
    j = 0
    for a, b in zip(kept, kept[1:]):
        while allp[j][0] > a[0]:
            j += 1
        k = j
        while allp[k][0] > b[0]:
            assert allp[k][1] - a[1] <= 0.01 and allp[k][2] - a[2] <= 0.01
            k += 1
    exact = curves.area_under_roc(df, ["g"]).first()["auc"]
    approx = curves.approx_auc(df, ["g"]).first()
    assert approx["n_bins"] <= 1000
    assert abs(approx["auc_approx"] - exact) <= 0.005


def test_empty_class_gives_null_auc(spark):
    df = spark.createDataFrame([("x", 0.3, 1.0), ("x", 0.5, 1.0)], "g string, score double, label double")
    r = curves.area_under_roc(df, ["g"]).first()
    assert r["auc"] is None and r["n_neg"] == 0


def test_small_and_sliced_paths_agree(spark, sf001):
    from sieve.operators import verdicts
    scored = verdicts.scored_verdicts(spark.read.parquet(f"{sf001}/detector_scores.parquet"))
    counts = curves.score_label_counts(scored, ["detector"])
    small = curves.cumulative_counts(counts, ["detector"])
    sliced = curves.cumulative_counts(counts, ["detector"], n_slices=5)
    assert small.count() == sliced.count()
    assert small.exceptAll(sliced).count() == 0 and sliced.exceptAll(small).count() == 0


def test_reading_a_curve_adds_nothing_up_again(scored, capsys):
    pts = curves.curve_points(scored, ["g"])
    pts.explain()
    assert "Window" not in capsys.readouterr().out
    assert [(r["tp"], r["fp"]) for r in pts.orderBy("threshold").collect()] == [(2, 2), (1, 2), (1, 1), (1, 0)]
