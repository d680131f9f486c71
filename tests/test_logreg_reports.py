"""Logistic reports against scores worked out by hand from the coefficients, and
what the text jobs leave in their folders."""

from __future__ import annotations

import numpy as np
import pytest

from sieve.functions.lines import DEFAULT_WIDTH
from sieve.plans import logreg, trees
from sieve.plans.context import lines_holdout, valid_conn_lines
from sieve.session import stored_path


@pytest.fixture(scope="module")
def by_hand(spark, sf0001):
    """Per part of the seed-0 split: labels, and scores from the reported weights."""
    weights = {r["pos"]: r["weight"] for r in logreg.logreg_coefficients(spark, sf0001).collect()}
    assert weights.keys() == {None, *range(DEFAULT_WIDTH)}
    h = lines_holdout(spark, sf0001)
    out = {}
    for part, rows in (("train", h.train(0)), ("test", h.test(0))):
        ids = rows.select("line_id")
        own = valid_conn_lines(spark, sf0001).join(ids, "line_id").select("label", "features").collect()
        x = np.array([r["features"] for r in own])
        margin = weights[None] + x @ np.array([weights[i] for i in range(DEFAULT_WIDTH)])
        out[part] = np.array([r["label"] for r in own]), 1 / (1 + np.exp(-margin))
    return out


def test_score_summaries(spark, sf0001, by_hand):
    for part, report in (("train", logreg.logreg_training_score_summary), ("test", logreg.logreg_test_score_summary)):
        label, score = by_hand[part]
        got = {r["label"]: (r["n_rows"], r["mean_score"]) for r in report(spark, sf0001).collect()}
        assert got.keys() == {0.0, 1.0}
        for value, (n, mean) in got.items():
            assert n == (label == value).sum()
            assert mean == pytest.approx(score[label == value].mean())


def test_training_auc_counts_ordered_pairs(spark, sf0001, by_hand):
    label, score = by_hand["train"]
    score = score.round(12)
    high, low = score[label == 1][:, None], score[label == 0][None, :]
    area = ((high > low) + 0.5 * (high == low)).mean()
    got = {r["seed"]: r for r in logreg.logreg_training_auc(spark, sf0001).collect()}
    assert got.keys() == set(range(10)) and got[0]["n_train"] == len(label)
    assert got[0]["auc"] == pytest.approx(area, abs=1e-6)


def test_coefficients_by_seed(spark, sf0001):
    every = logreg.logreg_coefficients_by_seed(spark, sf0001)
    first = {r["term"]: r["weight"] for r in every.where("seed = 0").collect()}
    assert first == {r["term"]: r["weight"] for r in logreg.logreg_coefficients(spark, sf0001).collect()}
    assert every.count() == 10 * (DEFAULT_WIDTH + 1)


def test_binned_curves_lie_on_the_exact_ones(spark, sf0001):
    exact = {(round(r["fpr"], 9), round(r["tpr"], 9)) for r in logreg.logreg_training_roc(spark, sf0001).collect()}
    binned = logreg.logreg_summary_binned_curves(spark, sf0001)
    roc = {(round(r["fpr"], 9), round(r["tpr"], 9)) for r in binned.where("curve = 'roc'").collect()}
    assert roc <= exact | {(0.0, 0.0), (1.0, 1.0)}


def test_text_jobs_replace_their_output(spark, sf0001):
    for name, job in (("tree-holdout", trees.tree_holdout_text_job), ("logreg-holdout", logreg.logreg_holdout_text_job)):
        folder = stored_path(spark, sf0001, name)
        for _ in range(2):
            rows = job(spark, sf0001).orderBy("seed").collect()
            written = [r["value"] for r in spark.read.text(f"{folder}/results").collect()]
            assert written == [r["result_line"] for r in rows] and len(written) == 10
        assert spark.read.parquet(f"{folder}/quarantine").where("reason is null").count() == 0


def test_trees_by_sensor(spark, sf0001):
    lines = valid_conn_lines(spark, sf0001, keep=("line_id", "sensor_id")).select("line_id", "sensor_id", "label")
    split = lines_holdout(spark, sf0001).train(0).select("line_id").collect()
    train = {r["line_id"] for r in split}
    want: dict[str, list] = {}
    for r in lines.collect():
        n = want.setdefault(r["sensor_id"], [0, 0, set()])
        n[r["line_id"] not in train] += 1
        if r["line_id"] in train:
            n[2].add(r["label"])
    want = {s: (a, b) for s, (a, b, labels) in want.items() if len(labels) == 2}
    got = trees.per_sensor_tree_models(spark, sf0001).collect()
    assert {r["sensor_id"]: (r["n_train"], r["n_test"]) for r in got} == want
    assert sum(r["n_correct"] for r in got) > 0.6 * sum(r["n_test"] for r in got)
