"""Splits, tree and logistic jobs: SQL where exact, laws elsewhere."""

from __future__ import annotations

import math

import pytest
from frame_checks import assert_same, duck
from pyspark.sql import functions as F

from sieve.operators import sampling
from sieve.plans import logreg, splits, trees


@pytest.mark.parametrize("name", ["hash_split_assign", "split_class_balance",
                                  "holdout_overlap_check"])
def test_split_jobs_match_sql(spark, sf001, name):
    df = getattr(splits, name)(spark, sf001)
    assert_same(df, duck(sf001), getattr(splits, name.upper() + "_SQL"))


def test_hash_split_ignores_partitioning(spark, sf001):
    base = splits.hash_split_assign(spark, sf001)
    shuffled = sampling.assign_splits(
        trees.valid_conn_lines(spark, sf001).repartition(13, "label"), "line_id")
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_random_split_shares(spark, sf001):
    df = splits.random_split_assign(spark, sf001)
    n = df.count()
    assert n == df.select("point_id").distinct().count()
    share = df.where("split = 'train'").count() / n
    assert abs(share - 0.7) <= 0.03  # 5,000 rows: looser than the 10,000-row bound


def test_tree_holdout_and_laws(spark, sf0001):
    out = trees.tree_holdout_text_job(spark, sf0001).orderBy("seed").collect()
    assert [r["seed"] for r in out] == list(range(10))
    for r in out:
        assert r["accuracy"] == pytest.approx(r["n_correct"] / r["n_test"])
        assert r["result_line"] == f"Seed: {r['seed']}, Accuracy: {r['accuracy']!r}"
        assert r["accuracy"] > 0.6
    err = {r["seed"]: r["test_error"] for r in trees.tree_test_error(spark, sf0001).collect()}
    for r in out:
        assert err[r["seed"]] == pytest.approx(1 - r["accuracy"])


def test_tree_node_table_laws(spark, sf0001):
    nodes = {r["node_id"]: r for r in trees.tree_node_table(spark, sf0001).collect()}
    n_train = trees.tree_fit_training_accuracy(spark, sf0001).where("seed = 0").first()["n_train"]
    assert nodes[0]["parent_id"] is None and nodes[0]["n_rows"] == n_train
    for n in nodes.values():
        assert n["depth"] <= 5
        kids = [c for c in nodes.values() if c["parent_id"] == n["node_id"]]
        if n["is_leaf"]:
            assert not kids and n["feature"] is None
        else:
            assert len(kids) == 2 and sum(k["n_rows"] for k in kids) == n["n_rows"]


def test_saved_model_predicts_like_fitted(spark, sf0001):
    reloaded = trees.tree_model_save_reload(spark, sf0001)
    direct = trees.tree_test_predictions(spark, sf0001)
    assert reloaded.exceptAll(direct).count() == 0 and direct.exceptAll(reloaded).count() == 0


def test_objective_history_laws(spark, sf0001):
    hist = [r["objective"] for r in
            logreg.logreg_objective_history(spark, sf0001).orderBy("iteration").collect()]
    assert 1 <= len(hist) <= 11
    from sieve.plans.context import lines_holdout
    tr = lines_holdout(spark, sf0001).train(0)
    p = tr.agg(F.avg("label")).first()[0]
    assert hist[0] == pytest.approx(-(p * math.log(p) + (1 - p) * math.log(1 - p)), rel=1e-6)
    assert all(b <= a + 1e-12 for a, b in zip(hist, hist[1:]))


def test_logreg_threshold_and_cut_laws(spark, sf0001):
    best = {r["seed"]: r for r in logreg.logreg_best_threshold(spark, sf0001).collect()}
    curve = logreg.logreg_f_measure_curve(spark, sf0001).collect()
    mx = max(r["f_measure"] for r in curve)
    assert best[0]["max_f_measure"] == mx
    assert best[0]["threshold"] == max(r["threshold"] for r in curve if r["f_measure"] == mx)
    both = logreg.logreg_inclusive_vs_strict(spark, sf0001).collect()
    preds = logreg.logreg_tuned_predictions(spark, sf0001)
    r0 = [r for r in both if r["seed"] == 0][0]
    at_t = preds.where(F.col("score") == r0["threshold"]).count()
    assert abs(r0["n_correct_inclusive"] - r0["n_correct_strict"]) <= at_t
    strict = preds.where("prediction = label").count()
    assert strict == r0["n_correct_strict"]


def test_training_roc_laws(spark, sf0001):
    roc = sorted(((r["threshold"], r["fpr"], r["tpr"]) for r in
                  logreg.logreg_training_roc(spark, sf0001).collect()), reverse=True)
    for a, b in zip(roc, roc[1:]):
        assert b[1] >= a[1] and b[2] >= a[2]
    assert roc[-1][1:] == (1.0, 1.0)
    prev = logreg.roc_preview(spark, sf0001).orderBy("rank").collect()
    assert prev[0]["fpr"] == 0.0 and prev[0]["tpr"] == 0.0 and len(prev) <= 20


def test_table_job_rejects_bad_rows(spark, odd):
    out = trees.tree_holdout_table_job(spark, odd).collect()
    good, bad = trees.valid_points(spark, odd)
    assert all(r["n_rejected"] == bad.count() for r in out)
    assert good.count() + bad.count() == spark.read.parquet(f"{odd}/labeled_points.parquet").count()


def test_per_sensor_models_laws(spark, sf0001):
    from sieve.plans.context import valid_conn_lines
    rows = trees.per_sensor_tree_models(spark, sf0001).collect()
    per = {r["sensor_id"]: r["n"] for r in
           valid_conn_lines(spark, sf0001, keep=("line_id", "sensor_id"))
           .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert rows
    for r in rows:
        assert r["n_train"] + r["n_test"] == per[r["sensor_id"]]
        assert r["n_test"] == 0 or 0.0 <= r["accuracy"] <= 1.0


def test_overlap_keeps_one_flag_number_per_label_for_many_seeds(spark, capsys):
    rows = spark.range(40).select(
        "id", (F.col("id") % 2).cast("double").alias("label"), F.array((F.col("id") % 5).cast("double")).alias("features"))
    seeds = range(62)  # two more than fit into one number
    found = sampling.holdout_overlap(rows, "id", seeds)
    found.explain()
    plan = capsys.readouterr().out
    assert "bit_or(" in plan and "max(" not in plan
    for r in found.where("seed in (0, 59, 60, 61)").collect():
        train, test = (x.collect() for x in sampling.hash_split(rows, "id", r["seed"]))
        known = {(x["label"], x["features"][0]) for x in train}
        own = [((x["label"], x["features"][0]) in known, (1 - x["label"], x["features"][0]) in known) for x in test]
        assert (r["n_test"], r["n_test_seen"], r["n_test_seen_other_label"]) == (
            len(own), sum(a for a, _ in own), sum(b and not a for a, b in own))
