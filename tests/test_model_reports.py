"""Reports on the fitted models against plain versions of what they say."""

from __future__ import annotations

import hashlib
import math

from sieve.plans import ingest, logreg, trees


def in_test(line_id: int, seed: int) -> bool:
    return int(hashlib.md5(f"{seed}:{line_id}".encode()).hexdigest()[:8], 16) % 10_000 >= 7000


def test_prediction_preview_shows_the_first_test_lines(spark, sf0001):
    features = {r["line_id"]: (r["label"], list(r["features"])) for r in ingest.parse_labeled_lines(spark, sf0001).collect()}
    predicted = {r["line_id"]: r["prediction"] for r in trees.tree_test_predictions(spark, sf0001).collect()}
    want = {i: (predicted[i], *features[i]) for i in sorted(i for i in features if in_test(i, 0))[:10]}
    got = trees.tree_prediction_preview(spark, sf0001).collect()
    assert {r["line_id"]: (r["prediction"], r["label"], list(r["features"])) for r in got} == want and len(got) == 10


def test_tree_text_has_the_leaves_of_the_node_table(spark, sf0001):
    lines = [r["text"].strip() for r in trees.tree_debug_description(spark, sf0001).orderBy("line_no").collect()]
    leaves = [float(t.split(":")[1]) for t in lines if t.startswith("Predict")]
    nodes = trees.tree_node_table(spark, sf0001).collect()
    assert sum(t.startswith("If") for t in lines) == len(nodes) - len(leaves) == len(leaves) - 1


def test_logistic_holdout_of_a_table(spark, sf0001):
    def good(r) -> bool:
        return r["label"] in (0.0, 1.0) and r["features"] is not None and len(r["features"]) == 41 and all(
            x is not None and math.isfinite(x) for x in r["features"])

    points = spark.read.parquet(f"{sf0001}/labeled_points.parquet").collect()
    kept = [r["point_id"] for r in points if good(r)]
    for r in logreg.logreg_holdout_table_job(spark, sf0001).collect():
        assert (r["n_rejected"], r["n_test"]) == (len(points) - len(kept), sum(in_test(i, r["seed"]) for i in kept))
        assert r["accuracy"] == r["n_correct"] / r["n_test"] > 0.8
