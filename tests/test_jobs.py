"""The end-to-end text jobs: parameters, quarantine, output and reruns."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from sieve.plans import jobs


@pytest.fixture(scope="module")
def landing():
    """Made-up capture files for the test: a planted rule on two features,
    a few noisy labels, a header and some broken lines."""
    rng = random.Random(5)
    root = tempfile.mkdtemp(prefix="landing-")
    for f in range(6):
        path = os.path.join(root, f"col-0/s{f % 2}/2026-10-0{1 + f // 2}/{(f % 2) * 6:02d}00.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        lines = ["a,b,class"] if f == 0 else []
        for _ in range(120):
            a, b = rng.randint(0, 9), rng.randint(0, 9)
            cls = "anomaly" if (a >= 6) != (rng.random() < 0.05) else "normal"
            lines.append(f"{a},{b},{cls}")
        lines += ["1,NaN,normal", "1,2,3,normal", ""]
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
    return root


def test_parameters_checked_before_work(spark):
    with pytest.raises(ValueError):
        jobs.run_tree_job(spark, "/nowhere", "/out", train_fraction=1.5)
    with pytest.raises(ValueError):
        jobs.run_tree_job(spark, "/nowhere", "/nowhere")
    with pytest.raises(ValueError):
        jobs.run_holdout_job(spark, jobs.JobSpec("/in", "/out", model="forest"))


def test_tree_job_writes_lines_in_seed_order(spark, landing):
    out = tempfile.mkdtemp(prefix="out-")
    spec = jobs.JobSpec(landing, f"{out}/results", "tree", f"{out}/quarantine", width=2)
    res = jobs.run_holdout_job(spark, spec).collect()
    text = spark.read.text(f"{out}/results").collect()
    assert [r["value"] for r in text] == [r["result_line"] for r in res]
    assert [r["seed"] for r in res] == list(range(10))
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == sorted(["not_numeric"] + ["not_finite", "width", "blank"] * 6)
    assert all(r["accuracy"] > 0.8 for r in res)
    again = jobs.run_holdout_job(spark, spec).collect()
    assert again == res
    assert spark.read.text(f"{out}/results").count() == 10
    assert spark.read.parquet(f"{out}/quarantine").count() == len(reasons)


def test_logreg_job_reports(spark, landing):
    out = tempfile.mkdtemp(prefix="out-")
    res = jobs.run_logreg_job(spark, landing, f"{out}/results", f"{out}/quarantine", f"{out}/report",
                              seeds=[0, 1, 2], width=2).collect()
    assert [r["seed"] for r in res] == [0, 1, 2]
    auc = spark.read.parquet(f"{out}/report/auc").collect()
    assert len(auc) == 3 and all(0.5 <= r["auc"] <= 1.0 for r in auc)
    coef = spark.read.parquet(f"{out}/report/coefficients")
    assert coef.count() == 3 * 3
    assert spark.read.parquet(f"{out}/report/objective_history").where("iteration = 0").count() == 3


def test_api_round_trip(spark, landing):
    from sieve import api
    valid, rejected = api.load_labeled_table(spark, landing, mode="permissive")
    assert valid.count() == 6 * 120 and rejected.count() == 1 + 3 * 6
    with pytest.raises(Exception):
        api.load_labeled_table(spark, landing, mode="strict")
    tr, te = api.train_test_split(valid, seed=3, key="line_key")
    assert tr.count() + te.count() == valid.count()
    res = api.repeated_holdout(valid, "logreg", seeds=[0, 1]).collect()
    assert [r["seed"] for r in res] == [0, 1]
    preds = api.predict(api.fit_tree(tr), te, ["label"])
    acc = api.accuracy(preds).first()
    assert acc["n"] == te.count() and 0.5 < acc["accuracy"] <= 1.0
    scored = api.score_logreg(api.fit_logreg(tr), tr, ["label"])
    auc = api.area_under_roc(scored, []).first()["auc"]
    pts = api.curve_points(scored)
    assert pts.agg({"tp": "max"}).first()[0] == tr.where("label = 1.0").count()
    assert 0.5 <= auc <= 1.0


def test_load_landing_files_modes(spark, landing):
    from sieve.operators.parsing import InvalidLineError
    from sieve.plans import ingest
    out = tempfile.mkdtemp(prefix="load-")
    with pytest.raises(InvalidLineError):
        ingest.load_landing_files(spark, landing, f"{out}/t", f"{out}/q", mode="strict", width=2)
    assert not os.path.exists(f"{out}/t")
    for _ in range(2):  # a rerun replaces both outputs
        good, bad = ingest.load_landing_files(spark, landing, f"{out}/t", f"{out}/q", width=2)
        assert good.count() == 6 * 120 and bad.count() == 1 + 3 * 6
    lines = {(r["file_name"], r["line_no"]) for r in good.collect() + bad.collect()}
    assert len(lines) == 6 * 120 + 1 + 3 * 6


def test_cli_arguments():
    from sieve import cli
    spec = cli.build_spec(["logreg", "in/", "out/", "--seeds", "2-4", "--width", "2"])
    assert spec.seeds == (2, 3, 4) and spec.model == "logreg" and spec.width == 2
    assert cli.build_spec(["tree", "in/", "out/", "--seeds", "0,5"]).seeds == (0, 5)
    assert cli.main(["tree", "in/", "in/"]) == 2
    with pytest.raises(SystemExit):
        cli.build_spec(["forest", "in/", "out/"])


def test_both_jobs_on_one_folder(spark, landing):
    out = tempfile.mkdtemp(prefix="out-")
    rows = jobs.run_both_jobs(spark, landing, f"{out}/results", f"{out}/bad", seeds=(0, 1)).collect()
    assert sorted((r["model"], r["seed"]) for r in rows) == [("logreg", 0), ("logreg", 1), ("tree", 0), ("tree", 1)]
    assert {(r["width"], r["n_lines"], r["n_rejected"]) for r in rows} == {(2, 6 * 123 + 1, 19)}
    assert all(r["n_train"] + r["n_test"] == 6 * 120 for r in rows)
    alone = jobs.run_holdout_job(spark, jobs.JobSpec(landing, f"{out}/tree", quarantine_path=f"{out}/bad2", seeds=(0, 1)))
    assert [(r["seed"], r["n_correct"]) for r in rows if r["model"] == "tree"] == [
        (r["seed"], r["n_correct"]) for r in alone.collect()]
    assert spark.read.text(f"{out}/results/logreg").count() == 2
