"""When a holdout fits its models, and what it keeps for that."""

from __future__ import annotations

import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from sieve.functions.split import is_train
from sieve.operators import holdout


@pytest.fixture
def rows(spark):
    return spark.range(60).select(
        F.col("id").alias("key"), (F.col("id") % 2).cast("double").alias("label"),
        F.array(F.col("id").cast("double"), F.lit(1.0)).alias("features"))


@pytest.fixture
def fits(monkeypatch):
    """How many fits ran at once, noted at the start of each."""
    running, seen, lock = [0], [], threading.Lock()

    def fit(train, params):
        with lock:
            running[0] += 1
            seen.append(running[0])
        time.sleep(0.2)
        with lock:
            running[0] -= 1
        return object()

    monkeypatch.setattr(holdout, "fit_tree", fit)
    return seen


def test_large_tables_are_fit_one_model_at_a_time(rows, fits, monkeypatch):
    monkeypatch.setattr(holdout, "ROWS_AT_ONCE", 100)
    h = holdout.Holdout(rows, "key")
    h.check_seeds(range(4))
    h.fit_all(h.tree, range(4))
    assert fits == [1, 1, 1, 1]
    assert not h.data.storageLevel.useMemory


def test_threads_that_need_the_same_model_share_one_fit(rows, fits):
    h = holdout.Holdout(rows, "key")
    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(h.tree, [3] * 4))
    assert len(fits) == 1 and len(set(map(id, found))) == 1


def test_splits_are_read_from_the_stored_rows(rows, capsys):
    h = holdout.Holdout(rows, "key")
    for seed in (0, 9, 12):  # the last one's buckets are not stored
        for part, flag in ((h.train(seed, 0.6), is_train(F.col("key"), seed, 0.6)),
                           (h.test(seed, 0.6), ~is_train(F.col("key"), seed, 0.6))):
            assert part.columns == ["key", "label", "features"]
            assert {r["key"] for r in part.collect()} == {r["key"] for r in rows.where(flag).collect()}
    h.train(0).explain()
    assert "md5" not in capsys.readouterr().out


def test_rows_are_read_once_for_all_seeds(rows, capsys):
    h = holdout.Holdout(rows, "key")
    found = h.tree_results(range(4))
    found.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    for r in found.collect():
        own = h.tree_predictions(r["seed"]).collect()
        assert (r["n"], r["n_correct"]) == (len(own), sum(x["prediction"] == x["label"] for x in own))


def test_more_seeds_than_a_pass_takes_are_all_judged(rows, monkeypatch):
    monkeypatch.setattr(holdout, "SEEDS_A_PASS", 2)
    h = holdout.Holdout(rows, "key")
    scored = h.judged(range(5), "train", logreg=holdout.LogRegParams())
    assert {r["seed"]: r["count"] for r in scored.groupBy("seed").count().collect()} == {
        s: h.train(s).count() for s in range(5)}
