"""The stored verdict table, calibrated verdicts and comparisons of detectors."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from sieve.operators import calibration, comparison, verdicts
from sieve.operators.verdict_table import ConcurrentMergeError, VerdictTable
from sieve.plans import detectors
from sieve.session import scratch_path

SCHEMA = "score_id long, line_id long, detector string, scored_at timestamp_ntz, score double, label double"


@pytest.fixture(scope="module")
def scores(spark, odd):
    return spark.read.parquet(os.path.join(odd, "detector_scores.parquet"))


def same(a, b) -> bool:
    columns = sorted(a.columns)
    a, b = a.select(columns), b.select(columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merges_in_any_parts_give_the_latest_verdicts(spark, scores):
    table = VerdictTable(spark, scratch_path(spark, "verdicts"), lines_per_slice=3000)
    for part in (2, 0, 1, 0):  # one part comes again
        table.merge(scores.where(f"score_id % 3 = {part}"))
    assert same(table.latest(), verdicts.latest_verdicts(scores))
    assert table.verdicts().count() == scores.select("score_id").distinct().count()
    assert table.merge(scores.where("false")) == 0


def test_a_merge_touches_only_its_own_slices(spark, scores):
    table = VerdictTable(spark, scratch_path(spark, "verdicts"), lines_per_slice=1000)
    table.merge(scores)
    before = table._snapshot()[1]
    own = sorted(before)[1]
    assert table.merge(scores.where(f"line_id div 1000 = {own}")) == 1
    after = table._snapshot()[1]
    assert [k for k in after if after[k] != before[k]] == [own]


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, scores, monkeypatch):
    table = VerdictTable(spark, scratch_path(spark, "verdicts"))
    table.merge(scores.where("score_id % 2 = 0"))
    before = table.latest().count()
    with monkeypatch.context() as m:
        m.setattr(VerdictTable, "_switch", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(scores)
    assert table.latest().count() == before
    table.merge(scores)
    assert same(table.latest(), verdicts.latest_verdicts(scores))
    with pytest.raises(ConcurrentMergeError):
        table._switch(1, {})


def test_calibration_is_the_closest_rising_function(spark):
    # made-up scores: ties, a detector without labels, scores that aren't numbers
    rng, rows = random.Random(1), []
    for i in range(400):
        x = rng.randint(0, 30) / 30
        rows.append((i, i, "a", None, x, float(rng.random() < x * x)))
    rows += [(900, 5, "b", None, 0.5, None), (901, 6, "a", None, float("nan"), 1.0), (902, 7, "a", None, None, 1.0),
             (903, 999, "a", None, 0.55, None), (904, 998, "a", None, 7.0, None), (905, 997, "a", None, -7.0, 3.0)]
    table = spark.createDataFrame(rows, SCHEMA)
    model, about = calibration.fit_calibrations(table)
    names = about.first()["detectors"]
    assert names == ["a"]
    got = {r["score_id"]: r["p_normal"] for r in calibration.calibrated(table, model, names).collect()}
    assert set(got) == {*range(400), 903, 904, 905}

    blocks = []  # pool neighbours as long as they fall
    for x in sorted({r[4] for r in rows[:400]}):
        own = [r[5] for r in rows[:400] if r[4] == x]
        blocks.append([sum(own), len(own), [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            s, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s, blocks[-1][1] + n, blocks[-1][2] + xs]
    value = {x: s / n for s, n, xs in blocks for x in xs}
    for r in rows[:400]:
        assert got[r[0]] == pytest.approx(value[r[4]])
    known = sorted(value)
    assert got[903] == pytest.approx(np.interp(0.55, known, [value[x] for x in known]))
    assert (got[904], got[905]) == pytest.approx((value[known[-1]], value[known[0]]))


def auc(score, label):
    """The share of pairs of different labels in the right order, ties half."""
    pos, neg = score[label == 1], np.sort(score[label == 0])
    return (np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")).sum() / 2 / len(pos) / len(neg)


def test_comparison_of_pairs_agrees_with_drawing_lines_again(spark, odd):
    latest = detectors.detector_latest_verdicts(spark, odd).where("score is not null and label in (0, 1)").collect()
    by = {}
    for r in latest:
        by.setdefault(r["detector"], {})[r["line_id"]] = (r["score"], r["label"])
    got = {(r["detector_a"], r["detector_b"]): r for r in detectors.detector_pair_comparison(spark, odd).collect()}
    names = sorted(by)
    assert set(got) == {(a, b) for a in names for b in names if a < b}
    rng = np.random.default_rng(0)
    for (a, b), r in got.items():
        both = np.array([(by[a][i][0], by[b][i][0], by[a][i][1]) for i in by[a].keys() & by[b].keys()
                         if by[a][i][1] == by[b][i][1]])
        x, y, label = both.T
        assert (r["n_pos"], r["n_neg"]) == ((label == 1).sum(), (label == 0).sum())
        assert (r["auc_a"], r["auc_b"]) == pytest.approx((auc(x, label), auc(y, label)))
        draws = []
        for _ in range(2000):
            i = rng.integers(0, len(label), len(label))
            draws.append(auc(x[i], label[i]) - auc(y[i], label[i]))
        low, high = np.percentile(draws, [2.5, 97.5])
        assert abs(r["low"] - low) < 0.1 * (high - low) and abs(r["high"] - high) < 0.1 * (high - low)


def test_comparison_of_few_lines(spark):
    # made-up verdicts: one line of each label in common, and a pair with one label only
    rows = [(i, line, d, None, s, y) for i, (line, d, s, y) in enumerate([
        (1, "a", 0.9, 1.0), (1, "b", 0.2, 1.0), (2, "a", 0.1, 0.0), (2, "b", 0.2, 0.0), (1, "c", 0.5, 1.0), (2, "c", 0.5, 1.0)])]
    got = comparison.compare_pairs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r)[:7] for r in got] == [("a", "b", 1, 1, 1.0, 0.5, 0.5)] and got[0]["low"] <= got[0]["high"]
