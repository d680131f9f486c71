"""Holdouts without equal records or known sensors, and patterns of anomalies."""

from __future__ import annotations

import itertools
from collections import Counter

from sieve.operators import patterns
from sieve.plans import ingest
from sieve.plans.context import valid_conn_lines


def test_anomaly_patterns_equal_counting_all_sets(spark, sf0001):
    lines = patterns.line_items(valid_conn_lines(spark, sf0001), spark.read.parquet(f"{sf0001}/feature_catalog.parquet"))
    found = {0.0: Counter(), 1.0: Counter()}
    for r in lines.collect():
        for n in range(1, len(r["items"]) + 1):
            found[r["label"]].update(itertools.combinations(r["items"], n))
    total = lines.where("label = 0").count()
    got = {tuple(r["pattern"].split(" & ")): (r["n_items"], r["n_anomaly"], r["n_normal"])
           for r in ingest.anomaly_patterns(spark, sf0001).collect()}
    assert got == {s: (len(s), n, found[1.0][s]) for s, n in found[0.0].items() if 100 * n >= total}
    assert patterns.frequent_patterns(lines.where("label = 1")).count() == 0
