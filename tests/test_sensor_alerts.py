"""Alerts from two joined streams, whatever the batches and stops."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from sieve.session import scratch_path
from sieve.streaming import alerts, jobs

START = datetime(2026, 10, 1)
LINES = "line_id long, sensor_id string, arrived_at timestamp_ntz"
SCORES = "score_id long, line_id long, scored_at timestamp_ntz, score double"


@pytest.fixture(scope="module")
def traffic(spark):
    """Made-up lines and verdicts of eight days: sensor a has a burst of anomalies,
    verdicts come again, too early, too late, without a score or without a line."""
    rng, lines, scores = random.Random(4), [], []
    for i in range(3000):
        arrived = START + timedelta(minutes=rng.randint(0, 8 * 24 * 60))
        sensor = "ab"[i % 2]
        burst = sensor == "a" and arrived.date() == datetime(2026, 10, 6).date()
        lines.append((i, sensor, arrived))
        delay = rng.choice([timedelta(minutes=5)] * 20 + [timedelta(days=7), timedelta(days=7, seconds=1), -timedelta(seconds=1)])
        scores.append((i, i, arrived + delay, 0.1 if burst or rng.random() < 0.1 else rng.choice([0.9, 0.51])))
    scores += rng.sample(scores, 100)
    scores += [(9000, 1, START, None), (9001, 2, START, float("nan")), (9002, 99999, START, 0.1)]
    return lines, scores


def expected(lines, scores) -> dict:
    place, hours = {i: (s, at) for i, s, at in lines}, {}
    for _, line, at, score in {s[0]: s for s in scores}.values():
        if line in place and score is not None and score == score and timedelta(0) <= at - place[line][1] <= timedelta(days=7):
            n = hours.setdefault((place[line][0], at.replace(minute=0, second=0)), [0, 0])
            n[0] += 1
            n[1] += score <= 0.5
    out = {}
    for sensor, hour in hours:
        n, bad = hours[sensor, hour]
        known = [v for (s, h), v in hours.items() if s == sensor and h < hour]
        total = sum(v[0] for v in known)
        p = sum(v[1] for v in known) / total if total else None
        out[sensor, hour] = (n, bad, p, total >= 100 and bad - n * p > 3 * (n * p * (1 - p)) ** 0.5)
    return out


def land(spark, rows, schema, time_at, path, days) -> None:
    for day in days:
        own = [r for r in rows if (r[time_at] - START).days == day]
        if own:
            spark.createDataFrame(own, schema).coalesce(1).write.parquet(f"{path}/{day:02d}")


def found(spark, path) -> dict:
    rows = alerts.judged_hours(spark.read.parquet(path)).collect()
    return {(r["sensor_id"], r["hour_start"]): tuple(r)[2:] for r in rows}


def test_streams_ahead_of_each_other_and_stops_change_nothing(spark, traffic):
    lines, scores = traffic
    root = scratch_path(spark, "alerts")
    types = [spark.createDataFrame([], s).schema for s in (LINES, SCORES)]

    def run(files: int):
        query = alerts.hourly_counts_stream(
            jobs.landing_stream(spark, f"{root}/lines", types[0], files),
            jobs.landing_stream(spark, f"{root}/scores", types[1], files), f"{root}/counts", f"{root}/checkpoint")
        query.awaitTermination()
        return query

    land(spark, lines, LINES, 2, f"{root}/lines", range(-1, 6))
    land(spark, scores, SCORES, 2, f"{root}/scores", range(-1, 2))
    final = alerts.final_until(run(1))
    assert START - timedelta(days=3) < final < START + timedelta(days=1)  # the verdicts have come further than that
    alerts.publish_alerts(spark, f"{root}/counts", f"{root}/alerts", final)
    land(spark, scores, SCORES, 2, f"{root}/scores", range(2, 20))
    land(spark, lines, LINES, 2, f"{root}/lines", range(6, 20))
    run(3)
    want = expected(lines, scores)
    assert found(spark, f"{root}/counts") == want
    for _ in range(2):
        alerts.publish_alerts(spark, f"{root}/counts", f"{root}/alerts")
    written = [(r["sensor_id"], r["hour_start"]) for r in spark.read.parquet(f"{root}/alerts").collect()]
    assert sorted(written) == sorted(k for k, v in want.items() if v[3]) and written
