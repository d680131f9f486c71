"""Text landing reader and the streaming jobs: restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from sieve.sources.landing import read_landing_text
from sieve.streaming import jobs

SCHEMA = ("line_id long, sensor_id string, file_name string, line_no int, "
          "arrived_at timestamp_ntz, value string")


def test_landing_text_line_numbers(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    # made-up capture files: some valid, one blank and one header line
    files = {"a/2026-10-01/0000.csv": ["1,2,normal", "", "3,4,anomaly"],
             "b/2026-10-01/0600.csv": ["duration_s,x,class"] + [f"{i},1,normal" for i in range(50)]}
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = read_landing_text(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    seen = {(r["file_name"].split(root)[-1].lstrip("/"), r["line_no"]): r["value"] for r in got}
    for rel, lines in files.items():
        for i, v in enumerate(lines, start=1):
            assert seen[(rel, i)] == v


def test_landing_lines_are_numbered_where_they_were_read(spark, tmp_path, capsys):
    for name in ("a", "b"):
        (tmp_path / name).write_text("".join(f"{i},normal\n" for i in range(30)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table of unknown size
    try:
        lines = read_landing_text(spark, str(tmp_path))
        lines.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert all(r["value"] == f"{r['line_no'] - 1},normal" for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _lines(n_files: int, per_file: int):
    """Made-up capture lines for the test: some late files, some bad lines."""
    rows, lid = [], 0
    for f in range(n_files):
        day = 1 + f // 4
        hh = (f % 4) * 6
        name = f"landing/c/s{f % 3}/2026-10-{day:02d}/{hh:02d}00.csv"
        for i in range(per_file):
            lid += 1
            label = "anomaly" if (lid % 3 == 0) else "normal"
            value = f"{lid % 7},{i}.5,{label}" if lid % 11 else "x,1,normal"
            late_days = 3 if f % 5 == 0 else 0
            rows.append((lid, f"s{f % 3}", name, i + 1, f"2026-10-{day + late_days:02d} {hh + 5:02d}:30:00",
                         value))
    return rows


def _land(spark, rows, dest, start_stamp):
    df = spark.createDataFrame(rows, SCHEMA.replace("timestamp_ntz", "string")).withColumn(
        "arrived_at", F.to_timestamp_ntz("arrived_at"))
    df.coalesce(1).write.mode("append").parquet(dest)
    for f in os.listdir(dest):
        p = os.path.join(dest, f)
        if f.endswith(".parquet") and os.path.getmtime(p) > 1_800_000_000:
            os.utime(p, (start_stamp, start_stamp))


def test_parse_stream_resumes_without_loss_or_duplicates(spark):
    from sieve.operators.parsing import annotate_lines
    work = tempfile.mkdtemp(prefix="stream-")
    rows = _lines(12, 20)
    schema = spark.createDataFrame([], SCHEMA).schema
    land = f"{work}/landing"
    os.makedirs(land)
    for k, chunk in enumerate((rows[:100], rows[100:])):
        _land(spark, chunk, land, 1_700_000_000 + k)
        jobs.run_to_end(lambda: jobs.parse_lines_stream(
            jobs.landing_stream(spark, land, schema, 1), f"{work}/t", f"{work}/q",
            f"{work}/ck", width=2))
    # replay: the second run again, from the same checkpoint, adds nothing
    jobs.run_to_end(lambda: jobs.parse_lines_stream(
        jobs.landing_stream(spark, land, schema, 1), f"{work}/t", f"{work}/q", f"{work}/ck",
        width=2))
    got = jobs.read_batches(spark, f"{work}/t", ["line_id", "label", "features"])
    batch = annotate_lines(spark.createDataFrame(rows, SCHEMA.replace("timestamp_ntz", "string")),
                           2).where("reason IS NULL").select("line_id", "label", "features")
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_verdict_table_survives_replays(spark):
    from sieve.operators import verdicts
    from sieve.operators.verdict_table import VerdictTable
    work = tempfile.mkdtemp(prefix="verdicts-")
    # made-up verdicts for the test: a repeated delivery, a re-score, nulls
    rows = [(1, 10, "d", "2026-10-01 00:00:00", 0.2, 1.0), (2, 10, "d", "2026-10-02 00:00:00", 0.9, 0.0),
            (2, 10, "d", "2026-10-02 00:00:00", 0.9, 0.0), (3, 11, "d", "2026-10-01 00:00:00", None, 1.0),
            (4, 11, "e", "2026-10-03 00:00:00", 0.5, None)]
    df = spark.createDataFrame(rows, "score_id long, line_id long, detector string, scored_at string, "
                                     "score double, label double").withColumn(
        "scored_at", F.to_timestamp_ntz("scored_at"))
    def run(checkpoint):
        jobs.run_to_end(lambda: jobs.latest_verdicts_stream(
            jobs.landing_stream(spark, f"{work}/land", df.schema, 1), f"{work}/table", checkpoint))

    df.where("score_id <= 2").coalesce(1).write.parquet(f"{work}/land/1")
    run(f"{work}/ck")
    df.coalesce(1).write.parquet(f"{work}/land/2")
    run(f"{work}/ck")  # goes on after the stop
    run(f"{work}/lost")  # a lost checkpoint replays all batches under their old ids
    got = VerdictTable(spark, f"{work}/table").latest()
    want = verdicts.latest_verdicts(df)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    r = got.where("line_id = 10").first()
    assert r["score_id"] == 2 and r["n_verdicts"] == 2


def test_slot_counts_stream_resumes(spark):
    import datetime as dt
    work = tempfile.mkdtemp(prefix="slots-")
    rows = _lines(12, 20)
    schema = spark.createDataFrame([], SCHEMA).schema
    land = f"{work}/landing"
    os.makedirs(land)
    for k, chunk in enumerate((rows[:120], rows[120:])):
        _land(spark, chunk, land, 1_700_000_000 + k)
        jobs.run_to_end(lambda: jobs.slot_counts_stream(
            jobs.landing_stream(spark, land, schema, 1), f"{work}/u", f"{work}/ck", width=2))
    got = {(r["sensor_id"], r["slot_start"]): (r["n_anomaly"], r["n_normal"], r["n_dropped_late"])
           for r in jobs.slot_counts_table(spark, f"{work}/u").collect()}
    want: dict = {}
    for _, sensor, name, _, arrived, value in rows:
        toks = value.split(",")
        if len(toks) != 3 or not all(t.replace(".", "", 1).isdigit() for t in toks[:2]):
            continue
        day, hh = name.split("/")[-2], name.split("/")[-1][:2]
        start = dt.datetime.strptime(f"{day} {hh}", "%Y-%m-%d %H")
        late = dt.datetime.strptime(arrived, "%Y-%m-%d %H:%M:%S") - start > dt.timedelta(hours=30)
        a, n, d = want.get((sensor, start), (0, 0, 0))
        if late:
            d += 1
        elif toks[2] == "anomaly":
            a += 1
        else:
            n += 1
        want[(sensor, start)] = (a, n, d)
    want = {k: v for k, v in want.items() if v[0] + v[1] > 0}
    assert got == want
