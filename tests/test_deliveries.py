"""Delivery reports on made-up landing rows: lateness boundaries and copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from sieve.operators import deliveries

SCHEMA = "sensor_id string, file_name string, arrived_at string, line_no int, value string"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("arrived_at",
                                                          F.to_timestamp_ntz("arrived_at"))


def test_late_boundary(spark):
    # slot 2026-10-01 18:00 ends at 2026-10-02 00:00; late means > 24 h after that
    f = "landing/c/s1/2026-10-01/1800.csv"
    g = "landing/c/s1/2026-10-31/0000.csv"
    rows = [("s1", f, "2026-10-03 00:00:00", 1, "x"),
            ("s1", f, "2026-10-03 00:00:00.000001", 1, "x"),
            ("s1", f, "2026-10-03 00:00:00.000001", 2, "y"),
            ("s1", g, "2026-10-31 06:30:00", 1, "z")]
    r = deliveries.late_deliveries(_df(spark, rows)).first()
    assert (r["n_deliveries"], r["n_late"], r["n_late_lines"]) == (3, 1, 2)
    assert abs(r["max_delay_hours"] - (24 + 1e-6 / 3600)) < 1e-9


def test_redelivery_copies(spark):
    a, b = "landing/c/s1/2026-10-01/0000.csv", "landing/c/s1/2026-10-01/0600.csv"
    rows = [("s1", a, "2026-10-01 07:00:00", 1, "p"), ("s1", a, "2026-10-01 07:00:00", 2, "q"),
            ("s1", a, "2026-10-05 07:00:00", 2, "q"), ("s1", a, "2026-10-05 07:00:00", 1, "p"),
            ("s1", b, "2026-10-01 13:00:00", 1, "p"), ("s1", b, "2026-10-02 13:00:00", 1, "p"),
            ("s1", b, "2026-10-02 13:00:00", 2, "p")]
    got = {r["file_name"]: r for r in deliveries.redelivered_files(_df(spark, rows)).collect()}
    assert got[a]["identical"] and got[a]["n_deliveries"] == 2 and got[a]["n_lines_first"] == 2
    assert not got[b]["identical"] and got[b]["n_lines_first"] == 1
