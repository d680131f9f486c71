"""Delivery-level reports: redelivered files and late landings.

A delivery is one (file_name, arrived_at) pair. Lines are first aggregated to
deliveries (map-side combined), so the per-file and per-sensor steps only
ever see one row per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions import slots


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: sensor_id, file_name, arrived_at, n_lines."""
    return lines.groupBy("file_name", "arrived_at").agg(
        F.first("sensor_id").alias("sensor_id"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files that landed two or more times, and whether all copies match.

    Copies match when every delivery holds the same multiset of
    (line_no, value). This is checked exactly: count each (line_no, value)
    per delivery, then require every such pair to occur in all deliveries
    with the same count.
    """
    dels = deliveries(lines)
    per_file = dels.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_deliveries"),
        F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived"),
        F.min_by("n_lines", "arrived_at").alias("n_lines_first"),
    ).where(F.col("n_deliveries") >= 2)

    repeated = lines.join(per_file.select("file_name", "n_deliveries"), "file_name", "left_semi")
    per_copy = repeated.groupBy("file_name", "arrived_at", "line_no", "value").agg(
        F.count(F.lit(1)).alias("c"))
    per_pair = per_copy.groupBy("file_name", "line_no", "value").agg(
        F.count(F.lit(1)).alias("n_with"), F.min("c").alias("cmin"), F.max("c").alias("cmax"))
    checked = per_pair.join(per_file.select("file_name", "n_deliveries"), "file_name")
    mismatch = checked.groupBy("file_name").agg(
        F.max(((F.col("n_with") != F.col("n_deliveries"))
               | (F.col("cmin") != F.col("cmax"))).cast("int")).alias("any_diff"))
    return per_file.join(mismatch, "file_name", "left").select(
        "file_name", "n_deliveries", "first_arrived", "last_arrived", "n_lines_first",
        (F.coalesce(F.col("any_diff"), F.lit(0)) == 0).alias("identical"))


def late_deliveries(lines: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per sensor: deliveries, late deliveries, their lines, and the largest delay."""
    dels = deliveries(lines).withColumn(
        "delay_hours", slots.hours_between(F.col("arrived_at"), slots.slot_end(F.col("file_name"))))
    late = F.col("delay_hours") > F.lit(float(late_hours))
    return dels.groupBy("sensor_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_deliveries"),
        F.count(F.when(late, 1)).cast("bigint").alias("n_late"),
        F.coalesce(F.sum(F.when(late, F.col("n_lines"))), F.lit(0)).cast("bigint")
        .alias("n_late_lines"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
