"""Alerts for sensors that show far more anomalies in an hour than they usually do.

Verdicts and lines land in streams of their own. Spark joins them by line as they
come, and forgets a line once no verdict on it can be in time any more, so its
state stays bounded however long the streams run. What a batch adds to the counts
of each sensor and hour is written under the batch's id, which a replay replaces.

The hours are judged from these counts, a table of one row per sensor, hour and
batch, so neither the size of batches nor which stream runs ahead makes a
difference. An hour's alerts are published once no more verdicts can join it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sieve.operators.sinks import write_partitions
from sieve.streaming.jobs import BATCH

#: How far rows of one stream may land out of order.
DISORDER = "2 days"
#: A later verdict on a line doesn't count.
DAYS_IN_TIME = 7
#: Verdicts that must be known of a sensor before it can raise an alert, and how
#: many standard deviations above the usual number of anomalies do.
LEAST_KNOWN, DEVIATIONS = 100, 3.0


def verdicts_by_sensor(lines: DataFrame, scores: DataFrame, disorder: str = DISORDER,
                       days: int = DAYS_IN_TIME) -> DataFrame:
    """``sensor_id``, ``hour_start`` and ``anomaly`` of every verdict that came up to
    ``days`` days after its line. Deliveries of one verdict count once. Takes two
    streams or two tables."""
    own = (lines.select(F.col("line_id").alias("_line"), "sensor_id", F.col("arrived_at").cast("timestamp"))
           .withWatermark("arrived_at", disorder))
    known = (scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
             .select("score_id", "line_id", F.col("scored_at").cast("timestamp"), (F.col("score") <= 0.5).alias("anomaly"))
             .withWatermark("scored_at", disorder).dropDuplicates(["score_id", "scored_at"]))
    in_time = F.expr(f"line_id = _line and scored_at >= arrived_at and scored_at <= arrived_at + interval {24 * days} hours")
    return known.join(own, in_time).select(
        "sensor_id", F.date_trunc("hour", "scored_at").cast(scores.schema["scored_at"].dataType).alias("hour_start"), "anomaly")


def hourly_counts_stream(lines: DataFrame, scores: DataFrame, path: str, checkpoint: str, disorder: str = DISORDER,
                         trigger: dict | None = None) -> StreamingQuery:
    """Count verdicts and anomalies per sensor and hour into ``path`` as they land."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("sensor_id", "hour_start").agg(
            F.count("*").alias("n_verdicts"), F.count_if("anomaly").alias("n_anomaly"))
        write_partitions(counts.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint")), path, [BATCH])

    return (verdicts_by_sensor(lines, scores, disorder).writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def judged_hours(counts: DataFrame) -> DataFrame:
    """Add ``usual_share``, the sensor's share of anomalies in all earlier hours,
    and ``alert`` to the counts of every sensor and hour.

    A sensor has one row per hour here, so its years fit into one window."""
    hours = counts.groupBy("sensor_id", "hour_start").agg(
        F.sum("n_verdicts").alias("n_verdicts"), F.sum("n_anomaly").alias("n_anomaly"))
    earlier = Window.partitionBy("sensor_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    known = hours.withColumn("known", F.sum("n_verdicts").over(earlier)).withColumn(
        "usual_share", F.sum("n_anomaly").over(earlier) / F.col("known"))
    n, p = F.col("n_verdicts"), F.col("usual_share")
    unusual = (F.col("known") >= LEAST_KNOWN) & (F.col("n_anomaly") - n * p > DEVIATIONS * F.sqrt(n * p * (1 - p)))
    return known.select("sensor_id", "hour_start", "n_verdicts", "n_anomaly", "usual_share",
                        F.coalesce(unusual, F.lit(False)).alias("alert"))


def final_until(query: StreamingQuery) -> datetime | None:
    """The time before which no more verdicts can join: the stream's watermark."""
    for progress in reversed(query.recentProgress):
        if mark := (progress.eventTime or {}).get("watermark"):
            return datetime.fromisoformat(mark.removesuffix("Z"))
    return None


def publish_alerts(spark: SparkSession, counts_path: str, alerts_path: str, until: datetime | None = None) -> None:
    """Write the alerts of all hours that ended by ``until`` (without it, of all
    hours, for streams that have ended) to a table by day.

    A day is written as a whole and replaces what was there, so an alert is there
    once, however often this runs and wherever it was stopped."""
    hours = judged_hours(spark.read.parquet(counts_path)).where("alert")
    if until is not None:
        hours = hours.where(F.col("hour_start") + F.expr("interval 1 hour") <= F.lit(until.isoformat(" ")).cast("timestamp_ntz"))
    write_partitions(hours.withColumn("day", F.to_date("hour_start")), alerts_path, ["day"])
