"""Structured Streaming versions of the ingest and scoring jobs.

Every job reads a streaming DataFrame (typically ``spark.readStream`` over
a landing folder, oldest files first), keeps its progress in a checkpoint
folder and writes through a sink that is safe to replay:

- the file sink (exactly-once through its own commit log), or
- ``foreachBatch`` writes that replace the output of that batch id, so a batch replayed after a failure rewrites the
  same rows instead of appending them twice.

``run_to_end`` drains everything available and stops, which is how a
scheduled job (or a test) runs a stream; the same functions run continuously
with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sieve.functions import slots
from sieve.functions.lines import DEFAULT_WIDTH
from sieve.operators import parsing
from sieve.operators.models import named_columns
from sieve.operators.sinks import write_partitions
from sieve.operators.verdict_table import VerdictTable

BATCH = "_batch"


def landing_stream(spark: SparkSession, path: str, schema, max_files: int = 10) -> DataFrame:
    """Parquet files landing under ``path``, oldest first, ``max_files`` per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("recursiveFileLookup", "true").parquet(path))


def run_to_end(query_start: Callable[[], StreamingQuery]) -> None:
    """Start a query with an available-now trigger and wait until it drains."""
    q = query_start()
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the rows of one batch id (dynamic partition overwrite)."""
    write_partitions(df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint")), path, [BATCH])


# -- parse lines ------------------------------------------------------------

def parse_lines_stream(lines: DataFrame, table_path: str, quarantine_path: str,
                       checkpoint: str, width: int = DEFAULT_WIDTH,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append valid lines (line_id, label, features) to ``table_path`` and
    rejected lines (with reason) to ``quarantine_path`` as lines land."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ann = parsing.annotate_lines(batch, width).persist()
        try:
            _write_batch(ann.where(F.col("reason").isNull()).select("line_id", "label", "features"),
                         table_path, batch_id)
            _write_batch(ann.where(F.col("reason").isNotNull()).select(
                "line_id", "file_name", "line_no", "reason", "value"), quarantine_path, batch_id)
        finally:
            ann.unpersist()

    return (lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


# -- class counts per capture slot ------------------------------------------

def slot_counts_stream(lines: DataFrame, updates_path: str, checkpoint: str,
                       late_hours: float = 24.0, width: int = DEFAULT_WIDTH,
                       trigger: dict | None = None) -> StreamingQuery:
    """Running anomaly/normal counts per (sensor_id, slot_start).

    A valid line counts when it lands at most ``late_hours`` after its slot
    ends; later lines are tallied as dropped. Counts live in Spark's state
    store (checkpointed, so a restart resumes them); each batch emits the
    keys it changed, and they are written per batch id. The state has a row per
    sensor and slot and never expires, so a line counts however late it lands.
    """
    valid = parsing.annotate_lines(lines, width).where(F.col("reason").isNull())
    end = slots.slot_end(F.col("file_name"))
    late = slots.hours_between(F.col("arrived_at"), end) > F.lit(float(late_hours))
    tagged = valid.select(
        "sensor_id", slots.slot_start(F.col("file_name")).alias("slot_start"),
        end.cast("timestamp").alias("slot_end"), "label", late.alias("late"))
    counts = (tagged.groupBy("sensor_id", "slot_start", "slot_end").agg(
                  F.count(F.when(~F.col("late") & (F.col("label") == 0.0), 1)).alias("n_anomaly"),
                  F.count(F.when(~F.col("late") & (F.col("label") == 1.0), 1)).alias("n_normal"),
                  F.count(F.when(F.col("late"), 1)).alias("n_dropped_late")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.drop("slot_end"), updates_path, batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def slot_counts_table(spark: SparkSession, updates_path: str) -> DataFrame:
    """Current counts: the latest emitted row per key (counts only grow)."""
    upd = spark.read.parquet(updates_path)
    latest = upd.groupBy("sensor_id", "slot_start").agg(
        F.max_by(F.struct("n_anomaly", "n_normal", "n_dropped_late"), F.col(BATCH)).alias("c"))
    out = latest.select("sensor_id", F.col("slot_start").cast("timestamp_ntz").alias("slot_start"),
                        F.col("c.n_anomaly").cast("bigint").alias("n_anomaly"),
                        F.col("c.n_normal").cast("bigint").alias("n_normal"),
                        F.col("c.n_dropped_late").cast("bigint").alias("n_dropped_late"))
    return out.where((F.col("n_anomaly") + F.col("n_normal")) > 0)


# -- latest verdicts ----------------------------------------------------------

def latest_verdicts_stream(scores: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Merge verdicts into the table at ``table_path`` as they land.

    A batch rewrites only the slices of lines it is about. One that is replayed
    after a stop changes nothing (see ``VerdictTable``).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        VerdictTable(batch.sparkSession, table_path).merge(batch)

    return (scores.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# -- scoring with a saved model ---------------------------------------------

def score_stream(lines: DataFrame, model_path: str, names: list[str], out_path: str,
                 checkpoint: str, width: int = DEFAULT_WIDTH,
                 trigger: dict | None = None) -> StreamingQuery:
    """Score valid landing lines with a saved two-stage model (loaded once)
    and append ``line_id, sensor_id, arrived_at, prediction`` with the
    exactly-once file sink."""
    model = PipelineModel.load(model_path)
    valid = parsing.annotate_lines(lines, width).where(F.col("reason").isNull()).select(
        "line_id", "sensor_id", "arrived_at", "label", "features")
    scored = model.transform(named_columns(valid, names)).select(
        "line_id", "sensor_id", "arrived_at", "prediction")
    return (scored.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
