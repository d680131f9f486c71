"""Detector verdicts: deduplicate deliveries and keep the latest per line.

Verdict rows may be delivered more than once (same ``score_id``, equal
columns), and a (line_id, detector) pair may be re-scored later under a new
``score_id``. The latest verdict wins: largest ``scored_at``, ties to the
larger ``score_id``.

Both steps are plain aggregations with map-side combine: first by
(line_id, detector, score_id) to drop repeated deliveries, then by
(line_id, detector) with ``max_by``. A pair that held a large share of all
rows would be reduced inside each map task, never gathered raw in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["line_id", "detector"]
LATEST_COLUMNS = ["line_id", "detector", "score_id", "scored_at", "score", "label", "n_verdicts"]


def distinct_verdicts(scores: DataFrame) -> DataFrame:
    """One row per score_id (copies of a delivery collapse)."""
    return scores.groupBy(*KEY, "score_id").agg(
        F.first("scored_at").alias("scored_at"),
        F.first("score", ignorenulls=False).alias("score"),
        F.first("label", ignorenulls=False).alias("label"),
    )


def latest_verdicts(scores: DataFrame, n_prior: str | None = None) -> DataFrame:
    """One row per (line_id, detector): the latest verdict and ``n_verdicts``.

    ``scores`` may hold copies of a verdict; they count once. When
    ``n_prior`` names a column, it is summed instead of counting rows (used
    when merging tables that already carry counts).
    """
    distinct = distinct_verdicts(scores) if n_prior is None else scores
    rank = F.struct("scored_at", "score_id")
    row = F.struct("score_id", "scored_at", "score", "label")
    counted = F.count(F.lit(1)) if n_prior is None else F.sum(n_prior)
    agg = distinct.groupBy(*KEY).agg(
        F.max_by(row, rank).alias("v"), counted.cast("bigint").alias("n_verdicts"))
    return agg.select(*KEY, "v.score_id", "v.scored_at", "v.score", "v.label", "n_verdicts")


def scored_verdicts(scores: DataFrame) -> DataFrame:
    """Latest verdicts that carry both a score and a label (for evaluation)."""
    return latest_verdicts(scores).where(F.col("score").isNotNull() & F.col("label").isNotNull())
