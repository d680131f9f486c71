"""Calibrating detector scores: what chance of a normal line a score stands for.

Each detector's scores are mapped to the shares of normal lines among them by
isotonic regression, the closest function that never falls as the score rises.
Verdicts are reduced to one row per detector and score first, so Spark ML's
regression reads as many rows as there are scores, not verdicts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.operators.curves import score_label_counts
from sieve.operators.sinks import set_aside


def finite_scores(verdicts: DataFrame) -> DataFrame:
    """Verdicts whose score is a finite number."""
    return verdicts.where(F.abs("score") < float("inf"))


def fit_calibrations(verdicts: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """A calibration for each detector with labelled verdicts (0.0 or 1.0).

    Returns a pipeline with a stage per detector and a table of one row that
    names the ``detectors`` in the order of the stages. There are as many fits as
    detectors.
    """
    points = set_aside(
        score_label_counts(finite_scores(verdicts), ["detector"]).select(
            "detector", "score", (F.col("pos") / (F.col("pos") + F.col("neg"))).alias("share"),
            (F.col("pos") + F.col("neg")).cast("double").alias("n")), "calibration-points")
    detectors = [r[0] for r in points.select("detector").distinct().orderBy("detector").collect()]
    stages = [
        IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n", predictionCol=f"_calibrated_{i}")
        .fit(points.where(F.col("detector") == name)) for i, name in enumerate(detectors)]
    about = verdicts.sparkSession.createDataFrame([(detectors,)], "detectors array<string>")
    return PipelineModel(stages), about


def calibrated(verdicts: DataFrame, calibrations: PipelineModel, detectors: list[str]) -> DataFrame:
    """Add ``p_normal`` to the verdicts of calibrated detectors; others are left out.

    Between the scores of labelled verdicts the value runs in a straight line,
    outside them it stays level."""
    known = finite_scores(verdicts).where(F.col("detector").isin(detectors))
    own = [F.when(F.col("detector") == name, F.col(f"_calibrated_{i}")) for i, name in enumerate(detectors)]
    value = F.coalesce(*own) if own else F.lit(None).cast("double")
    return calibrations.transform(known).select(*verdicts.columns, value.alias("p_normal"))


def combined_by_line(values: DataFrame) -> DataFrame:
    """Per line, the mean of its detectors' ``p_normal``, and the least and greatest."""
    found = values.groupBy("line_id").agg(
        F.count("*").alias("n_detectors"), F.avg("p_normal").alias("mean"), F.min("p_normal").alias("p_lowest"),
        F.max("p_normal").alias("p_highest"))
    # Rounding can put the mean of equal values beside them.
    mean = F.least(F.greatest("mean", "p_lowest"), "p_highest")
    return found.select("line_id", "n_detectors", mean.alias("p_normal"), "p_lowest", "p_highest")
