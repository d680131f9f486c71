"""Shared inputs of the jobs over one data folder.

Parsing the capture lines and fitting the per-seed models are the expensive
steps several reports share. ``lines_holdout`` keeps one persisted, parsed
table and one model memo per (application, folder, width, zero class) and state
of the table's files, so a session that runs many reports over the same folder parses once and fits
each (seed, parameters) model once.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.lines import DEFAULT_WIDTH, DEFAULT_ZERO_CLASS
from sieve.operators.holdout import Holdout
from sieve.operators.parsing import annotate_lines
from sieve.sources import tables

_LOCK = threading.Lock()
_HOLDOUTS: dict[tuple, tuple[tuple, Holdout]] = {}


def _remembered(spark: SparkSession, key: tuple, version: tuple, data: DataFrame, id_col: str) -> Holdout:
    """The holdout kept under ``key``, or a new one if the table has changed.

    ``data`` is dealt out by its id, so fits don't depend on how the table is
    stored."""
    with _LOCK:
        known = _HOLDOUTS.get(key)
        if known is None or known[0] != version:
            if known is not None:
                known[1].unpersist()
            _HOLDOUTS[key] = known = (version, Holdout(data, id_col))
        return known[1]


def annotated_conn_lines(spark: SparkSession, base: str, width: int = DEFAULT_WIDTH,
                         zero_class: str = DEFAULT_ZERO_CLASS) -> DataFrame:
    return annotate_lines(tables.conn_lines(spark, base), width, zero_class)


def valid_conn_lines(spark: SparkSession, base: str, width: int = DEFAULT_WIDTH,
                     zero_class: str = DEFAULT_ZERO_CLASS,
                     keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    ann = annotated_conn_lines(spark, base, width, zero_class)
    return ann.where(F.col("reason").isNull()).select(*keep, "label", "features")


def catalog_names(spark: SparkSession, base: str) -> DataFrame:
    """``pos, name`` from the feature catalog (a fixed 41-row table)."""
    return tables.feature_catalog(spark, base).select(
        F.col("position").cast("int").alias("pos"), "name")


def lines_holdout(spark: SparkSession, base: str, width: int = DEFAULT_WIDTH,
                  zero_class: str = DEFAULT_ZERO_CLASS) -> Holdout:
    key = (spark.sparkContext.applicationId, base.rstrip("/"), width, zero_class)
    lines = tables.conn_lines(spark, base).repartition("line_id")
    valid = annotate_lines(lines, width, zero_class).where(F.col("reason").isNull())
    return _remembered(spark, key, tables.table_version(spark, base, tables.CONN_LINES),
                       valid.select("line_id", "label", "features"), "line_id")


def points_holdout(spark: SparkSession, base: str, valid_points: DataFrame) -> Holdout:
    key = (spark.sparkContext.applicationId, base.rstrip("/"), "labeled_points")
    return _remembered(spark, key, tables.table_version(spark, base, tables.LABELED_POINTS),
                       valid_points.repartition("point_id"), "point_id")


def release(spark: SparkSession) -> None:
    """Drop the cached tables and models of this application."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        for k in [k for k in _HOLDOUTS if k[0] == app]:
            _HOLDOUTS.pop(k)[1].unpersist()
