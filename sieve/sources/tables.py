"""Parquet tables of a data folder: ``<base>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONN_LINES = "conn_lines"
LABELED_POINTS = "labeled_points"
DETECTOR_SCORES = "detector_scores"
RUN_CONFIGS = "run_configs"
FEATURE_CATALOG = "feature_catalog"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table as it is now."""
    return spark.read.parquet(table_path(base, name))


def table_version(spark: SparkSession, base: str, name: str) -> tuple:
    """Names, sizes and times of a table's files: changes when its data does."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path)))


def conn_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CONN_LINES)


def labeled_points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LABELED_POINTS)


def detector_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, DETECTOR_SCORES)


def run_configs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, RUN_CONFIGS)


def feature_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, FEATURE_CATALOG)


def feature_names(spark: SparkSession, base: str) -> list[str]:
    """Feature names in position order (the catalog is a fixed 41-row table)."""
    rows = feature_catalog(spark, base).select("position", "name").orderBy("position").collect()
    return [r["name"] for r in rows]
