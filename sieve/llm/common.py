"""Small helpers the training-data operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.session import scratch_path

#: Words as runs of anything but space, tab, line feed, vertical tab, form feed
#: and carriage return; a Java regular expression.
WORD = r"[^\x20\x09-\x0D]+"

#: A joined table of at most this many rows is sent to every executor.
SMALL_ROWS = 200_000


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def pinned(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    What follows reads stored rows, so it neither recomputes ``df`` nor sees
    other values when an executor is lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its row count allows it; a larger
    one stays as it is and takes part in a shuffled join."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def lookup(rows: DataFrame, facts: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``facts``, which has one row per ``key``, to ``rows``, a stored table.

    A key that holds many rows isn't gathered in one task: its facts are sent to
    every executor. Such keys hold more than a ``SMALL_ROWS``th of all rows each,
    so there can't be more than ``SMALL_ROWS`` of them, however large the table.
    """
    many = max(1000, rows.count() // SMALL_ROWS)
    often = rows.groupBy(key).agg(F.count("*").alias("_rows")).where(F.col("_rows") > many).select(key)
    often = pinned(often.join(facts, key, how), "frequent-keys")
    rest = rows.join(F.broadcast(often.select(key)), key, "left_anti").join(facts, key, how)
    return rows.join(F.broadcast(often), key).unionByName(rest)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of at most ``rows`` rows, so that what a
    Python worker builds from a piece stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
