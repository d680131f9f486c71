"""Landing files read as text lines, with file name and 1-based line number.

Spark's text reader yields one row per line but no line number. The number
is rebuilt from the scan itself, without gathering a file in one task:

1. each row gets its file, the start of its file split and its position in
   the reading task (a task reads a split in file order);
2. per split: its row count and the position of its first row (one row per
   split, a small table);
3. per file, the line offset of each split is the sum of the row counts of
   the splits before it (a window over a file's splits, not its lines);
4. ``line_no = offset + (position - first position) + 1``.

A file of any size is thus numbered by as many tasks as it has splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def read_landing_text(spark: SparkSession, path: str, *,
                      recursive: bool = True,
                      path_glob: str | None = None) -> DataFrame:
    """Read landing text files as ``file_name, line_no, arrived_at, value``.

    ``file_name`` is the full file path, ``arrived_at`` the file's
    modification time (when it landed). Every file is read unless ``path_glob``
    names a pattern.
    """
    reader = spark.read.format("text").option("recursiveFileLookup", str(recursive).lower())
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    raw = reader.load(path).select(
        "value",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        # position of the row within its task, which reads one split in order
        F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)).alias("_pos"),
    )
    splits = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    before = (Window.partitionBy("file_name").orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("file_name", "_block", "_first",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # one row per split goes to every task, so lines stay where they were read
    numbered = raw.join(F.broadcast(offsets), ["file_name", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        F.col("_mtime").cast("timestamp_ntz").alias("arrived_at"),
        "value",
    )
