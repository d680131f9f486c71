"""A stored table of detector verdicts that new deliveries are merged into.

The table lies in slices of consecutive line ids. A merge reads only the slices
that the new verdicts touch, writes them anew into a folder of its own, and then
switches over by one small snapshot file that names the folder of every slice.
So a stop leaves the table as it was, readers never see half a merge, and what a
merge costs depends on the lines it is about, not on the table's age.

Each slice keeps every distinct verdict, which makes repeated deliveries
harmless, and beside these the latest one per line and detector, which is all
that readers of the latest verdicts touch.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators.verdicts import distinct_verdicts, latest_verdicts

VERDICTS = "line_id bigint, detector string, score_id bigint, scored_at timestamp_ntz, score double, label double"
LATEST = f"{VERDICTS}, n_verdicts bigint"
LINES_PER_SLICE = 1_000_000


class ConcurrentMergeError(RuntimeError):
    """Raised when another merge into the same table finished first."""


class VerdictTable:
    """The verdict table in the folder ``path``, which the first merge makes.

    Folders that no snapshot names any more stay until the storage's own
    retention removes them.
    """

    def __init__(self, spark: SparkSession, path: str, lines_per_slice: int = LINES_PER_SLICE):
        self.spark, self.path, self.lines_per_slice = spark, path.rstrip("/"), lines_per_slice

    def _files(self):
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/snapshots")
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder, jvm

    def _snapshot(self) -> tuple[int, dict[str, str]]:
        """The newest snapshot's number and the folder of every slice."""
        fs, folder, _ = self._files()
        found = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        number = max((int(name.removesuffix(".json")) for name in found if name.endswith(".json")), default=0)
        if not number:
            return 0, {}
        text = self.spark.read.text(f"{self.path}/snapshots/{number:010d}.json", wholetext=True).first()[0]
        return number, json.loads(text)

    def _switch(self, number: int, slices: dict[str, str]) -> None:
        """Make ``slices`` the table's content, unless ``number`` is taken."""
        fs, folder, jvm = self._files()
        fs.mkdirs(folder)
        draft = jvm.org.apache.hadoop.fs.Path(folder, f"{number:010d}-{uuid.uuid4().hex}.draft")
        done = jvm.org.apache.hadoop.fs.Path(folder, f"{number:010d}.json")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(slices).encode()))
        out.close()
        if fs.exists(done) or not fs.rename(draft, done):
            raise ConcurrentMergeError(f"{done} exists: another merge into this table finished first")

    def _read(self, part: str, schema: str, slices: dict[str, str]) -> DataFrame:
        if not slices:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}/{part}/slice={key}" for key, folder in slices.items()))

    def merge(self, batch: DataFrame) -> int:
        """Merge verdicts into the table; returns how many slices they touch.

        Verdicts that the table has already change nothing, so a batch can be
        merged again after a stop."""
        key = F.coalesce(F.expr(f"line_id div {self.lines_per_slice}"), F.lit(-1)).alias("slice")
        touched = [str(r[0]) for r in batch.select(key).distinct().collect()]
        if not touched:
            return 0
        number, slices = self._snapshot()
        stored = self._read("verdicts", VERDICTS, {k: slices[k] for k in touched if k in slices})
        new = batch.select(*stored.columns).withColumn("scored_at", F.col("scored_at").cast("timestamp_ntz"))
        folder = f"data/{number + 1:010d}-{uuid.uuid4().hex[:8]}"

        def write(rows: DataFrame, part: str) -> None:
            (rows.select("*", key).hint("rebalance", F.col("slice"))
             .write.partitionBy("slice").parquet(f"{self.path}/{folder}/{part}"))

        write(distinct_verdicts(stored.unionByName(new)).select(*stored.columns), "verdicts")
        # Every verdict is there once now, so they can be counted as they are.
        merged = self._read("verdicts", VERDICTS, dict.fromkeys(touched, folder))
        write(latest_verdicts(merged.withColumn("_n", F.lit(1)), n_prior="_n"), "latest")
        self._switch(number + 1, slices | dict.fromkeys(touched, folder))
        return len(touched)

    def latest(self) -> DataFrame:
        """The latest verdict per line and detector, with the number of verdicts."""
        return self._read("latest", LATEST, self._snapshot()[1])

    def verdicts(self) -> DataFrame:
        """Every distinct verdict delivered so far."""
        return self._read("verdicts", VERDICTS, self._snapshot()[1])
