"""Packing tokenized documents into training sequences by length patterns.

Only the histogram of lengths matters for how well documents fit together, and
it has as many entries as a sequence has tokens, however many documents there
are. Patterns of up to three lengths that fill a sequence are enumerated;
non-negative least squares finds how often each pattern should be used to
reproduce the histogram. The counts are rounded down, and what is left, the
room in patterns included, is filled by best fit. Spark then deals every
document to its place in the plan.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm.common import pinned, slices, small, table

CAPACITY = 1024
END_ID = 2
#: Lengths are counted in so many classes when patterns are fitted.
CLASSES = 128
BUCKET_ROWS = 1000

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def _encoding(path: str):
    """The vocabulary of ``byte_bpe_50k.json``, from its rank file: the same ids
    as the ``tokenizers`` library gives, in a fifth of the time."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text, a special token's name included, and an end id.

    The rank file's library gives up on about a million white-space characters in
    a row; such a text is read with the vocabulary's ``.json`` file beside it.
    """
    encoding = _encoding(path)
    special = "all" if any(name in text for name in SPECIAL) else set()
    try:
        ids = encoding.encode_to_numpy(text, allowed_special=special, disallowed_special=())
    except ValueError:
        ids = _tokenizer(f"{os.path.splitext(path)[0]}.json").encode(text, add_special_tokens=False).ids
    return np.append(ids, END_ID).astype("<u4")


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full but the first."""
    first = length % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, ranks: str | None = None) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` of all pieces.

    ``ranks`` is the vocabulary's rank file on every executor, by default
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    source = docs.select("doc_id", "text")
    schema = (f"doc_id {source.schema[0].dataType.simpleString()}, piece int, start long, length long,"
              " ids_crc32 long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, out = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = token_ids(text or "", path)
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    row.append(i)
                    out.append((piece, start, length, zlib.crc32(ids[start:start + length])))
            columns = zip((pa.int32(), pa.int64(), pa.int64(), pa.int64()), zip(*out, strict=True), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), *(pa.array(c, t) for t, c in columns)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return source.mapInArrow(run, schema)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the least ``|a @ x - b|``, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max()) * len(b)
    for _ in range(3 * len(b)):
        slope = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(slope.argmax())
        if slope[best] <= tolerance:
            break
        used[best] = True
        while True:
            y = np.zeros_like(x)
            y[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (y <= 0)
            if not below.any():
                break
            step = np.min(x[below] / np.maximum(x[below] - y[below], 1e-300))
            x += step * (y - x)
            used &= x > 1e-9
            x[~used] = 0
            if not used.any():
                y = np.zeros_like(x)
                break
        x = y
    return x


def patterns(classes: int) -> list[tuple[int, ...]]:
    """All ways to fill ``classes`` units with one to three documents."""
    out: list[tuple[int, ...]] = [(classes,)]
    out += [(a, classes - a) for a in range(classes - 1, (classes - 1) // 2, -1)]
    out += [(a, b, classes - a - b) for a in range(classes - 2, 0, -1)
            for b in range(min(a, classes - a - 1), 0, -1) if classes - a - b <= b]
    return out


class Run(NamedTuple):
    """``count`` documents of one length, from ``rank`` on, go to as many
    sequences from ``sequence`` on, each at ``offset``."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


class Plan:
    """Places for all documents of a histogram of lengths."""

    def __init__(self, histogram: dict[int, int], capacity: int = CAPACITY, classes: int = CLASSES) -> None:
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, count in histogram.items():
            self.left[length] = count
        self.total, self.capacity = self.left.copy(), capacity
        self.runs: list[Run] = []
        #: Sequences with equal room: first number and count, by their room.
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sequences = 0
        self._fit_patterns(min(classes, capacity))
        self._best_fit()

    def _place(self, length: int, count: int, sequence: int, room: int) -> None:
        rank = int(self.total[length] - self.left[length])
        self.runs.append(Run(length, rank, count, sequence, self.capacity - room))
        self.left[length] -= count

    def _fit_patterns(self, classes: int) -> None:
        """Use each pattern as often as the fit says, rounded down."""
        kind = -(-np.arange(self.capacity + 1) * classes // self.capacity)
        self.ends = [k * self.capacity // classes for k in range(classes + 1)]
        wanted = np.bincount(kind, self.left, classes + 1)[1:]
        ways = patterns(classes)
        a = np.zeros((classes, len(ways)))
        for column, way in enumerate(ways):
            for part in way:
                a[part - 1, column] += 1
        times = np.floor(nonnegative_least_squares(a, wanted) + 1e-6).astype(int)
        for column in np.flatnonzero(times):
            self._use(ways[column], int(times[column]))

    def _use(self, way: tuple[int, ...], times: int) -> None:
        """Fill ``times`` sequences by one pattern, in runs of equal lengths."""
        while times > 0:
            lengths, need, room = [], Counter(), self.capacity
            for at, part in enumerate(way, 1):
                # The last document may be as long as the others leave room for.
                longest = room if at == len(way) else self.ends[part]
                fitting = range(longest, self.ends[part - 1], -1)
                length = next((n for n in fitting if self.left[n] > need[n]), None)
                if length is None:
                    return
                lengths.append(length)
                need[length] += 1
                room -= length
            count = min(times, *(int(self.left[n]) // k for n, k in need.items()))
            room = self.capacity
            for length in lengths:
                self._place(length, count, self.sequences, room)
                room -= length
            self.open[room].append((self.sequences, count))
            self.sequences += count
            times -= count

    def _best_fit(self) -> None:
        """Longest first, put what is left where the least room remains."""
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                count = int(self.left[length])
                room = next((r for r in range(length, self.capacity) if self.open.get(r)), self.capacity)
                if room < self.capacity:
                    first, free = self.open[room].pop()
                    count = min(count, free)
                    if free > count:
                        self.open[room].append((first + count, free - count))
                else:
                    count = -(-count // (self.capacity // length))
                    first, self.sequences = self.sequences, self.sequences + count
                self._place(length, count, first, room)
                self.open[room - length].append((first, count))


def pack(docs: DataFrame, capacity: int = CAPACITY, ranks: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id``
    and ``offset`` (place in the sequence, without gaps from 0). Only documents
    longer than a sequence are cut. A null text is empty; an empty text is its
    end id alone. Repeated rows are packed each time; other columns are ignored.
    """
    pieces = pinned(token_pieces(docs, capacity, ranks), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = Plan(histogram, capacity)

    # The rank of a piece among those of its length: its place in a bucket of
    # about BUCKET_ROWS rows, after the rows of the buckets before.
    spark = docs.sparkSession
    shares = spark.createDataFrame([(n, 1 + c // BUCKET_ROWS) for n, c in histogram.items()],
                                   "length long, buckets long")
    placed = pieces.join(F.broadcast(shares), "length").withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), "buckets"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = small(pinned(placed.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")), "buckets"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = placed.join(buckets, ["length", "bucket"]).select(
        *pieces.columns, (F.col("before") + F.row_number().over(within) - 1).alias("rank"))
    return _deal(ranked, plan)


def _deal(ranked: DataFrame, plan: Plan) -> DataFrame:
    """Look up the run of every piece by length and rank."""
    runs = np.array(sorted(plan.runs), dtype=np.int64).reshape(-1, 5)
    shift = np.int64(1) << 48
    starts = runs[:, 0] * shift + runs[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            own = runs[np.searchsorted(starts, length * shift + rank, "right") - 1]
            columns = [*batch.columns[:-1], pa.array(own[:, 3] + rank - own[:, 1]), pa.array(own[:, 4])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema.fields[:-1])
    return ranked.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` in sequences of 1024 tokens."""
    return pack(table(spark, sf_dir, "documents"))
