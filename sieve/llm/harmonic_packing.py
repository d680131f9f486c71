"""Packing documents into sequences without padding, by length classes.

Class ``k`` holds pieces of a ``k``-th of a sequence, for every power of two
``k``, and each of its sequences takes exactly ``k`` of them. A document is cut
into pieces of such lengths, the longest first: all full sequences it has, and
of the rest at most one piece per class. Every task fills sequences of its own
from the documents it reads, in one pass and without a shuffle.

The few pieces that are left at a task's end fill sequences together, the
longest first. All lengths are powers of two, so each of these sequences is full
but for the last ones, which hold a power of two as well and need no padding.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sieve.llm.common import slices, table

CAPACITY = 2048
END_ID = 1
#: A task numbers its sequences within a range of so many bits.
TASK_BITS = 40
#: Longer words aren't remembered, and so many are at most.
WORD_BYTES, WORDS = 40, 1_000_000

Piece = tuple[object, int, int, int, int]  # document, start, length, checksum, tokens of the document


#: How the vocabulary parts words, once they are in small letters.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Western letters and signs, which are normalised by making them small.
WESTERN = re.compile(r"[!-~\u00a1-\u024f]*")
#: Byte-level vocabularies write visible bytes as themselves, others from U+0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
HIDDEN = [b for b in range(256) if b not in VISIBLE]
WRITTEN = {b: 256 + HIDDEN.index(b) if b in HIDDEN else b for b in range(256)}


class Remembered(dict):
    """Ids by word, as little-endian 32-bit numbers, worked out when first needed."""

    def __init__(self, ids: Callable[[bytes | str], Iterable[int]]) -> None:
        super().__init__()
        self.ids = ids

    def __missing__(self, word: bytes | str) -> bytes:
        ids = array("I", self.ids(word)).tobytes()
        if len(word) <= WORD_BYTES:
            if len(self) >= WORDS:
                self.clear()
            self[word] = ids
        return ids


class WordIds:
    """The ids of texts, word by word.

    White space parts tokens in this vocabulary and has none itself, so a text's
    ids are those of its words, most of which come again and again. Words of
    western letters go to the vocabulary's model without its slow preparation.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.parts = Remembered(lambda part: [
            t.id for t in self.model.tokenize(part.encode().decode("latin-1").translate(WRITTEN))])
        self.words = Remembered(self._word)

    def _word(self, word: bytes) -> Iterable[int]:
        text = word.decode()
        if "<|" in text or not WESTERN.fullmatch(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", b"".join(map(self.parts.__getitem__, WORD.findall(text.lower()))))

    def of(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.encode().split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The same for all tasks of a Python worker, which thus share what is known."""
    return WordIds(path)


def cut(length: int, capacity: int = CAPACITY) -> list[int]:
    """The lengths of a document's pieces: full sequences, then ever smaller
    powers of two."""
    rest = length % capacity
    return [capacity] * (length // capacity) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


class Sequences:
    """The sequences of one task; at most ``capacity`` pieces of a class wait."""

    def __init__(self, first: int, capacity: int = CAPACITY) -> None:
        self.number, self.capacity = first, capacity
        self.waiting: defaultdict[int, list[Piece]] = defaultdict(list)

    def _fill(self, pieces: list[Piece]) -> Iterator[tuple]:
        at = 0
        for piece in pieces:
            yield *piece, self.number, at
            at += piece[2]
        self.number += 1

    def add(self, piece: Piece) -> Iterator[tuple]:
        """Take a piece; gives the rows of the sequence that it completes."""
        same = self.waiting[piece[2]]
        same.append(piece)
        if len(same) * piece[2] == self.capacity:
            yield from self._fill(self.waiting.pop(piece[2]))

    def rest(self) -> Iterator[tuple]:
        """The rows of what waits, longest pieces first."""
        left = [p for length in sorted(self.waiting, reverse=True) for p in self.waiting[length]]
        total, pieces, have = sum(p[2] for p in left), [], 0
        for piece in left:
            pieces.append(piece)
            have += piece[2]
            if have == min(self.capacity, 1 << total.bit_length() - 1):
                yield from self._fill(pieces)
                total, pieces, have = total - have, [], 0


def pack(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``id_col``, ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` (place in the
    sequence, without gaps from 0). Every sequence holds ``capacity`` tokens or a
    smaller power of two; a task has at most one of each smaller size.

    A null text is empty; an empty text is its end id alone. Repeated rows are
    packed each time; other columns are ignored. ``capacity`` has to be a power of
    two. ``vocabulary`` is a file of the ``tokenizers`` library on every executor
    whose tokens never span white space, by default ``word_bpe_49k.json`` in the
    folder ``TOKENIZER_DIR`` names.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError(f"capacity must be a power of two, got {capacity}")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    source = docs.select(id_col, text_col)
    schema = (f"`{id_col}` {source.schema[0].dataType.simpleString()}, start long, length long, ids_crc32 long,"
              " doc_tokens long, sequence_id long, offset long")
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path)
        sequences = Sequences(TaskContext.get().partitionId() << TASK_BITS, capacity)
        kind = None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            first, *others = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(first, kind), *(pa.array(c, pa.int64()) for c in others)], names)

        for batch in slices(batches):
            kind, rows = batch.schema.types[0], []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids, start = words.of(text or "") + end, 0
                for length in cut(len(ids) // 4, capacity):
                    own = ids[4 * start:4 * (start + length)]
                    rows += sequences.add((i, start, length, zlib.crc32(own), len(ids) // 4))
                    start += length
            if rows:
                yield batch_of(rows)
        if rows := list(sequences.rest()):
            yield batch_of(rows)

    return source.mapInArrow(run, schema)


def unpadded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` in sequences of 2048 tokens."""
    return pack(table(spark, sf_dir, "documents"))
