"""Quality rules over whole texts: word rules and tokenizer fertility.

A public vocabulary tells unusual text by how it falls to pieces. Encoded
binaries and keyboard noise give few characters per token, text outside the
vocabulary falls back to single bytes, and repetition lowers the entropy of the
tokens. Text torn apart by signs has many tokens that are nothing but signs; those
beside a number, as in prices and percentages, are part of prose. What is usual differs between scripts, so each script has its own band.
Within Latin script it differs by how many letters bear diacritics, since few of
these have tokens of their own. Random letters fall into tokens much like prose in
a rare language, but unlike any prose they use all letters about equally often.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sieve.llm.common import slices, table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class Band(NamedTuple):
    """What a script's texts may measure; beyond it a text is rejected."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float
    min_letter_match: float = 0.0  # chance that two letters of the text are the same
    max_sign_share: float = 0.1  # share of tokens that are signs and not beside a number


#: Wide bands for a 32,000-piece vocabulary of mostly European text; running
#: prose lies well inside them, encoded data and noise outside. Clean prose has
#: 1.8 characters per token or more in Latin script with few diacritics, 1.4 in
#: Vietnamese, Navajo and Pinyin, and 1.15 in Yoruba; in capitals 1.0 and 0.9 of
#: the latter two groups. Two of its letters match with a chance of 0.05 or more
#: (Vietnamese 0.042), random ones of 26 with 0.038.
BANDS = {
    "latin": Band(1.5, 12.0, 0.25, 3.0, 0.043),
    "latin, many letters marked": Band(0.95, 12.0, 0.50, 3.0, 0.035),
    "latin, most letters marked": Band(0.8, 12.0, 0.50, 3.0, 0.035),
    "greek": Band(0.7, 12.0, 0.50, 3.0),
    "cyrillic": Band(1.2, 12.0, 0.30, 3.0),
    "hebrew": Band(0.6, 8.0, 0.60, 2.5),
    "arabic": Band(0.6, 8.0, 0.60, 2.5),
    "indic": Band(0.3, 8.0, 1.00, 2.0),
    "thai": Band(0.3, 8.0, 1.00, 2.0),
    "hangul": Band(0.3, 6.0, 1.00, 2.0),
    "han": Band(0.3, 6.0, 1.00, 2.0),
    "other": Band(0.2, 12.0, 1.00, 2.0),
}

#: Shares of letters with diacritics from which the bands for many and for most
#: hold, the share above which a text is no prose, and the least share of letters
#: beyond Latin-1 for these bands: UTF-8 read as Latin-1 has many diacritics too,
#: but no such letters.
MANY, MOST, TOO_MANY, BEYOND_LATIN_1 = 0.08, 0.36, 0.6, 0.04

#: First code points of runs of Unicode blocks, with the script they hold.
BLOCKS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "other"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "indic"), (0x0E00, "thai"), (0x0F00, "other"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "han"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD800, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other"),
]

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
          " base_failed boolean, kept boolean, script string, chars_per_token double,"
          " byte_share double, token_entropy double, sign_share double")


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    """The model, and which of its tokens are bytes, signs and numbers."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i).lstrip("\u2581") for i in range(model.get_piece_size())]
    return (model, np.array([model.is_byte(i) for i in range(len(pieces))]),
            np.array([bool(p) and not p.strip(SYMBOLS) for p in pieces]), np.array([p.isdigit() for p in pieces]))


def sign_share(signs: np.ndarray, numbers: np.ndarray) -> float:
    """The share of tokens that are signs and have no number beside them."""
    beside = np.zeros(len(signs), dtype=bool)
    beside[1:] = numbers[:-1]
    beside[:-1] |= numbers[1:]
    return float((signs & ~beside).mean())


def main_script(text: str) -> str:
    """The script most characters of ``text`` belong to."""
    if text.isascii():
        return "latin"
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    runs = np.bincount(codes >> 4)
    starts = np.array([start >> 4 for start, _ in BLOCKS])
    filled = np.flatnonzero(runs)
    counts: dict[str, int] = {}
    for block, n in zip(np.searchsorted(starts, filled, "right") - 1, runs[filled], strict=True):
        name = BLOCKS[block][1]
        counts[name] = counts.get(name, 0) + int(n)
    return max(counts, key=lambda name: (counts[name], name))


def latin_letters(text: str) -> tuple[str, float]:
    """The band of a text in Latin script, and the chance that two of its
    letters are the same, whatever their case."""
    if text.isascii():
        codes = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    else:
        codes = np.frombuffer(unicodedata.normalize("NFC", text.lower()).encode("utf-32-le", "replace"), np.uint32)
        codes = codes[(codes < 0x2B0) | (codes >= 0x1E00) & (codes < 0x1F00)]
    counts = np.bincount(codes, minlength=0x100)
    counts[:ord("a")] = counts[ord("z") + 1:0xDF] = counts[ord("\u00f7")] = 0
    n = int(counts.sum())
    if n < 2:
        return "latin", 1.0
    marked, beyond = counts[0xDF:].sum() / n, counts[0x100:].sum() / n
    band = "latin"
    if MANY <= marked <= TOO_MANY and beyond >= BEYOND_LATIN_1:
        band = "latin, most letters marked" if marked >= MOST else "latin, many letters marked"
    return band, float((counts * (counts - 1)).sum() / (n * (n - 1)))


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a window of three that occurs again."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + h[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    again = np.zeros(len(words), dtype=bool)
    at = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        again[at + shift] = True
    return int(again.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def judge(text: str, path: str) -> tuple:
    """The values of ``SCHEMA`` for one text."""
    words = text.encode("utf-8", "replace").split()
    n = len(words)
    repeats = repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
    script, chars, share, entropy, torn, good = None, None, None, None, None, False
    if n:
        model, is_byte, is_sign, is_number = _vocabulary(path)
        ids = np.array(model.encode(text.replace("\n", " ")), dtype=np.int32)
        script = main_script(text)
        if len(ids):
            counts = np.bincount(ids)
            part = counts[counts > 0] / len(ids)
            chars, share = len(text) / len(ids), float(is_byte[ids].mean())
            entropy = float(-(part * np.log2(part)).sum())
            torn = sign_share(is_sign[ids], is_number[ids])
            name, match = latin_letters(text) if script == "latin" else (script, 1.0)
            band = BANDS[name]
            good = (band.min_chars_per_token <= chars <= band.max_chars_per_token
                    and share <= band.max_byte_share and entropy >= band.min_entropy
                    and match >= band.min_letter_match and torn <= band.max_sign_share)
    return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            repeated_lines(text), repeats, failed, good and not failed, script, chars, share, entropy, torn)


def quality(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Measure and judge every document.

    Returns a row per input row: ``id_col`` and the columns of ``SCHEMA``. A
    text fails the base rules (``base_failed``) with fewer than 50 words or if
    more than half of its words stand in repeated windows of three; it is
    ``kept`` if it passes them and its tokens and letters lie in the band of its
    script, or within Latin script of its share of diacritics.
    A null or empty text has no words, null token measures, and is not kept.
    Repeated rows are judged alike; other columns are ignored.

    ``vocabulary`` is the path of a sentencepiece model on every executor, by
    default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    source = docs.select(id_col, text_col)
    id_type = source.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, {SCHEMA}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()] + [pa.float64()] * 4
        names = [part.split()[0] for part in SCHEMA.split(",")]
        for batch in slices(batches):
            rows = [judge(text or "", path) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True))],
                [id_col, *names])

    return source.mapInArrow(run, schema)


def good_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is kept. Judged beside the row itself, so
    null and repeated ids do no harm."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept = [judge(t or "", path)[6] for t in batch.column(text).to_pylist()]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def token_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all ``documents``."""
    return quality(table(spark, sf_dir, "documents"))
