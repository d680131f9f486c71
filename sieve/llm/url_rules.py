"""URL rules in a sorted array of digests.

The 64-bit digests of all rules lie sorted in one file that every Python worker
maps into memory, so workers on a machine share its pages. A URL is looked up by
binary search for a whole batch at once, and a hit counts only if the stored
string equals the one looked up, so digests may collide.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from sieve.llm.common import slices, table

#: Host and start of the path, with the verdict on URLs below them.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
DEFAULT = "allow"
HOST, ALLOW, BLOCK = 0, 1, 2
VERDICTS = {"allow": ALLOW, "block": BLOCK}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.encode("utf-8", "replace").lower().decode(), slash + path


class DigestArray:
    """Strings with a small number each, by sorted digest, in one mapped file.

    Layout: the counts of entries, string bytes and path lengths, then the path
    lengths that occur, the digests, where each string starts, the numbers and
    the strings.
    """

    def __init__(self, path: str) -> None:
        n, size, n_lengths = (int(x) for x in np.fromfile(path, np.uint64, 3))
        self.lengths = np.fromfile(path, np.uint64, n_lengths, offset=24).astype(int)
        at = 24 + 8 * n_lengths
        self.keys = np.memmap(path, np.uint64, "r", at, (n,))
        self.starts = np.memmap(path, np.uint64, "r", at + 8 * n, (n + 1,))
        self.values = np.memmap(path, np.uint8, "r", at + 16 * n + 8, (n,))
        self.text = np.memmap(path, np.uint8, "r", at + 17 * n + 8, (size,))

    @staticmethod
    def write(path: str, entries: dict[bytes, int], lengths: set[int]) -> None:
        digests = np.array([xxhash.xxh64_intdigest(s) for s in entries], np.uint64)
        order = np.argsort(digests, kind="stable")
        strings = list(entries)
        strings = [strings[i] for i in order]
        starts = np.concatenate([[0], np.cumsum([len(s) for s in strings])]).astype(np.uint64)
        with open(path, "wb") as f:
            for part in (np.array([len(strings), starts[-1], len(lengths), *sorted(lengths)], np.uint64),
                         digests[order], starts, np.array(list(entries.values()), np.uint8)[order]):
                f.write(part.tobytes())
            f.write(b"".join(strings))

    def find(self, strings: list[bytes]) -> np.ndarray:
        """The number of each string, or -1."""
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, strings), np.uint64, len(strings))
        at = np.searchsorted(self.keys, wanted)
        out = np.full(len(strings), -1, np.int16)
        hits = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == wanted)
        for i in hits:
            k = int(at[i])
            while k < len(self.keys) and self.keys[k] == wanted[i]:
                if self.text[self.starts[k]:self.starts[k + 1]].tobytes() == strings[i]:
                    out[i] = self.values[k]
                    break
                k += 1
        return out


def publish_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write the digest array and hand it to all executors; returns its name.

    ``rules`` come from the caller's memory, which bounds their number. Of equal
    rules the last one holds. A rule is a host, then ``/`` and the path's start.
    """
    entries: dict[bytes, int] = {}
    lengths = set()
    for rule, verdict in rules:
        host, slash, path = rule.encode().partition(b"/")
        if not slash or verdict not in VERDICTS:
            raise ValueError(f"not a rule: {rule!r}, {verdict!r}")
        entries[host.lower() + slash + path] = VERDICTS[verdict]
        entries[host.lower()] = HOST
        lengths.add(1 + len(path))
    if not entries:
        raise ValueError("no rules")
    folder = tempfile.mkdtemp(prefix="url-rules-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"{os.path.basename(folder)}.bin"
    DigestArray.write(os.path.join(folder, name), entries, lengths)
    spark.sparkContext.addFile(os.path.join(folder, name))
    return name


@lru_cache(maxsize=4)
def _opened(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def longest_rules(urls: list[tuple[str, str]], rules: DigestArray) -> list[tuple[str, int] | None]:
    """The longest rule that fits each host and path, and its number."""
    hosts: list[bytes] = []
    owner: list[int] = []
    for i, (host, path) in enumerate(urls):
        part, more = host, path.startswith("/")
        while more:
            hosts.append(part.encode())
            owner.append(i)
            _, more, part = part.partition(".")
    known = np.flatnonzero(rules.find(hosts) >= 0) if hosts else []
    keys: list[bytes] = []
    whose: list[int] = []
    for k in known:
        path = urls[owner[k]][1].encode("utf-8", "replace")
        starts = [path[:n] for n in rules.lengths if n <= len(path)]
        keys += [hosts[k] + start for start in starts]
        whose += [owner[k]] * len(starts)
    best: list[tuple[str, int] | None] = [None] * len(urls)
    for key, i, value in zip(keys, whose, rules.find(keys) if keys else [], strict=True):
        if value > HOST and (best[i] is None or len(key) > len(best[i][0].encode())):
            best[i] = (key.decode(), int(value))
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, default: str = DEFAULT,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL by the longest rule that fits.

    A rule fits its host and all subdomains if the path starts with the rule's.
    Returns a row per input row: ``id_col``, ``host``, ``path``, ``rule`` (null
    if none fits) and ``verdict`` (the rule's, else ``default``). A null URL or
    one without ``://`` has an empty host and path, which no rule fits. Repeated
    rows are judged alike; other columns are ignored.
    """
    source = pages.select(id_col, url_col)
    name = publish_rules(pages.sparkSession, rules)
    schema = (f"`{id_col}` {source.schema[0].dataType.simpleString()}, host string, path string,"
              " rule string, verdict string")
    words = {number: verdict for verdict, number in VERDICTS.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = _opened(name)
        for batch in slices(batches, 5000):
            urls = [split_url(u) for u in batch.column(1).to_pylist()]
            best = longest_rules(urls, array)
            columns = ([u[0] for u in urls], [u[1] for u in urls], [b and b[0] for b in best],
                       [words[b[1]] if b else default for b in best])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                                             [id_col, "host", "path", "rule", "verdict"])

    return source.mapInArrow(run, schema)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the addresses of all ``pages``."""
    return judge_urls(table(spark, sf_dir, "pages"))
