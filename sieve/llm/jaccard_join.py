"""Near duplicates: an exact metric-space join under Jaccard distance.

Documents are sets of word shingles, and two of them link if the sets are at
most ``RADIUS`` apart. Jaccard distance obeys the triangle inequality, so
distances to a few pivots rule out most pairs:

1. Every set is replicated to the regions of its rarest shingles, as many as it
   takes for two linked sets to meet in one region at least.
2. Each region has one of its sets as pivot. A set is measured against the pivot
   it meets most often, and joins that pivot's cell if the two link. This is
   repeated with new pivots for sets that aren't connected yet.
3. Cells that meet are compared by their pivots: farther apart than the radius
   and both cells' extents, no members can link. Otherwise the members near enough
   are compared with the other pivot, and with those members of its cell that can
   still be within the radius.

Unrelated texts are all at distance 1 from each other, where pivots alone can't
part them; hence the regions. Sets that are equal are one point from the start,
and cells already connected aren't compared, so large groups of copies cost as
much as their number and not its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm.common import lookup, pinned, slices, small, table

WORDS = 5
PERCENT = 75
#: The order of shingles knows at most so many frequent ones. Any order gives the
#: same links; a good one keeps unrelated sets out of each other's regions.
FREQUENT = 500_000
COUNTED = 4_000_000
POS_BITS = 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=64)
def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``, modulo 2 to the 64."""
    out = np.full(n + 1, np.uint64(base))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z in lower case: a polynomial in the bytes,
    from running sums over the whole text."""
    raw = _LOWER[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    space = np.concatenate([[True], _SPACE[raw], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    n = 1 << len(raw).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(_BYTES[raw] * _powers(_BASE, n)[:len(raw)], dtype=np.uint64)])
    return _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, n)[starts])


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words; of a shorter
    text, one hash of all its words; of none, nothing."""
    h = word_hashes(text or "")
    if not len(h):
        return h
    width = min(words, len(h))
    out = np.full(len(h) - width + 1, np.uint64(width), np.uint64)
    for i in range(width):
        out += h[i:len(h) - width + 1 + i] * _PLACES[i]
    return np.unique(_mixed(out))


def _node(own: np.ndarray) -> int | None:
    """One number for a set, the same for equal sets."""
    return xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63) if len(own) else None


def _batch(columns: list, types: list[pa.DataType], names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names.split())


def survey(docs: DataFrame, words: int) -> DataFrame:
    """What one pass over all texts tells, in two kinds of rows.

    A row per document has ``doc_id``, ``n_shingles`` and ``node``; equal sets
    have equal nodes. Rows with a ``count`` list a ``shingle`` that ``count``
    documents share: a task counts batches of ``COUNTED`` shingles and reports
    those found four times or more, so what is frequent in the table shows up
    whatever its size.
    """
    source = docs.select("doc_id", "text")
    own_id = source.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "node", "shingle", "count"]
        seen, size, kind = [], 0, None

        def rows(ids: pa.Array, *columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], names)

        def frequent() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(seen), return_counts=True)
            often = counts >= 4
            none = pa.nulls(int(often.sum()))
            return rows(none.cast(kind), none, none, values[often].view(np.int64), counts[often])

        for batch in slices(batches):
            sets = [shingles(t, words) for t in batch.column(1).to_pylist()]
            kind = batch.column(0).type
            none = pa.nulls(len(sets))
            yield rows(batch.column(0), list(map(len, sets)), list(map(_node, sets)), none, none)
            seen += sets
            size += sum(map(len, sets))
            if size >= COUNTED:
                yield frequent()
                seen, size = [], 0
        if seen:
            yield frequent()

    return source.mapInArrow(run, f"doc_id {own_id}, n_shingles long, node long, shingle long, count long")


def frequent_shingles(surveyed: DataFrame) -> np.ndarray:
    """The most frequent shingles, the most frequent one last."""
    found = (surveyed.where("count is not null").groupBy("shingle").agg(F.sum("count").alias("n"))
             .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas())
    return found["shingle"].to_numpy(np.int64).view(np.uint64)[::-1]


def regions(docs: DataFrame, frequent: np.ndarray, words: int, percent: int) -> DataFrame:
    """``place``, ``node``: each set in the regions of its first shingles, rare
    ones before frequent ones, as many as linked sets need to meet.

    A place is a region's number and, in the last ``POS_BITS`` bits, how many
    regions the set has before it. Two regions with one number do no harm: sets
    that meet are measured.
    """
    order = np.argsort(frequent)
    known, rank = frequent[order], order.astype(np.int64)

    def keys(own: np.ndarray) -> np.ndarray:
        out = (own >> np.uint64(2 + POS_BITS)).view(np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            out = np.where(known[at] == own, (1 << 62 - POS_BITS) + rank[at], out)
        n = len(own) + (-len(own) * percent // 100) + 1
        return np.sort(out)[:n] << POS_BITS | np.minimum(np.arange(n), (1 << POS_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets need no second entry from this task
        for batch in slices(batches):
            first, node = [], []
            for text in batch.column(0).to_pylist():
                own = shingles(text, words)
                number = _node(own)
                if number is not None and number not in seen:
                    seen.add(number)
                    first.append(keys(own))
                    node.append(number)
            if first:
                yield _batch([np.concatenate(first), np.repeat(node, [len(k) for k in first])],
                             [pa.int64(), pa.int64()], "place node")

    return docs.select("text").mapInArrow(run, "place long, node long")


class Metric:
    """Distances between nodes, from the texts of documents that have them."""

    def __init__(self, docs: DataFrame, points: DataFrame, words: int) -> None:
        self.docs, self.words = docs.select("doc_id", "text"), words
        #: One document for each node; copies are combined before they are shuffled.
        self.owners = pinned(points.groupBy("node").agg(F.min("doc_id").alias("id")), "owners")

    def _texts(self, nodes: DataFrame) -> DataFrame:
        """``node``, ``text``: one text for each of ``nodes``. Texts take less
        room than their sets when they are sent to meet each other."""
        ids = small(pinned(self.owners.join(nodes, "node", "left_semi").select("id").distinct(), "ids"))
        words = self.words

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                node = [_node(shingles(t, words)) for t in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), batch.column(0)], ["node", "text"])

        return (self.docs.join(ids, self.docs["doc_id"].eqNullSafe(ids["id"]), "left_semi").select("text")
                .mapInArrow(run, "node long, text string").dropDuplicates(["node"]))

    def _together(self, pairs: DataFrame, work: Callable[[np.ndarray, np.ndarray], object], kind: str,
                  arrow: pa.DataType) -> DataFrame:
        """Add ``found``, what ``work`` makes of the two sets of each pair of
        nodes ``a`` and ``b``; ``pairs`` is a stored table."""
        texts = pinned(self._texts(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()), "texts")
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pairs.schema.fields)
        words = self.words

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = [work(shingles(x, words), shingles(y, words))
                         for x, y in zip(*(c.to_pylist() for c in batch.columns[-2:]), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(found, arrow)],
                                                 [*batch.schema.names[:-2], "found"])

        one, other = (texts.select(F.col("node").alias(x), F.col("text").alias(f"_{x}")) for x in "ab")
        return (pairs.join(one, "a").join(other, "b").select(*pairs.columns, "_a", "_b")
                .mapInArrow(run, f"{fields}, found {kind}"))

    def measure(self, pairs: DataFrame, step: str) -> DataFrame:
        """Add ``common`` and ``either``, the sizes of intersection and union, and
        ``distance`` to ``pairs``."""
        def sizes(x: np.ndarray, y: np.ndarray) -> list[int]:
            common = len(np.intersect1d(x, y, assume_unique=True))
            return [common, len(x) + len(y) - common]

        return pinned(
            self._together(pairs, sizes, "array<int>", pa.list_(pa.int32()))
            .select(*pairs.columns, F.col("found")[0].alias("common"), F.col("found")[1].alias("either"))
            .withColumn("distance", 1 - F.col("common") / F.col("either")), step)

    def extras(self, pairs: DataFrame, step: str) -> DataFrame:
        """``a``, ``b``, ``shingle``: what the set of ``a`` has beyond that of ``b``."""
        def beyond(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return np.setdiff1d(x, y, assume_unique=True).view(np.int64)

        return pinned(self._together(pairs, beyond, "array<bigint>", pa.list_(pa.int64()))
                      .select("a", "b", F.explode("found").alias("shingle")), step)


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` of all nodes of ``edges`` (``a``, ``b``): connected
    nodes have the same root, the smallest of them.

    Alternates two steps that hang nodes under smaller ones, until every
    component is a star. Each writes its edges, so lost executors cost little.
    """
    def stars(df: DataFrame, large: bool) -> DataFrame:
        ends = df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        if large:
            ends = ends.union(ends.select("b", "a"))
        least = pinned(ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "least")
        hung = lookup(ends, least, "a")
        if large:
            hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            hung = hung.select("b", "low").union(least.select("a", "low")).toDF("a", "b")
        return pinned(hung.where("a != b").distinct(), "stars")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stars(edges.where("a != b"), large=False)
    before = None
    while before != (now := state(edges)):
        before = now
        edges = stars(stars(edges, large=True), large=False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b"), F.col("b")).distinct())


def _linked(percent: int) -> Column:
    """Whether a measured pair links, in whole numbers."""
    return F.col("common") * 100 >= F.col("either") * percent


def _meet_enough(n: Column, low: Column, high: Column, percent: int) -> Column:
    """Whether sets of ``low`` to ``high`` shingles that meet in ``n`` regions can
    link. Linked sets share ``t / (1 + t)`` of both sizes, ``t`` being
    ``percent`` per cent, and at most ``t`` times the larger size of that lies
    outside the regions of the one whose regions end first."""
    t = percent / 100
    low = F.greatest(low, high * t)
    return (low <= high) & (n + 1e-6 >= t / (1 + t) * (low + high) - t * high)


def _near(met: DataFrame, percent: int) -> DataFrame:
    """Those pairs of sets that can link by the regions they meet in: up to the
    last of these all shared shingles are counted (``n``), and beyond it no more
    can be shared than either set has left."""
    most = F.col("n") + F.least(F.col("size_a") - F.col("pos_a"), F.col("size_b") - F.col("pos_b")) - 1
    return met.where((most * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b"))) & _meet_enough(
        F.col("n"), F.least("size_a", "size_b"), F.greatest("size_a", "size_b"), percent))


def _unresolved(shared: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``shared`` with the components of its sets, without regions that lie in
    one component. ``company`` adds up how many sets stand in a set's regions."""
    inside = Window.partitionBy("region")
    if groups is not None:
        shared = shared.drop("root").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return pinned(shared.withColumn("mixed", F.min("root").over(inside) != F.max("root").over(inside))
                  .withColumn("company", F.count("*").over(inside)).where("mixed").drop("mixed")
                  .withColumn("company", F.sum("company").over(Window.partitionBy("node"))), "regions")


def _measure_pivots(shared: DataFrame, metric: Metric, percent: int, turn: int) -> DataFrame:
    """Measure each set against one pivot of another component.

    First the set with most company is a region's pivot, which is the original
    where a group consists of its altered copies; later turns draw one at random.
    Of the pivots it meets, a set takes the one it meets most often."""
    rank = F.xxhash64(F.lit(turn), "node") if turn else F.col("company")
    drawn = F.max(F.struct(rank, "node", "size", "pos", "root"))
    met = (shared.withColumn("pivot", drawn.over(Window.partitionBy("region"))).where("root != pivot.root")
           .groupBy(F.col("node").alias("a"), F.col("pivot.node").alias("b"))
           .agg(F.count("*").alias("n"), F.first("size").alias("size_a"), F.first("pivot.size").alias("size_b"),
                F.max("pos").alias("pos_a"), F.max("pivot.pos").alias("pos_b")))
    nearest = _near(met, percent).groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
    return metric.measure(pinned(nearest, "nearest"), "measured")


def _boundary(near: DataFrame, members: DataFrame, metric: Metric, percent: int) -> DataFrame:
    """Pairs of a set ``a`` near a cell's pivot and a member ``b`` that can link.

    What ``a`` shares with any member is at most what it shares with the pivot,
    and of the rest what occurs in some member. An altered copy whose changes are
    its own is told apart from a whole cell by that, without meeting its members.
    """
    t = percent / 100
    rest = metric.extras(pinned(near.select("a", "b"), "near"), "rest")
    inside = members.join(near.select(F.col("b").alias("cell")).distinct(), "cell", "left_semi")
    known = metric.extras(pinned(inside.where("node != cell").select(F.col("node").alias("a"), F.col("cell").alias("b")),
                                 "inside"), "known").select("b", "shingle").distinct()
    covered = rest.join(known, ["b", "shingle"]).groupBy("a", "b").agg(F.count("*").alias("more"))
    most = F.col("common") + F.coalesce("more", F.lit(0)) + 1e-6
    smallest = inside.groupBy(F.col("cell").alias("b")).agg(F.min("size").alias("smallest"))
    able = pinned(near.join(covered, ["a", "b"], "left").join(smallest, "b")
                  .where(most >= t / (1 + t) * (F.col("size") + F.greatest(F.col("smallest"), F.col("size") * t)))
                  .select("a", F.col("b").alias("cell"), "distance", F.col("size").alias("own"), most.alias("most")), "able")
    return pinned(
        able.join(inside, "cell")
        .where((F.abs(F.col("distance") - F.col("within")) <= 1 - t + 1e-9)
               & (F.col("most") >= t / (1 + t) * (F.col("own") + F.col("size"))))
        .select("a", F.col("node").alias("b")).where("a != b").distinct(), "boundary")


def links(docs: DataFrame, surveyed: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``node``, ``root``: the components of all links between nodes."""
    radius = 1 - percent / 100 + 1e-9
    points = surveyed.where("node is not null")
    metric = Metric(docs, points, words)
    sizes = points.select("node", F.col("n_shingles").alias("size")).distinct()
    places = regions(docs, frequent_shingles(surveyed), words, percent).select(
        F.shiftright("place", POS_BITS).alias("region"), F.col("place").bitwiseAND((1 << POS_BITS) - 1).alias("pos"),
        "node", F.col("node").alias("root"))
    shared = _unresolved(places, None).join(sizes, "node")

    # Cells: sets with the nearest pivot they link with. Another round pays while
    # a fair part of the measured pairs links.
    cells, turn, found = None, 0, True
    while found:
        measured = _measure_pivots(shared, metric, percent, turn)
        new = measured.where(_linked(percent)).select("a", "b", "distance")
        cells = new if cells is None else cells.union(new)
        groups = components(cells)
        shared = _unresolved(shared, groups)
        found = new.count() * 10 > measured.count()
        turn += 1
    edges = [cells.select("a", "b")]
    cells = pinned(cells.groupBy("a").agg(F.min_by("b", F.struct("distance", "b")).alias("b"),
                                          F.min("distance").alias("distance")), "cells")

    # Cells of different components that meet in a region.
    extents = cells.groupBy(F.col("b").alias("cell")).agg(F.max("distance").alias("extent"))
    places = pinned(
        shared.join(cells.select(F.col("a").alias("node"), F.col("b").alias("cell")), "node", "left")
        .withColumn("cell", F.coalesce("cell", "node")).groupBy("region", "cell", "root")
        .agg(F.min("size").alias("low"), F.max("size").alias("high"), F.min("pos").alias("pos"))
        .join(extents, "cell", "left").withColumn("extent", F.coalesce("extent", F.lit(0.0))), "places")
    one, other = (places.select("region", *(F.col(c).alias(f"{c}_{x}") for c in places.columns if c != "region"))
                  for x in "ab")
    t = percent / 100
    meeting = (one.join(other, "region")
               .where((F.col("root_a") < F.col("root_b")) & (F.col("high_a") >= F.col("low_b") * t)
                      & (F.col("high_b") >= F.col("low_a") * t))
               .groupBy(F.col("cell_a").alias("a"), F.col("cell_b").alias("b"))
               .agg(F.count("*").alias("n"), F.min("low_a").alias("size_a"), F.min("low_b").alias("size_b"),
                    F.greatest(F.max("high_a"), F.max("high_b")).alias("high"),
                    F.max("pos_a").alias("pos_a"), F.max("pos_b").alias("pos_b"),
                    F.first("extent_a").alias("extent_a"), F.first("extent_b").alias("extent_b")))
    single = F.col("extent_a") + F.col("extent_b") == 0
    meeting = _near(meeting.where(single), percent).union(meeting.where(~single & _meet_enough(
        F.col("n"), F.least("size_a", "size_b"), F.col("high"), percent)))
    across = metric.measure(pinned(meeting.select("a", "b", "extent_a", "extent_b"), "meeting"), "across")
    edges.append(across.where(_linked(percent)).select("a", "b"))

    # Where only members may link, those of the smaller cell go to the other's pivot.
    apart = across.where(~_linked(percent) & ~single & (
        F.col("distance") <= radius + F.col("extent_a") + F.col("extent_b")))
    wide = F.col("extent_a") >= F.col("extent_b")
    apart = apart.select(F.when(wide, F.col("a")).otherwise(F.col("b")).alias("pivot"),
                         F.when(wide, F.col("b")).otherwise(F.col("a")).alias("cell"),
                         F.greatest("extent_a", "extent_b").alias("extent"), F.col("distance").alias("apart"))
    members = cells.select(F.col("b").alias("cell"), F.col("a").alias("node"), F.col("distance").alias("within"))
    members = pinned(members.union(apart.select("cell", "cell", F.lit(0.0))).union(
        apart.select("pivot", "pivot", F.lit(0.0))).distinct().join(sizes, "node"), "members")
    reach = pinned(apart.join(members, "cell").where(F.col("apart") - F.col("within") <= radius + F.col("extent"))
                   .select(F.col("node").alias("a"), F.col("pivot").alias("b"), "extent", "size").distinct(), "reach")
    if not reach.isEmpty():
        reach = metric.measure(reach, "reached")
        edges.append(reach.where(_linked(percent)).select("a", "b"))
        near = reach.where(~_linked(percent) & (F.col("distance") <= radius + F.col("extent")))
        last = _boundary(near, members, metric, percent)
        edges.append(metric.measure(last, "boundary-links").where(_linked(percent)).select("a", "b"))
    return components(reduce(DataFrame.union, edges))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents connected by links between near duplicates.

    Two documents link if they share ``percent`` per cent of all their shingles.
    Returns a row per input row: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest ``doc_id`` that links lead to, the own one included. A text of
    fewer words than a shingle has one shingle, all of it; a null text or one
    without words has none and links with nothing. Repeated rows and equal texts
    link at once. A row without an id takes part, but names no component unless
    all others lack one too. Other columns are ignored. Shingles are compared by
    64-bit hashes.
    """
    surveyed = pinned(survey(docs, words), "survey")
    points = surveyed.where("count is null").select("doc_id", "n_shingles", "node")
    groups = links(docs, surveyed, words, percent)
    placed = pinned(lookup(points.where("node is not null"), groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("root")), "placed")
    names = pinned(placed.groupBy("root").agg(F.min("doc_id").alias("component_id")), "names")
    return lookup(placed, names, "root").select("doc_id", "n_shingles", "component_id").union(
        points.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` of which one stays for each group of near duplicates:
    the one with the smallest id. Rows without an id stay."""
    gone = near_duplicates(docs, words, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(small(pinned(gone, "near-copies")), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near duplicates among all ``documents``."""
    return near_duplicates(table(spark, sf_dir, "documents"))
