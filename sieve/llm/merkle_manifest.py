"""A manifest of a corpus that proves every document's content and place.

The documents of a source are the leaves of a hash tree, and the roots of all
sources are the leaves of one more. Whoever knows the last root can check any
document by hashing it together with its siblings on the way up.

Each aligned block of 256 nodes keeps a level of its tree as one string of hex
digests. Substrings of fixed width hash to the parents, those beside a node are
its siblings, and the blocks' own roots are the nodes of the next step, which
has a 256th of the rows. Then the siblings are handed down the same steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.functions.lines import once
from sieve.llm.common import pinned, small

FANOUT = 16
#: Nodes of a block: two levels of the tree.
BLOCK = FANOUT ** 2
#: Characters of a digest.
HEX = 64

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf(*values: Column) -> Column:
    """The digest of a row: of each value its length in bytes, a colon and the
    value, or ``-`` for null, so that no two rows are written alike."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def fold(node: Column, proof: Column) -> Column:
    """The root that ``node`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, node, lambda own, beside: digest(F.concat(beside["left"], own, beside["right"])))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings, from the leaf's level to the root, left to right."""
    return digest(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""))


def _ranked(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Number the rows of every ``tree`` from 0; also the largest tree's size.

    Rows are dealt out by range, so a large tree lies in many partitions; what
    each adds to the ranks comes from a table with a row per tree and partition.
    """
    by = ["tree", *order]
    stored = pinned(
        rows.repartitionByRange(*by).sortWithinPartitions(*by)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pinned(
        stored.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("place").alias("first")).select(
            "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("n").over(tree).alias("size")), "tree-parts")
    nodes = stored.join(small(parts), ["tree", "part"]).select(
        "tree", "size", (F.col("place") + F.col("shift")).alias("rank"), "hash", "row")
    return nodes, parts.agg(F.max("size")).first()[0] or 0


def _rise(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every step, and the root of each tree as ``tree, hash``."""
    steps = []
    while True:
        found = [c for c in ("rank", "hash", "row") if c in nodes.columns]
        blocks = nodes.groupBy("tree", "size", F.expr(f"rank div {BLOCK}").alias("block")).agg(
            F.array_sort(F.collect_list(F.struct(*found))).alias("nodes"))
        runs = F.sequence(F.lit(0), F.expr(f"(size(nodes) - 1) div {FANOUT}"))
        width = FANOUT * HEX
        steps.append(pinned(
            blocks.select("*", once(F.array_join("nodes.hash", "")).alias("level0")).select("*", F.array_join(
                F.transform(runs, lambda i: digest(F.substr("level0", i * width + 1, F.lit(width)))), "")
                .alias("level1")), "tree-blocks"))
        root = (F.when(F.col("size") == 1, F.col("level0")).when(F.col("size") <= FANOUT, F.col("level1"))
                .otherwise(digest(F.col("level1"))))
        nodes = steps[-1].select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), root.alias("hash"))
        if largest <= BLOCK:
            return steps, nodes.select("tree", "hash")
        largest = -(-largest // BLOCK)


def _beside(level: str, place: Column) -> Column:
    """The siblings of the node at ``place`` in a level's string."""
    at = place % FANOUT
    return F.struct(F.substr(level, (place - at) * HEX + 1, at * HEX).alias("left"),
                    F.substr(level, (place + 1) * HEX + 1, (FANOUT - 1 - at) * HEX).alias("right"))


def _descend(steps: list[DataFrame], tops: DataFrame, *keep: str) -> DataFrame:
    """Hand ``proof`` and the columns ``keep`` of each tree down to its leaves.

    ``tops`` has a row per tree; returns ``row``, ``hash``, ``proof`` and ``keep``.
    """
    levels = F.when(F.col("size") == 1, 0).when(F.col("size") <= FANOUT, 1).otherwise(2)
    tops = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(steps):
        nodes = blocks.join(tops, ["tree", "block"]).select(
            "tree", "size", "level0", "level1", "proof", *keep, F.posexplode("nodes").alias("place", "node"))
        own = F.array(_beside("level0", F.col("place")), _beside("level1", F.expr(f"int(place div {FANOUT})")))
        tops = nodes.select(
            "tree", F.col("node.rank").alias("block"), F.concat(F.slice(own, 1, levels), "proof").alias("proof"), *keep,
            *(["node.hash", "node.row"] if blocks is steps[0] else []))
    return tops


def manifest(leaves: DataFrame, source: str = "source", id_col: str = "doc_id", leaf_col: str = "leaf") -> DataFrame:
    """Add ``subroot`` (of the row's source), ``root`` and ``proof`` to every row.

    ``leaf_col`` holds the rows' digests, for instance by ``leaf``. The rows of a
    source are ordered by ``id_col``, nulls first, then by digest; sources by
    their bytes, null first. Every 16 nodes beside each other, or the fewer last
    ones, have one parent. ``proof`` lists the siblings ``left`` and ``right`` of
    the row's node on each level, the lowest first; ``fold`` leads from a digest
    to the root. Repeated rows are leaves of their own. An empty table has an
    empty manifest. Columns of map type can't be carried along.
    """
    # A null source comes before all others, an empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(leaf_col).alias("hash"), F.struct(*leaves.columns).alias("row"))
    steps, subroots = _rise(*_ranked(rows, f"row.{id_col}", "hash"))
    upper, roots = _rise(*_ranked(
        subroots.select(F.lit("").alias("tree"), "hash", F.struct("tree").alias("row")), "row.tree"))
    none = F.array().cast("array<struct<left: string, right: string>>")
    sources = _descend(upper, roots.select("tree", F.col("hash").alias("root"), none.alias("proof")), "root")
    tops = sources.select("row.tree", F.col("hash").alias("subroot"), "root", "proof")
    return _descend(steps, tops, "subroot", "root").select("row.*", "subroot", "root", "proof")
