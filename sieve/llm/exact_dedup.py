"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. The blocks that occur
more than once are sorted and numbered, so equal blocks, and only those, share
an integer name. Adjacent names are then paired and the pairs numbered in the
same way, until one name is left of each document. Two texts are equal exactly
if they have as many blocks and the same last name: names come from comparing
whole blocks, so no hash can collide. A document that holds a block (or a pair)
found nowhere else equals no other one and needs no further names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.common import pinned, small, table

BLOCK_BYTES = 4096


def _blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """A row per block: ``row`` of its document, ``pos``, ``block``; the first
    one also has the document's id and digest."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.octet_length("bytes")), F.lit(block_bytes))
    return (docs
            .select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                    F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("bytes"))
            .select("row", "id", F.sha2("bytes", 256).alias("text_sha256"),
                    F.posexplode(F.transform(starts, lambda s: F.substring("bytes", s, F.lit(block_bytes))))
                    .alias("pos", "block"))
            .withColumn("id", F.when(F.col("pos") == 0, F.col("id")))
            .withColumn("text_sha256", F.when(F.col("pos") == 0, F.col("text_sha256"))))


def _names(rows: DataFrame, keys: list[str], step: str) -> DataFrame:
    """Number the keys that occur more than once, in their sort order within each
    partition; equal keys share a partition, so a number stands for one key."""
    repeated = rows.groupBy(*keys).count().where("count > 1").select(*keys)
    return pinned(repeated.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id()), step)


def _fully_named(named: DataFrame, step: str) -> DataFrame:
    """The documents all of whose parts have names, with these in order."""
    return pinned(
        named.groupBy("row").agg(
            F.max("id").alias("id"), F.max("blocks").alias("blocks"),
            (F.count("name") == F.count("*")).alias("whole"),
            F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("names"))
        .where("whole").select("row", "id", "blocks", F.col("names.name").alias("names")), step)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents with identical text; of each group the row with the
    largest id stays.

    Returns a row per input row: ``id_col``, ``keep_id`` (the id of the row
    that stays), ``group_size``, ``kept``, ``text_sha256``. A null text counts
    as empty. Repeated rows are copies like any others: exactly one row of a
    group is kept. A row without an id is kept only where its group has no id
    at all. Other columns are ignored; an empty table gives an empty result.
    """
    names = _names(_blocks(docs, id_col, text_col, block_bytes).select("block"), ["block"], "block-names")
    named = pinned(_blocks(docs, id_col, text_col, block_bytes).join(names, "block", "left")
                   .select("row", "pos", "id", "text_sha256", "name"), "named-blocks")
    level = _fully_named(named.withColumn("blocks", F.col("pos") + 1), "names-0")
    done = level.where("size(names) = 1")
    parts = level.agg(F.max(F.size("names"))).first()[0] or 0
    while parts > 1:
        pairs = (level.where("size(names) > 1")
                 .select("row", "id", "blocks", "names",
                         F.posexplode(F.expr("sequence(0, size(names) - 1, 2)")).alias("pos", "at"))
                 .select("row", "id", "blocks", "pos", F.expr("names[at]").alias("left"),
                         F.expr("coalesce(get(names, at + 1), -1L)").alias("right")))
        names = _names(pairs, ["left", "right"], "pair-names")
        level = _fully_named(pairs.join(names, ["left", "right"], "left"), "names")
        done = done.unionByName(level.where("size(names) = 1"))
        parts = (parts + 1) // 2

    same = done.select("row", "id", "blocks", F.col("names")[0].alias("name"))
    groups = pinned(
        same.groupBy("blocks", "name").agg(
            F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")), "groups")
    copies = same.join(groups, ["blocks", "name"]).select(
        "row", F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"))
    grouped = F.col("group_size").isNotNull()
    return (named.where("pos = 0").join(copies, "row", "left")
            .select(F.col("id").alias(id_col),
                    F.when(grouped, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce("kept", F.lit(True)).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text a row with a larger id repeats.

    Rows that share both id and text are one document and come out once; rows
    without an id can't be told apart from others and stay.
    """
    groups = pinned(duplicate_groups(docs, id_col, text_col), "duplicates")
    fate = groups.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        F.count("*").alias("_rows"), F.count_if("kept").alias("_kept"), F.min("text_sha256").alias("_a"),
        F.max("text_sha256").alias("_b")).where("_rows > _kept or _rows > 1")
    fate = pinned(fate, "fates")
    gone = small(pinned(fate.where("_rows = 1").select("_id"), "gone"))
    out = docs.join(gone, docs[id_col] == gone["_id"], "left_anti")
    repeated = fate.where("_rows > 1").select("_id")
    if repeated.isEmpty():
        return out
    single = out.join(repeated, out[id_col] == repeated["_id"], "left_anti")
    kept = groups.where("kept").select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha"))
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    again = (out.join(repeated, out[id_col] == repeated["_id"], "left_semi").withColumn("_sha", digest)
             .dropDuplicates([id_col, "_sha"]))
    again = again.join(kept, (again[id_col] == kept["_id"]) & (again["_sha"] == kept["_sha"]), "left_semi")
    return single.unionByName(again.drop("_sha"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies among all rows of ``documents``."""
    return duplicate_groups(table(spark, sf_dir, "documents"))


#: The same groups by comparing whole texts, for DuckDB.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
