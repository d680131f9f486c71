"""Mixing sources to target weights by Sainte-Lague apportionment.

Each source gets a target number of words. Blocks of equally many words are the
seats: they go one by one to the source with the highest quotient
``target / (2 * seats + 1)``, and within a source to its shards in the same way.
A shard then takes its quota as a run of words over its documents in a seeded
order, starting over when it comes to the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm.common import WORD, pinned, small, table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 16
SHARD_DOCS = 1000


def apportion(rows: DataFrame, group: list[str], key: str, votes: str, seats: str) -> DataFrame:
    """Add ``quota``: how many of its group's ``seats`` a row gets by ``votes``.

    Sainte-Lague: seats go to the highest quotients ``votes / (2k + 1)``, ties
    to the smaller ``key``. Most seats follow from rounding with a divisor that
    can't give away too many; only the rest, at most one for each row of the
    group, is ranked by quotient. Rows without votes get none.
    """
    all_rows = Window.partitionBy(*group)
    shared = (rows.withColumn("_votes", F.sum(votes).over(all_rows))
              .withColumn("_n", F.count_if(F.col(votes) > 0).over(all_rows))
              .withColumn("_share", F.when(F.col(votes) > 0, F.col(votes) / F.col("_votes")).otherwise(0.0)))
    sure = F.floor(F.col("_share") * F.greatest(F.lit(0.0), F.col(seats) - F.col("_n") / 2 - 1e-6) + 0.5)
    most = F.ceil(F.col("_share") * (F.col("_n") + 1)).cast("int") + 1
    start = shared.withColumn("_sure", F.when(F.col("_share") > 0, sure).otherwise(0).cast("long"))
    start = start.withColumn("_left", F.col(seats) - F.sum("_sure").over(all_rows))
    by_quotient = Window.partitionBy(*group).orderBy(F.desc("_quotient"), key, "_more")
    more = (start.where("_share > 0 and _left > 0")
            .select(*group, key, "_left", "_sure", "_share", F.explode(F.sequence(F.lit(0), most)).alias("_more"))
            .withColumn("_quotient", F.col("_share") / (2 * (F.col("_sure") + F.col("_more")) + 1))
            .withColumn("_rank", F.row_number().over(by_quotient))
            .where("_rank <= _left").groupBy(*group, key).agg(F.count("*").alias("_extra")))
    return (start.join(more, [*group, key], "left")
            .withColumn("quota", F.col("_sure") + F.coalesce("_extra", F.lit(0)))
            .drop("_votes", "_n", "_share", "_sure", "_left", "_extra"))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to the table of sources (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes by them. A target stops at ``max_repeats`` times the
    source's size, and the others share what is over by their weights. The
    table has a row per source, so windows over all of it are small.
    """
    listed = Window.partitionBy(F.lit(1)).orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy(F.lit(1))
    fullest = everything.orderBy("_ratio", "source_no")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    after = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = (sources.withColumn("source_no", F.row_number().over(listed))
              .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("source_no") - 1) % len(weights) + 1).cast("double"))
              .withColumn("_cap", max_repeats * F.col("source_size").cast("double"))
              .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
              .withColumn("_level", (F.sum("source_size").over(everything)
                                     - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                          / F.sum("_weight").over(after))
              .withColumn("_full", F.col("_ratio") <= F.col("_level")))
    level = F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything)
    return (filled.withColumn("target", F.when(F.col("_full"), F.col("_cap")).otherwise(F.col("_weight") * level))
            .drop("_weight", "_cap", "_ratio", "_level", "_full"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS, shard_docs: int = SHARD_DOCS, seed: int = 0) -> DataFrame:
    """How many words the mix takes of every document.

    Returns a row per row of ``docs`` (``doc_id``, ``text``, ``source``):
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of the
    source), ``taken`` (words taken, repeats counted, at most ``max_repeats``
    times the size). A null text has no words, and nothing is taken of it; a
    null source is a source of its own; repeated rows count each time. The
    result depends on the rows and the seed alone. A source is dealt to shards
    of about ``shard_docs`` documents, so a large one runs in many tasks.
    """
    sized = pinned(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    targets = (source_targets(sources, weights, max_repeats)
               .withColumn("_blocks", F.round(F.sum("target").over(Window.partitionBy(F.lit(1))) / block_words)
                           .cast("long"))
               .withColumn("_all", F.lit(1)))
    quotas = pinned(apportion(targets, ["_all"], "source_no", "target", "_blocks"), "source-quotas")

    each = small(quotas.select(F.col("source").alias("_source"), "source_no", "source_size", "target",
                               F.col("quota").alias("_seats"),
                               F.ceil(F.col("_docs") / shard_docs).alias("_shards")))
    placed = (sized.join(each, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id"))
              .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), F.col("_shards"))))
    shards = placed.groupBy("source_no", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("_seats").alias("_seats"))
    shard_quotas = small(pinned(
        apportion(shards, ["source_no"], "shard", "shard_size", "_seats")
        .select("source_no", "shard", "shard_size",
                F.least(F.col("quota") * block_words, max_repeats * F.col("shard_size")).alias("_words")),
        "shard-quotas"))

    run = Window.partitionBy("source_no", "shard").orderBy("_order", "doc_id", "size")
    start = F.sum("size").over(run.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rest = F.expr("_words % greatest(shard_size, 1L)")
    full = F.expr("_words div greatest(shard_size, 1L)")
    return (placed.join(shard_quotas, ["source_no", "shard"])
            .withColumn("_start", start)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * full
                     + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_start")))).alias("taken")))


def remixed(docs: DataFrame, **params) -> DataFrame:
    """``docs`` as the mix takes them, in whole documents: a row comes as often
    as its text fits into the words taken of it, rounded, so possibly never.
    Rows without an id are told apart by source and text. Rows without words are
    not part of a mix."""
    # Hashes skip nulls, so the second field leaves the order of rows with an id as it is.
    key = F.struct(F.col("doc_id").alias("id"),
                   F.when(F.col("doc_id").isNull(), F.xxhash64("source", "text")).alias("hash"))
    taken = mix(docs.select(key.alias("doc_id"), "source", "text"), **params).where("size > 0").groupBy("doc_id").agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times")).where("_times > 0")
    taken = pinned(taken.select(F.col("doc_id.id").alias("_id"), F.col("doc_id.hash").alias("_hash"), "_times"),
                   "repeats")
    # One row per document is never a small table, so both sides are shuffled.
    return (docs.withColumn("_key", key)
            .join(taken.hint("merge"), F.col("_key.id").eqNullSafe(F.col("_id"))
                  & F.col("_key.hash").eqNullSafe(F.col("_hash")))
            .withColumn("_again", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*docs.columns))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all ``documents`` with weights 5, 2 and 1 in turn."""
    return mix(table(spark, sf_dir, "documents"))
