"""Multi-party dialogues rendered once from the view of every participant.

For each speaker the dialogue becomes a training text in which this speaker is
the assistant, everyone else a named user, and the mask covers only what this
speaker says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.common import table

#: Turns whose places are summed up together; has no effect on the result.
BLOCK = 256
#: Speakers who set the scene and aren't participants.
NARRATORS = ("system",)


def perspectives(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", speaker: str = "role",
                 text: str = "text", narrators: tuple[str, ...] = NARRATORS) -> DataFrame:
    """Render each dialogue once for every participant.

    Returns ``conv``, ``part``, ``assistant`` (the speaker it is rendered for),
    ``n_turns``, ``n_assistant_turns``, ``text`` and ``mask``: an array of
    ``start``, ``length`` in characters of ``text`` that the assistant speaks.
    Each turn reads ``<|role name|>``, a line feed, its text and ``<|end|>``,
    with the role ``assistant``, ``user`` or that of a narrator.

    Every text holds the whole dialogue, however long (``part`` 0). Turns are
    ordered by number, then speaker, then text. A repeated row counts once. A
    null speaker is called ``unknown``, a null text is empty. A row without a
    turn number has no place among the others and forms a part of its own (null
    ``part``); rows without a dialogue id do so too. Narrators alone make no
    text. Other columns are ignored.
    """
    placed = F.col(conv).isNotNull() & F.col(turn).isNotNull()
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = (turns
             .select(F.col(conv).alias("conv"), F.when(placed, F.lit(0).cast("long")).alias("part"),
                     said.alias("said"))
             .withColumn("alone", F.when(F.col("part").isNull(), F.col("said")))
             .groupBy("conv", "part", "alone").agg(F.array_sort(F.collect_set("said")).alias("said")))
    named = F.array_distinct(F.transform("said", lambda t: t["speaker"]))
    views = parts.select("conv", "part", "said",
                         F.explode(F.array_except(named, F.array(*map(F.lit, narrators)))).alias("assistant"))

    def role(t):
        return (F.when(t["speaker"] == F.col("assistant"), F.lit("assistant"))
                .when(t["speaker"].isin(*narrators), t["speaker"]).otherwise(F.lit("user")))

    heads = F.transform("said", lambda t: F.struct(
        F.concat(F.lit("<|"), role(t), F.lit(" "), t["speaker"], F.lit("|>\n")).alias("head"),
        F.concat(t["text"], F.lit("<|end|>\n")).alias("body"),
        (t["speaker"] == F.col("assistant")).alias("spoken")))
    # The offset of a turn is the sum of the lengths before it. Every step copies
    # the spans found so far, so they are gathered by blocks of turns first.
    start = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start:int,length:int>>").alias("spans"))
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("turns") - 1) / BLOCK).cast("int")),
        lambda i: F.aggregate(F.slice("turns", i * BLOCK + 1, BLOCK), start, lambda a, t: F.struct(
            (a["at"] + F.length(t["head"]) + F.length(t["body"])).alias("at"),
            F.when(t["spoken"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))))
            .otherwise(a["spans"]).alias("spans"))))
    spans = F.aggregate(blocks, start, lambda a, b: F.struct(
        (a["at"] + b["at"]).alias("at"),
        F.concat(a["spans"], F.transform(b["spans"], lambda s: F.struct(
            (a["at"] + s["start"]).alias("start"), s["length"].alias("length")))).alias("spans")), lambda a: a["spans"])
    return (views.withColumn("turns", heads)
            .select(F.col("conv").alias(conv), "part", "assistant", F.size("turns").alias("n_turns"),
                    F.size(F.filter("turns", lambda t: t["spoken"])).alias("n_assistant_turns"),
                    F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
                    spans.alias("mask")))


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``conversations`` from the view of each of their participants."""
    return perspectives(table(spark, sf_dir, "conversations"))
