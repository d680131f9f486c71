"""From raw documents to packed training sequences.

Each stage takes what the one before kept and stores its own result: documents
that the quality rules reject go, of equal texts and of near duplicates one
stays, the sources are mixed to their target weights, and what the mix takes is
packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sieve.llm import exact_dedup, jaccard_join, mixing, packing, token_quality
from sieve.llm.common import pinned, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the word rules or their script's token band."""
    return token_quality.good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the one with the smallest id."""
    return jaccard_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return mixing.remixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1024."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next
    stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = pinned(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
