"""Turn raw lines into a labelled table, and report what was rejected.

Every function takes a DataFrame with at least ``value`` (the raw line) and
returns a DataFrame; nothing is collected. ``annotate_lines`` computes the
token split, class token, label, reject reason and parsed numbers once, as
native expressions, and the other operators project from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.functions import lines as L


class InvalidLineError(ValueError):
    """Raised in strict mode when the input holds a line the loader rejects."""


class EmptyInputError(ValueError):
    """Raised where the number of features is to be found and no line has any."""


def annotate_lines(df: DataFrame, width: int = L.DEFAULT_WIDTH,
                   zero_class: str = L.DEFAULT_ZERO_CLASS) -> DataFrame:
    """Add ``_toks, class_token, label, reason, features`` to every line.

    ``reason`` is null for a valid line; ``features`` is set only then. A null
    line is blank.
    """
    if width < 1:
        raise ValueError(f"width must be positive, got {width}")
    toks, stripped = F.col("_toks"), L.strip_trailing_commas(F.col("value"))
    return (
        df.select("*", L.once(F.split(stripped, ",", -1)).alias("_toks"))
        .select("*", L.once(L.numbers(stripped, toks, width)).alias("features"))
        .select(*df.columns, "_toks", L.once(L.if_finite(F.col("features"))).alias("features"))
        .withColumn("reason", L.reject_reason(F.col("value"), stripped, toks, F.col("features"), width))
        .withColumn("class_token", F.when(~L.is_blank(F.col("value")), L.class_token(toks)))
        .withColumn("label", L.encode_label(F.col("class_token"), zero_class))
    )


def valid_lines(df: DataFrame, width: int = L.DEFAULT_WIDTH,
                zero_class: str = L.DEFAULT_ZERO_CLASS,
                keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Valid lines only: ``*keep, label, features`` (array<double>)."""
    ann = annotate_lines(df, width, zero_class)
    return ann.where(F.col("reason").isNull()).select(*keep, "label", "features")


def rejected_lines(df: DataFrame, width: int = L.DEFAULT_WIDTH,
                   keep: tuple[str, ...] = ("line_id", "file_name", "line_no")) -> DataFrame:
    """Rejected lines with the first reason that applies and the raw value."""
    ann = annotate_lines(df, width)
    return ann.where(F.col("reason").isNotNull()).select(*keep, "reason", "value")


def parse_lines(df: DataFrame, width: int = L.DEFAULT_WIDTH,
                zero_class: str = L.DEFAULT_ZERO_CLASS, mode: str = "permissive",
                keep: tuple[str, ...] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """Split lines into (valid, rejected).

    ``mode='strict'`` checks for a rejected line first and raises
    ``InvalidLineError`` naming it; ``mode='permissive'`` returns the rejects
    for quarantine.
    """
    if mode not in ("strict", "permissive"):
        raise ValueError(f"mode must be 'strict' or 'permissive', got {mode!r}")
    ann = annotate_lines(df, width, zero_class)
    valid = ann.where(F.col("reason").isNull()).select(*keep, "label", "features")
    bad_keep = tuple(c for c in ("line_id", "file_name", "line_no") if c in df.columns)
    bad = ann.where(F.col("reason").isNotNull()).select(*bad_keep, "reason", "value")
    if mode == "strict":
        first = bad.limit(1).collect()
        if first:
            raise InvalidLineError(f"invalid line: {first[0].asDict()}")
    return valid, bad


def reject_summary_by_delivery(df: DataFrame, width: int = L.DEFAULT_WIDTH) -> DataFrame:
    """Per (file_name, arrived_at): lines read, accepted, rejected per reason."""
    ann = annotate_lines(df, width)
    r = F.col("reason")

    def n(reason: str) -> Column:
        return F.count(F.when(r == F.lit(reason), 1)).cast("bigint")

    return ann.groupBy("file_name", "arrived_at").agg(
        F.first("sensor_id").alias("sensor_id"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count(F.when(r.isNull(), 1)).cast("bigint").alias("n_valid"),
        n("blank").alias("n_blank"),
        n("width").alias("n_width"),
        n("not_numeric").alias("n_not_numeric"),
        n("not_finite").alias("n_not_finite"),
    )


def infer_width(df: DataFrame) -> DataFrame:
    """Most common feature-token count over non-blank lines (ties: smaller).

    The per-line counts are aggregated with a map-side combine, so only one
    row per distinct count reaches the final single-row step.
    """
    counts = (
        df.where(~L.is_blank(F.col("value")))
        .select(L.n_feature_tokens(L.tokens(F.col("value"))).cast("int").alias("width"))
        .groupBy("width").agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.max_by(F.struct("width", "n"), F.struct(F.col("n"), -F.col("width")))
    return counts.agg(best.alias("b"), F.sum("n").alias("total")).select(
        F.col("b.width").alias("width"),
        F.col("b.n").cast("bigint").alias("n_lines"),
        (F.col("total") - F.col("b.n")).cast("bigint").alias("n_other"),
    )


def common_width(df: DataFrame) -> int:
    """The most common number of features, for a table that has lines."""
    width = infer_width(df).first()["width"]
    if width is None:
        raise EmptyInputError("the input holds no lines, or blank ones only; give the width to accept that")
    return int(width)


def feature_long_form(valid: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per valid line and position: ``key, pos, value``."""
    return valid.select(key, F.posexplode("features").alias("pos", "value")).select(
        key, F.col("pos").cast("int").alias("pos"), "value")


def class_labels(df: DataFrame, zero_class: str = L.DEFAULT_ZERO_CLASS) -> DataFrame:
    """``line_id, class_token, label`` for every non-blank line."""
    return (
        df.where(~L.is_blank(F.col("value")))
        .withColumn("class_token", L.class_token(L.tokens(F.col("value"))))
        .select("line_id", "class_token", L.encode_label(F.col("class_token"), zero_class)
                .alias("label"))
    )


def class_token_inventory(df: DataFrame, width: int = L.DEFAULT_WIDTH,
                          zero_class: str = L.DEFAULT_ZERO_CLASS) -> DataFrame:
    ann = annotate_lines(df, width, zero_class).where(F.col("class_token").isNotNull())
    return ann.groupBy("class_token").agg(
        F.first("label").alias("label"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).cast("bigint").alias("n_valid"),
    )

