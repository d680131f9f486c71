"""Comparing two scores on the same rows: difference of their AUCs with an interval.

A row's placement under a score is the share of rows of the other label that it
is ranked right against, ties counting half. The AUC is the mean placement of
either label's rows, and how placements vary tells how far the difference of two
AUCs would move if other rows had been drawn. So one pass over the ranked scores
replaces drawing the rows again and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.operators.curves import cumulative_counts
from sieve.operators.sinks import set_aside

PAIR = ["detector_a", "detector_b"]
#: Half the width of a 95% interval, in standard deviations.
WIDTH_95 = 1.959964


def paired_scores(verdicts: DataFrame) -> DataFrame:
    """Counts of lines by both scores, for each two detectors and label.

    A line counts for a pair if both have a verdict on it with the same label, 0.0
    or 1.0. ``verdicts`` has one row per line and detector."""
    known = verdicts.where(F.col("label").isin(0.0, 1.0) & F.col("score").isNotNull()).select(
        "line_id", "detector", "score", "label")
    a, b = (known.select("line_id", "label", F.col("detector").alias(f"detector_{s}"), F.col("score").alias(f"score_{s}"))
            for s in "ab")
    return a.join(b, ["line_id", "label"]).where("detector_a < detector_b").groupBy(
        *PAIR, "label", "score_a", "score_b").agg(F.count("*").alias("n"))


def compare_pairs(verdicts: DataFrame) -> DataFrame:
    """Per pair of detectors: ``n_pos``, ``n_neg``, ``auc_a``, ``auc_b``,
    ``difference`` and its 95% interval ``low`` to ``high``.

    Pairs without common lines of both labels are left out."""
    joint = set_aside(paired_scores(verdicts), "paired-scores")
    positive = F.col("label") == 1.0
    sides = joint.select(*PAIR, "label", "n", F.explode(F.array(*(
        F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab"))).alias("own"))
    counts = sides.groupBy(*PAIR, "own.side", "own.score").agg(
        F.sum(F.when(positive, F.col("n")).otherwise(0)).alias("pos"),
        F.sum(F.when(positive, 0).otherwise(F.col("n"))).alias("neg"))
    ranked = set_aside(cumulative_counts(counts, [*PAIR, "side"]).where("P > 0 and N > 0").select(
        *PAIR, "side", "score", F.expr("(N - fp + neg / 2) / N").alias("if_pos"),
        F.expr("(tp - pos / 2) / P").alias("if_neg")), "placements")
    placed = joint
    for s in "ab":
        own = ranked.where(F.col("side") == s).select(
            *PAIR, F.col("score").alias(f"score_{s}"), F.struct("if_pos", "if_neg").alias(f"place_{s}"))
        placed = placed.join(own, [*PAIR, f"score_{s}"])
    for s in "ab":
        placed = placed.withColumn(s, F.when(positive, F.col(f"place_{s}.if_pos")).otherwise(F.col(f"place_{s}.if_neg")))
    by_label = placed.withColumn("d", F.col("a") - F.col("b")).groupBy(*PAIR, "label").agg(
        F.sum("n").alias("n"), *(F.expr(f"sum(n * {x}) / sum(n)").alias(x) for x in "abd"),
        F.expr("sum(n * d * d)").alias("squares"))
    # How the mean placement of this label's rows would vary with other rows.
    spread = F.greatest(F.lit(0.0), F.expr("(squares - n * d * d) / greatest(n - 1, 1) / n"))
    found = by_label.withColumn("spread", spread).groupBy(*PAIR).agg(
        *(F.max(F.when(positive, F.col(c))).alias(name) for c, name in (("n", "n_pos"), ("a", "auc_a"), ("b", "auc_b"))),
        F.max(F.when(~positive, F.col("n"))).alias("n_neg"), (WIDTH_95 * F.sqrt(F.sum("spread"))).alias("half"))
    difference = F.col("auc_a") - F.col("auc_b")
    return found.select(*PAIR, "n_pos", "n_neg", "auc_a", "auc_b", difference.alias("difference"),
                        (difference - F.col("half")).alias("low"), (difference + F.col("half")).alias("high"))
