"""Exact and binned ROC / F-measure curves, AUC and threshold choice.

Conventions: label 1.0 is the positive class, label 0.0 the negative. For a
threshold ``t``, ``TP(t)`` and ``FP(t)`` count positives and negatives with
``score >= t``; ``P`` and ``N`` count all positives and negatives of the
group. One curve point per distinct score.

Scale design. A curve is a running sum over scores in falling order. A plain
``Window.partitionBy(group).orderBy(desc(score))`` would put every distinct
score of a group into one task, so instead:

1. rows are reduced to one row per (group, score) with positive and negative
   counts (a map-side combined aggregate; hot scores collapse early);
2. that table is range-partitioned on (group, score desc), so each task
   holds a contiguous slice of the order;
3. running sums are taken within each slice and stored below the checkpoint
   folder, so that everything read from a curve shares them; the totals of
   earlier slices (a table of at most ``groups + slices`` rows) are added back.

The approximate variants thin the exact curve to a bounded number of points.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.session import checkpoint_root, scratch_path

SCORE = "score"
LABEL = "label"

#: A table of at most this many rows may be sent to every executor.
SMALL_ROWS = 200_000


def score_label_counts(df: DataFrame, group_cols: list[str], score: str = SCORE,
                       label: str = LABEL) -> DataFrame:
    """One row per (group, distinct score): ``pos`` and ``neg`` counts.

    Rows with a null score or label, or a label other than 0.0/1.0, are ignored.
    """
    lab = F.col(label)
    clean = df.where(F.col(score).isNotNull() & lab.isin(0.0, 1.0))
    return clean.groupBy(*group_cols, F.col(score).alias(SCORE)).agg(
        F.count(F.when(lab == 1.0, 1)).cast("bigint").alias("pos"),
        F.count(F.when(lab == 0.0, 1)).cast("bigint").alias("neg"),
    )


def _slice_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _running(df: DataFrame, group_cols: list[str], extra: list[str]) -> DataFrame:
    """Running sums of pos/neg in falling score order within each partition
    of ``group_cols + extra``, with group totals."""
    within = (Window.partitionBy(*group_cols, *extra).orderBy(F.desc(SCORE))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df.withColumn("_lp", F.sum("pos").over(within))
            .withColumn("_ln", F.sum("neg").over(within)))


def cumulative_counts(counts: DataFrame, group_cols: list[str],
                      n_slices: int | None = None) -> DataFrame:
    """Add ``tp, fp`` (running sums in falling score order) and ``P, N``.

    ``counts`` has one row per (group, score) with ``pos`` and ``neg``. It is
    cut into range slices as the module describes, so no task holds more than
    one slice.
    """
    spark = counts.sparkSession
    path = scratch_path(spark, "curve")
    kept = counts.persist(StorageLevel.MEMORY_AND_DISK)
    n = n_slices or _slice_count(counts)
    g = [F.col(c) for c in group_cols]
    # the range partitioner samples the kept counts in a separate job; the stored
    # sums no longer need the counts
    try:
        ranged = kept.repartitionByRange(n, *g, F.desc(SCORE)).withColumn("_slice", F.spark_partition_id())
        summed = _running(ranged, group_cols, ["_slice"])
        summed.write.parquet(path)
    finally:
        kept.unpersist()
    local = spark.read.schema(summed.schema).parquet(path)

    # running sums never fall, so a slice's largest are its totals
    totals = local.groupBy(*group_cols, "_slice").agg(
        F.max("_lp").alias("_sp"), F.max("_ln").alias("_sn"))
    earlier = (Window.partitionBy(*group_cols).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols, "_slice",
        F.coalesce(F.sum("_sp").over(earlier), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_sn").over(earlier), F.lit(0)).alias("_on"),
        F.sum("_sp").over(whole).alias("P"),
        F.sum("_sn").over(whole).alias("N"),
    ).checkpoint()
    small = offsets.count() <= SMALL_ROWS
    joined = local.join(F.broadcast(offsets) if small else offsets, [*group_cols, "_slice"])
    return joined.select(
        *group_cols, SCORE, "pos", "neg",
        (F.col("_op") + F.col("_lp")).cast("bigint").alias("tp"),
        (F.col("_on") + F.col("_ln")).cast("bigint").alias("fp"),
        F.col("P").cast("bigint").alias("P"),
        F.col("N").cast("bigint").alias("N"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def curve_points(df: DataFrame, group_cols: list[str], score: str = SCORE,
                 label: str = LABEL) -> DataFrame:
    """Exact curve: group, threshold, tp, fp, pos, neg, P, N, fpr, tpr,
    precision, recall, f_measure."""
    cum = cumulative_counts(score_label_counts(df, group_cols, score, label), group_cols)
    return cum.select(
        *group_cols, F.col(SCORE).alias("threshold"), "tp", "fp", "pos", "neg", "P", "N",
        _ratio(F.col("fp"), F.col("N")).alias("fpr"),
        _ratio(F.col("tp"), F.col("P")).alias("tpr"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("P")).alias("recall"),
        F.when(F.col("tp") == 0, F.lit(0.0))
        .otherwise(2.0 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("P")))
        .alias("f_measure"),
    )


def roc_curve(df: DataFrame, group_cols: list[str], score: str = SCORE,
              label: str = LABEL) -> DataFrame:
    return curve_points(df, group_cols, score, label).select(
        *group_cols, "threshold", "fpr", "tpr")


def f_measure_curve(df: DataFrame, group_cols: list[str], score: str = SCORE,
                    label: str = LABEL) -> DataFrame:
    return curve_points(df, group_cols, score, label).select(
        *group_cols, "threshold", "precision", "recall", "f_measure")


def auc_from_points(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """Trapezoid area from (0, 0) over points in falling threshold order.

    With per-score counts the trapezoid of point i is
    ``neg_i / N * (2 tp_i - pos_i) / (2 P)``, so the area is one aggregate:
    no ordering or lag is needed once ``tp`` is known.
    """
    agg = points.groupBy(*group_cols).agg(
        F.first("P").alias("n_pos"), F.first("N").alias("n_neg"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_area"),
    )
    return agg.select(
        *group_cols, F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_area") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def area_under_roc(df: DataFrame, group_cols: list[str], score: str = SCORE,
                   label: str = LABEL) -> DataFrame:
    """Exact AUC per group with ``n_pos`` and ``n_neg`` (null AUC if either is 0)."""
    return auc_from_points(curve_points(df, group_cols, score, label), group_cols)


def best_threshold(curve: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: the highest threshold reaching the maximum F1, the maximum,
    and how many thresholds reach it."""
    # thresholds of equal F1 are combined first, so the curve is read once and not joined
    tied = curve.groupBy(*group_cols, "f_measure").agg(
        F.max("threshold").alias("threshold"), F.count(F.lit(1)).cast("bigint").alias("n"))
    return tied.groupBy(*group_cols).agg(F.max(F.struct("f_measure", "threshold", "n")).alias("best")).select(
        *group_cols, "best.threshold", F.col("best.f_measure").alias("max_f_measure"),
        F.col("best.n").alias("n_at_max"))


def max_f_rows(curve: DataFrame, group_cols: list[str]) -> DataFrame:
    """Every curve point whose F1 equals its group's maximum exactly.

    The maxima, one row per group, are stored first. Up to ``SMALL_ROWS`` of them
    are sent to every executor, so the curve stays where it is.
    """
    checkpoint_root(curve.sparkSession)
    mx = curve.groupBy(*group_cols).agg(F.max("f_measure").alias("_mx")).checkpoint()
    return (curve.join(F.broadcast(mx) if mx.count() <= SMALL_ROWS else mx, group_cols).where(F.col("f_measure") == F.col("_mx"))
            .select(*group_cols, "threshold", "f_measure"))


def thinned_points(points: DataFrame, group_cols: list[str], cell: float = 0.005) -> DataFrame:
    """Keep a bounded subset of curve points that still traces the curve.

    The (fpr, tpr) plane is cut into square cells of side ``cell``. A monotone
    curve crosses at most ``2 / cell + 1`` cells, and for each crossed cell the
    first and last point (highest and lowest threshold) are kept. So at most
    ``2 * (2 / cell + 1)`` points remain (802 for the default), they include
    the highest and lowest threshold, and between two kept neighbours every
    dropped point lies in one cell, within ``cell`` of both in fpr and tpr.
    """
    pt = F.struct("threshold", "fpr", "tpr")
    cells = points.groupBy(
        *group_cols,
        F.floor(F.coalesce(F.col("fpr"), F.lit(0.0)) / cell).alias("_cx"),
        F.floor(F.coalesce(F.col("tpr"), F.lit(0.0)) / cell).alias("_cy"),
    ).agg(F.max_by(pt, F.col("threshold")).alias("_hi"),
          F.min_by(pt, F.col("threshold")).alias("_lo"))
    ends = cells.select(*group_cols, F.explode(F.array("_hi", "_lo")).alias("_p"))
    return ends.select(*group_cols, "_p.threshold", "_p.fpr", "_p.tpr").dropDuplicates(
        [*group_cols, "threshold"])


def approx_auc(df: DataFrame, group_cols: list[str], score: str = SCORE,
               label: str = LABEL, cell: float = 0.005) -> DataFrame:
    """AUC from at most ``2 * (2 / cell + 1)`` curve points.

    The exact curve, with a point for every distinct score, is thinned as in
    ``thinned_points``, and the trapezoid area is taken over the kept points. The thinning error is at
    most ``cell / 2`` (each cell adds at most its area's half, and the cells'
    widths sum to at most 1). Returns ``n_pos, n_neg, n_bins, auc_approx``.
    """
    pts = curve_points(df, group_cols, score, label)
    counts = pts.groupBy(*group_cols).agg(F.first("P").alias("n_pos"), F.first("N").alias("n_neg"))
    kept = thinned_points(pts, group_cols, cell)
    order = Window.partitionBy(*group_cols).orderBy(F.desc("threshold"))
    seg = kept.select(
        *group_cols, "fpr", "tpr",
        F.coalesce(F.lag("fpr").over(order), F.lit(0.0)).alias("_f0"),
        F.coalesce(F.lag("tpr").over(order), F.lit(0.0)).alias("_t0"),
    )
    area = seg.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("int").alias("n_bins"),
        F.sum((F.col("fpr") - F.col("_f0")) * (F.col("tpr") + F.col("_t0")) / 2.0).alias("_a"),
    )
    return counts.join(area, group_cols).select(
        *group_cols, F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"), "n_bins",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_a")).alias("auc_approx"))


def accuracy_at_cut(scored: DataFrame, group_cols: list[str], cut: Column,
                    score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Correct counts when predicting 1.0 for ``score > cut`` and for ``score >= cut``."""
    s, y = F.col(score), F.col(label)
    strict = F.when(s > cut, 1.0).otherwise(0.0)
    incl = F.when(s >= cut, 1.0).otherwise(0.0)
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count(F.when(strict == y, 1)).cast("bigint").alias("n_correct_strict"),
        F.count(F.when(incl == y, 1)).cast("bigint").alias("n_correct_inclusive"),
    )


def confusion_counts(scored: DataFrame, group_cols: list[str], cut: float = 0.5,
                     score: str = SCORE, label: str = LABEL) -> DataFrame:
    """tp, fp, tn, fn, accuracy and error when predicting 1.0 for ``score > cut``."""
    pred = F.col(score) > F.lit(cut)
    y = F.col(label)
    out = scored.groupBy(*group_cols).agg(
        F.count(F.when(pred & (y == 1.0), 1)).cast("bigint").alias("tp"),
        F.count(F.when(pred & (y == 0.0), 1)).cast("bigint").alias("fp"),
        F.count(F.when(~pred & (y == 0.0), 1)).cast("bigint").alias("tn"),
        F.count(F.when(~pred & (y == 1.0), 1)).cast("bigint").alias("fn"),
    )
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    acc = _ratio(F.col("tp") + F.col("tn"), total)
    return out.withColumn("accuracy", acc).withColumn("error", F.lit(1.0) - F.col("accuracy"))
