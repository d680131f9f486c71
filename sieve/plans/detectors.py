"""Jobs over deployed detectors' verdicts: latest-verdict table and quality.

Verdict rows are first reduced to each (line_id, detector)'s latest verdict
(``sieve.operators.verdicts``); quality reports use only latest verdicts
with both a score and a label. Curves are exact, one point per distinct
score, computed without gathering a detector into one task
(``sieve.operators.curves``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators import calibration, comparison, curves, parsing, verdicts
from sieve.operators.sinks import release_model
from sieve.operators.verdict_table import VerdictTable
from sieve.session import scratch_path, stored_path
from sieve.sources import tables

G = ["detector"]

DETECTOR_LATEST_VERDICTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM detector_scores),
r AS (SELECT *, row_number() OVER (PARTITION BY line_id, detector
                                   ORDER BY scored_at DESC, score_id DESC) AS rn,
             count(*) OVER (PARTITION BY line_id, detector) AS n_verdicts
      FROM d)
SELECT line_id, detector, score_id, scored_at, score, label, n_verdicts::BIGINT AS n_verdicts
FROM r WHERE rn = 1
"""

# Latest labelled verdicts and the exact per-score running counts.
_CURVE_SQL = """
WITH lv AS (""" + DETECTOR_LATEST_VERDICTS_SQL + """),
v AS (SELECT * FROM lv WHERE score IS NOT NULL AND label IS NOT NULL),
c AS (SELECT detector, score, count(*) FILTER (WHERE label = 1.0) AS pos,
             count(*) FILTER (WHERE label = 0.0) AS neg
      FROM v GROUP BY detector, score),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
               sum(pos) OVER (PARTITION BY detector) AS P,
               sum(neg) OVER (PARTITION BY detector) AS N
        FROM c WINDOW w AS (PARTITION BY detector ORDER BY score DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
fm AS (SELECT detector, score AS threshold,
              CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (tp + fp + P) END AS f_measure
       FROM cum)
"""

DETECTOR_ROC_CURVE_SQL = _CURVE_SQL + """
SELECT detector, score AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr,
       CASE WHEN P > 0 THEN tp / P END AS tpr
FROM cum
"""

DETECTOR_AUC_SQL = _CURVE_SQL + """
SELECT detector, any_value(P)::BIGINT AS n_pos, any_value(N)::BIGINT AS n_neg,
       CASE WHEN any_value(P) > 0 AND any_value(N) > 0
            THEN sum(neg * (tp - pos / 2.0)) / (any_value(P) * any_value(N)) END AS auc
FROM cum GROUP BY detector
"""

DETECTOR_F_MEASURE_CURVE_SQL = _CURVE_SQL + """
SELECT detector, score AS threshold,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN P > 0 THEN tp / P END AS recall,
       CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (tp + fp + P) END AS f_measure
FROM cum
"""

DETECTOR_MAX_F_ROWS_SQL = _CURVE_SQL + """
SELECT detector, threshold, f_measure FROM fm
WHERE f_measure = (SELECT max(f_measure) FROM fm m WHERE m.detector = fm.detector)
"""

DETECTOR_BEST_THRESHOLD_SQL = _CURVE_SQL + """
, best AS (SELECT detector, max(threshold) AS threshold, any_value(mx) AS max_f_measure
           FROM (SELECT *, max(f_measure) OVER (PARTITION BY detector) AS mx FROM fm)
           WHERE f_measure = mx GROUP BY detector)
SELECT b.detector, b.threshold, b.max_f_measure, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE (CASE WHEN v.score > b.threshold THEN 1.0 ELSE 0.0 END) = v.label)::BIGINT
         AS n_correct_strict,
       count(*) FILTER (WHERE (CASE WHEN v.score >= b.threshold THEN 1.0 ELSE 0.0 END) = v.label)::BIGINT
         AS n_correct_inclusive,
       count(*) FILTER (WHERE (CASE WHEN v.score > b.threshold THEN 1.0 ELSE 0.0 END) = v.label)
         / count(*) AS accuracy_strict,
       count(*) FILTER (WHERE (CASE WHEN v.score >= b.threshold THEN 1.0 ELSE 0.0 END) = v.label)
         / count(*) AS accuracy_inclusive
FROM best b JOIN v USING (detector) GROUP BY b.detector, b.threshold, b.max_f_measure
"""

DETECTOR_CONFUSION_COUNTS_SQL = """
WITH lv AS (""" + DETECTOR_LATEST_VERDICTS_SQL + """),
v AS (SELECT * FROM lv WHERE score IS NOT NULL AND label IS NOT NULL),
c AS (SELECT detector,
             count(*) FILTER (WHERE score > 0.5 AND label = 1.0)::BIGINT AS tp,
             count(*) FILTER (WHERE score > 0.5 AND label = 0.0)::BIGINT AS fp,
             count(*) FILTER (WHERE score <= 0.5 AND label = 0.0)::BIGINT AS tn,
             count(*) FILTER (WHERE score <= 0.5 AND label = 1.0)::BIGINT AS fn
      FROM v GROUP BY detector)
SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       1.0 - (tp + tn) / (tp + fp + tn + fn) AS error
FROM c
"""

DETECTOR_DAILY_AUC_SQL = """
WITH lv AS (""" + DETECTOR_LATEST_VERDICTS_SQL + """),
v AS (SELECT *, CAST(scored_at AS DATE) AS day FROM lv
      WHERE score IS NOT NULL AND label IS NOT NULL),
c AS (SELECT detector, day, score, count(*) FILTER (WHERE label = 1.0) AS pos,
             count(*) FILTER (WHERE label = 0.0) AS neg
      FROM v GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY detector, day ORDER BY score DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp
        FROM c)
SELECT detector, day, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY detector, day
"""

DETECTOR_LABEL_AGREEMENT_SQL = """
WITH lv AS (""" + DETECTOR_LATEST_VERDICTS_SQL + """),
v AS (SELECT * FROM lv WHERE label IS NOT NULL),
ln AS (SELECT line_id,
              CASE WHEN string_split(regexp_replace(value, ',+$', ''), ',')[-1] = 'anomaly'
                   THEN 0.0 ELSE 1.0 END AS line_label
       FROM conn_lines
       WHERE regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> '')
SELECT detector, count(*)::BIGINT AS n_verdicts,
       count(*) FILTER (WHERE line_label IS NULL)::BIGINT AS n_unmatched,
       count(*) FILTER (WHERE line_label = label)::BIGINT AS n_agree,
       count(*) FILTER (WHERE line_label <> label)::BIGINT AS n_disagree
FROM v LEFT JOIN ln USING (line_id) GROUP BY detector
"""


def _scored(spark: SparkSession, base: str) -> DataFrame:
    return verdicts.scored_verdicts(tables.detector_scores(spark, base))


def detector_latest_verdicts(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Merge the delivered scores into the verdict table at ``table_path`` and list
    each detector's latest verdict per line. Without a path, a new table is made
    below the checkpoint folder."""
    table = VerdictTable(spark, table_path or scratch_path(spark, "verdict-table"))
    table.merge(tables.detector_scores(spark, base))
    return table.latest()


def detector_pair_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Each two detectors' AUCs on the lines both have scored, and how far their
    difference could be chance."""
    return comparison.compare_pairs(_scored(spark, base))


def combined_line_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """One calibrated chance per line that it is normal, from all its detectors.

    The calibrations are released below ``stored_path(spark, base,
    "calibrations")`` for scoring later verdicts."""
    latest = verdicts.latest_verdicts(tables.detector_scores(spark, base))
    model, about = calibration.fit_calibrations(latest)
    release_model(spark, model, about, stored_path(spark, base, "calibrations"))
    return calibration.combined_by_line(calibration.calibrated(latest, model, about.first()["detectors"]))


def detector_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return curves.roc_curve(_scored(spark, base), G)


def detector_auc(spark: SparkSession, base: str) -> DataFrame:
    return curves.area_under_roc(_scored(spark, base), G)


def detector_auc_approx(spark: SparkSession, base: str) -> DataFrame:
    return curves.approx_auc(_scored(spark, base), G)


def detector_roc_binned(spark: SparkSession, base: str) -> DataFrame:
    pts = curves.curve_points(_scored(spark, base), G)
    return curves.thinned_points(pts, G)


def detector_f_measure_curve(spark: SparkSession, base: str) -> DataFrame:
    return curves.f_measure_curve(_scored(spark, base), G)


def detector_max_f_rows(spark: SparkSession, base: str) -> DataFrame:
    return curves.max_f_rows(curves.f_measure_curve(_scored(spark, base), G), G)


def detector_best_threshold(spark: SparkSession, base: str) -> DataFrame:
    # The curve's own counts at the best point tell what either cut gets right.
    at = F.struct("f_measure", "threshold", "tp", "fp", "pos", "neg", "P", "N")
    best = curves.curve_points(_scored(spark, base), G).groupBy(*G).agg(F.max(at).alias("b")).select(*G, "b.*")
    counted = best.select(
        *G, "threshold", F.col("f_measure").alias("max_f_measure"), F.expr("P + N").alias("n"),
        F.expr("tp - pos + N - fp + neg").alias("n_correct_strict"), F.expr("tp + N - fp").alias("n_correct_inclusive"))
    return counted.select(
        "*", (F.col("n_correct_strict") / F.col("n")).alias("accuracy_strict"),
        (F.col("n_correct_inclusive") / F.col("n")).alias("accuracy_inclusive"))


def detector_confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    return curves.confusion_counts(_scored(spark, base), G, 0.5)


def detector_daily_auc(spark: SparkSession, base: str) -> DataFrame:
    scored = _scored(spark, base).withColumn("day", F.to_date(F.col("scored_at")))
    return curves.area_under_roc(scored, ["detector", "day"])


def detector_label_agreement(spark: SparkSession, base: str) -> DataFrame:
    latest = verdicts.latest_verdicts(tables.detector_scores(spark, base)).where(
        F.col("label").isNotNull())
    line_labels = parsing.class_labels(tables.conn_lines(spark, base)).select(
        "line_id", F.col("label").alias("line_label"))
    joined = latest.join(line_labels, "line_id", "left")
    ll, lab = F.col("line_label"), F.col("label")
    return joined.groupBy("detector").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_verdicts"),
        F.count(F.when(ll.isNull(), 1)).cast("bigint").alias("n_unmatched"),
        F.count(F.when(ll == lab, 1)).cast("bigint").alias("n_agree"),
        F.count(F.when(ll != lab, 1)).cast("bigint").alias("n_disagree"))
