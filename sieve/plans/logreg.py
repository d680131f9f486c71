"""Elastic-net logistic regression jobs over the parsed capture lines.

The standard model: binary logistic regression with intercept on
standardised features, penalty 0.3 with L1 share 0.8, at most 10 iterations,
tolerance 1e-6. The score is the probability of label 1.0. The threshold is
tuned on each seed's training rows (highest F1 of class 1.0 for
``score >= t``, ties to the highest t) and test rows are cut with
``score > t``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.operators import curves, models, parsing
from sieve.operators.holdout import SEEDS, with_result_line
from sieve.operators.models import LogRegParams
from sieve.operators.sinks import write_result_lines, write_table
from sieve.plans.context import catalog_names, lines_holdout, points_holdout
from sieve.plans.trees import valid_points
from sieve.session import stored_path
from sieve.sources import tables

STANDARD_LOGREG = LogRegParams()


def _names(spark: SparkSession, base: str) -> list[str]:
    return [r["name"] for r in catalog_names(spark, base).orderBy("pos").collect()]


def logreg_coefficients(spark: SparkSession, base: str) -> DataFrame:
    model = lines_holdout(spark, base).logreg(0, STANDARD_LOGREG)
    return models.coefficients(spark, model, _names(spark, base))


def logreg_coefficients_by_seed(spark: SparkSession, base: str) -> DataFrame:
    h = lines_holdout(spark, base)
    names = _names(spark, base)
    fitted = h.fit_all(lambda s: h.logreg(s, STANDARD_LOGREG), SEEDS)
    rows = [(int(s), term, w) for s, m in zip(SEEDS, fitted)
            for term, _, w in models.coefficient_rows(m, names)]
    return spark.createDataFrame(rows, "seed bigint, term string, weight double")


def logreg_objective_history(spark: SparkSession, base: str) -> DataFrame:
    return models.objective_history(spark, lines_holdout(spark, base).logreg(0, STANDARD_LOGREG))


def _score_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy("label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.avg("score").alias("mean_score"))


def logreg_training_score_summary(spark: SparkSession, base: str) -> DataFrame:
    h = lines_holdout(spark, base)
    return _score_summary(h.logreg_scores(0, STANDARD_LOGREG, "train"))


def logreg_test_score_summary(spark: SparkSession, base: str) -> DataFrame:
    h = lines_holdout(spark, base)
    return _score_summary(h.logreg_scores(0, STANDARD_LOGREG, "test"))


def _seed0_curve(spark: SparkSession, base: str) -> DataFrame:
    return lines_holdout(spark, base).training_curves([0], STANDARD_LOGREG)


def logreg_training_roc(spark: SparkSession, base: str) -> DataFrame:
    return _seed0_curve(spark, base).select("threshold", "fpr", "tpr")


def logreg_f_measure_curve(spark: SparkSession, base: str) -> DataFrame:
    return _seed0_curve(spark, base).select("threshold", "f_measure")


def logreg_training_auc(spark: SparkSession, base: str) -> DataFrame:
    pts = lines_holdout(spark, base).training_curves(SEEDS, STANDARD_LOGREG)
    auc = curves.auc_from_points(pts, ["seed"])
    return auc.select("seed", (F.col("n_pos") + F.col("n_neg")).alias("n_train"), "auc")


def logreg_best_threshold(spark: SparkSession, base: str) -> DataFrame:
    return lines_holdout(spark, base).tuned_thresholds(SEEDS, STANDARD_LOGREG).select(
        "seed", "threshold", "max_f_measure", "n_at_max")


def logreg_tuned_predictions(spark: SparkSession, base: str) -> DataFrame:
    return lines_holdout(spark, base).tuned_predictions(0, STANDARD_LOGREG)


def logreg_inclusive_vs_strict(spark: SparkSession, base: str) -> DataFrame:
    r = lines_holdout(spark, base).logreg_results(SEEDS, STANDARD_LOGREG)
    return r.select("seed", "threshold", "n_test", "n_correct_strict", "n_correct_inclusive",
                    "accuracy_strict", "accuracy_inclusive")


def roc_preview(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first ``n`` points of the seed-0 training ROC, with (0, 0) and
    (1, 1) added, in (fpr, tpr) order; a top-n report."""
    roc = _seed0_curve(spark, base).select("fpr", "tpr")
    ends = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0)], "fpr double, tpr double")
    top = roc.unionByName(ends).orderBy("fpr", "tpr").limit(n)
    # at most n rows reach this window
    return top.select(F.row_number().over(Window.orderBy("fpr", "tpr")).cast("int").alias("rank"),
                      "fpr", "tpr")


def logreg_summary_binned_curves(spark: SparkSession, base: str) -> DataFrame:
    """The seed-0 training summary's own binned ROC and F-measure curves."""
    return models.summary_binned_curves(lines_holdout(spark, base).logreg(0, STANDARD_LOGREG))


def logreg_results(h, seeds=SEEDS, params: LogRegParams = STANDARD_LOGREG) -> DataFrame:
    r = h.logreg_results(seeds, params)
    return with_result_line(r.select("seed", "n_test", "n_correct", "accuracy", "threshold"))


def logreg_holdout_text_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten-seed logistic holdout with tuned thresholds on the capture lines.
    Rejected lines, the per-seed report (coefficients, loss history, training
    ROC and AUC) and the result lines (one per seed, in seed order) are
    written to ``quarantine``, ``report`` and ``results`` in
    ``stored_path(spark, base, "logreg-holdout")``; a rerun replaces them."""
    from sieve.plans.jobs import write_logreg_report
    h = lines_holdout(spark, base)
    out = stored_path(spark, base, "logreg-holdout")
    write_table(parsing.rejected_lines(tables.conn_lines(spark, base)), f"{out}/quarantine")
    write_logreg_report(spark, h, SEEDS, STANDARD_LOGREG, _names(spark, base),
                        f"{out}/report")
    return write_result_lines(logreg_results(h), f"{out}/results")


def logreg_holdout_table_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten-seed tuned logistic holdout on the labeled_points table."""
    good, bad = valid_points(spark, base)
    h = points_holdout(spark, base, good)
    r = h.logreg_results(SEEDS, STANDARD_LOGREG)
    n_bad = bad.count()
    return r.select("seed", F.lit(n_bad).cast("bigint").alias("n_rejected"), "n_test",
                    "n_correct", "accuracy", "threshold")

