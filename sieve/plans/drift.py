"""Weekly drift reports: do thresholds and training data still fit the traffic?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators import drift, verdicts
from sieve.operators.parsing import annotate_lines
from sieve.plans.context import catalog_names
from sieve.sources import tables


def detector_threshold_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per detector and week, the best threshold and F1 beside those of the
    detector's one fixed threshold."""
    return drift.threshold_drift(verdicts.scored_verdicts(tables.detector_scores(spark, base)),
                                 "detector", "scored_at")


def feature_drift_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Per feature and week, the distance of the week's values from all earlier
    traffic. A line delivered again counts once, when it first landed."""
    # parsed afterwards, so that grouping needs no sort and holds no features
    once = tables.conn_lines(spark, base).groupBy("file_name", "line_no", "value").agg(
        F.min("arrived_at").alias("arrived_at"))
    valid = annotate_lines(once).where(F.col("reason").isNull()).select("arrived_at", "features")
    return (drift.feature_drift(valid, "arrived_at").join(F.broadcast(catalog_names(spark, base)), "pos")
            .select("week_start", "pos", "name", "n_before", "n_week", "distance"))


#: The same by comparing every week's verdicts with every one of its scores.
DETECTOR_THRESHOLD_DRIFT_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM detector_scores)
  QUALIFY row_number() OVER (PARTITION BY line_id, detector ORDER BY scored_at DESC, score_id DESC) = 1),
v AS (SELECT detector, date_trunc('week', scored_at)::DATE AS week_start, score, label
      FROM latest WHERE score IS NOT NULL AND label IS NOT NULL),
overall AS (
  SELECT c.detector, c.score AS t,
         2.0 * count(*) FILTER (WHERE v.score >= c.score AND label = 1)
         / (count(*) FILTER (WHERE v.score >= c.score) + count(*) FILTER (WHERE label = 1)) AS f
  FROM (SELECT DISTINCT detector, score FROM v) c JOIN v USING (detector) GROUP BY ALL),
fixed AS (SELECT detector, t AS fixed_threshold FROM overall
          QUALIFY row_number() OVER (PARTITION BY detector ORDER BY f DESC, t DESC) = 1),
cuts AS (SELECT DISTINCT detector, week_start, score AS t FROM v
         UNION SELECT DISTINCT detector, week_start, fixed_threshold FROM v JOIN fixed USING (detector)),
weekly AS (
  SELECT c.detector, c.week_start, t, bool_or(v.score = t) AS own,
         count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
         CASE WHEN count(*) FILTER (WHERE v.score >= t AND label = 1) = 0 THEN 0.0
              ELSE 2.0 * count(*) FILTER (WHERE v.score >= t AND label = 1)
                   / (count(*) FILTER (WHERE v.score >= t) + count(*) FILTER (WHERE label = 1)) END AS f
  FROM cuts c JOIN v USING (detector, week_start) GROUP BY ALL)
SELECT w.detector, w.week_start, w.n_pos, w.n_neg, w.t AS threshold, w.f AS max_f_measure,
       fixed_threshold, x.f AS fixed_f_measure
FROM weekly w JOIN fixed USING (detector)
JOIN weekly x ON x.detector = w.detector AND x.week_start = w.week_start AND x.t = fixed_threshold
WHERE w.own
QUALIFY row_number() OVER (PARTITION BY w.detector, w.week_start ORDER BY w.f DESC, w.t DESC) = 1
"""
