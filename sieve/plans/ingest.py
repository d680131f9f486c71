"""Jobs over the raw capture lines: parsing, quarantine and line profiles.

Each public function takes ``(spark, base)`` where ``base`` is a folder
holding ``conn_lines.parquet`` (and ``feature_catalog.parquet``), and returns
a DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over tables registered under their names; the test suite runs them in
DuckDB against the Spark results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.lines import DEFAULT_WIDTH
from sieve.operators import deliveries, parsing, patterns, profiling
from sieve.operators.sinks import write_table
from sieve.plans.context import annotated_conn_lines, catalog_names, valid_conn_lines
from sieve.sources import landing, tables

# Shared SQL: every conn_lines row with its tokens, class token, label,
# parsed numbers and reject reason (null when valid), for width 41.
PARSED_LINES_SQL = r"""
WITH raw AS (
  SELECT line_id, sensor_id, file_name, line_no, arrived_at, value,
         regexp_replace(value, ',+$', '') AS stripped
  FROM conn_lines
), tok AS (
  SELECT *, string_split(stripped, ',') AS toks,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' AS blank
  FROM raw
), feat AS (
  SELECT *, len(toks) - 1 AS n_feat, toks[len(toks)] AS class_token,
         list_transform(list_slice(toks, 1, len(toks) - 1),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS ftoks
  FROM tok
), chk AS (
  SELECT *,
    list_bool_and(list_transform(ftoks, lambda x: regexp_full_match(x,
        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS all_decimal,
    list_bool_and(list_transform(ftoks, lambda x: regexp_full_match(x,
        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        OR regexp_full_match(lower(x), '[+-]?(nan|inf|infinity)'))) AS all_number,
    list_transform(ftoks, lambda x: TRY_CAST(x AS DOUBLE)) AS nums
  FROM feat
), parsed AS (
  SELECT *,
    CASE WHEN blank THEN 'blank'
         WHEN n_feat <> 41 THEN 'width'
         WHEN NOT all_number THEN 'not_numeric'
         WHEN NOT all_decimal
              OR NOT list_bool_and(list_transform(nums, lambda x: coalesce(isfinite(x), false)))
           THEN 'not_finite'
    END AS reason,
    CASE WHEN class_token = 'anomaly' THEN 0.0 ELSE 1.0 END AS label
  FROM chk
)
"""

PARSE_LABELED_LINES_SQL = PARSED_LINES_SQL + """
SELECT line_id, label, nums AS features FROM parsed WHERE reason IS NULL
"""

QUARANTINE_BAD_LINES_SQL = PARSED_LINES_SQL + """
SELECT line_id, file_name, line_no, reason, value FROM parsed WHERE reason IS NOT NULL
"""

REJECT_SUMMARY_BY_FILE_SQL = PARSED_LINES_SQL + """
SELECT file_name, arrived_at, any_value(sensor_id) AS sensor_id,
       count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_valid,
       count(*) FILTER (WHERE reason = 'blank')::BIGINT AS n_blank,
       count(*) FILTER (WHERE reason = 'width')::BIGINT AS n_width,
       count(*) FILTER (WHERE reason = 'not_numeric')::BIGINT AS n_not_numeric,
       count(*) FILTER (WHERE reason = 'not_finite')::BIGINT AS n_not_finite
FROM parsed GROUP BY file_name, arrived_at
"""

INFER_FEATURE_WIDTH_SQL = PARSED_LINES_SQL + """
, counts AS (SELECT n_feat::INT AS width, count(*) AS n FROM parsed WHERE NOT blank GROUP BY 1)
SELECT width, n::BIGINT AS n_lines, ((SELECT sum(n) FROM counts) - n)::BIGINT AS n_other
FROM counts ORDER BY n DESC, width ASC LIMIT 1
"""

SPLIT_LINE_TOKENS_SQL = PARSED_LINES_SQL + """
SELECT line_id, (i - 1)::INT AS pos, nums[i] AS value
FROM parsed, range(1, 42) AS r(i) WHERE reason IS NULL
"""

ENCODE_CLASS_LABEL_SQL = PARSED_LINES_SQL + """
SELECT line_id, class_token, label FROM parsed WHERE NOT blank
"""

CLASS_TOKEN_INVENTORY_SQL = PARSED_LINES_SQL + """
SELECT class_token, any_value(label) AS label, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_valid
FROM parsed WHERE NOT blank GROUP BY class_token
"""

CLASS_BALANCE_BY_SENSOR_SQL = PARSED_LINES_SQL + """
SELECT sensor_id, count(*)::BIGINT AS n_valid,
       count(*) FILTER (WHERE label = 0.0)::BIGINT AS n_anomaly,
       count(*) FILTER (WHERE label = 1.0)::BIGINT AS n_normal,
       count(*) FILTER (WHERE label = 0.0) / count(*) AS anomaly_share
FROM parsed WHERE reason IS NULL GROUP BY sensor_id
"""

FEATURE_STATS_SQL = PARSED_LINES_SQL + """
, long AS (SELECT (i - 1)::INT AS pos, nums[i] AS value
           FROM parsed, range(1, 42) AS r(i) WHERE reason IS NULL)
SELECT l.pos, c.name, count(*)::BIGINT AS n, avg(value) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS stddev,
       min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT value)::BIGINT AS n_distinct
FROM long l LEFT JOIN feature_catalog c ON c.position = l.pos
GROUP BY l.pos, c.name
"""

ANOMALY_SHARE_BY_SERVICE_SQL = PARSED_LINES_SQL + """
SELECT CAST(nums[3] AS BIGINT) AS service_code, count(*)::BIGINT AS n_valid,
       count(*) FILTER (WHERE label = 0.0)::BIGINT AS n_anomaly,
       count(*) FILTER (WHERE label = 0.0) / count(*) AS anomaly_share
FROM parsed WHERE reason IS NULL GROUP BY 1
"""

REDELIVERED_FILES_SQL = """
WITH d AS (SELECT file_name, arrived_at, count(*) AS n_lines FROM conn_lines GROUP BY 1, 2),
f AS (SELECT file_name, count(*)::BIGINT AS n_deliveries, min(arrived_at) AS first_arrived,
             max(arrived_at) AS last_arrived, arg_min(n_lines, arrived_at)::BIGINT AS n_lines_first
      FROM d GROUP BY 1 HAVING count(*) >= 2),
c AS (SELECT l.file_name, l.arrived_at, line_no, value, count(*) AS c
      FROM conn_lines l JOIN f USING (file_name) GROUP BY ALL),
p AS (SELECT file_name, line_no, value, count(*) AS n_with, min(c) AS cmin, max(c) AS cmax
      FROM c GROUP BY ALL),
m AS (SELECT p.file_name, bool_or(n_with <> f.n_deliveries OR cmin <> cmax) AS diff
      FROM p JOIN f USING (file_name) GROUP BY 1)
SELECT f.file_name, n_deliveries, first_arrived, last_arrived, n_lines_first,
       NOT coalesce(m.diff, false) AS identical
FROM f LEFT JOIN m USING (file_name)
"""

LATE_FILE_REPORT_SQL = """
WITH d AS (
  SELECT file_name, arrived_at, any_value(sensor_id) AS sensor_id, count(*) AS n_lines,
         strptime(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})00\\.', 1)
                  || ' ' || regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})00\\.', 2),
                  '%Y-%m-%d %H') + INTERVAL 6 HOUR AS slot_end
  FROM conn_lines GROUP BY 1, 2
), x AS (SELECT *, epoch(arrived_at - slot_end) / 3600.0 AS delay_hours FROM d)
SELECT sensor_id, count(*)::BIGINT AS n_deliveries,
       count(*) FILTER (WHERE delay_hours > 24)::BIGINT AS n_late,
       coalesce(sum(n_lines) FILTER (WHERE delay_hours > 24), 0)::BIGINT AS n_late_lines,
       max(delay_hours) AS max_delay_hours
FROM x GROUP BY sensor_id
"""


def parse_labeled_lines(spark: SparkSession, base: str) -> DataFrame:
    """Valid lines as ``line_id, label, features`` (41 doubles)."""
    return valid_conn_lines(spark, base)


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected line with the first reason that applies and its raw value."""
    return parsing.rejected_lines(tables.conn_lines(spark, base), DEFAULT_WIDTH)


def reject_summary_by_file(spark: SparkSession, base: str) -> DataFrame:
    return parsing.reject_summary_by_delivery(tables.conn_lines(spark, base), DEFAULT_WIDTH)


def infer_feature_width(spark: SparkSession, base: str) -> DataFrame:
    return parsing.infer_width(tables.conn_lines(spark, base))


def split_line_tokens(spark: SparkSession, base: str) -> DataFrame:
    return parsing.feature_long_form(valid_conn_lines(spark, base))


def encode_class_label(spark: SparkSession, base: str) -> DataFrame:
    return parsing.class_labels(tables.conn_lines(spark, base))


def class_token_inventory(spark: SparkSession, base: str) -> DataFrame:
    return parsing.class_token_inventory(tables.conn_lines(spark, base))


def class_balance_by_sensor(spark: SparkSession, base: str) -> DataFrame:
    valid = valid_conn_lines(spark, base, keep=("line_id", "sensor_id"))
    return profiling.class_balance(valid, "sensor_id")


def feature_stats(spark: SparkSession, base: str) -> DataFrame:
    return profiling.feature_stats(valid_conn_lines(spark, base), catalog_names(spark, base))


def feature_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return profiling.feature_quantiles(valid_conn_lines(spark, base), catalog_names(spark, base))


def distinct_records_approx(spark: SparkSession, base: str) -> DataFrame:
    valid = valid_conn_lines(spark, base, keep=("line_id", "sensor_id"))
    return profiling.distinct_records_approx(valid, "sensor_id")


def anomaly_share_by_service(spark: SparkSession, base: str) -> DataFrame:
    """Per service code (feature position 2, as a whole number)."""
    return profiling.share_by_feature_code(valid_conn_lines(spark, base), 2, "service_code")


def anomaly_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Sets of codes and flags that at least 1% of the anomalies have together, and
    how many lines of either label do: what filter rules can be written from."""
    lines = patterns.line_items(valid_conn_lines(spark, base), tables.feature_catalog(spark, base))
    return patterns.frequent_patterns(lines)


def redelivered_files(spark: SparkSession, base: str) -> DataFrame:
    lines = tables.conn_lines(spark, base).select("file_name", "arrived_at", "sensor_id",
                                                  "line_no", "value")
    return deliveries.redelivered_files(lines)


def late_file_report(spark: SparkSession, base: str) -> DataFrame:
    lines = tables.conn_lines(spark, base).select("file_name", "arrived_at", "sensor_id")
    return deliveries.late_deliveries(lines, 24.0)


def load_landing_files(spark: SparkSession, landing_path: str, table_path: str,
                       quarantine_path: str, mode: str = "permissive",
                       width: int = DEFAULT_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Read landing text files, write the labelled table and the quarantine.

    Lines are keyed by (file_name, line_no). In ``strict`` mode the first
    rejected line raises before anything is written; in ``permissive`` mode
    rejects go to ``quarantine_path`` with their reason. Both outputs replace
    earlier ones, so a rerun never appends twice.
    """
    raw = landing.read_landing_text(spark, landing_path)
    ann = annotate_lines(raw, width).persist()
    try:
        bad = ann.where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "arrived_at", "reason", "value")
        if mode == "strict":
            first = bad.limit(1).collect()
            if first:
                raise parsing.InvalidLineError(f"invalid line: {first[0].asDict()}")
        elif mode != "permissive":
            raise ValueError(f"mode must be 'strict' or 'permissive', got {mode!r}")
        good = ann.where(F.col("reason").isNull()).select(
            "file_name", "line_no", "arrived_at", "label", "features")
        write_table(good, table_path)
        write_table(bad, quarantine_path)
    finally:
        ann.unpersist()
    return spark.read.parquet(table_path), spark.read.parquet(quarantine_path)


def annotate_lines(df: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    return parsing.annotate_lines(df, width)


__all__ = [
    "annotated_conn_lines", "parse_labeled_lines", "quarantine_bad_lines",
    "reject_summary_by_file", "infer_feature_width", "split_line_tokens", "encode_class_label",
    "class_token_inventory", "class_balance_by_sensor", "feature_stats",
    "feature_quantiles_approx", "distinct_records_approx", "anomaly_share_by_service",
    "anomaly_patterns", "redelivered_files", "late_file_report", "load_landing_files",
]
