"""Decision-tree jobs over the parsed capture lines (and labelled tables).

The standard tree: gini impurity, depth at most 5, at most 32 bins, at
least one row per leaf, no minimum gain and a fixed tree seed. Seeds 0-9
select the hash splits.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sieve.functions.text import error_rate, result_line
from sieve.operators import models, parsing
from sieve.operators.holdout import SEEDS, Holdout, with_result_line
from sieve.operators.models import TreeParams
from sieve.operators.sinks import save_model, write_result_lines, write_table
from sieve.plans.context import catalog_names, lines_holdout, points_holdout, valid_conn_lines
from sieve.session import scratch_path, stored_path
from sieve.sources import tables

STANDARD_TREE = TreeParams()


def tree_results(h: Holdout, seeds=SEEDS, params: TreeParams = STANDARD_TREE) -> DataFrame:
    """Per seed: n_test, n_correct, accuracy and the result line."""
    r = h.tree_results(seeds, params)
    return with_result_line(r.select("seed", F.col("n").alias("n_test"), "n_correct", "accuracy"))


def tree_holdout_text_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten-seed tree holdout on the capture lines. Rejected lines go to
    ``quarantine`` and the result lines (one per seed, in seed order) to
    ``results`` in ``stored_path(spark, base, "tree-holdout")``; a rerun
    replaces both."""
    out = stored_path(spark, base, "tree-holdout")
    h = lines_holdout(spark, base)
    write_table(parsing.rejected_lines(tables.conn_lines(spark, base)),
                f"{out}/quarantine")
    return write_result_lines(tree_results(h), f"{out}/results")


def tree_fit_training_accuracy(spark: SparkSession, base: str) -> DataFrame:
    r = lines_holdout(spark, base).tree_results(SEEDS, STANDARD_TREE, which="train")
    return r.select("seed", F.col("n").alias("n_train"), "n_correct", "accuracy")


def tree_test_predictions(spark: SparkSession, base: str) -> DataFrame:
    return lines_holdout(spark, base).tree_predictions(0, STANDARD_TREE).select(
        "line_id", "label", "prediction")


def tree_prediction_preview(spark: SparkSession, base: str) -> DataFrame:
    """The ten seed-0 test lines with the smallest line_id, with features."""
    h = lines_holdout(spark, base)
    preds = h.tree_predictions(0, STANDARD_TREE, keep=["line_id", "label", "features"])
    top = preds.orderBy("line_id").limit(10)
    from pyspark.ml.functions import vector_to_array
    return top.select("line_id", "prediction", "label",
                      vector_to_array(F.col("features")).alias("features"))


def tree_node_table(spark: SparkSession, base: str) -> DataFrame:
    model = lines_holdout(spark, base).tree(0, STANDARD_TREE)
    names = [r["name"] for r in catalog_names(spark, base).orderBy("pos").collect()]
    return models.tree_nodes(spark, model, names)


def tree_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Per seed, each feature's share of the gain of all splits, a split's gain
    weighted by the training rows at its node: which traffic features drive the
    verdict. All are 0 for a tree without splits."""
    h = lines_holdout(spark, base)
    fitted = h.fit_all(lambda s: h.tree(s, STANDARD_TREE), SEEDS)
    shares = [(int(s), p, float(x)) for s, m in zip(SEEDS, fitted)
              for p, x in enumerate(m.featureImportances.toArray())]
    return (spark.createDataFrame(shares, "seed bigint, pos int, importance double")
            .join(F.broadcast(catalog_names(spark, base)), "pos")
            .select("seed", "pos", "name", "importance"))


def tree_debug_description(spark: SparkSession, base: str) -> DataFrame:
    """The seed-0 tree as indented if/else text, one row per line."""
    model = lines_holdout(spark, base).tree(0, STANDARD_TREE)
    lines = models.tree_debug_text(model)
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)],
                                 "line_no int, text string")


def tree_test_error(spark: SparkSession, base: str) -> DataFrame:
    r = lines_holdout(spark, base).tree_results(SEEDS, STANDARD_TREE)
    return r.select("seed", F.col("n").alias("n_test"),
                    error_rate(F.col("accuracy")).alias("test_error"))


def saved_tree_path(spark: SparkSession, base: str) -> str:
    """Stable folder of the seed-0 two-stage tree model for a data folder."""
    return stored_path(spark, base, "models/tree-seed0")


def _named_lines(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    names = [r["name"] for r in catalog_names(spark, base).orderBy("pos").collect()]
    return models.named_columns(valid_conn_lines(spark, base), names), names


def save_seed0_tree(spark: SparkSession, base: str) -> str:
    """Fit the two-stage model (assembler over named columns, then the tree) on
    seed-0 training lines and save it, replacing an earlier one."""
    from sieve.functions.split import is_train
    named, names = _named_lines(spark, base)
    train = named.where(is_train(F.col("line_id"), 0))
    model = models.fit_assembled_tree(train, names, STANDARD_TREE)
    return save_model(spark, model, saved_tree_path(spark, base))


def tree_model_save_reload(spark: SparkSession, base: str) -> DataFrame:
    from sieve.functions.split import is_train
    path = save_seed0_tree(spark, base)
    model = models.load_pipeline(path)
    named, _ = _named_lines(spark, base)
    test = named.where(~is_train(F.col("line_id"), 0))
    return model.transform(test).select("line_id", "label", "prediction")


def per_sensor_tree_models(spark: SparkSession, base: str) -> DataFrame:
    """One standard tree per sensor, fit on its seed-0 training lines.

    Sensors whose training lines lack a class are skipped. The parsed lines are
    stored by sensor, so each fit and its test read that sensor's files alone.
    Each fit is a distributed Spark ML job; fits run a few at a time.
    """
    from sieve.functions.split import is_train
    from concurrent.futures import ThreadPoolExecutor
    valid = valid_conn_lines(spark, base, keep=("line_id", "sensor_id")).withColumn(
        "part", F.concat(F.lit("s"), F.hex("sensor_id")))  # a folder name for any id
    path = scratch_path(spark, "lines-by-sensor")
    # A busy sensor is spread over several tasks and files.
    (valid.repartition("part", F.pmod(F.xxhash64("line_id"), F.lit(8)))
     .write.partitionBy("part").parquet(path))
    data = spark.read.schema(valid.schema).parquet(path)
    flag = is_train(F.col("line_id"), 0)
    counts = data.groupBy("sensor_id", "part").agg(
        F.count_if(flag).alias("n_train"), F.count_if(~flag).alias("n_test"),
        F.count_if(flag & (F.col("label") == 0.0)).alias("n0"),
        F.count_if(flag & (F.col("label") == 1.0)).alias("n1"))

    def fit_and_test(sensor: Row) -> tuple:
        own = data.where(F.col("part") == sensor["part"]).select(
            "line_id", "label", array_to_vector("features").alias("features"))
        model = models.fit_tree(own.where(flag), STANDARD_TREE)
        right = models.predict(model, own.where(~flag), ["label"]).where("prediction = label").count()
        n_test = sensor["n_test"]
        return (sensor["sensor_id"], sensor["n_train"], n_test, right, right / n_test if n_test else None)

    with ThreadPoolExecutor(max_workers=4) as pool:
        found = list(pool.map(fit_and_test, counts.where("part is not null and n0 > 0 and n1 > 0").collect()))
    return spark.createDataFrame(
        found, "sensor_id string, n_train bigint, n_test bigint, n_correct bigint, accuracy double")


def valid_points(spark: SparkSession, base: str, width: int = 41) -> tuple[DataFrame, DataFrame]:
    """labeled_points split into (valid, rejected) by the table job's rules:
    label 0.0 or 1.0, and exactly ``width`` finite, non-null features."""
    pts = tables.labeled_points(spark, base)
    inf = F.lit(float("inf"))
    ok = (F.col("label").isNotNull() & F.col("label").isin(0.0, 1.0)
          & F.col("features").isNotNull() & (F.size("features") == width)
          & F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (x < inf) & (x > -inf)))
    flagged = pts.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return (flagged.where("_ok").select("point_id", "label", "features"),
            flagged.where(~F.col("_ok")).drop("_ok"))


def tree_holdout_table_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten-seed tree holdout on the labeled_points table."""
    good, bad = valid_points(spark, base)
    h = points_holdout(spark, base, good)
    r = h.tree_results(SEEDS, STANDARD_TREE)
    n_bad = bad.count()
    return r.select("seed", F.lit(n_bad).cast("bigint").alias("n_rejected"),
                    F.col("n").alias("n_test"), "n_correct", "accuracy")


__all__ = ["tree_holdout_text_job", "tree_fit_training_accuracy", "tree_test_predictions",
           "tree_prediction_preview", "tree_node_table", "tree_debug_description",
           "tree_test_error", "tree_model_save_reload", "per_sensor_tree_models",
           "tree_holdout_table_job", "saved_tree_path", "save_seed0_tree", "result_line"]
