"""Fit, score and inspect the two classifiers with Spark ML.

Training runs on Spark ML's distributed estimators (histogram-based tree
induction; OWL-QN for the elastic-net logistic loss). Inputs are
``label double, features array<double>``; the array becomes an ML vector
with the JVM-side ``array_to_vector``. Only fitted models (a few kilobytes)
live on the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       LogisticRegression, LogisticRegressionModel)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.session import scratch_path


class TrainingSetError(ValueError):
    """Raised when a training set cannot produce a meaningful model."""


@dataclass(frozen=True)
class TreeParams:
    max_depth: int = 5
    max_bins: int = 32
    impurity: str = "gini"
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    seed: int = 0

    def validate(self) -> None:
        if not 0 <= self.max_depth <= 30:
            raise ValueError(f"max_depth must lie in [0, 30], got {self.max_depth}")
        if self.max_bins < 2:
            raise ValueError(f"max_bins must be at least 2, got {self.max_bins}")
        if self.impurity not in ("gini", "entropy"):
            raise ValueError(f"impurity must be 'gini' or 'entropy', got {self.impurity!r}")


@dataclass(frozen=True)
class LogRegParams:
    max_iter: int = 10
    reg_param: float = 0.3
    elastic_net_param: float = 0.8
    tol: float = 1e-6
    inclusive: bool = False

    def validate(self) -> None:
        if self.max_iter < 0:
            raise ValueError(f"max_iter must be non-negative, got {self.max_iter}")
        if self.reg_param < 0:
            raise ValueError(f"reg_param must be non-negative, got {self.reg_param}")
        if not 0.0 <= self.elastic_net_param <= 1.0:
            raise ValueError(f"elastic_net_param must lie in [0, 1], got {self.elastic_net_param}")


def as_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    """Replace an array<double> feature column by an ML dense vector."""
    if isinstance(df.schema[features].dataType, T.ArrayType):
        return df.withColumn(features, array_to_vector(F.col(features)))
    return df


def tree_estimator(p: TreeParams) -> DecisionTreeClassifier:
    p.validate()
    return DecisionTreeClassifier(
        labelCol="label", featuresCol="features", maxDepth=p.max_depth, maxBins=p.max_bins,
        impurity=p.impurity, minInstancesPerNode=p.min_instances_per_node,
        minInfoGain=p.min_info_gain, seed=p.seed)


def fit_tree(train: DataFrame, p: TreeParams = TreeParams()) -> DecisionTreeClassificationModel:
    return tree_estimator(p).fit(as_vectors(train))


def logreg_estimator(p: LogRegParams) -> LogisticRegression:
    p.validate()
    return LogisticRegression(
        labelCol="label", featuresCol="features", maxIter=p.max_iter, regParam=p.reg_param,
        elasticNetParam=p.elastic_net_param, tol=p.tol, fitIntercept=True,
        standardization=True, family="binomial")


def fit_logreg(train: DataFrame, p: LogRegParams = LogRegParams()) -> LogisticRegressionModel:
    return logreg_estimator(p).fit(as_vectors(train))


def predict(model, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``prediction`` (and ``score`` for probabilistic models).

    ``score`` is the probability of label 1.0.
    """
    out = model.transform(as_vectors(df))
    cols = [F.col(c) for c in keep]
    if "probability" in out.columns:
        cols.append(vector_to_array(F.col("probability"))[1].alias("score"))
    cols.append(F.col("prediction"))
    return out.select(*cols)


def score_logreg(model: LogisticRegressionModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus ``score``, the model's probability of label 1.0."""
    out = model.transform(as_vectors(df))
    return out.select(*keep, vector_to_array(F.col("probability"))[1].alias("score"))


def coefficient_rows(model: LogisticRegressionModel, names: list[str]) -> list[tuple]:
    """(term, pos, weight) for each feature, then the intercept."""
    weights = model.coefficients.toArray().tolist()
    rows = [(names[i] if i < len(names) else f"f{i}", i, float(w)) for i, w in enumerate(weights)]
    rows.append(("intercept", None, float(model.intercept)))
    return rows


def coefficients(spark: SparkSession, model: LogisticRegressionModel, names: list[str]) -> DataFrame:
    schema = "term string, pos int, weight double"
    return spark.createDataFrame(coefficient_rows(model, names), schema)


def objective_history(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    hist = list(model.summary.objectiveHistory)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(hist)],
                                 "iteration int, objective double")


def summary_binned_curves(model: LogisticRegressionModel) -> DataFrame:
    """The training summary's own (binned) ROC and F-measure curves, long form:
    ``curve, threshold, fpr, tpr, f_measure``."""
    s = model.summary
    roc = s.roc.select(F.lit("roc").alias("curve"), F.lit(None).cast("double").alias("threshold"),
                       F.col("FPR").alias("fpr"), F.col("TPR").alias("tpr"),
                       F.lit(None).cast("double").alias("f_measure"))
    fm = s.fMeasureByThreshold.select(
        F.lit("f_measure").alias("curve"), F.col("threshold"),
        F.lit(None).cast("double").alias("fpr"), F.lit(None).cast("double").alias("tpr"),
        F.col("F-Measure").alias("f_measure"))
    return roc.unionByName(fm)


def tree_debug_text(model: DecisionTreeClassificationModel) -> list[str]:
    """The tree as indented if/else lines; the first line names the model
    without its random uid, so the text is repeatable."""
    lines = model.toDebugString.splitlines()
    if lines:
        lines[0] = re.sub(r"uid=[^,]*,\s*", "", lines[0])
    return lines


def tree_node_rows(spark: SparkSession, model: DecisionTreeClassificationModel,
                   names: list[str] | None = None) -> list[tuple]:
    """Nodes of a fitted tree, read back from the model's saved form.

    Returns (node_id, parent_id, depth, is_leaf, feature, threshold,
    prediction, n_rows) with node ids in pre-order (root 0). The node list is
    bounded by ``2 ** (max_depth + 1)``.
    """
    path = scratch_path(spark, "tree-model")
    model.write().save(path)
    nodes = {r["id"]: r for r in spark.read.parquet(f"{path}/data").collect()}
    parent: dict[int, int | None] = {0: None}
    depth: dict[int, int] = {0: 0}
    stack = [0]
    while stack:
        i = stack.pop()
        n = nodes[i]
        for c in (n["leftChild"], n["rightChild"]):
            if c is not None and c >= 0:
                parent[c] = i
                depth[c] = depth[i] + 1
                stack.append(c)
    rows = []
    for i in sorted(nodes):
        n = nodes[i]
        leaf = n["leftChild"] < 0
        split = n["split"]
        feat_idx = None if leaf else split["featureIndex"]
        thr = None if leaf else float(split["leftCategoriesOrThreshold"][0])
        feat = None
        if feat_idx is not None:
            feat = names[feat_idx] if names and feat_idx < len(names) else f"feature {feat_idx}"
        rows.append((int(i), parent.get(i), depth.get(i), bool(leaf), feat, thr,
                     float(n["prediction"]), int(n["rawCount"])))
    return rows


NODE_SCHEMA = ("node_id int, parent_id int, depth int, is_leaf boolean, feature string, "
               "threshold double, prediction double, n_rows bigint")


def tree_nodes(spark: SparkSession, model: DecisionTreeClassificationModel,
               names: list[str] | None = None) -> DataFrame:
    return spark.createDataFrame(tree_node_rows(spark, model, names), NODE_SCHEMA)


def named_columns(df: DataFrame, names: list[str], features: str = "features") -> DataFrame:
    """Lay an array<double> feature column out as one column per name."""
    cols = [F.col(features)[i].alias(n) for i, n in enumerate(names)]
    return df.select(*[c for c in df.columns if c != features], *cols)


def fit_assembled_tree(train: DataFrame, names: list[str], p: TreeParams = TreeParams()
                       ) -> PipelineModel:
    """Two-stage pipeline: assemble named columns in order, then the tree."""
    assembler = VectorAssembler(inputCols=list(names), outputCol="features")
    return Pipeline(stages=[assembler, tree_estimator(p)]).fit(train)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)
