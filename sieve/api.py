"""The main entry points in one place.

```python
from sieve import api
valid, rejected = api.load_labeled_table(spark, "landing/", mode="permissive")
train, test = api.train_test_split(valid, seed=0, key="line_key")
results = api.repeated_holdout(valid, "tree", key="line_key")
api.write_results_text(results, "out/tree-results")
```
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.lines import DEFAULT_ZERO_CLASS
from sieve.operators import curves, parsing, sampling
from sieve.operators.curves import (area_under_roc, best_threshold, f_measure_curve,
                                    max_f_rows, roc_curve)
from sieve.operators.holdout import SEEDS, Holdout, with_result_line
from sieve.operators.models import (LogRegParams, TreeParams, fit_logreg, fit_tree, predict,
                                    score_logreg)
from sieve.operators.sinks import write_result_lines
from sieve.plans.jobs import KEY, keyed_lines

__all__ = [
    "load_labeled_table", "train_test_split", "repeated_holdout", "accuracy",
    "write_results_text", "roc_curve", "f_measure_curve", "area_under_roc", "best_threshold",
    "max_f_rows", "fit_tree", "fit_logreg", "predict", "score_logreg", "TreeParams",
    "LogRegParams",
]


def load_labeled_table(spark: SparkSession, path: str, zero_class: str = DEFAULT_ZERO_CLASS,
                       width: int | None = None, mode: str = "strict"
                       ) -> tuple[DataFrame, DataFrame]:
    """Read landing text files into (valid, rejected) tables.

    Valid rows are ``line_key, label, features``; ``line_key`` is
    ``<file>#<line_no>``. Without ``width``, the most common feature count of
    the non-blank lines is used (one small aggregate); input without any is refused.
    """
    lines = keyed_lines(spark, path)
    if width is None:
        width = parsing.common_width(lines)
    return parsing.parse_lines(lines, width, zero_class, mode, keep=(KEY,))


def train_test_split(df: DataFrame, seed: int, train_fraction: float = 0.7,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Keyed hash split when ``key`` is given (repeatable under any
    partitioning), else Spark's seeded ``randomSplit``."""
    if key is not None:
        return sampling.hash_split(df, key, seed, train_fraction)
    train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed)
    return train, test


def accuracy(predictions: DataFrame, prediction: str = "prediction",
             label: str = "label") -> DataFrame:
    """One row: ``n``, ``n_correct`` and ``accuracy`` (null on no rows)."""
    out = predictions.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count(F.when(F.col(prediction) == F.col(label), 1)).cast("bigint").alias("n_correct"))
    return out.withColumn("accuracy", F.when(F.col("n") > 0, F.col("n_correct") / F.col("n")))


def repeated_holdout(df: DataFrame, model: str = "tree", key: str | None = None,
                     seeds: Sequence[int] = SEEDS, train_fraction: float = 0.7,
                     tree: TreeParams = TreeParams(), logreg: LogRegParams = LogRegParams()
                     ) -> DataFrame:
    """Per seed: split, fit, score and measure; the logistic model's threshold
    is tuned on training F1. ``df`` has ``label`` and ``features``, an array or a
    vector. Splits go by ``key``, by default ``line_key``; a table without one is
    split by row, which repeats as long as its rows keep their order. Returns ``seed, n_test, n_correct, accuracy,
    result_line`` (plus ``threshold`` for the logistic model)."""
    key = key or KEY
    if key == KEY and KEY not in df.columns:
        df = df.withColumn(KEY, F.monotonically_increasing_id())
    h = Holdout(df, key, train_fraction)
    if model == "tree":
        r = h.tree_results(seeds, tree).select("seed", F.col("n").alias("n_test"),
                                               "n_correct", "accuracy")
    elif model == "logreg":
        r = h.logreg_results(seeds, logreg).select("seed", "n_test", "n_correct", "accuracy",
                                                   "threshold")
    else:
        raise ValueError(f"model must be 'tree' or 'logreg', got {model!r}")
    return with_result_line(r)


def write_results_text(results: DataFrame, path: str) -> str:
    """One result line per seed, in seed order, replacing earlier output."""
    write_result_lines(results, path)
    return path


def curve_points(df: DataFrame, group_cols: list[str] | None = None, score: str = "score",
                 label: str = "label") -> DataFrame:
    """Exact ROC and F-measure points per group (see ``sieve.operators.curves``)."""
    return curves.curve_points(df, group_cols or [], score, label)
