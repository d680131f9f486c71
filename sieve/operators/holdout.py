"""Repeated seeded holdout: split, fit, score and measure per seed.

``Holdout`` wraps a labelled table (key, label, features). The table is
parsed once and stored as Parquet below the checkpoint folder, which leaves the
executors' memory to the fits; every seed's split is a filter on the key hash,
stored with the rows, so the ten splits never rescan, reparse or rehash the source. Models are fitted on
a few driver threads at once (Spark schedules their jobs concurrently), as many
as ``ROWS_AT_ONCE`` allows, and memoised per (seed, parameters), so reports that
need the same model reuse it. Per-seed metrics for all seeds are one aggregation over rows that
were read once and judged by each seed's model.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions.split import is_train, split_bucket, train_cut
from sieve.functions.text import result_line
from sieve.operators import curves
from sieve.operators.models import (LogRegParams, TrainingSetError, TreeParams, as_vectors, fit_logreg,
                                    fit_tree, predict, score_logreg)
from sieve.session import scratch_path

SEEDS = tuple(range(10))

#: Spark ML keeps about 300 bytes in memory for each row of a running fit. Fits run
#: at once while their tables have no more rows than this together; a larger table
#: keeps all cores busy with one fit.
ROWS_AT_ONCE = 8_000_000

#: So many seeds' models judge the rows in one pass; more would make plans too wide.
SEEDS_A_PASS = 10


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class Holdout:
    """Seeded train/test evaluation over one labelled table."""

    #: Seeds whose buckets are stored with the rows; those of others are worked out.
    HASHED = SEEDS

    def __init__(self, data: DataFrame, key: str, train_fraction: float = 0.7,
                 threads: int = 4, persist: bool = True):
        train_cut(train_fraction)
        missing = {key, "label", "features"} - set(data.columns)
        if missing:
            raise ValueError(f"labelled table lacks columns {sorted(missing)}")
        self.key = key
        self.train_fraction = train_fraction
        self.threads = max(1, threads)
        prepared = as_vectors(data.select(key, "label", "features"))
        self._rows = self._stored(prepared.withColumns(
            {f"_bucket_{s}": split_bucket(F.col(key), s).cast("short") for s in self.HASHED})) if persist else prepared
        self.data = self._rows.select(key, "label", "features")
        at_once = ROWS_AT_ONCE // max(1, self.data.count()) if persist else self.threads
        self._fits = threading.BoundedSemaphore(min(16, max(1, at_once)))
        self._models: dict[tuple, object] = {}
        self._lock = threading.Lock()
        self._making: dict[tuple, threading.Lock] = {}
        self._checked: set[tuple] = set()

    def _stored(self, rows: DataFrame) -> DataFrame:
        """``rows``, read back from files below the checkpoint folder. The files stay
        until that folder is cleaned, since results are worked out from them later."""
        path = scratch_path(rows.sparkSession, "labelled-rows")
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    # splits -------------------------------------------------------------
    def _flag(self, seed: int, train_fraction: float | None):
        return is_train(F.col(self.key), seed, train_fraction or self.train_fraction)

    def _stored_flag(self, seed: int, train_fraction: float | None):
        """``_flag`` for the holdout's own rows, from the stored bucket if there is one."""
        if f"_bucket_{seed}" in self._rows.columns:
            return F.col(f"_bucket_{seed}") < train_cut(train_fraction or self.train_fraction)
        return self._flag(seed, train_fraction)

    def train(self, seed: int, train_fraction: float | None = None) -> DataFrame:
        return self._rows.where(self._stored_flag(seed, train_fraction)).select(self.data.columns)

    def test(self, seed: int, train_fraction: float | None = None) -> DataFrame:
        return self._rows.where(self._tested(seed, train_fraction)).select(self.data.columns)

    def _tested(self, seed: int, train_fraction: float | None):
        """Whether one of the holdout's own rows is a test row of ``seed``."""
        return ~self._stored_flag(seed, train_fraction)

    # models -------------------------------------------------------------
    def _once(self, key: tuple, make: Callable):
        """What ``make`` returns, made once per ``key``: a thread that asks for it
        meanwhile waits for the first one's."""
        with self._lock:
            making = self._making.setdefault(key, threading.Lock())
        with making:
            if key not in self._models:
                self._models[key] = make()
            return self._models[key]

    def _model(self, kind: str, seed: int, params, train_fraction: float | None,
               fit: Callable):
        tf = train_fraction or self.train_fraction

        def fitted():
            self.check_seeds([seed], tf)
            with self._fits:
                return fit(self.train(seed, tf), params)

        return self._once((kind, seed, params, tf), fitted)

    def tree(self, seed: int, params: TreeParams = TreeParams(),
             train_fraction: float | None = None):
        return self._model("tree", seed, params, train_fraction, fit_tree)

    def logreg(self, seed: int, params: LogRegParams = LogRegParams(),
               train_fraction: float | None = None):
        fit_params = LogRegParams(params.max_iter, params.reg_param, params.elastic_net_param,
                                  params.tol, False)
        return self._model("logreg", seed, fit_params, train_fraction,
                           lambda tr, p: fit_logreg(tr, p))

    def check_seeds(self, seeds: Sequence[int], train_fraction: float | None = None) -> None:
        """Check every seed's training set in one pass over the table: each
        must hold rows of both classes (one conditional count per seed)."""
        tf = train_fraction or self.train_fraction
        todo = [s for s in seeds if (s, tf) not in self._checked]
        if not todo:
            return
        y = F.col("label")
        aggs = []
        for s in todo:
            tr = self._stored_flag(s, tf)
            aggs += [F.count(F.when(tr, 1)).alias(f"n_{s}"),
                     F.count(F.when(tr & (y == 0.0), 1)).alias(f"z_{s}")]
        row = self._rows.agg(*aggs).first()
        for s in todo:
            n, z = row[f"n_{s}"], row[f"z_{s}"]
            if n == 0:
                raise TrainingSetError(f"seed {s}: training set is empty")
            if z in (0, n):
                raise TrainingSetError(f"seed {s}: training set holds only one class")
            self._checked.add((s, tf))

    def fit_all(self, fit_one: Callable[[int], object], seeds: Sequence[int]) -> list:
        """Fit one model per seed, a few at a time."""
        seeds = list(seeds)
        if self.threads == 1 or len(seeds) == 1:
            return [fit_one(s) for s in seeds]
        with ThreadPoolExecutor(max_workers=min(self.threads, len(seeds))) as pool:
            return list(pool.map(fit_one, seeds))

    def fit_both(self, seeds: Sequence[int] = SEEDS, tree: TreeParams = TreeParams(),
                 logreg: LogRegParams = LogRegParams()) -> None:
        """Fit the tree and the logistic model of every seed from one pool, so
        small fits overlap."""
        self.check_seeds(seeds)
        jobs = [(self.tree, s, tree) for s in seeds] + [(self.logreg, s, logreg) for s in seeds]
        with ThreadPoolExecutor(max_workers=self.threads) as pool:
            list(pool.map(lambda job: job[0](*job[1:]), jobs))

    def results_of_both(self, seeds: Sequence[int] = SEEDS, tree: TreeParams = TreeParams(),
                        logreg: LogRegParams = LogRegParams()) -> DataFrame:
        """Per model and seed: ``n_test``, ``n_correct`` and ``accuracy``."""
        self.fit_both(seeds, tree, logreg)
        return self.tree_results(seeds, tree).select(
            "seed", F.lit("tree").alias("model"), F.col("n").alias("n_test"), "n_correct", "accuracy").union(
            self.logreg_results(seeds, logreg).select("seed", F.lit("logreg"), "n_test", "n_correct", "accuracy"))

    def judged_unseen(self, rows: DataFrame, seeds: Sequence[int] = SEEDS, tree: TreeParams = TreeParams(),
                      logreg: LogRegParams | None = None) -> DataFrame:
        """Add ``unseen`` to ``rows`` (key, label, features): for each seed whose
        models weren't trained on the row, ``seed`` and whether the tree and, if
        asked for, the tuned logistic model get the label right (``tree``,
        ``logreg``). A row meets all models in one pass."""
        cuts = {}
        if logreg is not None:
            cuts = {r["seed"]: r["threshold"] for r in self.tuned_thresholds(seeds, logreg).collect()}
        self.check_seeds(seeds)
        self.fit_all(lambda s: self.tree(s, tree), seeds)
        out, judged = as_vectors(rows), []
        for s in seeds:
            m = self.tree(s, tree)
            out = m.transform(out, {m.predictionCol: f"_tree_{s}", m.rawPredictionCol: f"_raw_{s}", m.probabilityCol: ""})
            found = [F.lit(int(s)).cast("bigint").alias("seed"), (F.col(f"_tree_{s}") == F.col("label")).alias("tree")]
            if logreg is not None:
                m = self.logreg(s, logreg)
                out = m.transform(out, {m.predictionCol: "", m.rawPredictionCol: "", m.probabilityCol: f"_score_{s}"})
                score = vector_to_array(F.col(f"_score_{s}"))[1]
                above = score >= cuts[s] if logreg.inclusive else score > cuts[s]
                found.append((above == (F.col("label") == 1.0)).alias("logreg"))
            judged.append(F.when(~self._flag(s, None), F.struct(*found)))
        return out.select(*rows.columns, F.array_compact(F.array(*judged)).alias("unseen"))

    def judged(self, seeds: Sequence[int], which: str = "test", tree: TreeParams | None = None,
               logreg: LogRegParams | None = None, train_fraction: float | None = None) -> DataFrame:
        """``seed`` and ``label`` of every seed's test (or training) rows, with the
        tree's ``prediction`` and the logistic model's ``score``, as asked for.

        A row is read once for ``SEEDS_A_PASS`` seeds and meets only the models
        that are to judge it."""
        frames = []
        for at in range(0, len(seeds), SEEDS_A_PASS):
            out, found = self._rows, []
            for s in seeds[at:at + SEEDS_A_PASS]:
                cols = [F.lit(int(s)).cast("bigint").alias("seed"), F.col("label")]
                if tree is not None:
                    m = self.tree(s, tree, train_fraction)
                    out = m.transform(out, {m.predictionCol: f"_tree_{s}", m.rawPredictionCol: f"_raw_{s}", m.probabilityCol: ""})
                    cols.append(F.col(f"_tree_{s}").alias("prediction"))
                if logreg is not None:
                    m = self.logreg(s, logreg, train_fraction)
                    out = m.transform(out, {m.predictionCol: "", m.rawPredictionCol: "", m.probabilityCol: f"_score_{s}"})
                    cols.append(vector_to_array(F.col(f"_score_{s}"))[1].alias("score"))
                own = self._stored_flag(s, train_fraction) if which == "train" else self._tested(s, train_fraction)
                found.append(F.when(own, F.struct(*cols)))
            # the outer form adds no filter that would work the models' answers out twice
            frames.append(out.select(F.array(*found).alias("found")).select(F.inline_outer("found")).where("seed is not null"))
        return _union_all(frames)

    # tree ---------------------------------------------------------------
    def tree_predictions(self, seed: int, params: TreeParams = TreeParams(), which: str = "test",
                         train_fraction: float | None = None, keep: list[str] | None = None
                         ) -> DataFrame:
        model = self.tree(seed, params, train_fraction)
        rows = self.test(seed, train_fraction) if which == "test" else self.train(seed, train_fraction)
        return predict(model, rows, keep or [self.key, "label"])

    def tree_results(self, seeds: Sequence[int] = SEEDS, params: TreeParams = TreeParams(),
                     which: str = "test", train_fraction: float | None = None) -> DataFrame:
        """Per seed: n, n_correct, accuracy of the tree on test (or training) rows."""
        self.check_seeds(seeds, train_fraction)
        self.fit_all(lambda s: self.tree(s, params, train_fraction), seeds)
        scored = self.judged(seeds, which, tree=params, train_fraction=train_fraction)
        out = scored.groupBy("seed").agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.count(F.when(F.col("prediction") == F.col("label"), 1)).cast("bigint")
            .alias("n_correct"))
        return out.withColumn("accuracy", F.col("n_correct") / F.col("n"))

    # logistic -----------------------------------------------------------
    def logreg_scores(self, seed: int, params: LogRegParams = LogRegParams(),
                      which: str = "train", train_fraction: float | None = None,
                      keep: list[str] | None = None) -> DataFrame:
        model = self.logreg(seed, params, train_fraction)
        rows = self.train(seed, train_fraction) if which == "train" else self.test(seed, train_fraction)
        return score_logreg(model, rows, keep or [self.key, "label"])

    def _scores_all(self, seeds: Sequence[int], params: LogRegParams, which: str,
                    train_fraction: float | None) -> DataFrame:
        self.check_seeds(seeds, train_fraction)
        self.fit_all(lambda s: self.logreg(s, params, train_fraction), seeds)
        return self.judged(seeds, which, logreg=params, train_fraction=train_fraction)

    def training_curves(self, seeds: Sequence[int] = SEEDS, params: LogRegParams = LogRegParams(),
                        train_fraction: float | None = None) -> DataFrame:
        """Exact curve points of each seed's model on its own training rows.

        Built once per (seeds, parameters): the per-score table behind it is
        already materialised, so threshold tuning and reports share it.
        """
        tf = train_fraction or self.train_fraction
        fit_params = LogRegParams(params.max_iter, params.reg_param, params.elastic_net_param,
                                  params.tol, False)
        k = ("curves", tuple(int(s) for s in seeds), fit_params, tf)
        return self._once(k, lambda: curves.curve_points(
            self._scores_all(seeds, params, "train", train_fraction), ["seed"]))

    def tuned_thresholds(self, seeds: Sequence[int] = SEEDS, params: LogRegParams = LogRegParams(),
                         train_fraction: float | None = None) -> DataFrame:
        """Per seed: the highest training threshold with the maximum F1.

        The result has one row per seed; it is computed once per (seeds,
        parameters) and kept as a small local table, so every report that
        cuts test rows with it reuses the same thresholds.
        """
        tf = train_fraction or self.train_fraction
        fit_params = LogRegParams(params.max_iter, params.reg_param, params.elastic_net_param,
                                  params.tol, False)
        k = ("thresholds", tuple(int(s) for s in seeds), fit_params, tf)
        rows = self._once(k, lambda: [tuple(r) for r in curves.best_threshold(
            self.training_curves(seeds, params, train_fraction), ["seed"]).select(
                "seed", "threshold", "max_f_measure", "n_at_max").collect()])
        spark = self.data.sparkSession
        return spark.createDataFrame(
            rows, "seed bigint, threshold double, max_f_measure double, n_at_max bigint")

    def logreg_results(self, seeds: Sequence[int] = SEEDS, params: LogRegParams = LogRegParams(),
                       train_fraction: float | None = None) -> DataFrame:
        """Per seed: threshold, n_test, correct counts under both cut rules,
        and ``n_correct``/``accuracy`` under the rule the params choose."""
        thresholds = self.tuned_thresholds(seeds, params, train_fraction)
        test = self._scores_all(seeds, params, "test", train_fraction)
        # one row per seed: the join side is bounded by the number of seeds
        joined = test.join(F.broadcast(thresholds.select("seed", "threshold")), "seed")
        counts = curves.accuracy_at_cut(joined, ["seed"], F.col("threshold"))
        out = counts.join(thresholds.select("seed", "threshold"), "seed")
        chosen = "n_correct_inclusive" if params.inclusive else "n_correct_strict"
        return out.select(
            "seed", "threshold", F.col("n").alias("n_test"), "n_correct_strict",
            "n_correct_inclusive", F.col(chosen).alias("n_correct"),
            (F.col(chosen) / F.col("n")).alias("accuracy"),
            (F.col("n_correct_strict") / F.col("n")).alias("accuracy_strict"),
            (F.col("n_correct_inclusive") / F.col("n")).alias("accuracy_inclusive"))

    def tuned_predictions(self, seed: int, params: LogRegParams = LogRegParams(),
                          train_fraction: float | None = None) -> DataFrame:
        """Test rows with score and the tuned prediction."""
        t = self.tuned_thresholds([seed], params, train_fraction).select("seed", "threshold")
        scored = self.logreg_scores(seed, params, "test", train_fraction).withColumn(
            "seed", F.lit(int(seed)).cast("bigint"))
        cut = (F.col("score") >= F.col("threshold")) if params.inclusive else \
            (F.col("score") > F.col("threshold"))
        # the threshold table holds one row for the seed
        return scored.join(F.broadcast(t), "seed").select(
            self.key, "label", "score", F.when(cut, 1.0).otherwise(0.0).alias("prediction"))

    def unpersist(self) -> None:
        """Forget the fitted models."""
        with self._lock:
            self._models.clear()


class OneOutHoldout(Holdout):
    """Holdout by source: ``key`` numbers the sources, and what other holdouts call
    a seed is the source whose rows are the test rows."""

    HASHED = ()

    def _flag(self, seed: int, train_fraction: float | None):
        return F.col(self.key) != F.lit(int(seed))


class PeriodHoldout(Holdout):
    """Holdout by time instead of by chance.

    ``key`` numbers the periods in order. What other holdouts call a seed is a
    period here: its rows are the test rows, those of all earlier periods the
    training rows.
    """

    HASHED = ()

    def _flag(self, seed: int, train_fraction: float | None):
        return F.col(self.key) < F.lit(int(seed))

    def _tested(self, seed: int, train_fraction: float | None):
        return F.col(self.key) == F.lit(int(seed))

    def training_sizes(self) -> dict[int, int]:
        """Training rows of every period whose training rows hold both classes."""
        sizes, n, zeros = {}, 0, 0
        for r in (self.data.groupBy(self.key).agg(F.count("*").alias("n"), F.count_if(F.col("label") == 0.0).alias("z"))
                  .orderBy(self.key).collect()):  # one row per period
            if 0 < zeros < n:
                sizes[int(r[self.key])] = n
            n, zeros = n + r["n"], zeros + r["z"]
        return sizes


def with_result_line(results: DataFrame) -> DataFrame:
    return results.withColumn("result_line", result_line(F.col("seed"), F.col("accuracy")))
