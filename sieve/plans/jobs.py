"""End-to-end holdout jobs from landing text files.

``run_holdout_job`` is the batch job a scheduler runs: read the landing text
files, quarantine rejected lines with their reason, parse once, run the
seeded holdout for the tree or the tuned logistic model, and write one
``Seed: <seed>, Accuracy: <accuracy>`` line per seed, in seed order. Every
output replaces what an earlier run left at the same path, and the split
depends only on each line's key, so a rerun after a stop writes the same
output.

Text lines carry no id, so the split key of a line is
``<file_name>#<line_no>``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.lines import DEFAULT_ZERO_CLASS
from sieve.functions.split import train_cut
from sieve.operators import curves, models, parsing
from sieve.operators.holdout import SEEDS, Holdout, with_result_line
from sieve.operators.models import LogRegParams, TreeParams
from sieve.operators.sinks import set_aside, write_result_lines, write_table
from sieve.sources.landing import read_landing_text

KEY = "line_key"


@dataclass(frozen=True)
class JobSpec:
    landing_path: str
    output_path: str
    model: str = "tree"
    quarantine_path: str | None = None
    report_path: str | None = None
    seeds: tuple[int, ...] = SEEDS
    train_fraction: float = 0.7
    width: int | None = None
    zero_class: str = DEFAULT_ZERO_CLASS
    tree: TreeParams = TreeParams()
    logreg: LogRegParams = LogRegParams()

    def validate(self) -> None:
        """Check every parameter before any Spark work starts."""
        for name in ("landing_path", "output_path"):
            if not isinstance(getattr(self, name), str) or not getattr(self, name):
                raise ValueError(f"{name} must be a non-empty path")
        if self.model not in ("tree", "logreg"):
            raise ValueError(f"model must be 'tree' or 'logreg', got {self.model!r}")
        if not self.seeds or len(set(self.seeds)) != len(self.seeds):
            raise ValueError("seeds must be a non-empty list without repeats")
        if not all(isinstance(s, int) and s >= 0 for s in self.seeds):
            raise ValueError("seeds must be non-negative integers")
        train_cut(self.train_fraction)
        if self.width is not None and self.width < 1:
            raise ValueError(f"width must be positive, got {self.width}")
        outputs = [p for p in (self.output_path, self.quarantine_path, self.report_path) if p]
        if len(set(outputs)) != len(outputs) or self.landing_path in outputs:
            raise ValueError("input and output paths must all differ")
        self.tree.validate()
        self.logreg.validate()


def keyed_lines(spark: SparkSession, landing_path: str) -> DataFrame:
    """Landing lines with a key of file and line number. The file counts from the
    landing folder, so moving the folder changes no key and no split."""
    lines = read_landing_text(spark, landing_path)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = F.lit(fs.makeQualified(path).toUri().getRawPath().rstrip("/") + "/")
    below = F.instr("file_name", root)
    own = F.when(below > 0, F.substr("file_name", below + F.length(root))).otherwise(
        F.substring_index("file_name", "/", -1))
    return lines.withColumn(KEY, F.concat_ws("#", own, F.col("line_no").cast("string")))


def write_logreg_report(spark: SparkSession, h: Holdout, seeds: Sequence[int],
                        params: LogRegParams, names: list[str], path: str) -> str:
    """Per seed: coefficients, loss history, exact training ROC and AUC, as
    four tables under ``path``."""
    fitted = h.fit_all(lambda s: h.logreg(s, params), seeds)
    coef_rows, loss_rows = [], []
    for s, m in zip(seeds, fitted):
        coef_rows += [(int(s), t, p, w) for t, p, w in models.coefficient_rows(m, names)]
        loss_rows += [(int(s), i, float(v)) for i, v in enumerate(m.summary.objectiveHistory)]
    write_table(spark.createDataFrame(coef_rows, "seed bigint, term string, pos int, weight double"),
                f"{path}/coefficients")
    write_table(spark.createDataFrame(loss_rows, "seed bigint, iteration int, objective double"),
                f"{path}/objective_history")
    pts = h.training_curves(seeds, params)
    write_table(pts.select("seed", "threshold", "fpr", "tpr", "f_measure"), f"{path}/roc")
    write_table(curves.auc_from_points(pts, ["seed"]), f"{path}/auc")
    return path


def _load(spark: SparkSession, spec: JobSpec) -> tuple[int, DataFrame]:
    """The width and all lines, parsed once and set aside, with rejected ones in
    the quarantine. Without a width, the text is read once more to find it."""
    lines = keyed_lines(spark, spec.landing_path)
    width = spec.width or parsing.common_width(lines)
    parsed = set_aside(parsing.annotate_lines(lines, width, spec.zero_class).select(
        "file_name", "line_no", "arrived_at", KEY, "reason", "label", "features",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")), "parsed-lines")
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "arrived_at", "reason", "value")
    if spec.quarantine_path:
        write_table(rejected, spec.quarantine_path)
    elif first := rejected.limit(1).collect():
        raise parsing.InvalidLineError(f"invalid line: {first[0].asDict()}")
    return width, parsed


def run_holdout_job(spark: SparkSession, spec: JobSpec) -> DataFrame:
    """Run the job described by ``spec`` and return its per-seed results.

    Without a width, the most common one counts. Rejected lines go to the
    quarantine; without one, the first of them stops the job.
    """
    spec.validate()
    width, ann = _load(spark, spec)
    valid = ann.where(F.col("reason").isNull()).select(KEY, "label", "features")
    h = Holdout(valid, KEY, spec.train_fraction)
    try:
        if spec.model == "tree":
            r = h.tree_results(spec.seeds, spec.tree).select(
                "seed", F.col("n").alias("n_test"), "n_correct", "accuracy")
        else:
            r = h.logreg_results(spec.seeds, spec.logreg).select(
                "seed", "n_test", "n_correct", "accuracy", "threshold")
            if spec.report_path:
                write_logreg_report(spark, h, spec.seeds, spec.logreg,
                                    [f"f{i}" for i in range(width)], spec.report_path)
        return write_result_lines(with_result_line(r), spec.output_path)
    finally:
        h.unpersist()


def run_tree_job(spark: SparkSession, landing_path: str, output_path: str,
                 quarantine_path: str | None = None, seeds: Sequence[int] = SEEDS,
                 train_fraction: float = 0.7, params: TreeParams = TreeParams(),
                 width: int | None = None) -> DataFrame:
    return run_holdout_job(spark, JobSpec(landing_path, output_path, "tree", quarantine_path,
                                          None, tuple(seeds), train_fraction, width, tree=params))


def run_logreg_job(spark: SparkSession, landing_path: str, output_path: str,
                   quarantine_path: str | None = None, report_path: str | None = None,
                   seeds: Sequence[int] = SEEDS, train_fraction: float = 0.7,
                   params: LogRegParams = LogRegParams(), width: int | None = None
                   ) -> DataFrame:
    return run_holdout_job(spark, JobSpec(landing_path, output_path, "logreg", quarantine_path,
                                          report_path, tuple(seeds), train_fraction, width,
                                          logreg=params))


def run_both_jobs(spark: SparkSession, landing_path: str, output_path: str,
                  quarantine_path: str | None = None, seeds: Sequence[int] = SEEDS) -> DataFrame:
    """Run both models' holdouts over one folder of text, parsed once.

    File names and the number of features can be anything: every file is read,
    and the most common width counts. The result lines go to ``tree`` and
    ``logreg`` in ``output_path``. Returns per model and seed how many lines were
    read, rejected, trained on and tested, and how many tested ones were right.
    """
    spec = JobSpec(landing_path, output_path, quarantine_path=quarantine_path, seeds=tuple(seeds))
    spec.validate()
    width, ann = _load(spark, spec)
    n = ann.agg(F.count("*").alias("all"), F.count("reason").alias("rejected")).first()
    h = Holdout(ann.where(F.col("reason").isNull()).select(KEY, "label", "features"), KEY)

    def run(model: str, results: DataFrame) -> DataFrame:
        written = write_result_lines(with_result_line(results), f"{output_path}/{model}")
        n_train = F.lit(n["all"] - n["rejected"]) - F.col("n_test")
        return written.select(
            F.lit(model).alias("model"), "seed", F.lit(width).cast("int").alias("width"),
            F.lit(n["all"]).cast("bigint").alias("n_lines"), F.lit(n["rejected"]).cast("bigint").alias("n_rejected"),
            n_train.cast("bigint").alias("n_train"), "n_test", "n_correct", "accuracy")

    try:
        h.fit_both(seeds)
        return run("tree", h.tree_results(seeds).withColumnRenamed("n", "n_test")).union(
            run("logreg", h.logreg_results(seeds)))
    finally:
        h.unpersist()
