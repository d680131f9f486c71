"""Inputs of any name and shape, and jobs that run again after a stop."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from sieve import api
from sieve.operators import curves
from sieve.operators.parsing import EmptyInputError, InvalidLineError, annotate_lines
from sieve.plans import context, jobs


def _lines(n: int) -> str:
    """Made-up lines for the test: the class follows from the first field."""
    return "".join(f"{i % 7},{i % 5},{'anomaly' if i % 7 > 3 else 'normal'}\n" for i in range(n))


@pytest.fixture()
def folder():
    root = tempfile.mkdtemp(prefix="any-name-")
    for name in ("kdd.data", "more"):
        with open(os.path.join(root, name), "w") as f:
            f.write(_lines(150))
    return root


def test_files_of_any_name_and_width(spark, folder):
    valid, rejected = api.load_labeled_table(spark, folder)
    assert valid.count() == 300 and rejected.count() == 0
    out = jobs.run_tree_job(spark, folder, tempfile.mkdtemp() + "/r", seeds=[0, 1]).collect()
    moved = shutil.copytree(folder, tempfile.mkdtemp() + "/elsewhere")
    assert jobs.run_tree_job(spark, moved, tempfile.mkdtemp() + "/r", seeds=[0, 1]).collect() == out


def test_a_bad_line_stops_the_job_without_a_quarantine(spark, folder):
    with open(os.path.join(folder, "bad"), "w") as f:
        f.write("1,x,normal\n")
    with pytest.raises(InvalidLineError):
        jobs.run_tree_job(spark, folder, tempfile.mkdtemp() + "/r", seeds=[0])


@pytest.mark.parametrize("text", ["", "\n  \n"])
def test_input_without_lines_is_refused_clearly(spark, text):
    root = tempfile.mkdtemp(prefix="no-lines-")
    with open(os.path.join(root, "empty"), "w") as f:
        f.write(text)
    with pytest.raises(EmptyInputError):
        api.load_labeled_table(spark, root)
    with pytest.raises(EmptyInputError):
        jobs.run_tree_job(spark, root, tempfile.mkdtemp() + "/r")


@pytest.mark.parametrize("value, reason", [("1,2,anomaly,\r", "width"), ("7\u0085,2,normal", "not_numeric"),
                                           ("1,2,anomaly,,", None)])
def test_line_end_characters_are_part_of_the_line(spark, value, reason):
    row = annotate_lines(spark.createDataFrame([(1, value)], "line_id long, value string"), 2).first()
    assert row["reason"] == reason


def test_new_files_are_seen(spark):
    base = tempfile.mkdtemp(prefix="grows-")
    rows = [(i, line) for i, line in enumerate(_lines(60).splitlines())]
    df = spark.createDataFrame(rows, "line_id long, value string")
    df.where("line_id < 40").write.parquet(f"{base}/conn_lines.parquet")
    assert context.lines_holdout(spark, base, 2).data.count() == 40
    df.where("line_id >= 40").write.mode("append").parquet(f"{base}/conn_lines.parquet")
    assert context.lines_holdout(spark, base, 2).data.count() == 60


def test_approximate_area_of_closely_packed_scores(spark):
    df = spark.range(4000).select(F.lit("d").alias("g"), (F.col("id") * 1e-9).alias("score"),
                                  (F.col("id") >= 2000).cast("double").alias("label"))
    assert curves.approx_auc(df, ["g"]).first()["auc_approx"] == pytest.approx(1.0, abs=0.005)
