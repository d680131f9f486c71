"""Command line for the end-to-end holdout jobs.

    spark-submit sieve/cli.py tree   LANDING OUTPUT [--quarantine Q]
    spark-submit sieve/cli.py logreg LANDING OUTPUT [--quarantine Q] [--report R]

Options: ``--seeds 0-9`` (a range or a comma list), ``--train-fraction 0.7``,
``--width`` (feature fields per line, by default the most common number). Every argument is checked before a
Spark session is started; the session takes its settings from spark-submit.
"""

from __future__ import annotations

import argparse
import sys

from sieve.plans.jobs import JobSpec


def parse_seeds(text: str) -> tuple[int, ...]:
    """``0-9`` or ``0,3,7``."""
    text = text.strip()
    if "-" in text and "," not in text:
        lo, hi = (int(x) for x in text.split("-", 1))
        if hi < lo:
            raise argparse.ArgumentTypeError(f"empty seed range {text!r}")
        return tuple(range(lo, hi + 1))
    try:
        return tuple(int(x) for x in text.split(","))
    except ValueError as e:
        raise argparse.ArgumentTypeError(f"bad seed list {text!r}") from e


def build_spec(argv: list[str]) -> JobSpec:
    p = argparse.ArgumentParser(prog="sieve", description=__doc__.splitlines()[0])
    p.add_argument("model", choices=["tree", "logreg"])
    p.add_argument("landing", help="folder of landing text files")
    p.add_argument("output", help="folder for the per-seed result lines")
    p.add_argument("--quarantine", help="folder for rejected lines and their reasons")
    p.add_argument("--report", help="folder for per-seed logistic reports")
    p.add_argument("--seeds", type=parse_seeds, default=tuple(range(10)))
    p.add_argument("--train-fraction", type=float, default=0.7)
    p.add_argument("--width", type=int, default=None)
    a = p.parse_args(argv)
    spec = JobSpec(a.landing, a.output, a.model, a.quarantine, a.report, a.seeds,
                   a.train_fraction, a.width)
    spec.validate()
    return spec


def main(argv: list[str] | None = None) -> int:
    try:
        spec = build_spec(sys.argv[1:] if argv is None else argv)
    except ValueError as e:
        print(f"sieve: {e}", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from sieve.plans.jobs import run_holdout_job
    spark = SparkSession.builder.appName(f"sieve {spec.model} holdout").getOrCreate()
    for row in run_holdout_job(spark, spec).collect():
        print(row["result_line"])
    return 0


if __name__ == "__main__":
    sys.exit(main())
