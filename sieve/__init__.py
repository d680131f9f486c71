"""sieve: parse labelled capture lines and train, score and evaluate binary
classifiers and deployed detectors on Spark.

The package is organised the way a Spark job is built:

- ``sieve.sources``   readers for landing text files and Parquet tables
- ``sieve.functions`` column expressions (parsing, labels, splits, slots)
- ``sieve.operators`` DataFrame-in, DataFrame-out building blocks
- ``sieve.plans``     the batch jobs, each ``(spark, base_dir) -> DataFrame``
- ``sieve.streaming`` Structured Streaming versions of the ingest jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

# Bumped whenever a change alters results that resumable jobs store.
__version__ = "0.1.0"
