"""Session-level helpers: shared scratch folders and a local session builder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_ROOTS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage, and it is required.
    In local mode an unset value is replaced by a fresh temporary folder, so
    single-machine runs and tests work without configuration.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    root = sc.getConf().get(CHECKPOINT_CONF, None) or _ROOTS.get(app)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="sieve-ckpt-")
    _ROOTS[app] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored_path(spark: SparkSession, base: str, name: str) -> str:
    """The folder under the shared checkpoint root where the job ``name`` keeps
    its output for the data folder ``base``; the same on every run."""
    digest = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{digest}"


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  app_name: str = "sieve", checkpoint_dir: str | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
