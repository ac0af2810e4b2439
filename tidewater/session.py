"""Session helpers: a tuned SparkSession and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import threading

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_LOCAL_ROOTS: dict[int, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidewater", extra: dict | None = None) -> SparkSession:
    """A session with AQE on, UTC clock and the web UI off.

    On a cluster pass the cluster's master and a shuffle partition count that
    keeps each partition near 128-256 MB at the target scale; AQE coalesces
    small ones and splits skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.compression.codec", "zstd")
        # Remove checkpoint files once nothing refers to their data any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder that written tables and checkpoints live under.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a private temporary folder, which is then also made the
    checkpoint folder.  A cluster session without the setting is an error:
    a machine-local folder would vanish with its executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    key = id(sc)
    if key in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[key]
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    with _LOCK:
        if key not in _LOCAL_ROOTS:
            folder = tempfile.mkdtemp(prefix="tidewater-")
            sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
            _LOCAL_ROOTS[key] = folder
        return _LOCAL_ROOTS[key]
