"""Session helpers: building a local session and locating shared storage.

Jobs that must cut lineage or keep state write under the folder the cluster
names in ``spark.checkpoint.dir``. The setting is read from the session; only
a local session without it gets a private temporary folder (as in tests),
because a machine-local folder is not shared across executors on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "gridiron") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on,
    UTC session time, no web UI."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Lineage cuts write reliable checkpoints; remove them once unreferenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the context's checkpoint directory or ``spark.checkpoint.dir``. A
    local session with neither gets a fresh temporary folder; a cluster
    session without it is an error, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        # The configured base is stable across applications, so stored state
        # (high-water marks, streaming offsets) survives a restart.
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs that keep state or cut lineage "
            "need a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="gridiron-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder for tables a job writes."""
    return "/".join([checkpoint_root(spark), "gridiron", *parts])


def data_tag(data_dir: str) -> str:
    """A short stable tag of an input folder, so stored state of different
    inputs never mixes. URIs count as they are; a plain path is made absolute."""
    whole = data_dir.rstrip("/") if ":/" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(whole.encode("utf-8")).hexdigest()[:12]
