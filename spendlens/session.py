"""Session settings and the shared working folder.

Jobs that materialise tables or keep streaming progress write below the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  The folder is
read from the session; only when it is unset, as on a laptop or in tests,
``ensure_work_root`` creates a private one.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, ANSI arithmetic guarded by try_*
# functions, adaptive execution for skew and partition coalescing, and at most 256
# tasks to list folders (else one for each of many thousand event shards).
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
}


def build_session(master: str = "local[*]", app: str = "spendlens", shuffle_partitions: int = 8) -> SparkSession:
    """A session for local runs; on a cluster, configure the session in the launcher instead."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def ensure_work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one.  Only a local session without one gets a private
    folder; on a cluster a machine-local folder would be invisible to the
    executors, so the setting is required there.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="spendlens-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared working root."""
    return f"{ensure_work_root(spark)}/{job}/{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, job: str, root: str) -> str:
    """The stable folder of a table that ``job`` replaces on every run over the inputs under ``root``."""
    return f"{ensure_work_root(spark)}/tables/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}/{job}"
