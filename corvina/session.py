"""Session helpers: building a session for command-line use and finding the
shared folder that jobs write their tables and stream checkpoints to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "corvina",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE (coalescing and
    skew-join splitting), RocksDB state for the streams (de-duplication state
    then lives off the JVM heap), checkpoint files removed by Spark once
    their data is no longer referenced, no web UI. On a cluster pass
    ``master=None`` and let spark-submit decide."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state."
                       "RocksDBStateStoreProvider")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and
    Spark already checkpoints there. A local session without it gets a fresh
    temporary folder; anywhere else a folder of one machine would lose data, so
    the setting is required."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    root = spark.conf.get(_CHECKPOINT_KEY, None) or current
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="corvina-")
    if not spark.conf.get(_CHECKPOINT_KEY, None):
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not current:
        sc.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Stable output folder for one job (and input ``source``) under the
    shared checkpoint folder.

    The same job and input give the same folder, so a rerun replaces earlier
    output and a restarted stream finds its checkpoint; another input gets
    another folder, so runs over different data never overwrite each other."""
    root = checkpoint_root(spark).rstrip("/") + "/corvina/" + name
    if source:
        root += "/" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return root
