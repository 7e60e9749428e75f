"""Spark session setup and the shared storage folders the jobs write to.

Jobs that store results (stored datasets, streaming targets, written text) put them
under one root folder.  On a cluster that root must be shared storage, so it comes
from the session: ``spark.areastats.store.dir`` if set, else the folder named by
``spark.checkpoint.dir``.  Only on one machine (a laptop or a test) may both be unset;
the library then picks a local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_DIR_KEY = "spark.areastats.store.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def build_session(
    app_name: str = "areastats",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``shuffle_partitions`` should follow the data size: about one partition per
    128-256 MB of shuffled data on a cluster, the core count on one machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Checkpoints cut lineage inside jobs; remove their files once unused.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets a local one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured and not (sc.master == "local" or sc.master.startswith("local[")):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all machines share")
    folder = configured or tempfile.mkdtemp(prefix="areastats-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def storage_root(spark: SparkSession) -> str:
    """Root folder for stored datasets and other written output of the jobs."""
    configured = spark.conf.get(STORE_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/areastats"
    root = ensure_checkpoint_dir(spark).rstrip("/") + "/areastats"
    spark.conf.set(STORE_DIR_KEY, root)
    return root


def limit_batch_rows(spark: SparkSession, rows: int) -> None:
    """From now on the session hands at most ``rows`` rows at a time to Python; a lower limit stays.

    Spark counts rows, not what they hold, so rows with long lists need smaller batches.
    """
    current = int(spark.conf.get(BATCH_ROWS_KEY))
    if current <= 0 or current > rows:
        spark.conf.set(BATCH_ROWS_KEY, str(rows))


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, never used folder path under the storage root."""
    return f"{storage_root(spark)}/{purpose}-{uuid.uuid4().hex}"
