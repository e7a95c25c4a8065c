"""Spark session settings suited to these jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int | None = None,
    app_name: str = "hazardlake",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time.

    On a cluster pass ``master=None`` to take the cluster's own master.
    Without ``shuffle_partitions`` the cluster's own setting holds; size it to
    the data (roughly input bytes / 128 MB), and adaptive execution coalesces
    small partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        # Let Spark remove the checkpoint files it wrote once their
        # DataFrames are gone; loads checkpoint parsed batches.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Raises if neither is set: written tables must live
    on storage every executor can reach.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    return folder.rstrip("/")


def scratch_location(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder, one per call."""
    return f"{shared_folder(spark)}/hazardlake/{label}-{uuid.uuid4().hex}"
