"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition counts from run-time sizes,
# splits skewed join partitions, and coalesces small shuffle partitions.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "storeledger", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above; ``extra`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, stream state and snapshots.

    It is the session's ``spark.checkpoint.dir`` (or the folder given to ``setCheckpointDir``).  Only a
    single-machine session (``local`` master) without one gets a fresh temporary folder; on a cluster a
    machine-local folder would not be seen by the executors, so the setting is required there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storeledger-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder: the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_folder(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
