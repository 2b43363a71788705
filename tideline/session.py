"""Session settings and shared storage locations.

Every job in the library runs on the caller's ``SparkSession``. The helpers
here pin the few runtime options whose defaults would change results (the
session time zone) or hurt at scale (adaptive execution off), and find the
shared folder that jobs use to cut lineage and keep streaming checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Options that every job relies on. Times are epoch based and rendered in UTC;
# adaptive execution coalesces small shuffles and splits skewed join partitions.
RUNTIME_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options the jobs depend on and return the session."""
    for key, value in RUNTIME_OPTIONS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without
    the setting (a test or a laptop run) gets a fresh folder of its own; a
    cluster session must name a shared folder.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage"
        )
    root = tempfile.mkdtemp(prefix="tideline-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark)
    path = f"{root}/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def checkpointed(df):
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    Jobs use it where one computed table feeds several writes, so the
    source is read once and a lost executor recomputes nothing upstream.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
