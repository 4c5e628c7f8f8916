"""Session helpers: a tuned SparkSession and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock, adaptive execution (runtime
# re-planning of joins, partition coalescing and skew splitting) and no UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster (set them on the session or in
# spark-defaults): many initial shuffle partitions that adaptive execution
# coalesces to ~128 MB each, 256 MB scan splits, skew splitting above 256 MB,
# and broadcasts only of sides measured below 64 MB.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}


def get_session(master: str | None = None, app_name: str = "martlet",
                shuffle_partitions: int | None = None,
                extra_conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` (a path
    every executor can reach); in ``local[...]`` mode an unset setting gets a
    fresh temporary folder so tests and notebooks work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder that "
                "every executor can reach")
        configured = tempfile.mkdtemp(prefix="martlet-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def _file_system(spark: SparkSession, path: str):
    """A path and its store, as Spark reaches it from any machine."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    path = os.path.join(base, "martlet-work", f"{purpose}-{uuid.uuid4().hex[:12]}")
    store, target = _file_system(spark, path)
    store.mkdirs(target)
    return path


@contextmanager
def staging_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh folder, removed with all it holds when the block ends."""
    path = work_dir(spark, purpose)
    try:
        yield path
    finally:
        store, target = _file_system(spark, path)
        store.delete(target, True)
