"""Session settings the jobs rely on, and where jobs write their outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# All instants in the exports are UTC; timestamps without zone are read as UTC wall clock.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalesce shuffle partitions to the advisory size rather than keeping many tiny tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    # Keys, dates and minutes take up to 50 times their shuffled or stored size once they are sorted in
    # memory, so tasks get far less than Spark's defaults of 64 and 128 MB, and hot keys are split sooner.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "16m",
    # Joins with a selective side filter the other by a Bloom filter before a shuffle, from 64 MB of it.
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "64m",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256m",
    # Python workers take wide rows, such as whole texts, in batches of bounded size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# How many partitions a shuffle starts with, before adaptive execution merges small ones.
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on (UTC session zone, adaptive execution).

    Shuffles start with ``spark.sql.shuffle.partitions`` partitions until ``allow_partitions`` raises that.
    When the cluster names ``spark.checkpoint.dir`` but the context has no checkpoint folder
    yet, the context is pointed at it, so reliable checkpoints land in the shared folder.
    """
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    spark.conf.unset(FIRST_PARTITIONS)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return spark


def allow_partitions(spark: SparkSession, needed: int) -> None:
    """Let shuffles start with at least ``needed`` partitions.

    Adaptive execution merges partitions but doesn't split them, so with a fixed number each task has
    more to hold as tables grow.
    """
    now = spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if needed > int(now):
        spark.conf.set(FIRST_PARTITIONS, needed)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their snapshots, reports and stream checkpoints under it, so the folder must be
    visible to every executor (HDFS, object store or a shared mount).
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() or None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_output_path(spark: SparkSession, job: str, part: str = "result") -> str:
    """A fresh folder for one output of one run of a job; never an existing path."""
    return f"{checkpoint_root(spark)}/slotwise/{job}/{uuid.uuid4().hex}/{part}"
