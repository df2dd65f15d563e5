"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for a session the jobs run well on; every one is standard Spark.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition sizing for a cluster reading `input_bytes` with `total_cores` task slots.

    Scan splits and post-shuffle partitions aim at `target_partition_bytes`
    so a task's working set fits executor memory; the initial shuffle
    partition count covers the input at that size (and at least three waves
    of tasks), and AQE coalesces it down where stages turn out smaller.
    Partitions five times the median and above the target are treated as
    skewed and split.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def build_session(app_name: str = "crmlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; `conf` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    Jobs write intermediate and output tables below it so that a lost
    executor never takes data with it. It must be set on the session.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        try:
            directory = spark.sparkContext.getCheckpointDir()
        except Exception:
            directory = None
    if not directory:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return directory.rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for job `name` below the shared folder; `fresh` adds a unique suffix."""
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{shared_dir(spark)}/crmlens/{name}{suffix}"
