"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps without zones are compared in UTC, adaptive
# execution re-plans joins from runtime sizes and splits skewed partitions (one station can hold a
# large share of all samples), and the web UI stays off.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Target bytes per task for scans and shuffles: large enough to keep task overhead small, small
# enough that a partition's rows and sort buffers fit comfortably in an executor core's memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int, total_cores: int,
                partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of Parquet on ``total_cores`` executor cores.

    The initial shuffle partition count covers the input at ``partition_bytes`` per partition and
    is at least twice the core count; adaptive execution then coalesces small partitions toward
    the same advisory size and splits skewed ones, so over-provisioning costs little.
    """
    by_size = -(-max(int(input_bytes), 1) // partition_bytes)
    partitions = max(2 * int(total_cores), by_size)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(app_name: str = "fieldobs", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the library's settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def split_hot_joins(spark: SparkSession) -> None:
    """Let adaptive execution split a hot key in each of several joins in a row on that key.

    By default Spark leaves such a key in one task, as splitting it costs the next join a shuffle. Joins
    without a hot key stay as they are.
    """
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs (``spark.checkpoint.dir``).

    On a local master with no folder configured, a fresh temporary folder is used, since every task
    runs on this machine. On a cluster the setting is required: a machine-local folder would not be
    visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="fieldobs-")
        sc.setCheckpointDir(folder)
        return folder
    raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A location no earlier run has used, under the shared folder."""
    return f"{shared_dir(spark)}/fieldobs/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
