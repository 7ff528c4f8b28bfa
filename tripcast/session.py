"""Session settings and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning and
# skew splitting, and ANSI mode left on so that overflow raises.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tripcast",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults; existing settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared, durable folder named by ``spark.checkpoint.dir``.

    Where the setting is absent, a folder beside the session's tables is used
    and registered: the warehouse is shared wherever tables can be.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "_work")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    path = _join(checkpoint_root(spark), f"tripcast-{label}-{uuid.uuid4().hex[:12]}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20,
               executor_memory_bytes: int | None = None) -> dict[str, str]:
    """Settings that keep partitions a spill-friendly size for a given input.

    Shuffle partitions are set so that the largest shuffle (about the input
    size) lands near ``target_partition_bytes`` per partition, and never
    below twice the cores; adaptive execution then coalesces small shuffles
    and splits skewed ones.  Scan splits stay at 128 MiB unless executors are
    small, in which case they shrink so that a few splits fit in memory at once.
    """
    partitions = max(2 * total_cores, -(-int(input_bytes) // target_partition_bytes))
    split = 128 << 20
    if executor_memory_bytes:
        split = max(32 << 20, min(split, executor_memory_bytes // 16))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
