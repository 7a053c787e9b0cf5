"""Session defaults and the shared working folder for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Defaults a job on this library wants: adaptive execution (coalesces small shuffles,
# splits skewed join partitions at run time), UTC as the session zone so that instants
# print the same everywhere, and Arrow for the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables that cut lineage are written below it, so that a lost executor
    never forces a recomputation from the raw input. When the setting is absent, a
    cluster session falls back to a folder below its (shared) warehouse directory, and
    only a single-machine ``local`` session takes a fresh local scratch folder, which
    then also becomes its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="tessera-")
            spark.sparkContext.setCheckpointDir(root)
        else:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tessera_work"
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the working root for one table of one run."""
    return f"{work_root(spark)}/tessera/{name}/{uuid.uuid4().hex}"


def sizing_conf(input_bytes: int, cores: int, shuffle_partition_bytes: int = 512 << 20,
                scan_partition_bytes: int = 256 << 20, max_partitions: int = 100_000) -> dict[str, str]:
    """Partition settings for a job that reads about ``input_bytes`` on ``cores`` cores.

    Shuffles start with one partition per ``shuffle_partition_bytes`` of input (at least
    three waves of tasks, at most ``max_partitions``) so that no reducer has to hold or
    spill far more than its share; adaptive execution then coalesces partitions that turn
    out small and splits skewed ones. Scans read ``scan_partition_bytes`` per task.
    """
    wanted = -(-int(input_bytes) // shuffle_partition_bytes)
    n = max(cores * 3, min(max_partitions, wanted))
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(scan_partition_bytes),
    }
