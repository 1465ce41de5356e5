"""Spark session settings for running the jobs, and the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: ANSI semantics (bad values raise unless try_* is used),
# adaptive execution for runtime re-planning and skew splitting, and UTC so that
# timestamps without zone read back unchanged.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "oncostage", driver_memory: str = "16g"
) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only when the session names none (a
    local run or a test) is a fresh private folder created and registered."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not re.match(r"local(\[|$)", sc.master):
                raise RuntimeError("spark.checkpoint.dir must name a folder that the driver and all executors share")
            current = tempfile.mkdtemp(prefix="oncostage-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


@contextmanager
def _set(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffles_released(spark: SparkSession) -> AbstractContextManager[None]:
    """Deletes the shuffle files of each query run inside as soon as it ends.

    Spark otherwise keeps them until the driver happens to collect garbage, so a job of many
    stored steps fills the executors' disks with data that nothing reads again."""
    return _set(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


#: Tasks for each core when files are read whose rows take long for their bytes.
TASKS_PER_CORE = 6


def small_scan_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Reads files in several tasks for each core.

    Spark otherwise makes about one task for each core; when there is one more than cores, or
    one is slow, all others wait for it."""
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return _set(spark, {"spark.sql.files.minPartitionNum": str(tasks), "spark.sql.files.openCostInBytes": str(1 << 20)})


def small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Looks up and reads many small files in few tasks; Spark otherwise looks up each in its own."""
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return _set(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks), "spark.sql.files.openCostInBytes": str(1 << 16)})
