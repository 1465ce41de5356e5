"""What a stored step leaves behind on the executors' disks."""

import time

import pytest
from pyspark.sql import functions as F

from oncostage.llm import texts
from oncostage.plans import pipeline


@pytest.mark.parametrize("store", [texts.stored, lambda frame: pipeline.stored(frame, "counted")], ids=["corpus", "staging"])
def test_stored_steps_leave_no_shuffle_files(spark, store):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        files = disk.getAllFiles()
        return {n for n in (files.apply(i).getName() for i in range(files.length())) if n.startswith("shuffle_")}

    before = shuffle_files()
    kept = store(spark.range(2000).groupBy((F.col("id") % 17).alias("k")).agg(F.count("*").alias("n")))
    for _ in range(50):
        if shuffle_files() <= before:
            break
        time.sleep(0.1)
    assert shuffle_files() <= before
    assert kept.count() == 17
