"""Row numbers that stay distributed when one key holds a large share of the rows.

``row_number() over (partition by key order by ...)`` sends every row of a key to one
task.  Here the rows are range-partitioned on (key, order) instead, so a very frequent
key spreads over many tasks; each task numbers its rows locally, and a small table of
per-(task, key) counts gives each slice its offset.  The order must be a total order
(end it with a unique column) so that the numbering is deterministic under retries.  The
slices are checkpointed first: range bounds come from a sample, so a second evaluation
could cut the rows elsewhere than the offsets assume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncostage.session import work_dir


def ranked(df: DataFrame, keys: list[str], order: list[Column], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... within each key group in ``order``."""
    work_dir(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + order
    sliced = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint()
    )
    # Per slice: first local id and row count; a slice is one key inside one task.
    slices = sliced.groupBy("_pid", *keys).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_pid", *keys, "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    joined = sliced.join(offsets, ["_pid", *keys], "inner")
    seq = (F.col("_local") - F.col("_first") + F.col("_offset") + 1).cast("int")
    return joined.withColumn(name, seq).drop("_pid", "_local", "_first", "_offset")


def numbered(df: DataFrame, order: list[Column], name: str = "row_no", partitions: int | None = None) -> DataFrame:
    """A global 1..n numbering in ``order`` without gathering the rows in one task."""
    keyed = df.withColumn("_all", F.lit(0))
    return ranked(keyed, ["_all"], order, name, partitions).drop("_all")


def running_sums(df: DataFrame, order: str, columns: dict[str, str], partitions: int | None = None) -> DataFrame:
    """``df`` with running sums over all rows in ``order`` (a unique column), as
    ``{output: input}``, without gathering the rows in one task.

    Rows are range-partitioned on ``order`` and the partition id is fixed by a reliable
    checkpoint, so a retry cannot move a row.  Each partition's totals (one row per
    partition, a table bounded by the partition count) give its offset, and each
    partition adds its own running sums to that offset."""
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    sliced = df.repartitionByRange(n, F.col(order)).withColumn("_pid", F.spark_partition_id()).checkpoint()
    totals = sliced.groupBy("_pid").agg(*[F.sum(src).alias(f"_t_{out}") for out, src in columns.items()])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *[F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}") for out in columns]
    )
    within = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = sliced.join(F.broadcast(offsets), "_pid", "inner")
    return joined.select(
        *df.columns,
        *[(F.sum(src).over(within) + F.col(f"_o_{out}")).cast("long").alias(out) for out, src in columns.items()],
    )
