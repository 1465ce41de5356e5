"""Published tables as Parquet snapshots under a shared folder.

A table is a folder of snapshots ``<root>/<table>/<snapshot>`` and a commit log
``<root>/<table>/_log``.  Writing never touches the files being read: each write is a
new snapshot folder, and only once Spark has committed it is its name appended to the
log; readers take the newest snapshot named in the log.
So an upsert that reads the current state and writes the next one is all-or-nothing,
and a failed job leaves the previous state in place.

For a relational target (PostgreSQL and the like) the same DataFrames are written with
``DataFrameWriter.jdbc``; a JDBC write is not one transaction, which is why snapshots
are the default.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oncostage.session import work_dir


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}"

    def snapshots(self, table: str) -> list[str]:
        """Committed snapshot names of a table, oldest first, from its commit log."""
        log = f"{self.table_dir(table)}/_log"
        try:
            rows = self.spark.read.schema("snapshot string").json(log).collect()
        except Exception as exc:  # no table yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted(r.snapshot for r in rows if r.snapshot)

    def exists(self, table: str) -> bool:
        return bool(self.snapshots(table))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        snaps = self.snapshots(table)
        if not snaps:
            raise FileNotFoundError(f"table {table} has no committed snapshot under {self.table_dir(table)}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.table_dir(table)}/{snaps[-1]}")

    def write(self, df: DataFrame, table: str) -> str:
        """Write ``df`` as the table's next snapshot, then record it in the commit log.

        Readers only see snapshots named in the log, so a write that fails half way is
        never read, and the previous snapshot stays current."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        name = f"snap-{stamp}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.table_dir(table)}/{name}")
        entry = self.spark.createDataFrame([(name,)], "snapshot string")
        entry.coalesce(1).write.mode("append").json(f"{self.table_dir(table)}/_log")
        return name


def table_store(spark: SparkSession, root: str | None = None) -> SnapshotStore:
    """Tables under ``root``, a shared folder that outlives the session.  Without one they lie
    in the session's working folder and are gone for later sessions."""
    return SnapshotStore(spark, root or os.path.join(work_dir(spark), "tables"))


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
