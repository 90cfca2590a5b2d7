"""Stored tables as folders of versioned Parquet snapshots.

``write_table`` never deletes: it writes a complete new snapshot folder beside the old ones,
and the snapshot becomes current the moment Spark's job commit writes its ``_SUCCESS``
marker. Readers pick the newest committed snapshot, so a replacement is seen whole or not at
all, and a failed write leaves the previous contents current. Superseded snapshots stay until
a retention job outside this library removes them. A plain Parquet folder (no snapshots)
reads as itself, so tables written by other tools can be read and appended to as well.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from normspark.session import run_dir

SNAPSHOT_PREFIX = "v-"
COMMIT_MARKER = "_SUCCESS"
# Half of a hashed id's hex text is redundant, which the default codec doesn't see.
CODEC = "zstd"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def snapshots(spark: SparkSession, path: str) -> list[str]:
    """Committed snapshot folders of a table, oldest first."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)):
                found.append(name)
    return [f"{path.rstrip('/')}/{name}" for name in sorted(found)]


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none when it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()) if fs.exists(hpath) else []


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(snapshots(spark, path)) or fs.exists(hpath)


def current_location(spark: SparkSession, path: str) -> str:
    """Folder holding the table's current rows: the newest snapshot, or the folder itself."""
    found = snapshots(spark, path)
    return found[-1] if found else path


def write_table(df: DataFrame, path: str, *partition_columns: str) -> str:
    """Replace the table's contents with ``df`` in one step; returns the new snapshot folder.

    An empty ``df`` still writes a snapshot carrying the columns, unless it is partitioned.
    """
    name = f"{SNAPSHOT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    location = f"{path.rstrip('/')}/{name}"
    df.write.mode("errorifexists").partitionBy(*partition_columns).parquet(location, compression=CODEC)
    return location


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The table's current rows, optionally only ``columns`` (pruned at the scan)."""
    df = spark.read.parquet(current_location(spark, path))
    return df.select(*columns) if columns else df


def stored_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """``df`` written once to a fresh folder and read back, for plans that read wide rows several times.

    Compressed columns take a fraction of a checkpoint's room, and later reads take only the columns they need.
    """
    path = run_dir(df.sparkSession, name)
    write_table(df, path)
    return read_table(df.sparkSession, path)


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to the table's current contents without touching the rows already stored."""
    spark = df.sparkSession
    target = current_location(spark, path) if table_exists(spark, path) else write_table(df.limit(0), path)
    df.write.mode("append").parquet(target, compression=CODEC)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing it; later SQL can select from ``name``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
