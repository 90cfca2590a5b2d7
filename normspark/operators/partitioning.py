"""Partitioning helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from normspark.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result that several branches of a plan read.

    The rows are written once to the checkpoint folder (the shared folder named by
    ``spark.checkpoint.dir``), so later branches read them instead of recomputing the
    upstream shuffle and parsing, and a lost executor does not force recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of every query that ends inside, so that steps don't add up on disk.

    Otherwise they stay until the driver happens to collect its garbage. Store what a query
    gives (``materialize``, ``write_table``) before another one reads it.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
