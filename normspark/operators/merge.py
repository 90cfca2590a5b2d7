"""Insert-if-absent loads into stored tables: stored rows always win and are never rewritten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normspark.operators.dedup import first_per_key
from normspark.operators.partitioning import materialize
from normspark.sources.tables import append_rows, read_table, table_exists


def packed(key: Column) -> Column:
    """The key as bytes, different for different keys: hex text takes half its room."""
    text = key.cast("string")
    is_hex = text.rlike("^([0-9a-f]{2})+$")
    return F.when(is_hex, F.concat(F.lit(b"\x00"), F.unhex(text))).otherwise(F.concat(F.lit(b"\x01"), F.encode(text, "UTF-8")))


def absent_rows(new: DataFrame, stored: DataFrame | None, key: str, order: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``new`` whose key ``stored`` lacks, one per key (the first by ``order``)."""
    if stored is not None:
        # Keys are compared alone, so that whole rows move only where a new key repeats.
        own = packed(F.col(key)).alias("_key")
        counted = new.groupBy(own).agg(F.count("*").alias("_n"))
        keys = materialize(counted.join(stored.select(own, F.lit(True).alias("_held")), "_key", "left"))
        most = keys.where("_held is null").agg(F.max("_n")).first()[0]
        if most is None:
            return new.limit(0)
        new = new.join(keys.where("_held").select("_key"), packed(F.col(key)) == F.col("_key"), "left_anti")
        if most == 1:
            return new
    return first_per_key(new, [key], list(order)) if order else new.dropDuplicates([key])


def insert_if_absent(
    spark: SparkSession, new: DataFrame, path: str, key: str, order: Sequence[str] | None = None
) -> DataFrame:
    """Append to the table at ``path`` the rows of ``new`` whose ``key`` it does not hold yet.

    Running it again with the same rows adds nothing. ``order`` picks the surviving new row
    when ``new`` repeats a key (without it the key must already be unique in ``new``). The
    stored table's keys are read before the append, so it never reads the files it is writing.
    """
    stored = read_table(spark, path) if table_exists(spark, path) else None
    additions = absent_rows(new.select(*(stored.columns if stored is not None else new.columns)), stored, key, order)
    append_rows(additions, path)
    return read_table(spark, path)
