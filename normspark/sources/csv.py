"""Delivered CSV files: read by header name, write with quoting that round-trips."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normspark.functions.text import null_if_missing
from normspark.operators.conform import conform_columns

# Options under which a field may hold the delimiter, doubled quotes and line breaks.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, paths: str | Sequence[str], multiline: bool = True) -> DataFrame:
    """Every column as a string, named by the file's header; missing tokens become NULL.

    ``multiline`` reads quoted fields that span lines intact; it makes each file one split,
    so deliveries of many moderate files parallelise best. Whitespace is kept as delivered.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, "multiLine": str(multiline).lower()})
    df = reader.option("inferSchema", "false").csv(paths if isinstance(paths, str) else list(paths))
    return df.select(*[null_if_missing(F.col(f"`{c}`")).alias(c) for c in df.columns])


def read_postings_csv(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Delivered posting files bound by header name to ``columns`` (absent ones NULL).

    Spark takes one header for all files of a read, so files are grouped by their header
    line and each group is read by its own.
    """
    listed = [paths] if isinstance(paths, str) else list(paths)
    parts = [conform_columns(read_csv(spark, group, multiline), columns) for group in by_header(spark, listed)]
    return reduce(DataFrame.unionByName, parts)


def by_header(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """The files of ``paths`` (files, folders or patterns) grouped by their column names."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(list(paths)).select("path")
    groups: dict[tuple, list[str]] = {}
    for row in files.orderBy("path").toLocalIterator():
        groups.setdefault(tuple(spark.read.options(**CSV_OPTIONS).csv(row.path).columns), []).append(row.path)
    return list(groups.values()) or [list(paths)]


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header, quoting where needed, doubling quotes, keeping whitespace."""
    (
        df.write.options(**CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .mode("errorifexists")
        .csv(path)
    )
