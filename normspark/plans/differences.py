"""Rows in which two models of the same postings differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_differences(left: DataFrame, right: DataFrame, key: str, names: tuple[str, str]) -> DataFrame:
    """One row per ``key`` under which the two tables don't hold the same rows.

    ``<name>_rows`` counts each side's rows. ``differing_columns`` lists, in byte order, the
    columns whose values differ; it is empty where one side lacks the key. NULL equals NULL.
    Both tables have the same columns, and few rows per key.
    """
    columns = sorted(c for c in left.columns if c != key)
    sides = [
        df.select(F.col(key).alias("row_key"), F.struct(*columns).alias("row"), F.lit(i).alias("side"))
        for i, df in enumerate((left, right))
    ]
    held = [F.array_sort(F.collect_list(F.when(F.col("side") == i, F.col("row")))).alias(f"_{i}") for i in (0, 1)]
    keyed = sides[0].unionByName(sides[1]).groupBy("row_key").agg(*held).where("_0 <> _1")

    def values(side: int, column: str):
        return F.array_sort(F.array_distinct(F.transform(f"_{side}", lambda row: F.struct(row[column]))))

    differing = F.array_compact(F.array(*[F.when(values(0, c) != values(1, c), F.lit(c)) for c in columns]))
    both = (F.size("_0") > 0) & (F.size("_1") > 0)
    return keyed.select(
        "row_key",
        *[F.size(f"_{i}").cast("bigint").alias(f"{name}_rows") for i, name in enumerate(names)],
        F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("differing_columns"),
    )


def model_differences(
    left: dict[str, DataFrame], right: dict[str, DataFrame], keys: dict[str, str], names: tuple[str, str]
) -> DataFrame:
    """``table_differences`` of every table in ``keys``, which names each table's key column."""
    found = [
        table_differences(left[table], right[table], key, names).select(F.lit(table).alias("table_name"), "*")
        for table, key in keys.items()
    ]
    return reduce(DataFrame.unionByName, found)
