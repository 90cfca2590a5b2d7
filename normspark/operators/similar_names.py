"""Pairs of names that at most two typing errors turn into each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ERRORS = 2


def _without(text: Column, i: Column) -> Column:
    """``text`` without its character number ``i``, counted from 0."""
    return F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.char_length(text)))


def shortened(name: Column) -> Column:
    """Hashes of ``name`` and of what is left without any one or two of its characters."""
    size = F.char_length(name)
    numbers = lambda low, high: F.when(high >= low, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
    one = F.transform(numbers(F.lit(0), size - 1), lambda i: F.xxhash64(_without(name, i)))
    two = F.transform(
        numbers(F.lit(0), size - 2),
        lambda i: F.transform(numbers(i, size - 2), lambda j: F.xxhash64(_without(_without(name, i), j))),
    )
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), one, F.flatten(two)))


def similar_names(names: DataFrame, column: str) -> DataFrame:
    """``name_a``, ``name_b`` (in byte order) and ``errors`` for the distinct, non-NULL names in ``column``.

    An error inserts, deletes or replaces one character. Names within two errors have a
    shortened form in common, so only names that share one are compared. Such names are at
    most four errors apart: a group is large only where the names really are alike, unlike
    with shared words or beginnings. A name of n characters has about n * n / 2 forms, sent as hashes.
    """
    forms = names.select(F.col(column).alias("name")).withColumn("form", F.explode(shortened(F.col("name"))))
    shared = forms.groupBy("form").agg(F.count("*").alias("names")).where("names > 1").select("form")
    forms = forms.join(shared, "form")
    pairs = forms.withColumnRenamed("name", "name_a").join(forms.withColumnRenamed("name", "name_b"), "form")
    errors = F.levenshtein("name_a", "name_b", MAX_ERRORS)
    close = pairs.where("name_a < name_b").withColumn("errors", errors).where("errors > 0")
    return close.select("name_a", "name_b", "errors").distinct()
