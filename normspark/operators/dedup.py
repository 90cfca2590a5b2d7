"""Keep one row per key, chosen deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple for each key, every column taken from it.

    Written as ``min(struct(order..., rest...))`` grouped by the key, so Spark aggregates
    partially before the shuffle: a key that holds a large share of the rows is reduced to
    one row per input partition before it moves. ``order`` must identify a row within its
    key (an ordinal such as ``src_row``), which makes the result independent of partitioning
    and storage order. Columns must be orderable (no maps).
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return picked.select(*[F.col(c) if c in keys else F.col("_first")[c].alias(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str, ordinal: str) -> DataFrame:
    """The newest row per key by ``newest`` (NULL counts as oldest); ties go to the lowest ``ordinal``.

    ``max(struct(newest, -ordinal, ...))`` aggregates partially before the shuffle, like
    ``first_per_key``. ``ordinal`` must be numeric and identify a row within its key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in (newest, ordinal)]
    ranked = df.withColumn("_neg_ordinal", -F.col(ordinal))
    picked = ranked.groupBy(*keys).agg(F.max(F.struct(newest, "_neg_ordinal", ordinal, *rest)).alias("_latest"))
    return picked.select(*[F.col(c) if c in keys else F.col("_latest")[c].alias(c) for c in df.columns])
