"""Many-to-one lookups of names in a dimension table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim: DataFrame, left_on: str, right_on: str, columns: Sequence[str]) -> DataFrame:
    """Attach ``columns`` of the ``dim`` row whose ``right_on`` equals ``left_on``; NULL when none.

    ``dim`` must be unique on ``right_on`` so rows never multiply. The join strategy is left to
    adaptive execution: it broadcasts ``dim`` only when its measured size is under the
    threshold and otherwise sort-merges, splitting skewed keys.
    """
    right = dim.select(F.col(right_on).alias("_lookup_key"), *columns)
    joined = df.join(right, df[left_on].eqNullSafe(right["_lookup_key"]) & df[left_on].isNotNull(), "left")
    return joined.drop("_lookup_key")
