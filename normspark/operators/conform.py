"""Bind a table to a fixed column layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform_columns(df: DataFrame, columns: Sequence[str], dtype: str = "string", keep_extra: bool = False) -> DataFrame:
    """Columns in ``columns`` order; absent ones NULL of ``dtype``, extras dropped unless kept."""
    present = set(df.columns)
    out = [F.col(f"`{c}`") if c in present else F.lit(None).cast(dtype).alias(c) for c in columns]
    extra = [F.col(f"`{c}`") for c in df.columns if c not in set(columns)] if keep_extra else []
    return df.select(*out, *extra)


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the columns of ``mapping`` (source name to output name) in its order."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` holds a value."""
    return df.where(F.col(column).isNotNull())


def filter_not_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` holds a value other than the empty string."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != ""))
