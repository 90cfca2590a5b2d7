"""Deterministic MD5 keys. Every id is 32 lower-case hex digits of the MD5 of UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between the parts of a composite key.
SEP = "||"


def md5_text(c: Column) -> Column:
    """MD5 of one value; NULL stays NULL."""
    return F.md5(c.cast("string"))


def entity_key(c: Column, null_as_empty: bool = False) -> Column:
    """Key of a named entity. ``null_as_empty`` hashes a missing name as the empty string."""
    return md5_text(F.coalesce(c.cast("string"), F.lit("")) if null_as_empty else c)


def composite_key(*parts: Column) -> Column:
    """MD5 of the parts joined by ``||``, each NULL part written as the empty string."""
    return F.md5(F.concat_ws(SEP, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def pair_key(parent_id: Column, value: Column) -> Column:
    """MD5 of a parent id, ``||`` and a child value (text, not the child's id)."""
    return F.md5(F.concat(parent_id, F.lit(SEP), value))
