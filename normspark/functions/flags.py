"""Text flags to booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from normspark.functions.text import strip

# Flag spellings, compared after stripping and lower-casing.
TRUE_TOKENS = ("true", "t", "yes", "1")
FALSE_TOKENS = ("false", "f", "no", "0")


def parse_flag(c: Column) -> Column:
    """True or false for the known spellings; NULL for NULL and anything else (``maybe``, ``y``)."""
    s = F.lower(strip(c))
    return F.when(s.isin(*TRUE_TOKENS), F.lit(True)).when(s.isin(*FALSE_TOKENS), F.lit(False)).otherwise(
        F.lit(None).cast("boolean")
    )


def flag_or_false(c: Column) -> Column:
    """A staged boolean flag with NULL read as false."""
    return F.coalesce(c, F.lit(False))
