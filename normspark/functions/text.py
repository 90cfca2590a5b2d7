"""Missing-value tokens and whitespace handling for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that delivered CSV files use for a missing value; matched exactly, case-sensitive.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Leading or trailing characters that count as whitespace when stripping text: every Unicode
# white-space character plus the four information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
_ANY_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def null_if_missing(c: Column) -> Column:
    """NULL when the value is exactly one of ``MISSING_TOKENS``, the value otherwise."""
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_missing(c: Column) -> Column:
    """True when the value is NULL or a missing token."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs, no-break spaces included)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only, leaving tabs and other whitespace."""
    return F.regexp_replace(c, r"\A +| +\z", "")


def squash_spaces(c: Column) -> Column:
    """Turn every whitespace run into one space and strip the ends."""
    return strip(F.regexp_replace(c, _ANY_SPACE_RUN, " "))


def normalized(c: Column) -> Column:
    """Lower case with single spaces: the form in which spelling variants of a name are equal."""
    return F.lower(squash_spaces(c))


def blank_to_null(c: Column) -> Column:
    """NULL for the empty string."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
