"""Decimal text to decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from normspark.functions.text import is_missing
from normspark.schemas import SALARY_TYPE

# A plain decimal numeral: optional sign, digits, optional point and fraction.
PLAIN_DECIMAL = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"


def parse_decimal(c: Column, dtype: str = SALARY_TYPE, scale: int = 6) -> Column:
    """Plain decimal text to ``dtype``, rounded half away from zero to ``scale`` places.

    Other text (``95k``, ``1,200``) and values too large for the type give NULL.
    """
    # One digit beyond the scale decides; more of them would make the cast round a first time.
    cut = F.regexp_replace(c, rf"(\.\d{{{scale + 1}}})\d+", "$1")
    wide = cut.try_cast("decimal(38,12)")
    return F.when(c.rlike(PLAIN_DECIMAL), F.round(wide, scale).try_cast(dtype)).otherwise(F.lit(None).cast(dtype))


def bad_number(raw: Column) -> Column:
    """True when the text holds a value (not NULL, not a missing token) that is not a number.

    A number too large for the salary type is a number.
    """
    return ~is_missing(raw) & ~raw.rlike(PLAIN_DECIMAL)


def parse_decimal_strict(c: Column, dtype: str = SALARY_TYPE, scale: int = 6) -> Column:
    """Like ``parse_decimal`` but text that is not a number, or too large a one, fails the job."""
    parsed = parse_decimal(c, dtype, scale)
    return F.when(~is_missing(c) & parsed.isNull(), F.raise_error(F.concat(F.lit("not a number: "), c))).otherwise(parsed)
