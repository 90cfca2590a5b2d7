"""Posting-time text to zone-free timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from normspark.functions.text import is_missing, strip

# ISO date, or date and time with a space or T, optional seconds and fraction (to microseconds),
# optional zone offset. Group 1 is the date, group 2 the time part without the offset.
ISO_TIMESTAMP = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"


def parse_iso_timestamp(c: Column) -> Column:
    """Parse ISO text into ``timestamp_ntz`` keeping the wall-clock time; an offset is dropped.

    A date alone means midnight. Text of any other shape, or an impossible date such as
    February 30, gives NULL.
    """
    s = strip(c)
    date = F.regexp_extract(s, ISO_TIMESTAMP, 1)
    clock = F.regexp_extract(s, ISO_TIMESTAMP, 2)
    wall = F.when(clock == "", date).otherwise(F.concat(date, F.lit(" "), clock))
    return F.when(s.rlike(ISO_TIMESTAMP), wall.try_cast("timestamp_ntz")).otherwise(
        F.lit(None).cast("timestamp_ntz")
    )


def parse_iso_timestamp_strict(c: Column) -> Column:
    """Like ``parse_iso_timestamp`` but a value that does not parse fails the job."""
    parsed = parse_iso_timestamp(c)
    return F.when(unparseable_time(c, parsed), F.raise_error(F.concat(F.lit("not an ISO time: "), c))).otherwise(parsed)


def unparseable_time(raw: Column, parsed: Column) -> Column:
    """True when the text holds a value (not NULL, not a missing token) that did not parse."""
    return ~is_missing(raw) & parsed.isNull()


def key_text(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` with a fraction only when nonzero, trailing zeros dropped."""
    return ts.cast("string")
