"""Column functions: missing tokens, flags, times, decimals and keys."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from normspark.functions.flags import parse_flag
from normspark.functions.keys import composite_key, entity_key, pair_key
from normspark.functions.numbers import parse_decimal
from normspark.functions.text import null_if_missing, squash_spaces, strip, trim_spaces
from normspark.functions.times import key_text, parse_iso_timestamp


def col_values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_flags_follow_the_known_spellings(spark):
    values = ["true", "yes", "True", " Yes ", "1", "t", "False", "0", "no", "f", "FALSE", "unexpected", "maybe", "y", "n", "-", "", None]
    expected = [True] * 6 + [False] * 5 + [None] * 7
    assert col_values(spark, values, lambda c: parse_flag(null_if_missing(c))) == expected


def test_missing_tokens_are_exact_and_case_sensitive(spark):
    values = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#NA", "#N/A", "#N/A N/A",
              "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "", " NA", "na", "Acme"]
    got = col_values(spark, values, null_if_missing)
    assert got[:19] == [None] * 19
    assert got[19:] == [" NA", "na", "Acme"]


def test_iso_times_keep_wall_clock_and_reject_other_text(spark):
    values = ["2023-01-15 10:30:00", "2023-01-15T10:30:00", "2023-01-15 10:30:00.120", "2023-01-15 10:30:00+02:00",
              "2023-01-15", "not a date", "31/02/2024", "2024-02-30 10:00:00", "", None]
    got = col_values(spark, values, lambda c: parse_iso_timestamp(null_if_missing(c)))
    assert got[:5] == [
        dt.datetime(2023, 1, 15, 10, 30), dt.datetime(2023, 1, 15, 10, 30), dt.datetime(2023, 1, 15, 10, 30, 0, 120000),
        dt.datetime(2023, 1, 15, 10, 30), dt.datetime(2023, 1, 15),
    ]
    assert got[5:] == [None] * 5


def test_key_text_drops_trailing_fraction_zeros(spark):
    got = col_values(spark, ["2023-01-15 10:30:00.120", "2023-01-15 10:30:00"], lambda c: key_text(parse_iso_timestamp(c)))
    assert got == ["2023-01-15 10:30:00.12", "2023-01-15 10:30:00"]


def test_decimals_round_half_away_from_zero(spark):
    values = ["112500.4", "-1.0000005", "1.0000005", "95k", "1,200", "n/a", "", None, "+3", "7.", "1.0000004999999999", "-2.9999995000000000001"]
    got = col_values(spark, values, lambda c: parse_decimal(null_if_missing(c)))
    assert got == [Decimal("112500.400000"), Decimal("-1.000001"), Decimal("1.000001"), None, None, None, None, None,
                   Decimal("3.000000"), Decimal("7.000000"), Decimal("1.000000"), Decimal("-3.000000")]


def test_key_vectors(spark):
    df = spark.createDataFrame(
        [("Data Engineer", "Acme", "2023-01-15 10:30:00"), ("Data Engineer", None, "2023-01-15 10:30:00"), (None, None, None)],
        "t string, c string, d string",
    )
    keys = [r[0] for r in df.select(composite_key(F.col("t"), F.col("c"), F.col("d"))).collect()]
    assert keys == ["2c8a2825d55eb7f5b7ed038a436deb09", "ad8ceeff57a129b6203c73f1d937b283", "59d7d64dbcc254544f04cdb81ccff699"]
    assert col_values(spark, ["Acme", "Python", None], lambda c: entity_key(c, null_as_empty=True)) == [
        "79d894520f4f94c267986a819e110bec", "a7f5f35426b927411fc9231b56382173", "d41d8cd98f00b204e9800998ecf8427e"]
    assert col_values(spark, [None], entity_key) == [None]
    pair = spark.range(1).select(pair_key(F.lit("2c8a2825d55eb7f5b7ed038a436deb09"), F.lit("Python"))).first()[0]
    assert pair == "c9d378b55e94c3fd7b8d1ba4e3f1dc98"


def test_whitespace_helpers(spark):
    values = ["\t a b  ", "  x  ", " y\x1c"]
    assert col_values(spark, values, strip) == ["a b", "x", "y"]
    assert col_values(spark, values, trim_spaces) == ["\t a b  ", "x", " y\x1c"]
    assert col_values(spark, ["  Acme \tCorp "], squash_spaces) == ["Acme Corp"]
