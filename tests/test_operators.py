"""General operators: renaming, filters, lookups, newest-per-key, strict parsing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from normspark.functions.numbers import parse_decimal_strict
from normspark.functions.times import parse_iso_timestamp_strict
from normspark.operators.conform import conform_columns, filter_not_blank, filter_not_null, project_rename
from normspark.operators.dedup import first_per_key, latest_per_key
from normspark.operators.lookup import lookup
from normspark.operators.merge import absent_rows


def test_rename_and_filters(spark):
    df = spark.createDataFrame([("a", None), ("", "x"), (None, "y")], "p string, q string")
    assert project_rename(df, {"q": "b", "p": "a"}).columns == ["b", "a"]
    assert filter_not_null(df, "p").count() == 2
    assert [r["p"] for r in filter_not_blank(df, "p").collect()] == ["a"]
    assert conform_columns(df, ["q", "z"], keep_extra=True).columns == ["q", "z", "p"]


def test_lookup_never_multiplies_and_misses_give_null(spark):
    jobs = spark.createDataFrame([(1, "Acme"), (2, "acme"), (3, None)], "id int, name string")
    dim = spark.createDataFrame([("Acme", "k1"), ("Other", "k2")], "name string, key string")
    got = {r["id"]: r["key"] for r in lookup(jobs, dim, "name", "name", ["key"]).collect()}
    assert got == {1: "k1", 2: None, 3: None}


def test_latest_and_first_per_key(spark):
    rows = [("a", dt.datetime(2023, 1, 1), 3), ("a", dt.datetime(2023, 2, 1), 5), ("a", dt.datetime(2023, 2, 1), 4),
            ("a", None, 1), ("b", None, 7), ("b", None, 6)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, n bigint")
    latest = {r["k"]: r["n"] for r in latest_per_key(df, ["k"], "ts", "n").collect()}
    assert latest == {"a": 4, "b": 6}
    first = {r["k"]: r["n"] for r in first_per_key(df, ["k"], ["n"]).collect()}
    assert first == {"a": 1, "b": 6}


def test_strict_parsing_fails_on_bad_values(spark):
    good = spark.createDataFrame([("2023-01-15",), (None,)], "v string")
    assert good.select(parse_iso_timestamp_strict(F.col("v"))).count() == 2
    bad = spark.createDataFrame([("not a date",)], "v string")
    with pytest.raises(Exception):
        bad.select(parse_iso_timestamp_strict(F.col("v"))).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([("95k",)], "v string").select(parse_decimal_strict(F.col("v"))).collect()


def test_absent_rows_keep_what_is_new_whatever_the_key(spark):
    """Keys that are hex text, other text and missing; repeated new keys give one row."""
    stored = spark.createDataFrame([("00ff",), ("x",)], "k string")
    new = spark.createDataFrame([("00ff", 1), ("x", 2), ("00FF", 3), ("\x00", 4), ("", 5), (None, 6)], "k string, n int")
    assert {r.n for r in absent_rows(new, stored, "k").collect()} == {3, 4, 5, 6}
    twice = new.unionByName(new)
    assert sorted(r.n for r in absent_rows(twice, stored, "k").collect()) == [3, 4, 5, 6]
    assert absent_rows(new.where("n < 3"), stored, "k").count() == 0
