"""CSV reading by header, snapshot tables, appends."""

import os

from pyspark.sql import functions as F

from normspark.schemas import RAW_COLUMNS
from normspark.session import run_dir
from normspark.sources.csv import read_postings_csv, write_csv
from normspark.sources.tables import append_rows, read_table, snapshots, write_table
from tests.helpers import raw_frame


def test_csv_round_trip_keeps_quoted_fields_and_nulls_tokens(spark):
    # Made-up rows with quoting, line breaks, tokens and padding that CSV must carry intact.
    rows = [
        {"job_title": 'Senior "Data" Engineer, Platform\nteam', "company_name": "  Acme  "},
        {"job_title": "NA", "company_name": "N/A", "job_skills": "['a', 'b']"},
        {"job_title": "", "company_name": "\tPadded\t"},
    ]
    raw = raw_frame(spark, rows).drop("loaded_at", "src_file")
    out = os.path.join(run_dir(spark, "test-csv"), "files")
    shuffled = list(reversed(raw.columns))
    write_csv(raw.select(*shuffled), out)
    back = read_postings_csv(spark, out, ["src_row", *RAW_COLUMNS]).orderBy(F.col("src_row").cast("int"))
    got = back.collect()
    assert got[0]["job_title"] == 'Senior "Data" Engineer, Platform\nteam'
    assert got[0]["company_name"] == "  Acme  "
    assert got[1]["job_title"] is None and got[1]["company_name"] is None
    assert got[1]["job_skills"] == "['a', 'b']"
    assert got[2]["job_title"] is None and got[2]["company_name"] == "\tPadded\t"


def test_write_table_replaces_and_keeps_columns_when_empty(spark):
    path = os.path.join(run_dir(spark, "test-table"), "companies")
    write_table(spark.createDataFrame([("1", "A")], "company_id string, company_name string"), path)
    write_table(spark.createDataFrame([("2", "B")], "company_id string, company_name string"), path)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [("2", "B")]
    write_table(spark.createDataFrame([], "company_id string, company_name string"), path)
    empty = read_table(spark, path)
    assert empty.count() == 0 and empty.columns == ["company_id", "company_name"]
    assert len(snapshots(spark, path)) == 3


def test_append_adds_rows_without_touching_stored_ones(spark):
    path = os.path.join(run_dir(spark, "test-append"), "t")
    write_table(spark.createDataFrame([("1", "A")], "k string, v string"), path)
    append_rows(spark.createDataFrame([("2", "B")], "k string, v string"), path)
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == [("1", "A"), ("2", "B")]
