"""Exported, compared and withdrawn model rows. All rows are made up for the tests."""

import os

from normspark import jobs
from normspark.plans import model as M
from normspark.plans.differences import table_differences
from normspark.session import run_dir
from normspark.sources.export import export_tables, read_exported, table_definition
from normspark.sources.tables import read_table
from tests.helpers import raw_frame


def rows_of(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_exported_tables_read_back_unchanged(spark):
    titles = [" padded\t", 'a "b", c', "two\nlines", "cr\ronly", "cr\r\nlf", "\\", '\\"', "#x", "naïve 東京", "'", '"']
    raw = raw_frame(spark, [{"job_title": t, "company_name": t, "salary_year_avg": "0.000001"} for t in titles] + [{"job_via": None}])
    model = M.build_model(M.postings(raw), M.STRICT)
    path = run_dir(spark, "test-export")
    export_tables(spark, {**model, "skills": model["skills"].limit(0)}, path)
    folder = export_tables(spark, model, path)
    for name in M.MODEL_TABLES:
        assert rows_of(read_exported(spark, path, name, model[name].schema)) == rows_of(model[name])
    listed = spark.read.option("header", True).csv(f"{folder}/tables").orderBy("loading_order").collect()
    assert [r.table_name for r in listed] == ["companies", "locations", "skills", "jobs", "job_skills"]
    assert [int(r.row_count) for r in listed] == [12, 1, 2, 12, 24]


def test_export_tells_empty_text_from_null_and_keeps_headers(spark):
    model = M.build_model(M.postings(raw_frame(spark, [])), M.STRICT)
    odd = spark.createDataFrame([("1", ""), ("2", None), ("3", " ")], "company_id string, company_name string")
    path = run_dir(spark, "test-export-odd")
    folder = export_tables(spark, {**model, "companies": odd}, path)
    assert rows_of(read_exported(spark, path, "companies", odd.schema)) == rows_of(odd)
    assert [r.value for r in spark.read.text(f"{folder}/skills").collect()] == ["skill_id,skill"]
    assert "FOREIGN KEY (company_id) REFERENCES companies (company_id)" in table_definition("jobs", model["jobs"].schema)


def test_differences_name_the_columns_and_missing_keys(spark):
    schema = "k string, a string, b int"
    left = spark.createDataFrame([("same", None, 1), ("one", "x", 1), ("left", "x", 1), ("many", "x", 1), ("many", "y", 1)], schema)
    right = spark.createDataFrame([("same", None, 1), ("one", None, 2), ("right", "x", 1), ("many", "x", 1)], schema)
    found = table_differences(left, right, "k", ("old", "new")).collect()
    assert {tuple(r[:3]) + (tuple(r[3]),) for r in found} == {
        ("one", 1, 1, ("a", "b")), ("left", 1, 0, ()), ("right", 0, 1, ()), ("many", 2, 1, ("a",))
    }


def test_withdrawn_file_leaves_the_model_of_all_others(spark):
    raw = raw_frame(spark, [
        {"src_file": "bad.csv", "job_title": "A", "job_via": "via Bad", "job_skills": "['only here', 'sql']"},
        {"src_file": "bad.csv", "job_title": "B", "company_name": "Only here"},
        {"src_file": "good.csv", "job_title": "A", "job_via": "via Good"},
        {"src_file": "good.csv", "job_title": "C"},
        {"src_file": "bad.csv", "job_title": "C", "job_via": "via Bad"},
        {"src_file": "later.csv", "job_title": "A", "job_via": "via Later"},
    ])
    folder, other = run_dir(spark, "test-withdrawal"), run_dir(spark, "test-without")
    jobs.normalize(spark, raw, folder, M.STRICT)
    changed = jobs.withdraw_file(spark, raw, folder, "bad.csv").collect()
    assert sorted((r.src_row_before, r.src_row_after) for r in changed if r.src_row_after) == [(0, 2)]
    assert [r.src_row_before for r in changed if r.src_row_after is None] == [1]
    assert jobs.withdraw_file(spark, raw, folder, "bad.csv").count() == 0
    jobs.normalize(spark, raw.where("src_file <> 'bad.csv'"), other, M.STRICT)
    for name in M.MODEL_TABLES:
        assert rows_of(read_table(spark, os.path.join(folder, name))) == rows_of(read_table(spark, os.path.join(other, name)))
