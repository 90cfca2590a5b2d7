"""Inputs of unusual size or shape: long skill lists, keys that become equal, files with different headers."""

import os

from normspark.operators.notation import parse_skill_notation
from normspark.session import run_dir
from normspark.sources.csv import read_postings_csv


def test_long_lists_and_equal_keys(spark):
    items = "[" + ", ".join(["'sql'"] * 50_000) + "]"
    rows = [(0, items, "{'a': " + items + "}"), (1, None, "{1: ['a'], '1': ['b']}")]
    parsed = parse_skill_notation(spark.createDataFrame(rows, "src_row int, job_skills string, job_type_skills string"))
    found = {r.src_row: r for r in parsed.collect()}
    assert len(found[0]["_skills_strict"]) == len(found[0]["_type_entries"][0]["items"]) == 50_000
    assert [(e["key"], e["items"]) for e in found[1]["_type_entries"]] == [("1", ["b"])]


def test_files_bind_by_their_own_header(spark):
    folder = run_dir(spark, "test-csv")
    os.makedirs(folder)
    for name, text in (("a.csv", "title,company\nEngineer,Acme\n"), ("b.csv", "company,title\nBolt,Analyst\n"), ("c.csv", "title\nWriter\n")):
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    rows = read_postings_csv(spark, folder, ["title", "company"]).collect()
    assert {tuple(r) for r in rows} == {("Engineer", "Acme"), ("Analyst", "Bolt"), ("Writer", None)}
