"""The two model profiles on hand-made postings, plus invariants on delivered data."""

import hashlib
import os

from pyspark.sql import functions as F

from normspark import jobs
from normspark.functions.keys import SEP
from normspark.plans import model as M
from tests.helpers import raw_frame


def md5(s):
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def build(spark, rows, profile):
    return {k: v.collect() for k, v in M.build_model(M.postings(raw_frame(spark, rows)), profile).items()}


def test_duplicate_postings_keep_lowest_src_row(spark):
    rows = [{"src_row": 5, "job_via": "via B"}, {"src_row": 2, "job_via": "via A"}, {"src_row": 9, "job_via": "via C"}]
    for profile in M.PROFILES:
        jobs_rows = build(spark, rows, profile)["jobs"]
        assert [r["job_via"] for r in jobs_rows] == ["via A"]


def test_unknown_flags_default_false_only_in_marts(spark):
    rows = [{"job_title": t, "job_work_from_home": f} for t, f in [("a", "maybe"), ("b", "y"), ("c", None), ("d", " Yes ")]]
    marts = {r["job_title"]: r["job_work_from_home"] for r in build(spark, rows, M.MARTS)["jobs"]}
    strict = {r["job_title"]: r["job_work_from_home"] for r in build(spark, rows, M.STRICT)["jobs"]}
    assert marts == {"a": False, "b": False, "c": False, "d": True}
    assert strict == {"a": None, "b": None, "c": None, "d": True}


def test_missing_company_hashes_empty_in_marts_and_is_null_in_strict(spark):
    rows = [{"company_name": None}, {"job_title": "x", "company_name": "NA"}]
    assert {r["company_id"] for r in build(spark, rows, M.MARTS)["jobs"]} == {md5("")}
    assert {r["company_id"] for r in build(spark, rows, M.STRICT)["jobs"]} == {None}
    assert build(spark, rows, M.MARTS)["companies"] == []


def test_location_with_several_countries(spark):
    rows = [{"job_title": "a", "job_location": "Anywhere", "job_country": "France"},
            {"job_title": "b", "job_location": "Anywhere", "job_country": "Spain"},
            {"job_title": "c", "job_location": "Anywhere", "job_country": None}]
    marts = build(spark, rows, M.MARTS)
    assert sorted((r["location_id"], r["job_country"] or "") for r in marts["locations"]) == sorted(
        [(md5("Anywhere"), "France"), (md5("Anywhere"), "Spain"), (md5("Anywhere"), "")])
    assert len(marts["jobs"]) == 3
    strict = build(spark, rows, M.STRICT)["locations"]
    assert [(r["location_string"], r["country"]) for r in strict] == [("Anywhere", "France")]


def test_padded_and_empty_skills(spark):
    marts = build(spark, [{"job_skills": "[' SQL ', '']"}], M.MARTS)
    assert sorted(r["skill"] for r in marts["skills"]) == ["", " SQL "]
    assert sorted(r["skill_id"] for r in marts["job_skills"]) == sorted([md5("SQL"), md5("")])
    strict = build(spark, [{"job_skills": "[' SQL ', '']"}], M.STRICT)
    assert [r["skill"] for r in strict["skills"]] == ["SQL"]
    assert [r["skill_id"] for r in strict["job_skills"]] == [md5("SQL")]


def test_text_skills_only_count_in_strict(spark):
    rows = [{"job_skills": "Python, SQL"}, {"job_title": "x", "job_skills": "{'a': ['x'], 'b': 'y'}"}]
    assert build(spark, rows, M.MARTS)["skills"] == []
    assert sorted(r["skill"] for r in build(spark, rows, M.STRICT)["skills"]) == ["Python", "SQL", "x"]


def test_repeats_and_case(spark):
    model = build(spark, [{"job_skills": "['SQL', 'SQL', 'sql']"}], M.MARTS)
    assert sorted(r["skill"] for r in model["skills"]) == ["SQL", "sql"]
    assert len(model["job_skills"]) == 2


def test_bad_time_gives_empty_key_part_and_fraction_key_text(spark):
    rows = [{"job_posted_date": "not a date"}, {"job_title": "y", "job_posted_date": "2023-01-15 10:30:00.120"}]
    ids = {r["job_title"]: r["job_id"] for r in build(spark, rows, M.STRICT)["jobs"]}
    assert ids["Data Engineer"] == md5(f"Data Engineer{SEP}Acme{SEP}")
    assert ids["y"] == md5(f"y{SEP}Acme{SEP}2023-01-15 10:30:00.12")


def test_empty_input_gives_five_empty_typed_tables(spark):
    raw = raw_frame(spark, [{}]).limit(0)
    model = M.build_model(M.postings(raw), M.STRICT)
    assert all(df.count() == 0 for df in model.values())
    assert model["jobs"].columns[:3] == ["job_id", "job_title", "job_title_short"]


def test_strict_model_keeps_every_key(spark, sf001):
    model = M.build_model(M.postings(jobs.raw_rows(spark, sf001)), M.STRICT)
    for name, key in [("companies", "company_id"), ("locations", "location_id"), ("skills", "skill_id"),
                      ("jobs", "job_id"), ("job_skills", "id")]:
        df = model[name]
        assert df.where(F.col(key).isNull()).count() == 0
        assert df.count() == df.select(key).distinct().count()
    for child, col, parent, pcol in [("jobs", "company_id", "companies", "company_id"), ("jobs", "location_id", "locations", "location_id"),
                                     ("job_skills", "job_id", "jobs", "job_id"), ("job_skills", "skill_id", "skills", "skill_id")]:
        kids = model[child].where(F.col(col).isNotNull()).select(F.col(col).alias("k"))
        assert kids.join(model[parent].select(F.col(pcol).alias("k")), "k", "left_anti").count() == 0


def test_dedup_does_not_depend_on_partitioning(spark, sf001):
    raw = jobs.raw_rows(spark, sf001)
    a = M.jobs(M.postings(raw), M.STRICT)
    b = M.jobs(M.postings(raw.repartition(3, "company_name").sortWithinPartitions(F.desc("src_row"))), M.STRICT)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_normalize_writes_and_rerun_is_identical(spark, sf001):
    from normspark.session import run_dir
    from normspark.sources.tables import read_table

    out = run_dir(spark, "test-normalize")
    raw = jobs.raw_rows(spark, sf001)
    first = {r["table_name"]: r["row_count"] for r in jobs.normalize(spark, raw, out, M.STRICT).collect()}
    before = read_table(spark, os.path.join(out, "job_skills"))
    before_rows = sorted(before.collect())
    second = {r["table_name"]: r["row_count"] for r in jobs.normalize(spark, raw, out, M.STRICT).collect()}
    assert first == second and set(first) == set(M.MODEL_TABLES)
    assert sorted(read_table(spark, os.path.join(out, "job_skills")).collect()) == before_rows
