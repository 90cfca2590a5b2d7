"""Models and stars built from stored tables, posting versions and column dependencies."""

import datetime as dt

from normspark import jobs
from normspark.operators.dependencies import column_dependencies
from normspark.plans import model as M
from normspark.plans.history import posting_history
from normspark.plans.staging import ingest
from normspark.sources.tables import read_table
from tests.helpers import raw_frame


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*a.columns)).count() == 0


def test_model_from_stored_staging_equals_model_from_raw_rows(spark, sf001, tmp_path):
    raw = jobs.raw_rows(spark, sf001)
    jobs.normalize_staged(spark, ingest(raw), str(tmp_path))
    for name, expected in M.build_model(M.postings(raw), M.MARTS).items():
        same(read_table(spark, f"{tmp_path}/{name}"), expected)


def test_star_from_stored_model_keeps_every_posting_once(spark, tmp_path):
    job = "job_id string, company_id string, location_id string, job_posted_date timestamp_ntz, job_work_from_home boolean, " \
        "job_no_degree_mention boolean, job_health_insurance boolean, salary_year_avg decimal(18,6), salary_hour_avg decimal(18,6)"
    day = dt.datetime(2024, 2, 29, 12)
    stored = {
        "jobs": spark.createDataFrame(
            [("j1", "c2", "l1", day, True, False, True, None, None), ("j2", "gone", None, None, None, None, None, None, None)], job
        ),
        "companies": spark.createDataFrame([("c2", "B"), ("c1", "A"), ("c2", "B")], "company_id string, company_name string"),
        "locations": spark.createDataFrame([("l1", "Rome", "Italy")], "location_id string, location_string string, country string"),
        "skills": spark.createDataFrame([("s1", "sql")], "skill_id string, skill string"),
        "job_skills": spark.createDataFrame(
            [("1", "j1", "s1"), ("2", "j1", "s1"), ("3", "j1", "gone"), ("4", "gone", "s1")], "id string, job_id string, skill_id string"
        ),
    }
    paths = jobs.build_star_from_model(spark, stored, str(tmp_path))
    fact = {r.job_id: tuple(r)[1:5] for r in read_table(spark, paths["fact_job_postings"]).collect()}
    assert fact == {"j1": (2, 1, 20240229, 5), "j2": (None, None, None, 0)}
    assert [tuple(r) for r in read_table(spark, paths["bridge_job_skills"]).collect()] == [("j1", 1)]


def test_history_starts_a_version_at_every_change(spark):
    day = lambda d: dt.datetime(2023, 2, d)
    rows = [
        {"loaded_at": day(1), "job_via": "x"},
        {"loaded_at": day(1), "job_via": "ignored, same arrival"},
        {"loaded_at": day(2), "job_via": "x"},
        {"loaded_at": day(3), "job_via": None},
        {"loaded_at": day(4), "job_via": None},
        {"loaded_at": day(5), "job_via": "x"},
    ]
    found = posting_history(raw_frame(spark, rows)).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.job_via) for r in found] == [
        (1, day(1), day(3), "x"), (2, day(3), day(5), None), (3, day(5), None, "x")
    ]


def test_dependencies_match_brute_force(spark):
    rows = [("a", "1", "p"), ("a", "1", None), ("b", "1", "q"), ("b", "2", "q"), (None, "3", "p"), ("c", None, "p"), ("c", None, "p")]
    names = ["x", "y", "z"]
    expected = set()
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i != j:
                values = {r[i] for r in rows} - {None}
                bad = sum(len({r[j] for r in rows if r[i] == v} - {None}) > 1 for v in values)
                expected.add((a, b, len(values), bad, bad == 0))
    assert {tuple(r) for r in column_dependencies(spark.createDataFrame(rows, names)).collect()} == expected
