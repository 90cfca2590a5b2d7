"""Results of named jobs on five made-up postings, worked out by hand."""

import hashlib

import pytest

from normspark import jobs
from normspark.session import run_dir
from tests.helpers import raw_frame

ROWS = [
    {"job_title": "A", "job_title_short": "Eng", "job_via": "one", "salary_year_avg": "100"},
    {"job_title": "A", "job_title_short": "Eng", "job_via": "two", "salary_year_avg": "900"},  # the same posting again
    {"job_title": "B", "job_title_short": "Eng", "job_via": "one", "salary_year_avg": "200", "job_skills": "python, go",
     "job_posted_date": "2023-01-20 08:00:00", "job_location": "Anywhere", "job_country": "France"},
    {"job_title": "", "job_title_short": None, "job_via": None, "salary_year_avg": "95k", "job_skills": None, "company_name": "Birch",
     "job_posted_date": "not a date", "job_work_from_home": "maybe", "job_location": "Anywhere", "job_country": "Spain"},
    {"job_title": "C", "job_title_short": "Ops", "job_via": "two", "job_skills": '{"x": ["rust"]}', "job_posted_date": "2023-02-01 08:00:00"},
]


@pytest.fixture(scope="module")
def folder(spark):
    path = run_dir(spark, "test-hand-made")
    raw_frame(spark, ROWS).write.parquet(f"{path}/posting_rows.parquet")
    stored = [(hashlib.md5(b"sql").hexdigest(), "sql")]
    spark.createDataFrame(stored, "skill_id string, skill string").write.parquet(f"{path}/loaded_skills.parquet")
    return path


WANTED = {
    jobs.quarantine_bad_postings: {
        (2, ("skills_not_list",)), (3, ("blank_title", "bad_posted_date", "bad_salary", "bad_flag")), (4, ("skills_not_list",))
    },
    jobs.skills_parse_fallback_report: {("json_list", 2, 4), ("text", 1, 2), ("missing", 1, 0), ("object", 1, 1)},
    jobs.skill_pay_by_title: {
        ("Eng", "sql", 1, 1, 100.0), ("Eng", "python", 2, 2, 150.0), ("Eng", "go", 1, 1, 200.0), ("Ops", "rust", 1, 0, None)
    },
    jobs.skill_demand_by_month: {(2023, 1, "sql", 1), (2023, 1, "python", 2), (2023, 1, "go", 1), (2023, 2, "rust", 1)},
    jobs.platform_share_by_month: {(2023, 1, "one", 2, 1.0), (2023, 2, "two", 1, 1.0), (None, None, None, 1, 1.0)},
    jobs.table_census_job: {("staging_jobs", 5), ("companies", 2), ("locations", 3), ("skills", 2), ("jobs", 4), ("job_skills", 2)},
    jobs.key_count_and_distinct: {
        ("stg_jobs", "job_id", 4, 4), ("jobs", "job_id", 4, 4), ("companies", "company_id", 2, 2),
        ("locations", "location_id", 3, 2), ("skills", "skill_id", 2, 2), ("job_skills", "id", 2, 2),
    },
    jobs.new_skills_since_last_load: {(hashlib.md5(s.encode()).hexdigest(), s, n) for s, n in (("python", 2), ("go", 1), ("rust", 1))},
}


@pytest.mark.parametrize("job", WANTED, ids=lambda job: job.__name__)
def test_result(spark, folder, job):
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in job(spark, folder).collect()]
    assert len(rows) == len(WANTED[job]) and set(rows) == WANTED[job]


def test_keyed_staging_rows(spark, folder):
    rows = {r.job_title: r for r in jobs.build_stg_jobs(spark, folder).collect()}
    assert len(rows) == 4 and spark.table("stg_jobs").count() == 4
    assert (rows["A"].job_via, rows["A"].job_skills) == ("one", ["python", "sql"])
    assert rows["A"].job_type_skills == {"programming": ["python"], "databases": ["sql"]}
    assert rows["A"].job_id == hashlib.md5(b"A||Acme||2023-01-15 10:30:00").hexdigest()
    assert rows["B"].job_skills is None and rows["C"].job_skills is None
    blank = rows[None] if None in rows else rows[""]
    assert (blank.job_work_from_home, blank.job_posted_date, blank.salary_year_avg) == (False, None, None)
