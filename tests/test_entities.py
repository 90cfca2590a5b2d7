"""Whole-file loading, vacancies, unified spellings and the dashboard cube, on made-up postings."""

import datetime as dt
from collections import Counter, defaultdict

from normspark import jobs
from normspark.plans import model as M, star as S
from normspark.sources.tables import read_table
from tests.helpers import raw_frame


def test_one_bad_value_rejects_its_file_only(spark, tmp_path):
    rows = [
        {"src_file": "a"}, {"src_file": "a", "job_posted_date": "NA", "salary_year_avg": ""},
        {"src_file": "b"}, {"src_file": "b", "job_posted_date": "31/02/2024", "salary_year_avg": "95k"}, {"src_file": "b", "salary_hour_avg": "1,200"},
        {"src_file": None, "salary_year_avg": "n.a."}, {"src_file": "c", "salary_year_avg": "9999999999999"},
    ]
    found = jobs.load_whole_files(spark, raw_frame(spark, rows), str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {
        ("a", 2, 0, 0, None, "loaded"), ("b", 3, 1, 2, 3, "rejected"), (None, 1, 0, 1, 5, "rejected"), ("c", 1, 0, 0, None, "loaded")
    }
    assert {r.src_row for r in read_table(spark, f"{tmp_path}/staging_jobs").collect()} == {0, 1, 6}


def test_entities_take_their_most_used_spelling(spark, tmp_path):
    rows = [
        {"job_title": "1", "company_name": "ACME", "job_location": "Rome", "job_skills": "['SQL', 'sql', 'r']"},
        {"job_title": "2", "company_name": "Acme", "job_location": None, "job_skills": "['sql']"},
        {"job_title": "3", "company_name": "Acme", "job_location": "rome ", "job_skills": None},
        {"job_title": "4", "company_name": None, "job_location": "Rome", "job_skills": "['python']"},
    ]
    columns = (*M.JOBS_SOURCES, "job_country", "job_skills")
    found = jobs.unify_model(spark, M.postings(raw_frame(spark, rows), *columns), str(tmp_path))
    assert Counter((r.company_name, r.job_location, tuple(r.skills)) for r in found.collect()) == Counter(
        [("Acme", "Rome", ("r", "sql")), ("Acme", None, ("sql",)), ("Acme", "Rome", ()), (None, "Rome", ("python",))]
    )
    model = {name: read_table(spark, f"{tmp_path}/{name}") for name in M.MODEL_TABLES}
    assert {name: df.count() for name, df in model.items()} == {"companies": 1, "locations": 1, "skills": 3, "jobs": 4, "job_skills": 4}
    assert model["job_skills"].join(model["skills"], "skill_id", "left_anti").isEmpty()


def test_cube_subtotals_match_sums_over_the_postings(spark):
    rows = [
        {"job_title": "1", "company_name": "A", "salary_year_avg": "10"},
        {"job_title": "2", "company_name": "A", "salary_year_avg": "30", "job_posted_date": "2023-02-01"},
        {"job_title": "3", "company_name": None, "job_location": None, "job_work_from_home": "yes", "job_posted_date": None},
    ]
    postings = M.postings(raw_frame(spark, rows), "job_location", "job_country", "salary_year_avg", "salary_hour_avg",
                          "job_work_from_home", "job_no_degree_mention", "job_health_insurance")
    found = S.dashboard_cube(postings, M.locations(postings, M.STRICT)).collect()
    facts = [("A", "Germany", 202301, 1, 10), ("A", "Germany", 202302, 1, 30), (None, None, None, 5, None)]
    expected = defaultdict(list)
    for mask in range(16):
        for f in facts:
            expected[mask, *(None if mask & bit else v for v, bit in zip(f, (8, 4, 2, 1)))].append(f[4])
    assert len(found) == len(expected)
    for r in found:
        pay = expected[tuple(r)[:5]]
        paid = [p for p in pay if p is not None]
        assert (r.postings, r.avg_salary_year, r.max_salary_year) == (len(pay), sum(paid) / len(paid) if paid else None, max(paid, default=None))
