"""Build small raw posting tables for tests."""

from __future__ import annotations

import datetime as dt

from normspark.schemas import RAW_COLUMNS

# Postings built here are made up for the tests.
RAW_SCHEMA = "src_row bigint, src_file string, loaded_at timestamp, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)

BASE = {
    "job_title": "Data Engineer",
    "job_title_short": "Data Engineer",
    "job_location": "Berlin, Germany",
    "job_via": "via Board",
    "job_schedule_type": "Full-time",
    "job_work_from_home": "False",
    "search_location": "Germany",
    "job_posted_date": "2023-01-15 10:30:00",
    "job_no_degree_mention": "False",
    "job_health_insurance": "True",
    "job_country": "Germany",
    "salary_rate": None,
    "salary_year_avg": None,
    "salary_hour_avg": None,
    "company_name": "Acme",
    "job_skills": "['python', 'sql']",
    "job_type_skills": "{'programming': ['python'], 'databases': ['sql']}",
}


def raw_frame(spark, rows: list[dict]):
    """A raw table: each dict overrides ``BASE``; ``src_row`` defaults to the position."""
    out = []
    for i, r in enumerate(rows):
        values = {**BASE, **r}
        out.append(
            (
                values.get("src_row", i),
                values.get("src_file", "postings_0.csv"),
                values.get("loaded_at", dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc)),
                *[values[c] for c in RAW_COLUMNS],
            )
        )
    return spark.createDataFrame(out, RAW_SCHEMA)
