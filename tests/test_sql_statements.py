"""Each job with a DuckDB statement of its result returns exactly that result."""

import os

import duckdb
import pytest

from normspark import jobs
from normspark.plans import model_sql, reports_sql, staging_sql, star_sql
from tests.compare import assert_same_rows

INPUTS = ["posting_rows", "loaded_jobs", "loaded_companies", "loaded_skills", "loaded_job_skills"]

# Job and the SQL that states its result.
STATED = [
    ("build_companies", model_sql.COMPANIES_SQL),
    ("build_jobs_marts", model_sql.JOBS_MARTS_SQL),
    ("build_jobs_strict", model_sql.JOBS_STRICT_SQL),
    ("build_locations_marts", model_sql.LOCATIONS_MARTS_SQL),
    ("build_locations_strict", model_sql.LOCATIONS_STRICT_SQL),
    ("build_star_schema", star_sql.FACT_JOB_POSTINGS_SQL),
    ("check_blank_titles", staging_sql.BLANK_TITLES_SQL),
    ("check_not_null_columns", model_sql.JOBS_NULL_COUNTS_SQL),
    ("check_unique_keys", model_sql.REPEATED_LOCATION_IDS_SQL),
    ("company_hiring_leaderboard", reports_sql.HIRING_LEADERBOARD_SQL),
    ("company_name_variants", staging_sql.COMPANY_NAME_VARIANTS_SQL),
    ("compute_job_ids", staging_sql.JOB_IDS_SQL),
    ("dim_company", star_sql.DIM_COMPANY_SQL),
    ("dim_date", star_sql.DIM_DATE_SQL),
    ("dim_location", star_sql.DIM_LOCATION_SQL),
    ("fact_job_postings", star_sql.FACT_JOB_POSTINGS_SQL),
    ("find_company_ignore_case", model_sql.COMPANY_BY_NAME_SQL),
    ("late_postings_report", staging_sql.LATE_ROWS_SQL),
    ("lookup_jobs_dimensions", model_sql.JOB_DIMENSION_LOOKUPS_SQL),
    ("parse_flags", staging_sql.FLAGS_SQL),
    ("parse_posted_dates", staging_sql.POSTED_DATES_SQL),
    ("parse_salaries", staging_sql.SALARIES_SQL),
    ("platform_share_by_title", reports_sql.PLATFORM_SHARE_SQL),
    ("postings_by_company", star_sql.POSTINGS_BY_COMPANY_SQL),
    ("postings_by_posted_day", star_sql.POSTINGS_BY_DAY_SQL),
    ("preview_tables", model_sql.JOBS_PREVIEW_SQL),
    ("remote_salary_premium", star_sql.REMOTE_PREMIUM_SQL),
    ("remote_share_by_country", reports_sql.REMOTE_SHARE_SQL),
    ("remote_share_by_month", reports_sql.REMOTE_SHARE_BY_MONTH_SQL),
    ("repost_detection", staging_sql.REPOSTED_KEYS_SQL),
    ("salary_by_company", star_sql.SALARY_BY_COMPANY_SQL),
    ("salary_by_job_flags", star_sql.SALARY_BY_FLAGS_SQL),
    ("salary_by_location", star_sql.SALARY_BY_COUNTRY_SQL),
    ("salary_by_month", star_sql.SALARY_BY_MONTH_SQL),
    ("scan_posting_columns", staging_sql.POSTING_COLUMNS_SQL),
    ("surplus_raw_keys", staging_sql.SURPLUS_KEYS_SQL),
]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    return con


@pytest.mark.parametrize("job_name,sql", STATED, ids=[name for name, _ in STATED])
def test_job_matches_sql(spark, sf001, job_name, sql):
    got = getattr(jobs, job_name)(spark, sf001)
    assert_same_rows(got.collect(), duck(sf001).execute(sql).fetchall(), got.columns)
