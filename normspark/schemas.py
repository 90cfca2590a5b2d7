"""Column layouts of the raw rows, the staging table and the five model tables."""

from __future__ import annotations

# The seventeen delivered posting columns, in staging order.
RAW_COLUMNS = [
    "job_title",
    "job_title_short",
    "job_location",
    "job_via",
    "job_schedule_type",
    "job_work_from_home",
    "search_location",
    "job_posted_date",
    "job_no_degree_mention",
    "job_health_insurance",
    "job_country",
    "salary_rate",
    "salary_year_avg",
    "salary_hour_avg",
    "company_name",
    "job_skills",
    "job_type_skills",
]

FLAG_COLUMNS = ["job_work_from_home", "job_no_degree_mention", "job_health_insurance"]
SALARY_COLUMNS = ["salary_year_avg", "salary_hour_avg"]
SKILL_TEXT_COLUMNS = ["job_skills", "job_type_skills"]

SALARY_TYPE = "decimal(18,6)"

STAGING_TYPES = {
    "src_row": "bigint",
    "job_title": "string",
    "job_title_short": "string",
    "job_location": "string",
    "job_via": "string",
    "job_schedule_type": "string",
    "job_work_from_home": "boolean",
    "search_location": "string",
    "job_posted_date": "timestamp_ntz",
    "job_no_degree_mention": "boolean",
    "job_health_insurance": "boolean",
    "job_country": "string",
    "salary_rate": "string",
    "salary_year_avg": SALARY_TYPE,
    "salary_hour_avg": SALARY_TYPE,
    "company_name": "string",
    "job_skills": "string",
    "job_type_skills": "string",
}
STAGING_COLUMNS = list(STAGING_TYPES)

JOBS_TYPES = {
    "job_id": "string",
    "job_title": "string",
    "job_title_short": "string",
    "company_id": "string",
    "location_id": "string",
    "job_via": "string",
    "job_schedule_type": "string",
    "job_work_from_home": "boolean",
    "job_posted_date": "timestamp_ntz",
    "job_no_degree_mention": "boolean",
    "job_health_insurance": "boolean",
    "salary_rate": "string",
    "salary_year_avg": SALARY_TYPE,
    "salary_hour_avg": SALARY_TYPE,
    "search_location": "string",
}
JOBS_COLUMNS = list(JOBS_TYPES)

COMPANIES_TYPES = {"company_id": "string", "company_name": "string"}
SKILLS_TYPES = {"skill_id": "string", "skill": "string"}
JOB_SKILLS_TYPES = {"id": "string", "job_id": "string", "skill_id": "string"}
LOCATIONS_MARTS_TYPES = {"location_id": "string", "location_string": "string", "job_country": "string"}
LOCATIONS_STRICT_TYPES = {"location_id": "string", "location_string": "string", "country": "string"}

# Key column of each model table.
MODEL_KEYS = {
    "companies": "company_id",
    "locations": "location_id",
    "skills": "skill_id",
    "jobs": "job_id",
    "job_skills": "id",
}


def ddl(types: dict) -> str:
    """A DDL schema string such as ``a string, b bigint`` for a column-to-type mapping."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())
