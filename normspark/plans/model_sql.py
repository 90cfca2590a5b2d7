"""DuckDB SQL stating what the model jobs return, over a view ``posting_rows``."""

from normspark.plans.staging_sql import STAGED

JOBS_STRICT = f"""WITH {STAGED},
jobs AS (
  SELECT job_id, job_title, job_title_short, md5(company_name) AS company_id, md5(job_location) AS location_id,
    job_via, job_schedule_type, job_work_from_home, job_posted_date, job_no_degree_mention,
    job_health_insurance, salary_rate, salary_year_avg, salary_hour_avg, search_location,
    company_name, job_location, job_country
  FROM first_rows
)"""

JOBS_COLS = """job_id, job_title, job_title_short, company_id, location_id, job_via, job_schedule_type,
  job_work_from_home, job_posted_date, job_no_degree_mention, job_health_insurance, salary_rate,
  salary_year_avg, salary_hour_avg, search_location"""


# build_companies
COMPANIES_SQL = f"""WITH {STAGED} SELECT DISTINCT md5(company_name) AS company_id, company_name
        FROM first_rows WHERE company_name IS NOT NULL"""

# find_company_ignore_case
COMPANY_BY_NAME_SQL = f"""WITH {STAGED} SELECT DISTINCT md5(company_name) AS company_id, company_name
        FROM first_rows WHERE lower(company_name) = lower('northgate STAFFING collective')"""

# build_locations_marts
LOCATIONS_MARTS_SQL = f"""WITH {STAGED} SELECT DISTINCT md5(job_location) AS location_id,
        job_location AS location_string, job_country FROM first_rows WHERE job_location IS NOT NULL"""

# build_locations_strict
LOCATIONS_STRICT_SQL = f"""WITH {STAGED} SELECT md5(job_location) AS location_id, job_location AS location_string,
        min(job_country) AS country FROM first_rows WHERE job_location IS NOT NULL GROUP BY job_location"""

# check_unique_keys
REPEATED_LOCATION_IDS_SQL = f"""WITH {STAGED}, loc AS (SELECT DISTINCT md5(job_location) AS location_id, job_location, job_country
          FROM first_rows WHERE job_location IS NOT NULL)
        SELECT location_id, count(*) AS occurrences FROM loc GROUP BY location_id HAVING count(*) > 1"""

# build_jobs_marts
JOBS_MARTS_SQL = f"""WITH {STAGED} SELECT job_id, job_title, job_title_short,
        md5(coalesce(company_name, '')) AS company_id, md5(coalesce(job_location, '')) AS location_id,
        job_via, job_schedule_type, coalesce(job_work_from_home, false) AS job_work_from_home, job_posted_date,
        coalesce(job_no_degree_mention, false) AS job_no_degree_mention,
        coalesce(job_health_insurance, false) AS job_health_insurance, salary_rate, salary_year_avg,
        salary_hour_avg, search_location FROM first_rows"""

# build_jobs_strict
JOBS_STRICT_SQL = f"{JOBS_STRICT} SELECT {JOBS_COLS} FROM jobs"

# lookup_jobs_dimensions
JOB_DIMENSION_LOOKUPS_SQL = f"""{JOBS_STRICT},
        c AS (SELECT DISTINCT md5(company_name) AS company_id, company_name FROM jobs WHERE company_name IS NOT NULL),
        l AS (SELECT job_location AS location_string, md5(job_location) AS location_id, min(job_country) AS country
              FROM jobs WHERE job_location IS NOT NULL GROUP BY job_location)
        SELECT j.job_id, j.company_name, c.company_id, j.job_location, l.location_id, l.country
        FROM jobs j LEFT JOIN c ON j.company_name = c.company_name LEFT JOIN l ON j.job_location = l.location_string"""

# preview_tables
JOBS_PREVIEW_SQL = f"""WITH {STAGED} SELECT job_id, job_title, job_title_short,
        md5(coalesce(company_name, '')) AS company_id, md5(coalesce(job_location, '')) AS location_id,
        job_via, job_schedule_type, coalesce(job_work_from_home, false) AS job_work_from_home, job_posted_date,
        coalesce(job_no_degree_mention, false) AS job_no_degree_mention,
        coalesce(job_health_insurance, false) AS job_health_insurance, salary_rate, salary_year_avg,
        salary_hour_avg, search_location FROM first_rows ORDER BY job_id LIMIT 5"""

# check_not_null_columns
JOBS_NULL_COUNTS_SQL = f"""{JOBS_STRICT}, counts AS (
          UNPIVOT (SELECT {", ".join(f"count(*) FILTER (WHERE {c.strip()} IS NULL) AS {c.strip()}" for c in JOBS_COLS.split(","))} FROM jobs)
          ON COLUMNS(*) INTO NAME column_name VALUE null_count)
        SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
          CASE WHEN null_count = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts"""
