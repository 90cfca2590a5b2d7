"""DuckDB SQL stating what the star-schema jobs return, over a view ``posting_rows``."""

from normspark.plans.model_sql import JOBS_STRICT

# Star schema over the strict model, dense keys by id order.
STAR = f"""{JOBS_STRICT},
dim_company AS (
  SELECT CAST(row_number() OVER (ORDER BY company_id) AS INTEGER) AS company_key, company_name, company_id
  FROM (SELECT DISTINCT md5(company_name) AS company_id, company_name FROM first_rows WHERE company_name IS NOT NULL)
),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY location_id) AS INTEGER) AS location_key, location_string, country, location_id
  FROM (SELECT md5(job_location) AS location_id, job_location AS location_string, min(job_country) AS country
        FROM first_rows WHERE job_location IS NOT NULL GROUP BY job_location)
),
fact AS (
  SELECT j.job_id, c.company_key, l.location_key,
    CAST(strftime(j.job_posted_date, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(4 * coalesce(j.job_work_from_home, false)::INT + 2 * coalesce(j.job_no_degree_mention, false)::INT
         + coalesce(j.job_health_insurance, false)::INT AS INTEGER) AS flags_key,
    j.salary_year_avg, j.salary_hour_avg
  FROM jobs j LEFT JOIN dim_company c ON j.company_id = c.company_id
  LEFT JOIN dim_location l ON j.location_id = l.location_id
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS day,
    CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(isodow(d) AS INTEGER) AS day_of_week
  FROM (SELECT unnest(generate_series(CAST(min(job_posted_date) AS DATE), CAST(max(job_posted_date) AS DATE), INTERVAL 1 DAY)) AS d
        FROM jobs HAVING min(job_posted_date) IS NOT NULL)
)"""

_STATS = """count(*) AS postings,
    CAST(avg(salary_year_avg) AS DOUBLE) AS avg_salary_year, min(salary_year_avg) AS min_salary_year,
    max(salary_year_avg) AS max_salary_year, CAST(avg(salary_hour_avg) AS DOUBLE) AS avg_salary_hour,
    min(salary_hour_avg) AS min_salary_hour, max(salary_hour_avg) AS max_salary_hour"""


# dim_company
DIM_COMPANY_SQL = f"{STAR} SELECT company_key, company_name FROM dim_company"

# dim_location
DIM_LOCATION_SQL = f"{STAR} SELECT location_key, location_string, country FROM dim_location"

# dim_date
DIM_DATE_SQL = f"{STAR} SELECT * FROM dim_date"

# fact_job_postings
FACT_JOB_POSTINGS_SQL = f"{STAR} SELECT * FROM fact"

# postings_by_company
POSTINGS_BY_COMPANY_SQL = f"""{STAR} SELECT f.company_key, c.company_name, count(f.job_id) AS postings
        FROM fact f LEFT JOIN dim_company c USING (company_key) GROUP BY f.company_key, c.company_name"""

# postings_by_posted_day
POSTINGS_BY_DAY_SQL = f"""{STAR} SELECT d.date_key, d.day, count(f.job_id) AS postings
        FROM dim_date d LEFT JOIN fact f USING (date_key) GROUP BY d.date_key, d.day"""

# salary_by_company
SALARY_BY_COMPANY_SQL = f"""{STAR} SELECT f.company_key, c.company_name, {_STATS}
        FROM fact f LEFT JOIN dim_company c USING (company_key) GROUP BY f.company_key, c.company_name"""

# salary_by_location
SALARY_BY_COUNTRY_SQL = f"""{STAR} SELECT l.country, {_STATS}
        FROM fact f LEFT JOIN dim_location l USING (location_key) GROUP BY l.country"""

# salary_by_month
SALARY_BY_MONTH_SQL = f"""{STAR} SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month,
        {_STATS} FROM fact GROUP BY 1, 2"""

# salary_by_job_flags
SALARY_BY_FLAGS_SQL = f"""{STAR} SELECT flags_key, (flags_key & 4) <> 0 AS is_remote, (flags_key & 2) <> 0 AS no_degree_mention,
        (flags_key & 1) <> 0 AS health_insurance, {_STATS} FROM fact GROUP BY flags_key"""

# remote_salary_premium
REMOTE_PREMIUM_SQL = f"""{STAR}, a AS (SELECT CAST(avg(salary_year_avg) FILTER (WHERE flags_key & 4 <> 0) AS DOUBLE) AS remote_avg,
          CAST(avg(salary_year_avg) AS DOUBLE) AS overall_avg FROM fact)
        SELECT remote_avg, overall_avg, remote_avg - overall_avg AS premium,
          CASE WHEN overall_avg <> 0 THEN remote_avg / overall_avg END AS ratio FROM a"""
