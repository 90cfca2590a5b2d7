"""DuckDB SQL stating what the posting reports return, over a view ``posting_rows``."""

from normspark.plans.model_sql import JOBS_STRICT

# remote_share_by_country
REMOTE_SHARE_SQL = f"""{JOBS_STRICT} SELECT job_country, count(*) AS postings,
        count(*) FILTER (WHERE job_work_from_home) AS remote_postings,
        count(*) FILTER (WHERE job_work_from_home) / count(*) AS remote_share FROM jobs GROUP BY job_country"""

# platform_share_by_title
PLATFORM_SHARE_SQL = f"""{JOBS_STRICT} SELECT job_title_short, job_via, count(*) AS postings,
        count(*) / sum(count(*)) OVER (PARTITION BY job_title_short) AS share FROM jobs GROUP BY job_title_short, job_via"""

# company_hiring_leaderboard
HIRING_LEADERBOARD_SQL = f"""{JOBS_STRICT}, g AS (SELECT company_name, count(*) AS postings,
          count(*) FILTER (WHERE coalesce(job_work_from_home, false)) / count(*) AS remote_share
          FROM jobs WHERE company_name IS NOT NULL GROUP BY company_name)
        SELECT CAST(row_number() OVER (ORDER BY postings DESC, company_name) AS INTEGER) AS rank,
          company_name, postings, remote_share FROM g ORDER BY postings DESC, company_name LIMIT 20"""

# remote_share_by_month
REMOTE_SHARE_BY_MONTH_SQL = f"""{JOBS_STRICT} SELECT CAST(year(job_posted_date) AS INTEGER) AS year,
        CAST(month(job_posted_date) AS INTEGER) AS month, count(*) AS postings,
        count(*) FILTER (WHERE job_work_from_home) AS remote_postings,
        count(*) FILTER (WHERE job_work_from_home) / count(*) AS remote_share FROM jobs GROUP BY 1, 2"""
