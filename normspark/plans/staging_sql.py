"""DuckDB SQL stating what the staging jobs return, over a view ``posting_rows``.

Independent statements of the results, written for DuckDB and not run by the library; the
tests compare the Spark jobs with them. ``STAGED`` is the shared prefix: staged rows, their
posting key and the first row per key.
"""

from __future__ import annotations

from normspark.functions.text import MISSING_TOKENS

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

# Python's whitespace for strip(): Unicode white space plus U+001C..U+001F, as an RE2 class.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"
_DEC = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"


def missing_to_null(c: str) -> str:
    return f"(CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END)"


def py_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def flag(c: str) -> str:
    s = f"lower({py_strip(missing_to_null(c))})"
    return f"(CASE WHEN {s} IN ('true','t','yes','1') THEN true WHEN {s} IN ('false','f','no','0') THEN false END)"


def iso_time(c: str) -> str:
    s = py_strip(missing_to_null(c))
    d, t = f"regexp_extract({s}, '{_ISO}', 1)", f"regexp_extract({s}, '{_ISO}', 2)"
    return (
        f"(CASE WHEN regexp_matches({s}, '{_ISO}') THEN TRY_CAST("
        f"(CASE WHEN {t} = '' THEN {d} ELSE {d} || ' ' || {t} END) AS TIMESTAMP) END)"
    )


def decimal6(c: str) -> str:
    s = missing_to_null(c)
    return f"(CASE WHEN regexp_matches({s}, '{_DEC}') THEN TRY_CAST(round(TRY_CAST({s} AS DECIMAL(38,12)), 6) AS DECIMAL(18,6)) END)"


# Staged rows (missing tokens NULL, typed flags, times and salaries) with their posting key.
STAGED = f"""staged AS (
  SELECT src_row, src_file, loaded_at,
    {missing_to_null('job_title')} AS job_title, {missing_to_null('job_title_short')} AS job_title_short,
    {missing_to_null('job_location')} AS job_location, {missing_to_null('job_via')} AS job_via,
    {missing_to_null('job_schedule_type')} AS job_schedule_type, {flag('job_work_from_home')} AS job_work_from_home,
    {missing_to_null('search_location')} AS search_location, {iso_time('job_posted_date')} AS job_posted_date,
    {flag('job_no_degree_mention')} AS job_no_degree_mention, {flag('job_health_insurance')} AS job_health_insurance,
    {missing_to_null('job_country')} AS job_country, {missing_to_null('salary_rate')} AS salary_rate,
    {decimal6('salary_year_avg')} AS salary_year_avg, {decimal6('salary_hour_avg')} AS salary_hour_avg,
    {missing_to_null('company_name')} AS company_name
  FROM posting_rows
),
keyed AS (
  SELECT *, md5(coalesce(job_title, '') || '||' || coalesce(company_name, '') || '||'
                || coalesce(CAST(job_posted_date AS VARCHAR), '')) AS job_id
  FROM staged
),
first_rows AS (
  SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY src_row) = 1
)"""


# scan_posting_columns
POSTING_COLUMNS_SQL = "SELECT src_row, company_name, job_posted_date FROM posting_rows"

# parse_flags
FLAGS_SQL = f"""SELECT src_row, {flag('job_work_from_home')} AS job_work_from_home,
        {flag('job_no_degree_mention')} AS job_no_degree_mention, {flag('job_health_insurance')} AS job_health_insurance
        FROM posting_rows"""

# parse_posted_dates
POSTED_DATES_SQL = f"""SELECT src_row, {iso_time('job_posted_date')} AS job_posted_date,
        (job_posted_date IS NOT NULL AND job_posted_date NOT IN ({TOKENS}) AND {iso_time('job_posted_date')} IS NULL) AS unparseable
        FROM posting_rows"""

# parse_salaries
SALARIES_SQL = f"""SELECT src_row, {decimal6('salary_year_avg')} AS salary_year_avg, {decimal6('salary_hour_avg')} AS salary_hour_avg,
        ((salary_year_avg IS NOT NULL AND salary_year_avg NOT IN ({TOKENS}) AND {decimal6('salary_year_avg')} IS NULL)
         OR (salary_hour_avg IS NOT NULL AND salary_hour_avg NOT IN ({TOKENS}) AND {decimal6('salary_hour_avg')} IS NULL)) AS bad_salary
        FROM posting_rows"""

# compute_job_ids
JOB_IDS_SQL = f"WITH {STAGED} SELECT src_row, job_id FROM keyed"

# check_blank_titles
BLANK_TITLES_SQL = f"""WITH {STAGED} SELECT s.src_row, p.job_title AS raw_title FROM staged s
        JOIN posting_rows p USING (src_row) WHERE coalesce(s.job_title, '') = ''"""

# surplus_raw_keys
SURPLUS_KEYS_SQL = f"""WITH {STAGED} SELECT count(*) AS raw_rows, count(DISTINCT job_id) AS distinct_keys,
        count(*) - count(DISTINCT job_id) AS surplus FROM keyed"""

# repost_detection
REPOSTED_KEYS_SQL = f"""WITH {STAGED} SELECT job_id, count(*) AS raw_rows,
        count(DISTINCT job_via) + max(CASE WHEN job_via IS NULL THEN 1 ELSE 0 END) AS platforms,
        min(src_row) AS first_src_row FROM keyed GROUP BY job_id HAVING count(*) >= 2"""

# late_postings_report
LATE_ROWS_SQL = f"""WITH {STAGED} SELECT src_row, src_file, job_posted_date, loaded_at,
        CAST(floor((epoch_us(loaded_at) - epoch_us(job_posted_date)) / 86400000000.0) AS BIGINT) AS lag_days
        FROM staged WHERE job_posted_date IS NOT NULL
        AND epoch_us(loaded_at) - epoch_us(job_posted_date) > 2592000000000"""

# company_name_variants
COMPANY_NAME_VARIANTS_SQL = f"""WITH {STAGED}, names AS (
          SELECT company_name, count(*) AS raw_rows,
            lower({py_strip(f"regexp_replace(company_name, '{_WS}+', ' ', 'g')")}) AS normalized
          FROM staged WHERE company_name IS NOT NULL GROUP BY company_name)
        SELECT normalized, company_name, raw_rows FROM names
        QUALIFY count(*) OVER (PARTITION BY normalized) >= 2"""
