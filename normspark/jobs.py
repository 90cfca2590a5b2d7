"""Named jobs over a folder of posting tables.

Each function takes a ``SparkSession`` and ``data_dir``, a folder holding ``posting_rows``
(raw delivered rows, one Parquet table) and, for the incremental jobs, the stored model
tables ``loaded_jobs``, ``loaded_companies``, ``loaded_skills`` and ``loaded_job_skills``.
Each returns a DataFrame. Jobs that write tables write them under a fresh folder below the
session's shared folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normspark.functions.keys import entity_key
from normspark.functions.skills import type_flat
from normspark.functions.text import normalized, null_if_missing
from normspark.operators import checks as C
from normspark.operators.dependencies import column_dependencies
from normspark.operators.lookup import lookup
from normspark.operators.notation import parse_skill_notation
from normspark.operators.partitioning import materialize
from normspark.operators.quantiles import exact_quantiles
from normspark.operators.similar_names import similar_names
from normspark.plans import defects, history as H, model as M, quality as Q, reports as R, star as S, unify as U, vacancies as V
from normspark.plans.bundles import skill_bundles as bundles_of
from normspark.plans.differences import model_differences
from normspark.plans.lookups import named_pairs, postings_with_names
from normspark.plans.staging import canonical_staging, first_seen, ingest, stage_rows, with_job_id
from normspark.plans.withdrawal import replacements
from normspark.schemas import FLAG_COLUMNS, JOBS_COLUMNS, RAW_COLUMNS, SALARY_COLUMNS, STAGING_COLUMNS
from normspark.session import run_dir
from normspark.sources.buckets import store_by_key
from normspark.sources.export import PRIMARY_KEYS, export_tables, read_exported
from normspark.sources.tables import publish_view, read_table, stored_rows, table_exists, write_table

# Name looked up by the case-insensitive company search job.
COMPANY_SEARCH_NAME = "northgate STAFFING collective"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "posting_rows"))


def _postings(spark: SparkSession, data_dir: str, *columns: str, reused: bool = False) -> DataFrame:
    """Deduplicated postings with the ``columns`` a job needs, skill columns parsed.

    ``reused`` stores them for plans that read them twice.
    """
    rows = M.postings(raw_rows(spark, data_dir), *columns)
    return stored_rows(rows) if reused else rows


# ------------------------------------------------------------------------------------------
# Field parsing and staging
# ------------------------------------------------------------------------------------------


def scan_posting_columns(spark, data_dir):
    """Read the raw table keeping only three columns (pruned at the Parquet scan)."""
    return raw_rows(spark, data_dir).select("src_row", "company_name", "job_posted_date")


def parse_flags(spark, data_dir):
    return defects.parse_flags(raw_rows(spark, data_dir))


def parse_posted_dates(spark, data_dir):
    return defects.parse_posted_dates(raw_rows(spark, data_dir))


def parse_salaries(spark, data_dir):
    return defects.parse_salaries(raw_rows(spark, data_dir))


def canonicalize_skill_json(spark, data_dir):
    parsed = parse_skill_notation(raw_rows(spark, data_dir).select("src_row", "job_skills", "job_type_skills"))
    return parsed.select("src_row", F.col("_skills_canon").alias("job_skills"), F.col("_type_canon").alias("job_type_skills"))


def extract_skill_lists(spark, data_dir):
    parsed = parse_skill_notation(raw_rows(spark, data_dir).select("src_row", "job_skills", "job_type_skills"))
    return parsed.select("src_row", F.col("_skills_strict").alias("skills"))


def flatten_type_skills(spark, data_dir):
    parsed = parse_skill_notation(raw_rows(spark, data_dir).select("src_row", "job_skills", "job_type_skills"))
    return parsed.select("src_row", type_flat(F.col("_type_entries")).alias("skills"))


def compute_job_ids(spark, data_dir):
    return with_job_id(stage_rows(raw_rows(spark, data_dir))).select("src_row", "job_id")


def ingest_postings_csv(spark, data_dir):
    """Stage every raw row, write the staging table (a new snapshot) and read it back."""
    path = os.path.join(run_dir(spark, "ingest"), "staging_jobs")
    write_table(ingest(raw_rows(spark, data_dir)), path)
    return read_table(spark, path)


def dedup_postings_first_seen(spark, data_dir):
    first = canonical_staging(first_seen(stage_rows(raw_rows(spark, data_dir))))
    return first.select("job_id", *STAGING_COLUMNS)


def check_blank_titles(spark, data_dir):
    """Raw rows whose staged title is NULL or empty, with the title text as delivered."""
    raw = raw_rows(spark, data_dir)
    staged_title = null_if_missing(F.col("job_title"))
    blank = raw.where(F.coalesce(staged_title, F.lit("")) == "")
    return blank.select("src_row", F.col("job_title").alias("raw_title"))


def quarantine_bad_postings(spark, data_dir):
    """Write rows with defects (and their reasons) and the defect-free staged rows; return the former."""
    flagged = stored_rows(defects.staged_with_reasons(raw_rows(spark, data_dir)))
    out = run_dir(spark, "quarantine")
    write_table(defects.quarantined(flagged), os.path.join(out, "quarantine"))
    write_table(defects.clean(flagged), os.path.join(out, "staging_jobs"))
    return read_table(spark, os.path.join(out, "quarantine"))


def load_whole_files(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Stage the rows of faultless files under ``out_dir``; return every file's verdict.

    A file with an unreadable posting time or salary is left out whole.
    """
    verdicts = materialize(defects.file_verdicts(raw))
    write_table(ingest(defects.of_loaded_files(raw, verdicts)), os.path.join(out_dir, "staging_jobs"))
    return verdicts


def ingest_files_all_or_nothing(spark, data_dir):
    """Load each delivered file whole or not at all, and report which were rejected and why."""
    return load_whole_files(spark, raw_rows(spark, data_dir), run_dir(spark, "whole-files"))


def skills_parse_fallback_report(spark, data_dir):
    parsed = parse_skill_notation(raw_rows(spark, data_dir).select("src_row", "job_skills", "job_type_skills"))
    return R.skills_parse_fallback_report(parsed)


# ------------------------------------------------------------------------------------------
# Model tables
# ------------------------------------------------------------------------------------------


def build_stg_jobs(spark, data_dir):
    """The keyed staging view (marts profile), published under the name ``stg_jobs``."""
    return publish_view(M.stg_jobs(_postings(spark, data_dir)), "stg_jobs")


def build_companies(spark, data_dir):
    return M.companies(_postings(spark, data_dir, "company_name"))


def build_locations_marts(spark, data_dir):
    return M.locations(_postings(spark, data_dir, "job_location", "job_country"), M.MARTS)


def build_locations_strict(spark, data_dir):
    return M.locations(_postings(spark, data_dir, "job_location", "job_country"), M.STRICT)


def build_skills_marts(spark, data_dir):
    return M.skills(_postings(spark, data_dir, "job_skills"), M.MARTS)


def build_skills_strict(spark, data_dir):
    return M.skills(_postings(spark, data_dir, "job_skills"), M.STRICT)


def build_job_skills_marts(spark, data_dir):
    return M.job_skills(_postings(spark, data_dir, "job_skills"), M.MARTS)


def build_job_skills_strict(spark, data_dir):
    return M.job_skills(_postings(spark, data_dir, "job_skills"), M.STRICT)


def build_jobs_marts(spark, data_dir):
    return M.jobs(_postings(spark, data_dir, *M.JOBS_SOURCES), M.MARTS)


def build_jobs_strict(spark, data_dir):
    return M.jobs(_postings(spark, data_dir, *M.JOBS_SOURCES), M.STRICT)


def lookup_jobs_dimensions(spark, data_dir):
    """Company and location ids found by exact name lookup in the dimension tables.

    Both dimensions grow with the data, so adaptive execution picks broadcast or sort-merge
    from their measured sizes; each is unique on the lookup column, so rows never multiply.
    """
    rows = _postings(spark, data_dir, "job_location", "job_country", reused=True)
    base = rows.select("job_id", "company_name", "job_location")
    with_company = lookup(base, M.companies(rows), "company_name", "company_name", ["company_id"])
    located = lookup(with_company, M.locations(rows, M.STRICT), "job_location", "location_string", ["location_id", "country"])
    return located.select("job_id", "company_name", "company_id", "job_location", "location_id", "country")


def write_tables(tables: dict[str, DataFrame], out_dir: str, parallelism: int = 8) -> dict[str, str]:
    """Write independent tables at once (one Spark job per table, submitted from threads)."""
    paths = {name: os.path.join(out_dir, name) for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for future in [pool.submit(write_table, df, paths[name]) for name, df in tables.items()]:
            future.result()
    return paths


def normalize(spark: SparkSession, raw: DataFrame, out_dir: str, profile: str) -> DataFrame:
    """Rebuild the five model tables of ``profile`` under ``out_dir``; return their row counts.

    The deduplicated, parsed postings are written once (``postings``) and the five tables
    are derived from that stored copy and written together. Each write is a new snapshot, so
    a rerun replaces every table whole.
    """
    rows = M.strict_postings(raw, "src_file") if profile == M.STRICT else M.postings(raw)
    return _store_model(spark, rows, out_dir, profile)


def normalize_staged(spark: SparkSession, staged: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild the ``marts`` tables from a stored staging table, without the raw rows."""
    return _store_model(spark, M.staged_postings(staged), out_dir, M.MARTS)


def _store_model(spark: SparkSession, postings: DataFrame, out_dir: str, profile: str) -> DataFrame:
    rows_path = os.path.join(out_dir, "postings")
    write_table(postings, rows_path)
    rows = read_table(spark, rows_path)
    paths = write_tables(M.build_model(rows, profile), out_dir)
    counts = [(name, read_table(spark, paths[name]).count()) for name in M.MODEL_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def normalize_postings_marts(spark, data_dir):
    return normalize(spark, raw_rows(spark, data_dir), run_dir(spark, "model-marts"), M.MARTS)


def normalize_postings_strict(spark, data_dir):
    return normalize(spark, raw_rows(spark, data_dir), run_dir(spark, "model-strict"), M.STRICT)


def compare_model_flows(spark, data_dir):
    """Every key under which the ``marts`` and the ``strict`` model hold different rows."""
    rows = materialize(M.postings(raw_rows(spark, data_dir)))
    marts, strict = M.build_model(rows, M.MARTS), M.build_model(rows, M.STRICT)
    marts["locations"] = marts["locations"].withColumnRenamed("job_country", "country")
    return model_differences(marts, strict, PRIMARY_KEYS, (M.MARTS, M.STRICT))


def export_model_for_database(spark, data_dir):
    """Write the strict model as files for a relational database; return the jobs as read back from them."""
    folder = run_dir(spark, "model-export")
    normalize(spark, raw_rows(spark, data_dir), folder, M.STRICT)
    tables = {name: read_table(spark, os.path.join(folder, name)) for name in M.MODEL_TABLES}
    export_tables(spark, tables, os.path.join(folder, "export"))
    return read_exported(spark, os.path.join(folder, "export"), "jobs", tables["jobs"].schema)


def withdraw_file(spark: SparkSession, raw: DataFrame, out_dir: str, src_file: str) -> DataFrame:
    """Rebuild the strict model under ``out_dir`` as if ``src_file`` had never been delivered.

    ``normalize`` stored the model; ``raw`` are the rows of all files. Returns every posting
    that was taken from the file, with the row it stood in (``src_row_before``) and the row of
    another file that it is taken from now (``src_row_after``, NULL: gone). Where no posting
    comes from the file, nothing is written.
    """
    stored = read_table(spark, os.path.join(out_dir, "postings"))
    taken = stored.where(F.col("src_file") == src_file).select("job_id", F.col("src_row").alias("src_row_before"))
    back = materialize(replacements(raw, stored, src_file))
    changed = materialize(taken.join(back.select("job_id", F.col("src_row").alias("src_row_after")), "job_id", "left"))
    if not changed.isEmpty():
        _store_model(spark, stored.where(F.col("src_file") != src_file).unionByName(back), out_dir, M.STRICT)
    return changed


def unify_model(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Write the strict model of ``rows`` with one spelling per entity; return each posting's entities.

    ``rows`` are stored postings with the columns of the jobs table, countries and skills.
    """
    _store_model(spark, U.unify_spellings(rows), out_dir, M.STRICT)
    stored = read_table(spark, os.path.join(out_dir, "postings"))
    return stored.select(
        "job_id",
        entity_key(F.col("company_name")).alias("company_id"),
        "company_name",
        entity_key(F.col("job_location")).alias("location_id"),
        "job_location",
        F.col("_skills_strict").alias("skills"),
    )


def unify_model_entities(spark, data_dir):
    """The strict model without case and spacing variants of companies, locations and skills."""
    rows = stored_rows(M.strict_postings(raw_rows(spark, data_dir)))
    return unify_model(spark, rows, run_dir(spark, "model-unified"))


def join_stored_model(spark, data_dir):
    """Every stored posting with its company and skills, joined from tables stored by ``job_id``."""
    stored = {n: spark.read.parquet(table_path(data_dir, f"loaded_{n}")) for n in ("jobs", "companies", "skills", "job_skills")}
    folder = run_dir(spark, "by-job")
    jobs = store_by_key(stored["jobs"], folder, "jobs", "job_id")
    pairs = store_by_key(named_pairs(stored["job_skills"], stored["skills"]), folder, "job_skills", "job_id")
    return postings_with_names(jobs, pairs, stored["companies"])


def build_posting_history(spark, data_dir):
    """Every version of a posting that the delivered files show, with its period of validity."""
    return H.posting_history(raw_rows(spark, data_dir))


def find_column_dependencies(spark, data_dir):
    """For each pair of raw columns, whether the first determines the second."""
    return column_dependencies(raw_rows(spark, data_dir).select(*[null_if_missing(F.col(c)).alias(c) for c in RAW_COLUMNS]))


# ------------------------------------------------------------------------------------------
# Reports
# ------------------------------------------------------------------------------------------


def top_skills_by_postings_and_pay(spark, data_dir):
    return R.top_skills_by_postings_and_pay(_postings(spark, data_dir, "job_skills", "salary_year_avg", "salary_hour_avg", reused=True))


def company_hiring_leaderboard(spark, data_dir):
    return R.company_hiring_leaderboard(_postings(spark, data_dir, "job_work_from_home"))


def remote_share_by_country(spark, data_dir):
    return R.remote_share_by_country(_postings(spark, data_dir, "job_country", "job_work_from_home"))


def platform_share_by_title(spark, data_dir):
    return R.platform_share_by_title(_postings(spark, data_dir, "job_title_short", "job_via"))


def skill_category_summary(spark, data_dir):
    return R.skill_category_summary(_postings(spark, data_dir, "job_type_skills", reused=True))


def skill_demand_by_month(spark, data_dir):
    return R.skill_demand_by_month(_postings(spark, data_dir, "job_skills"))


def skill_pay_by_title(spark, data_dir):
    return R.skill_pay_by_title(_postings(spark, data_dir, "job_skills", "job_title_short", "salary_year_avg"))


def median_pay_by_skill(spark, data_dir):
    """The exact median and quartiles of yearly pay per standardised title and skill."""
    rows = _postings(spark, data_dir, "job_skills", "job_title_short", "salary_year_avg").where("salary_year_avg is not null")
    paid = rows.select("job_title_short", "salary_year_avg", F.explode(F.array_distinct("_skills_strict")).alias("skill"))
    shares = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}
    return exact_quantiles(paid, ["job_title_short", "skill"], "salary_year_avg", shares).withColumnRenamed("values", "salaried")


def skill_bundles(spark, data_dir):
    """Sets of three or more skills that postings ask for together, and how much more often than by chance."""
    return bundles_of(_postings(spark, data_dir, "job_skills", reused=True))


def skill_cooccurrence_pairs(spark, data_dir):
    return R.skill_cooccurrence_pairs(_postings(spark, data_dir, "job_skills"))


def new_skills_since_last_load(spark, data_dir):
    stored = spark.read.parquet(table_path(data_dir, "loaded_skills"))
    return R.new_skills_since_last_load(_postings(spark, data_dir, "job_skills"), stored)


def approx_company_count_by_country(spark, data_dir):
    return R.approx_company_count_by_country(_postings(spark, data_dir, "job_country"))


def approx_skill_reach(spark, data_dir):
    return R.approx_skill_reach(_postings(spark, data_dir, "job_skills"))


def repost_detection(spark, data_dir):
    return R.repost_detection(with_job_id(stage_rows(raw_rows(spark, data_dir))))


def track_vacancies(spark, data_dir):
    """Vacancies that were advertised again, with their first and last posting and their reach."""
    return V.track_vacancies(with_job_id(stage_rows(raw_rows(spark, data_dir))))


def open_vacancies_by_day(spark, data_dir):
    """How many vacancies each company has open on each day."""
    return V.open_vacancies_by_day(track_vacancies(spark, data_dir))


def surplus_raw_keys(spark, data_dir):
    return R.surplus_raw_keys(with_job_id(stage_rows(raw_rows(spark, data_dir))))


def late_postings_report(spark, data_dir):
    return R.late_postings_report(stage_rows(raw_rows(spark, data_dir)))


def company_name_variants(spark, data_dir):
    return R.company_name_variants(stage_rows(raw_rows(spark, data_dir)))


def match_misspelt_companies(spark, data_dir):
    """Employers whose names, case and spacing aside, differ by one or two typing errors."""
    rows = _postings(spark, data_dir, "company_name").where("company_name is not null")
    names = materialize(rows.groupBy(normalized(F.col("company_name")).alias("name")).agg(F.count("*").alias("postings")))
    pairs = similar_names(names, "name")
    for side in ("a", "b"):
        counts = names.select(F.col("name").alias(f"name_{side}"), F.col("postings").alias(f"postings_{side}"))
        pairs = pairs.join(counts, f"name_{side}")
    return pairs.select("name_a", "name_b", "errors", "postings_a", "postings_b")


def find_company_ignore_case(spark, data_dir):
    return R.find_company_ignore_case(M.companies(_postings(spark, data_dir, "company_name")), COMPANY_SEARCH_NAME)


def preview_tables(spark, data_dir):
    """The five jobs rows with the smallest ids (a top-k, not a full sort)."""
    return M.jobs(_postings(spark, data_dir, *M.JOBS_SOURCES), M.MARTS).orderBy("job_id").limit(5)


# ------------------------------------------------------------------------------------------
# Star schema
# ------------------------------------------------------------------------------------------


def _company_dimension(spark, data_dir) -> DataFrame:
    return S.dim_company(build_companies(spark, data_dir))


def _location_dimension(spark, data_dir) -> DataFrame:
    return S.dim_location(build_locations_strict(spark, data_dir))


def dim_company(spark, data_dir):
    return _company_dimension(spark, data_dir).select("company_key", "company_name")


def dim_location(spark, data_dir):
    return _location_dimension(spark, data_dir).select("location_key", "location_string", "country")


def dim_date(spark, data_dir):
    return S.dim_date(_postings(spark, data_dir, "job_posted_date"))


def fact_job_postings(spark, data_dir):
    """The fact and both dimensions it points to come from one stored copy of the deduplicated postings."""
    rows = _postings(spark, data_dir, *M.JOBS_SOURCES, "job_country", reused=True)
    companies, locations = S.dim_company(M.companies(rows)), S.dim_location(M.locations(rows, M.STRICT))
    return S.fact_job_postings(M.jobs(rows, M.STRICT), companies, locations)


def platform_share_by_month(spark, data_dir):
    """Each platform's share of the postings of every calendar month, to follow shifts between job boards."""
    return R.platform_share_by_month(_postings(spark, data_dir, "job_via"))


def bridge_job_skills(spark, data_dir):
    """Write ``dim_skill`` and return the bridge read against the stored dimension."""
    rows = _postings(spark, data_dir, "job_skills", reused=True)
    path = os.path.join(run_dir(spark, "star"), "dim_skill")
    write_table(S.dim_skill(M.skills(rows, M.STRICT)), path)
    return S.bridge_job_skills(M.job_skills(rows, M.STRICT), read_table(spark, path))


STAR_TABLES = ("dim_company", "dim_location", "dim_date", "dim_job_flags", "dim_skill", "bridge_job_skills", "fact_job_postings")


def build_star(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the strict model and the whole star under ``out_dir``; return table paths.

    The model is stored first and the star is derived from the stored tables, so every dense
    key of one run comes from the same inputs.
    """
    normalize(spark, raw, os.path.join(out_dir, "model"), M.STRICT)
    stored = {name: read_table(spark, os.path.join(out_dir, "model", name)) for name in M.MODEL_TABLES}
    return _store_star(spark, stored, out_dir)


def build_star_from_model(spark: SparkSession, stored: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write the star of model tables that an earlier load stored; return table paths.

    ``stored`` holds ``companies``, ``locations``, ``skills``, ``jobs`` and ``job_skills``.
    Their references may dangle: a posting without its company or location gets a NULL key,
    and a skill pair without its posting or skill is left out.
    """
    return _store_star(spark, stored | {"job_skills": S.stored_pairs(stored["job_skills"], stored["jobs"])}, out_dir)


def _store_star(spark: SparkSession, stored: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    dims = {
        "dim_company": S.dim_company(stored["companies"]),
        "dim_location": S.dim_location(stored["locations"]),
        "dim_skill": S.dim_skill(stored["skills"]),
        "dim_date": S.dim_date(stored["jobs"]),
        "dim_job_flags": S.dim_job_flags(spark),
    }
    paths = write_tables(dims, out_dir)
    keys = lambda name: S.one_key_per_id(read_table(spark, paths[f"dim_{name}"]), f"{name}_id", f"{name}_key")
    facts = {
        "bridge_job_skills": S.bridge_job_skills(stored["job_skills"], keys("skill")),
        "fact_job_postings": S.fact_job_postings(stored["jobs"], keys("company"), keys("location")),
    }
    paths.update(write_tables(facts, out_dir))
    return paths


def build_star_schema(spark, data_dir):
    paths = build_star(spark, raw_rows(spark, data_dir), run_dir(spark, "star"))
    return read_table(spark, paths["fact_job_postings"])


def _measured(spark, data_dir, *columns: str) -> DataFrame:
    """Postings with the ``columns`` that are measured, and the ids and keys to group them by.

    Only these columns and those of the posting's key are read. Flags that are not among
    them count as false, and without ``job_location`` there is no ``location_id``.
    """
    rows = _postings(spark, data_dir, "company_name", *columns)
    absent = {flag: F.lit(False) for flag in FLAG_COLUMNS if flag not in columns}
    located = {"location_id": entity_key(F.col("job_location"))} if "job_location" in columns else {}
    return S.with_own_keys(rows.withColumns({"company_id": entity_key(F.col("company_name")), **located, **absent}))


def postings_by_company(spark, data_dir):
    return S.postings_by_company(_measured(spark, data_dir), _company_dimension(spark, data_dir))


def postings_by_posted_day(spark, data_dir):
    return S.postings_by_posted_day(_measured(spark, data_dir), dim_date(spark, data_dir))


def salary_by_company(spark, data_dir):
    return S.salary_by_company(_measured(spark, data_dir, *SALARY_COLUMNS), _company_dimension(spark, data_dir))


def salary_by_location(spark, data_dir):
    rows = _measured(spark, data_dir, "job_location", *SALARY_COLUMNS)
    return S.salary_by_location(rows, _location_dimension(spark, data_dir))


def salary_by_month(spark, data_dir):
    return S.salary_by_month(_measured(spark, data_dir, *SALARY_COLUMNS))


def salary_by_job_flags(spark, data_dir):
    return S.salary_by_job_flags(_measured(spark, data_dir, *FLAG_COLUMNS, *SALARY_COLUMNS), S.dim_job_flags(spark))


def build_dashboard_cube(spark, data_dir):
    """Postings and pay by company, country, month and job flags, with every subtotal."""
    columns = ("job_location", "job_country", *FLAG_COLUMNS, *SALARY_COLUMNS)
    rows = _postings(spark, data_dir, *columns, reused=True)
    return S.dashboard_cube(rows, M.locations(rows, M.STRICT))


def remote_salary_premium(spark, data_dir):
    return S.remote_salary_premium(_measured(spark, data_dir, "job_work_from_home", "salary_year_avg"))


def skills_per_job(spark, data_dir):
    """Bridge rows per posting. Under the strict profile every junction pair has its skill
    dimension row, so the count is the posting's distinct skills, read from its own row."""
    rows = _postings(spark, data_dir, "job_skills")
    return rows.select("job_id", F.size(F.array_distinct("_skills_strict")).cast("bigint").alias("skill_count"))


# ------------------------------------------------------------------------------------------
# Checks
# ------------------------------------------------------------------------------------------


def built_check_tables(spark, data_dir) -> dict:
    """Staging and the marts model built from ``data_dir``, written once and read back for checks."""
    out = run_dir(spark, "checked")
    _write_staging_and_model(spark, raw_rows(spark, data_dir), out)
    return stored_check_tables(spark, out)


def run_model_schema_tests(spark, data_dir):
    return C.run_checks(spark, built_check_tables(spark, data_dir), Q.schema_tests())


def run_staging_quality_checks(spark, data_dir):
    return C.run_checks(spark, built_check_tables(spark, data_dir), Q.staging_checks())


def run_basic_checks(spark, data_dir):
    return C.run_checks(spark, built_check_tables(spark, data_dir), Q.basic_checks())


def check_foreign_keys(spark, data_dir):
    return C.run_checks(spark, built_check_tables(spark, data_dir), Q.foreign_key_checks())


def postings_quality_report(spark, data_dir):
    return C.run_checks(spark, built_check_tables(spark, data_dir), Q.all_checks())


CENSUS_TABLES = ("staging_jobs", "companies", "locations", "skills", "jobs", "job_skills")


def check_min_rows(spark, data_dir):
    checks = [C.row_count(name, "min_rows") for name in CENSUS_TABLES]
    report = C.run_checks(spark, built_check_tables(spark, data_dir), checks)
    return report.select("table_name", "observed", "status")


def check_not_null_columns(spark, data_dir):
    jobs = M.jobs(_postings(spark, data_dir, *M.JOBS_SOURCES), M.STRICT)
    counts = jobs.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in JOBS_COLUMNS])
    long = counts.unpivot([], JOBS_COLUMNS, "column_name", "null_count")
    return long.withColumn("status", F.when(F.col("null_count") == 0, "pass").otherwise("fail"))


def check_unique_keys(spark, data_dir):
    locations = M.locations(_postings(spark, data_dir, "job_location", "job_country"), M.MARTS)
    counts = locations.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counts.where(F.col("occurrences") > 1)


def key_count_and_distinct(spark, data_dir):
    tables = built_check_tables(spark, data_dir)
    keys = [("stg_jobs", "job_id"), ("jobs", "job_id"), ("companies", "company_id"),
            ("locations", "location_id"), ("skills", "skill_id"), ("job_skills", "id")]
    parts = []
    for table, column in keys:
        df = tables[table]() if callable(tables[table]) else tables[table]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(column).alias("distinct_count")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "row_count", "distinct_count"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_census(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row count per stored table; a table that does not exist counts as NULL."""
    rows = []
    for name, path in paths.items():
        rows.append((name, read_table(spark, path).count() if table_exists(spark, path) else None))
    return spark.createDataFrame(rows, "table_name string, cnt bigint")


def _write_staging_and_model(spark, raw, out_dir) -> dict[str, str]:
    """Write the staging table, then the marts model from that table, so that raw rows are staged once."""
    staging = os.path.join(out_dir, "staging_jobs")
    write_table(ingest(raw), staging)
    normalize_staged(spark, read_table(spark, staging), out_dir)
    return {name: os.path.join(out_dir, name) for name in CENSUS_TABLES}


def table_census_job(spark, data_dir):
    paths = _write_staging_and_model(spark, raw_rows(spark, data_dir), run_dir(spark, "census"))
    return table_census(spark, paths)


def stored_check_tables(spark: SparkSession, out_dir: str) -> dict:
    """Check inputs read from a stored staging table and marts model."""
    staging = read_table(spark, os.path.join(out_dir, "staging_jobs"))
    rows = read_table(spark, os.path.join(out_dir, "postings"))
    tables = {"staging_jobs": with_job_id(staging), "stg_jobs": M.stg_jobs(rows)}
    for name in M.MODEL_TABLES:
        path = os.path.join(out_dir, name)
        tables[name] = (lambda p=path: read_table(spark, p)) if table_exists(spark, path) else None
    return tables


def refresh(spark: SparkSession, raw: DataFrame, out_dir: str) -> list[tuple]:
    """Ingest, rebuild the marts model, run every check on the stored tables; return report rows."""
    _write_staging_and_model(spark, raw, out_dir)
    return C.evaluate(stored_check_tables(spark, out_dir), Q.all_checks())


def refresh_postings_end_to_end(spark, data_dir):
    rows = refresh(spark, raw_rows(spark, data_dir), run_dir(spark, "refresh"))
    return spark.createDataFrame(rows, C.REPORT_SCHEMA)


def title_standardizer(spark, data_dir):
    """Strict postings with standardised titles, missing ones predicted from the scraped title."""
    from normspark.plans.titles import standardize_titles

    return standardize_titles(_postings(spark, data_dir, "job_title_short", reused=True))


def company_duplicate_candidates(spark, data_dir):
    return R.company_duplicate_candidates(_postings(spark, data_dir, "company_name"))


def salary_outliers_by_title(spark, data_dir):
    return R.salary_outliers_by_title(_postings(spark, data_dir, "job_title_short", "salary_year_avg", reused=True))


def posting_changes_since_last_load(spark, data_dir):
    """Postings of the new batch already in the stored jobs table whose attributes changed."""
    stored = spark.read.parquet(table_path(data_dir, "loaded_jobs"))
    return R.posting_changes_since_last_load(M.jobs(_postings(spark, data_dir, *M.JOBS_SOURCES), M.STRICT), stored)


def skill_demand_growth(spark, data_dir):
    return R.skill_demand_growth(_postings(spark, data_dir, "job_skills"))


def skill_pay_premium(spark, data_dir):
    return R.skill_pay_premium(_postings(spark, data_dir, "job_skills", "job_title_short", "salary_year_avg", reused=True))


def remote_share_by_month(spark, data_dir):
    return R.remote_share_by_month(_postings(spark, data_dir, "job_work_from_home"))
