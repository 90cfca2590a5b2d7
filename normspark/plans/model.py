"""The normalised postings model: companies, locations, skills, jobs and job_skills.

Two profiles build it from the same deduplicated postings:

* ``marts`` builds the tables as a warehouse's SQL models typically do: missing names hash as the empty string,
  NULL flags become false, only JSON-list skill values contribute, skill items are taken as
  written in ``skills`` but space-trimmed in ``job_skills``, and a location seen with several
  countries gives several ``locations`` rows sharing one id.
* ``strict`` keeps every declared key and foreign key valid: NULL ids for missing names,
  flags left NULL when unknown, skills recovered from any notation and stripped, and one
  location row per location text with the least country.

Every table comes from one pass over the postings deduplicated by ``job_id`` (one shuffle).
Foreign keys are hashes computed in place, so ``jobs`` and ``job_skills`` need no join, and
``job_skills`` needs no shuffle because each posting row already holds all of its skills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normspark.functions.flags import flag_or_false
from normspark.functions.keys import entity_key, md5_text, pair_key
from normspark.functions.skills import type_map
from normspark.functions.text import trim_spaces
from normspark.operators.notation import parse_skill_notation
from normspark.plans.staging import first_seen, stage_rows
from normspark.schemas import FLAG_COLUMNS, JOBS_COLUMNS

MARTS = "marts"
STRICT = "strict"
PROFILES = (MARTS, STRICT)
MODEL_TABLES = ("companies", "locations", "skills", "jobs", "job_skills")

STG_JOBS_COLUMNS = [
    "job_id", "job_title", "job_title_short", "job_location", "job_via", "job_schedule_type",
    "job_work_from_home", "search_location", "job_posted_date", "job_no_degree_mention",
    "job_health_insurance", "job_country", "salary_rate", "salary_year_avg", "salary_hour_avg",
    "company_name", "job_skills", "job_type_skills",
]


# Columns that a posting's key and its place in delivery order come from.
KEY_COLUMNS = ("src_row", "job_title", "company_name", "job_posted_date")
# Staged columns behind the jobs table.
JOBS_SOURCES = (*(c for c in JOBS_COLUMNS if c not in ("job_id", "company_id", "location_id")), "company_name", "job_location")
# Staged columns behind all tables of the strict profile.
STRICT_SOURCES = (*JOBS_SOURCES, "job_country", "job_skills")


def postings(raw: DataFrame, *columns: str) -> DataFrame:
    """Staged postings, one per ``job_id`` (lowest ``src_row``), with parsed skill columns.

    Flags are as staged (NULL when unknown). The skill columns are still delivered text;
    the parsed values are in the ``_skills_*`` and ``_type_*`` columns. With ``columns``,
    only these and the key's columns are read and moved, and only the skill columns among
    them are parsed.
    """
    staged = stage_rows(raw)
    if not columns:
        return parse_skill_notation(first_seen(staged))
    rows = first_seen(staged.select(*[c for c in staged.columns if c in (*KEY_COLUMNS, *columns)]))
    skills = [c for c in ("job_skills", "job_type_skills") if c in columns]
    if not skills:
        return rows
    absent = {c: F.lit(None).cast("string") for c in ("job_skills", "job_type_skills") if c not in skills}
    return parse_skill_notation(rows.withColumns(absent)).drop(*absent)


def strict_sources(staged: DataFrame, *carried: str) -> DataFrame:
    """The columns of staged rows that ``with_strict_skills`` and the strict tables need, and those ``carried``."""
    return staged.select(*[c for c in staged.columns if c in (*KEY_COLUMNS, *STRICT_SOURCES, "job_id", *carried)])


def with_strict_skills(first: DataFrame) -> DataFrame:
    """Deduplicated ``strict_sources`` with the skills extracted (``_skills_strict``) in place of their text."""
    parsed = parse_skill_notation(first.withColumn("job_type_skills", F.lit(None).cast("string")))
    return parsed.select(*[c for c in first.columns if c != "job_skills"], "_skills_strict")


def strict_postings(raw: DataFrame, *carried: str) -> DataFrame:
    """``postings`` with only what the strict tables are built from, and the staged columns ``carried``."""
    return with_strict_skills(first_seen(strict_sources(stage_rows(raw), *carried)))


def staged_postings(staged: DataFrame) -> DataFrame:
    """The rows of ``postings`` from a stored staging table instead of raw rows.

    They give the ``marts`` profile the same tables. The ``strict`` profile also depends on
    the notation that skills were delivered in, which canonical JSON no longer shows.
    """
    return parse_skill_notation(first_seen(staged))


def stg_jobs(rows: DataFrame) -> DataFrame:
    """The keyed staging view: flags default to false and the skill columns are typed."""
    return rows.select(
        *[
            flag_or_false(F.col(c)).alias(c) if c in FLAG_COLUMNS
            else F.col("_skills_marts").alias(c) if c == "job_skills"
            else type_map(F.col("_type_entries"), F.col("_type_all_lists")).alias(c) if c == "job_type_skills"
            else F.col(c)
            for c in STG_JOBS_COLUMNS
        ]
    )


def companies(rows: DataFrame) -> DataFrame:
    """One row per distinct non-NULL employer name, exactly as delivered, keyed by its MD5."""
    names = rows.select("company_name").where(F.col("company_name").isNotNull()).distinct()
    return names.select(md5_text(F.col("company_name")).alias("company_id"), "company_name")


def locations(rows: DataFrame, profile: str = MARTS) -> DataFrame:
    """Locations keyed by the MD5 of the location text.

    ``marts``: distinct (location, country) pairs, so one id may repeat.
    ``strict``: one row per location with the least non-NULL country in byte order.
    """
    located = rows.where(F.col("job_location").isNotNull())
    if profile == MARTS:
        pairs = located.select("job_location", "job_country").distinct()
        return pairs.select(
            md5_text(F.col("job_location")).alias("location_id"),
            F.col("job_location").alias("location_string"),
            "job_country",
        )
    chosen = located.groupBy("job_location").agg(F.min("job_country").alias("country"))
    return chosen.select(
        md5_text(F.col("job_location")).alias("location_id"),
        F.col("job_location").alias("location_string"),
        "country",
    )


def skill_items(rows: DataFrame, profile: str = MARTS) -> DataFrame:
    """``(job_id, skill)`` per list item: JSON-list items as written (marts) or extracted (strict)."""
    items = F.col("_skills_marts") if profile == MARTS else F.col("_skills_strict")
    exploded = rows.select("job_id", F.explode(items).alias("skill"))
    return exploded.where(F.col("skill").isNotNull())


def skills(rows: DataFrame, profile: str = MARTS) -> DataFrame:
    """One row per distinct skill text, keyed by its MD5; case-sensitive."""
    distinct = skill_items(rows, profile).select("skill").distinct()
    return distinct.select(md5_text(F.col("skill")).alias("skill_id"), "skill")


def job_skill_pairs(rows: DataFrame, profile: str = MARTS, carried: tuple[str, ...] = ()) -> DataFrame:
    """Distinct ``(job_id, skill)`` per posting, without a shuffle.

    ``marts`` trims U+0020 spaces from JSON-list items and keeps empty ones; ``strict`` uses
    the extracted skills. Repeats within one posting collapse, case is kept.
    """
    if profile == MARTS:
        items = F.transform(F.filter(F.col("_skills_marts"), lambda x: x.isNotNull()), lambda x: trim_spaces(x))
    else:
        items = F.col("_skills_strict")
    return rows.select("job_id", *carried, F.explode(F.array_distinct(items)).alias("skill"))


def job_skills(rows: DataFrame, profile: str = MARTS, carried: tuple[str, ...] = ()) -> DataFrame:
    """The job-skill junction: ``id`` = MD5 of ``job_id || skill``, ``skill_id`` = MD5 of skill.

    The posting's columns ``carried`` follow unchanged.
    """
    pairs = job_skill_pairs(rows, profile, carried)
    return pairs.select(
        pair_key(F.col("job_id"), F.col("skill")).alias("id"),
        "job_id",
        md5_text(F.col("skill")).alias("skill_id"),
        *carried,
    )


def jobs(rows: DataFrame, profile: str = MARTS, carried: tuple[str, ...] = ()) -> DataFrame:
    """Postings with employer and location names replaced by their hashed ids.

    The columns ``carried`` follow unchanged.
    """
    marts = profile == MARTS
    derived = {
        "company_id": entity_key(F.col("company_name"), null_as_empty=marts),
        "location_id": entity_key(F.col("job_location"), null_as_empty=marts),
    }
    cols = []
    for c in JOBS_COLUMNS:
        if c in derived:
            cols.append(derived[c].alias(c))
        elif c in FLAG_COLUMNS and marts:
            cols.append(flag_or_false(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols, *carried)


def build_model(rows: DataFrame, profile: str = MARTS) -> dict[str, DataFrame]:
    """The five model tables of one profile, from ``postings`` rows."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    return {
        "companies": companies(rows),
        "locations": locations(rows, profile),
        "skills": skills(rows, profile),
        "jobs": jobs(rows, profile),
        "job_skills": job_skills(rows, profile),
    }
