"""Raw posting rows to the typed staging table, and the posting key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normspark.functions.flags import parse_flag
from normspark.functions.keys import composite_key
from normspark.functions.numbers import parse_decimal
from normspark.functions.text import null_if_missing
from normspark.functions.times import key_text, parse_iso_timestamp
from normspark.operators.dedup import first_per_key
from normspark.operators.notation import parse_skill_notation
from normspark.schemas import FLAG_COLUMNS, RAW_COLUMNS, SALARY_COLUMNS, STAGING_COLUMNS

# Columns that travel with a raw row without being part of the posting.
LINEAGE_COLUMNS = ["src_file", "loaded_at"]


def staged_column(name: str, raw: Column) -> Column:
    """Staging value of one raw column: missing tokens NULL, flags, times and salaries typed."""
    value = null_if_missing(raw)
    if name in FLAG_COLUMNS:
        return parse_flag(value)
    if name == "job_posted_date":
        return parse_iso_timestamp(value)
    if name in SALARY_COLUMNS:
        return parse_decimal(value)
    return value


def stage_rows(raw: DataFrame) -> DataFrame:
    """One typed row per raw row; repeats kept.

    The two skill columns stay delivered text here (missing tokens NULL); see
    ``canonical_staging`` for their JSON form. ``src_file`` and ``loaded_at`` are carried
    along when present.
    """
    extras = [c for c in LINEAGE_COLUMNS if c in raw.columns]
    return raw.select(
        F.col("src_row").cast("bigint").alias("src_row"),
        *[staged_column(c, F.col(c)).alias(c) for c in RAW_COLUMNS],
        *extras,
    )


def job_id(title: Column, company: Column, posted: Column) -> Column:
    """Posting key: MD5 of title, company and posting time text joined by ``||``."""
    return composite_key(title, company, key_text(posted))


def with_job_id(staged: DataFrame) -> DataFrame:
    return staged.withColumn("job_id", job_id(F.col("job_title"), F.col("company_name"), F.col("job_posted_date")))


def canonical_staging(staged: DataFrame) -> DataFrame:
    """Staging rows with the skill columns rewritten as canonical JSON text."""
    parsed = parse_skill_notation(staged)
    return parsed.withColumn("job_skills", F.col("_skills_canon")).withColumn("job_type_skills", F.col("_type_canon"))


def ingest(raw: DataFrame) -> DataFrame:
    """The staging table: the seventeen typed columns and ``src_row``, one row per raw row."""
    return canonical_staging(stage_rows(raw)).select(*STAGING_COLUMNS)


def first_seen(staged: DataFrame) -> DataFrame:
    """One staged row per posting key: the one with the lowest ``src_row``."""
    return first_per_key(with_job_id(staged), ["job_id"], ["src_row"])
