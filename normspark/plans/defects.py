"""Field-level parsing reports and the quarantine of raw rows with defects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normspark.functions.flags import parse_flag
from normspark.functions.numbers import bad_number, parse_decimal
from normspark.functions.skills import KIND_LIST, KIND_MISSING
from normspark.functions.text import is_missing, null_if_missing
from normspark.functions.times import parse_iso_timestamp, unparseable_time
from normspark.operators.notation import parse_skill_notation
from normspark.plans.staging import staged_column
from normspark.schemas import FLAG_COLUMNS, RAW_COLUMNS, SALARY_COLUMNS, STAGING_COLUMNS

# Defect names in the order a quarantined row lists them.
DEFECTS = ("blank_title", "bad_posted_date", "bad_salary", "bad_flag", "skills_not_list")


def parse_flags(raw: DataFrame) -> DataFrame:
    return raw.select("src_row", *[parse_flag(null_if_missing(F.col(c))).alias(c) for c in FLAG_COLUMNS])


def parse_posted_dates(raw: DataFrame) -> DataFrame:
    text = F.col("job_posted_date")
    parsed = parse_iso_timestamp(null_if_missing(text))
    return raw.select("src_row", parsed.alias("job_posted_date"), unparseable_time(text, parsed).alias("unparseable"))


def _bad_salary(raw_cols: dict) -> Column:
    flags = [bad_number(raw_cols[c]) for c in SALARY_COLUMNS]
    return flags[0] | flags[1]


def parse_salaries(raw: DataFrame) -> DataFrame:
    cols = {c: F.col(c) for c in SALARY_COLUMNS}
    return raw.select(
        "src_row",
        *[parse_decimal(null_if_missing(cols[c])).alias(c) for c in SALARY_COLUMNS],
        _bad_salary(cols).alias("bad_salary"),
    )


def file_verdicts(raw: DataFrame) -> DataFrame:
    """Per ``src_file``: its rows, those with an unreadable time or salary, and ``loaded`` or ``rejected``.

    One bad row rejects its file. Missing values are not bad.
    """
    posted = F.col("job_posted_date")
    flagged = raw.select(
        "src_file",
        "src_row",
        unparseable_time(posted, parse_iso_timestamp(null_if_missing(posted))).alias("bad_date"),
        _bad_salary({c: F.col(c) for c in SALARY_COLUMNS}).alias("bad_salary"),
    )
    counted = flagged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("bad_date").alias("bad_dates"),
        F.count_if("bad_salary").alias("bad_salaries"),
        F.min(F.when(F.col("bad_date") | F.col("bad_salary"), F.col("src_row"))).alias("first_bad_row"),
    )
    bad = F.col("bad_dates") + F.col("bad_salaries") > 0
    return counted.withColumn("status", F.when(bad, "rejected").otherwise("loaded"))


def of_loaded_files(raw: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of files that ``verdicts`` doesn't reject."""
    rejected = verdicts.where("status = 'rejected'").select(F.col("src_file").alias("_rejected"))
    return raw.join(rejected, F.col("src_file").eqNullSafe(F.col("_rejected")), "left_anti")


def defect_flags(parsed_raw: DataFrame) -> dict:
    """Defect predicates over raw text columns plus ``_skills_kind`` from skill parsing."""
    title = null_if_missing(F.col("job_title"))
    posted = F.col("job_posted_date")
    bad_flag = F.lit(False)
    for c in FLAG_COLUMNS:
        bad_flag = bad_flag | (~is_missing(F.col(c)) & parse_flag(F.col(c)).isNull())
    return {
        "blank_title": F.coalesce(title, F.lit("")) == "",
        "bad_posted_date": unparseable_time(posted, parse_iso_timestamp(null_if_missing(posted))),
        "bad_salary": _bad_salary({c: F.col(c) for c in SALARY_COLUMNS}),
        "bad_flag": bad_flag,
        "skills_not_list": ~F.col("_skills_kind").isin(KIND_MISSING, KIND_LIST),
    }


def with_reasons(parsed_raw: DataFrame) -> DataFrame:
    """Raw rows with ``reasons``: the names of their defects in ``DEFECTS`` order."""
    flags = defect_flags(parsed_raw)
    reasons = F.filter(
        F.array(*[F.when(flags[name], F.lit(name)) for name in DEFECTS]), lambda x: x.isNotNull()
    )
    return parsed_raw.withColumn("reasons", reasons)


def staged_with_reasons(raw: DataFrame) -> DataFrame:
    """The staging table's rows with ``reasons``, from one parse of each row's skills."""
    flagged = with_reasons(parse_skill_notation(raw))
    parsed = {"job_skills": F.col("_skills_canon"), "job_type_skills": F.col("_type_canon")}
    typed = {c: parsed.get(c, staged_column(c, F.col(c))) for c in RAW_COLUMNS}
    return flagged.withColumns({"src_row": F.col("src_row").cast("bigint"), **typed}).select(*STAGING_COLUMNS, "reasons")


def quarantined(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("reasons") > 0).select("src_row", "reasons")


def clean(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("reasons") == 0).drop("reasons")
