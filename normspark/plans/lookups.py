"""Postings of a stored model with the names their keys stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normspark.operators.lookup import lookup


def named_pairs(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """``job_id`` and ``skill`` of every junction pair whose skill is stored."""
    return job_skills.select("job_id", "skill_id").join(skills.select("skill_id", "skill"), "skill_id").select("job_id", "skill")


def postings_with_names(jobs: DataFrame, pairs: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per posting with its company's name and its distinct skills in byte order.

    With ``jobs`` and ``pairs`` stored by ``job_id`` (``store_by_key``), grouping the skills and
    joining them to the postings moves no rows. Pairs without a stored posting are left out.
    """
    skills = pairs.groupBy("job_id").agg(F.sort_array(F.collect_set("skill")).alias("skills"))
    joined = jobs.select("job_id", "job_title", "job_posted_date", "company_id").join(skills, "job_id", "left")
    named = lookup(joined, companies, "company_id", "company_id", ["company_name"])
    return named.select(
        "job_id", "job_title", "job_posted_date", "company_name", F.coalesce("skills", F.array().cast("array<string>")).alias("skills")
    )
