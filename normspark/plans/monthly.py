"""The model's postings kept by month of posting, so that a delivery rewrites few of them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normspark.operators.dedup import first_per_key
from normspark.operators.partitioning import materialize
from normspark.plans import model as M
from normspark.plans.staging import stage_rows, with_job_id
from normspark.sources.months import UNDATED, by_month, month_of, read_months, write_months
from normspark.sources.tables import stored_rows


def arrived_postings(raw: DataFrame) -> DataFrame:
    """Staged postings, one per ``job_id`` (the first to arrive), with their skills and their ``month``."""
    staged = M.strict_sources(with_job_id(stage_rows(raw)), "loaded_at")
    first = M.with_strict_skills(first_per_key(staged, ["job_id"], ["loaded_at", "src_row"]))
    return first.withColumn("month", month_of(F.col("job_posted_date")))


def _pairs(postings: DataFrame) -> DataFrame:
    return M.job_skills(postings, M.STRICT, ("month",))


def store_months(postings: DataFrame, model_dir: str) -> None:
    """Write the strict jobs and job_skills of ``postings`` by month."""
    # Brought together by month once, before a posting's skills become rows of their own.
    rows = stored_rows(by_month(postings))
    write_months(_pairs(rows), os.path.join(model_dir, "job_skills"))
    write_months(M.jobs(rows, M.STRICT, ("month",)), os.path.join(model_dir, "jobs"))


def refresh_months(spark: SparkSession, delivery: DataFrame, model_dir: str) -> DataFrame:
    """Add a delivery's postings to the stored months, rewriting only the months that gain any.

    The time of posting is part of a posting's key, so a posting can only be stored in its
    own month: the months that the delivery names are the only ones read. Stored postings
    never change, so a second run rewrites nothing. Pairs are written before jobs; after a
    broken run the next one replaces them.

    Returns for every month ``stored_postings``, ``new_postings`` and whether it was ``rewritten``.
    """
    jobs_path, pairs_path = (os.path.join(model_dir, name) for name in ("jobs", "job_skills"))
    arrived = stored_rows(arrived_postings(delivery))
    named = [r.month for r in arrived.select("month").distinct().collect()]
    held = materialize(read_months(spark, jobs_path).groupBy("month").agg(F.count("*").alias("stored_postings")))
    stored_ids = read_months(spark, jobs_path, named).select("job_id")
    new = stored_rows(arrived.join(stored_ids, "job_id", "left_anti"))
    added = materialize(new.groupBy("month").agg(F.count("*").alias("new_postings")))
    gaining = [r.month for r in added.select("month").collect()]
    if gaining:
        kept_pairs = read_months(spark, pairs_path, gaining).join(new.select("job_id"), "job_id", "left_anti")
        # Stored rows lie together by month already; only the new ones have to move.
        moved = by_month(new)
        write_months(kept_pairs.unionByName(_pairs(moved)), pairs_path)
        stored = read_months(spark, jobs_path, gaining)
        write_months(stored.unionByName(M.jobs(moved, M.STRICT, ("month",))), jobs_path)
    counts = held.join(added, "month", "full")
    return counts.select(
        F.nullif("month", F.lit(UNDATED)).alias("month"),
        F.coalesce("stored_postings", F.lit(0)).cast("bigint").alias("stored_postings"),
        F.coalesce("new_postings", F.lit(0)).cast("bigint").alias("new_postings"),
        F.col("new_postings").isNotNull().alias("rewritten"),
    )
