"""Physical plans: one shuffle for the model, pruning at the scan, map-side aggregation."""

import os
import re

from normspark import jobs
from normspark.plans import model as M
from normspark.plans import reports as R


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def raw(spark, sf001):
    spark.catalog.clearCache()  # plans would show what other tests have cached
    return spark.read.parquet(os.path.join(sf001, "posting_rows.parquet"))


def test_jobs_table_needs_one_shuffle_and_no_python(spark, sf001):
    plan = plan_of(M.jobs(M.postings(raw(spark, sf001)), M.STRICT))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ArrowEvalPython" not in plan


def test_junction_adds_no_shuffle_beyond_deduplication(spark, sf001):
    plan = plan_of(M.job_skills(M.postings(raw(spark, sf001)), M.STRICT))
    assert plan.count("Exchange") == 1


def test_scan_reads_only_requested_columns(spark, sf001):
    plan = plan_of(jobs.scan_posting_columns(spark, sf001))
    assert "ReadSchema: struct<src_row:bigint,job_posted_date:string,company_name:string>" in plan


def test_deduplication_aggregates_before_the_shuffle(spark, sf001):
    plan = plan_of(M.postings(raw(spark, sf001)))
    assert "partial_min" in plan


def test_grouped_reports_aggregate_partially(spark, sf001):
    rows = M.postings(raw(spark, sf001))
    for df in (R.company_hiring_leaderboard(rows), R.skill_demand_by_month(rows), R.repost_detection(rows)):
        assert "partial_" in plan_of(df)


def test_measures_read_only_what_they_measure(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # plans cut long schemas short
    read = {
        jobs.salary_by_month: {"salary_year_avg", "salary_hour_avg"},
        jobs.remote_salary_premium: {"salary_year_avg", "job_work_from_home"},
    }
    for job, columns in read.items():
        schemas = re.findall(r"ReadSchema: struct<([^>]*)", plan_of(job(spark, sf001)))
        keys = {"src_row", "job_title", "company_name", "job_posted_date"}
        assert [{c.split(":")[0] for c in s.split(",")} for s in schemas] == [columns | keys], job.__name__


def test_fact_reads_stored_postings_not_the_raw_table(spark, sf001):
    assert "posting_rows" not in plan_of(jobs.fact_job_postings(spark, sf001))
