"""Merge a new raw batch into a stored strict model without changing stored rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from normspark.operators.merge import insert_if_absent
from normspark.plans import model as M
from normspark.sources.tables import read_table, stored_rows

# Stored tables in load order (parents before children) with their keys.
MERGE_ORDER = (("companies", "company_id"), ("skills", "skill_id"), ("jobs", "job_id"), ("job_skills", "id"))


def merge_into_model(spark: SparkSession, raw: DataFrame, tables: dict[str, str]) -> DataFrame:
    """Add the strict model of ``raw`` to the stored tables at ``tables`` (name to path).

    Each stored table gains the new rows whose key it lacks; companies and skills go before
    jobs, and jobs before job_skills. Returns the merged jobs table. A second run with the
    same batch adds nothing.
    """
    model = M.build_model(stored_rows(M.strict_postings(raw)), M.STRICT)
    for name, key in MERGE_ORDER:
        insert_if_absent(spark, model[name], tables[name], key)
    return read_table(spark, tables["jobs"])


def model_paths(model_dir: str, names: dict[str, str] | None = None) -> dict[str, str]:
    """Paths of the stored tables below ``model_dir``, named ``names[table]`` or the table name."""
    names = names or {}
    return {name: os.path.join(model_dir, names.get(name, name)) for name, _ in MERGE_ORDER}
