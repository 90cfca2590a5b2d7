"""Adds postings to a stored star schema without changing any key that it has given out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normspark.operators.dense_keys import dense_keys
from normspark.operators.merge import absent_rows
from normspark.operators.partitioning import materialize
from normspark.plans import model as M
from normspark.plans import star as S
from normspark.sources.tables import append_rows, read_table

# Dimension and the model table its members come from.
DIMENSIONS = {"company": "companies", "location": "locations", "skill": "skills"}


def add_members(spark: SparkSession, members: DataFrame, path: str, id_column: str, key_column: str) -> DataFrame:
    """Append the ``members`` that the dimension at ``path`` lacks; return those.

    They are numbered after the greatest key in use, spread over buckets of their hashed
    ids, so no task sees all of them. A broken run leaves either all or none of them.
    """
    stored = read_table(spark, path)
    last = stored.agg(F.max(key_column)).first()[0] or 0
    new = dense_keys(absent_rows(members, stored, id_column), id_column, key_column)
    new = materialize(new.withColumn(key_column, (F.col(key_column) + last).cast("int")).select(stored.columns))
    append_rows(new, path)
    return new


def extend_star(spark: SparkSession, raw: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Add the postings of ``raw`` to the star at ``paths`` (table name to path).

    New companies, locations, skills and days come first, then postings and skill pairs that
    are not stored yet. Stored rows stay as they are, so a second run, or one that follows a
    broken one, adds only what is missing. One process may extend a star at a time.

    Returns each member's ``dimension``, ``member_id``, ``key_before`` (NULL for a new
    member) and ``member_key``.
    """
    rows = materialize(M.postings(raw))
    model = M.build_model(rows, M.STRICT)
    members = []
    for name, table in DIMENSIONS.items():
        id_column, key_column, path = f"{name}_id", f"{name}_key", paths[f"dim_{name}"]
        new = add_members(spark, model[table], path, id_column, key_column)
        is_new = new.select(id_column, F.lit(True).alias("is_new"))
        members.append(
            read_table(spark, path).join(is_new, id_column, "left").select(
                F.lit(name).alias("dimension"),
                F.col(id_column).alias("member_id"),
                F.when(F.col("is_new").isNull(), F.col(key_column)).alias("key_before"),
                F.col(key_column).alias("member_key"),
            )
        )
    _add_days(spark, model["jobs"], paths["dim_date"])
    keys = {n: S.one_key_per_id(read_table(spark, paths[f"dim_{n}"]), f"{n}_id", f"{n}_key") for n in DIMENSIONS}
    jobs = absent_rows(model["jobs"], read_table(spark, paths["fact_job_postings"]), "job_id")
    append_rows(materialize(S.fact_job_postings(jobs, keys["company"], keys["location"])), paths["fact_job_postings"])
    pairs = S.bridge_job_skills(model["job_skills"], keys["skill"])
    stored_pairs = read_table(spark, paths["bridge_job_skills"])
    append_rows(materialize(pairs.join(stored_pairs, ["job_id", "skill_key"], "left_anti")), paths["bridge_job_skills"])
    return members[0].unionByName(members[1]).unionByName(members[2])


def _add_days(spark: SparkSession, jobs: DataFrame, path: str) -> None:
    """Stretch the calendar at ``path`` to the days of ``jobs``, leaving no gap."""
    stored = read_table(spark, path)
    posted = jobs.select("job_posted_date").unionByName(stored.select(F.col("day").cast("timestamp_ntz").alias("job_posted_date")))
    append_rows(materialize(S.dim_date(posted).join(stored.select("date_key"), "date_key", "left_anti")), path)
