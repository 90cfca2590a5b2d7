"""Versions of postings that later files deliver with changed attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from normspark.operators.dedup import first_per_key
from normspark.plans import model as M
from normspark.plans.staging import stage_rows, with_job_id
from normspark.schemas import JOBS_COLUMNS


def posting_history(raw: DataFrame) -> DataFrame:
    """One row per version of a posting: ``valid_from`` its first file's arrival, ``valid_to`` the next version's.

    Within one arrival only the row with the lowest ``src_row`` counts. A version ends when a
    later arrival differs in any attribute, NULLs being equal. The windows hold one row per
    posting and arrival, so their size is bounded by the number of deliveries.
    """
    staged = stage_rows(raw).select("loaded_at", *{*M.KEY_COLUMNS, *M.JOBS_SOURCES})
    arrivals = M.jobs(first_per_key(with_job_id(staged), ["job_id", "loaded_at"], ["src_row"]), M.STRICT, ("loaded_at",))
    attributes = [c for c in JOBS_COLUMNS if c != "job_id"]
    order = Window.partitionBy("job_id").orderBy("loaded_at")
    before = F.lag(F.struct(*attributes)).over(order)
    started = arrivals.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct(*attributes)))
    return started.select(
        "job_id",
        F.row_number().over(order).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(order).alias("valid_to"),
        *attributes,
    )
