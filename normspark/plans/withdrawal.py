"""Take a delivered file back out of stored postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normspark.operators.dedup import first_per_key
from normspark.plans import model as M
from normspark.plans.staging import stage_rows, with_job_id


def replacements(raw: DataFrame, stored: DataFrame, src_file: str) -> DataFrame:
    """The postings that take the place of those ``stored`` from rows of ``src_file``.

    Each is the first row of the same ``job_id`` in any other file. Postings that no other
    file delivers have none. Only these rows have their skills parsed.
    """
    gone = stored.where(F.col("src_file") == src_file).select("job_id")
    others = M.strict_sources(with_job_id(stage_rows(raw.where(F.col("src_file") != src_file))), "src_file")
    return M.with_strict_skills(first_per_key(others.join(gone, "job_id", "left_semi"), ["job_id"], ["src_row"]))
