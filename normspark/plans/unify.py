"""One spelling per company, location and skill, so that case and spacing variants are one entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normspark.functions.keys import md5_text
from normspark.functions.text import normalized


def preferred_spellings(texts: DataFrame, column: str) -> DataFrame:
    """Each spelling in ``column`` that gives way to another, with its replacement ``unified``.

    ``texts`` has one row per posting and spelling. Of the spellings that share a normalised
    form the one in most postings stays; ties go to the smaller MD5.
    """
    used = texts.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    used = used.withColumn("_form", normalized(F.col(column)))
    best = F.min(F.struct(-F.col("_n"), md5_text(F.col(column)), F.col(column).alias("unified")))
    chosen = used.groupBy("_form").agg(best.alias("_best")).select("_form", "_best.unified")
    return used.join(chosen, "_form").where(F.col(column) != F.col("unified")).select(column, "unified")


def unify_spellings(rows: DataFrame) -> DataFrame:
    """Strict postings with unified company names, location texts and skills.

    ``rows`` are read several times, so pass a stored table. ``job_id`` stays as it is.
    """
    texts = {
        "company_name": rows.select("job_id", "company_name"),
        "job_location": rows.select("job_id", "job_location"),
        "skill": rows.select("job_id", F.explode(F.array_distinct("_skills_strict")).alias("skill")),
    }
    # Only spellings that give way are gathered by posting, so the wide rows are joined once.
    changes = None
    for column, used in texts.items():
        entry = F.struct(F.lit(column).alias("column"), F.col(column).alias("old"), F.col("unified").alias("new"))
        found = used.join(preferred_spellings(used, column), column).select("job_id", entry.alias("_change"))
        changes = found if changes is None else changes.unionByName(found)
    out = rows.join(changes.groupBy("job_id").agg(F.collect_list("_change").alias("_changes")), "job_id", "left")

    def unified(column, text):
        fits = F.filter("_changes", lambda c: (c["column"] == column) & (c["old"] == text))
        return F.coalesce(F.get(fits, F.lit(0))["new"], text)

    skills = F.array_compact(F.transform("_skills_strict", lambda skill: unified("skill", skill)))
    return out.withColumns(
        {
            "company_name": unified("company_name", F.col("company_name")),
            "job_location": unified("job_location", F.col("job_location")),
            "_skills_strict": F.coalesce(F.array_sort(F.array_distinct(skills)), F.array().cast("array<string>")),
        }
    ).drop("_changes")
