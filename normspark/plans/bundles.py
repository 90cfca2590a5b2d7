"""Sets of skills that postings ask for together."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SKILLS = 3
LEAST_POSTINGS = 10
LEAST_SHARE = 0.001


def skill_bundles(rows: DataFrame) -> DataFrame:
    """Bundles of at least ``LEAST_SKILLS`` skills with their ``postings`` and ``lift``.

    ``rows`` hold each posting's skills in ``_skills_strict``. A bundle needs
    ``LEAST_POSTINGS`` postings and ``LEAST_SHARE`` of those with any skill. ``lift`` tells how
    many times more often its skills meet than if postings chose each on its own.

    Frequent sets come from FP-growth, which deals the postings out by their rarest skills.
    Every skill of a frequent set is frequent alone, so those counts give the skills' shares.
    """
    baskets = rows.select(F.array_distinct("_skills_strict").alias("skills")).where(F.size("skills") > 0)
    total = baskets.count()
    schema = "skills array<string>, postings bigint, lift double"
    if not total:
        return rows.sparkSession.createDataFrame([], schema)
    least = max(LEAST_POSTINGS, ceil(total * LEAST_SHARE))
    # Half a posting less, so that rounding can't raise the limit.
    found = FPGrowth(itemsCol="skills", minSupport=min(1.0, (least - 0.5) / total)).fit(baskets).freqItemsets
    found = found.where(F.col("freq") >= least)
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("skill"), (F.col("freq") / total).alias("share"))
    bundles = found.where(F.size("items") >= LEAST_SKILLS).select(F.sort_array("items").alias("skills"), F.col("freq").alias("postings"))
    chances = bundles.select("*", F.explode("skills").alias("skill")).join(single, "skill")
    together = chances.groupBy("skills", "postings").agg(F.product("share").alias("chance"))
    return together.select("skills", "postings", (F.col("postings") / total / F.col("chance")).alias("lift"))
