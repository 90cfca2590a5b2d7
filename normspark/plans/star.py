"""Star schema over the strict model: dimensions with dense integer keys, the posting fact,
the skill bridge, and the measures read from them.

Dense keys come from ``dense_keys`` (bucketed numbering, no single-task sort). The fact joins
the company and location dimensions on their hash ids; both grow with the data, so the join
is left to adaptive execution, which broadcasts a side only once its measured size is below
the threshold and otherwise sort-merges with skew splitting. Measures aggregate postings by
their own ids and keys first and attach dimension attributes to the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normspark.operators.dense_keys import dense_keys

FLAG_WEIGHTS = (("is_remote", 4), ("no_degree_mention", 2), ("health_insurance", 1))


def dim_company(companies: DataFrame) -> DataFrame:
    """``company_key`` 1..n in ``company_id`` order, with the name (and the id, for joining)."""
    return dense_keys(companies, "company_id", "company_key").select("company_key", "company_name", "company_id")


def dim_location(locations: DataFrame) -> DataFrame:
    return dense_keys(locations, "location_id", "location_key").select(
        "location_key", "location_string", "country", "location_id"
    )


def dim_skill(skills: DataFrame) -> DataFrame:
    return dense_keys(skills, "skill_id", "skill_key").select("skill_key", "skill", "skill_id")


def date_key(ts: Column) -> Column:
    """``yyyyMMdd`` of a timestamp as an integer."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def dim_date(jobs: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last posting day, without gaps.

    The day range is one row holding a ``sequence``; its length is bounded by the calendar
    span of the data, not by the number of postings.
    """
    span = jobs.agg(F.min("job_posted_date").alias("lo"), F.max("job_posted_date").alias("hi")).where(
        F.col("lo").isNotNull()
    )
    days = span.select(F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day"))
    return days.select(
        date_key(F.col("day")).alias("date_key"),
        "day",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        F.quarter("day").alias("quarter"),
        ((F.dayofweek("day") + 5) % 7 + 1).alias("day_of_week"),
    )


def dim_job_flags(spark: SparkSession) -> DataFrame:
    """All eight combinations of the three flags; ``flags_key`` = 4 remote + 2 no-degree + 1 insurance."""
    base = spark.range(8).select(F.col("id").cast("int").alias("flags_key"))
    return base.select(
        "flags_key",
        *[((F.col("flags_key").bitwiseAND(F.lit(w))) != 0).alias(name) for name, w in FLAG_WEIGHTS],
    )


def flags_key(remote: Column, no_degree: Column, insurance: Column) -> Column:
    """Flag combination key; a NULL flag counts as false."""
    bit = lambda c, w: F.when(F.coalesce(c, F.lit(False)), F.lit(w)).otherwise(F.lit(0))
    return (bit(remote, 4) + bit(no_degree, 2) + bit(insurance, 1)).cast("int")


def with_own_keys(jobs: DataFrame) -> DataFrame:
    """Postings with the ``date_key`` and ``flags_key`` that their own columns give."""
    flags = flags_key(F.col("job_work_from_home"), F.col("job_no_degree_mention"), F.col("job_health_insurance"))
    return jobs.withColumns({"date_key": date_key(F.col("job_posted_date")), "flags_key": flags})


def fact_job_postings(jobs: DataFrame, companies_dim: DataFrame, locations_dim: DataFrame) -> DataFrame:
    """One row per posting with integer dimension keys and the two salary measures."""
    company = companies_dim.select("company_id", "company_key")
    location = locations_dim.select("location_id", "location_key")
    joined = with_own_keys(jobs).join(company, "company_id", "left").join(location, "location_id", "left")
    return joined.select(
        "job_id",
        "company_key",
        "location_key",
        "date_key",
        "flags_key",
        "salary_year_avg",
        "salary_hour_avg",
    )


def bridge_job_skills(job_skills: DataFrame, skills_dim: DataFrame) -> DataFrame:
    """``(job_id, skill_key)`` for every junction pair whose skill has a dimension row."""
    return job_skills.join(skills_dim.select("skill_id", "skill_key"), "skill_id").select("job_id", "skill_key")


def stored_pairs(job_skills: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each junction pair once, without those whose posting is not stored."""
    return job_skills.select("job_id", "skill_id").distinct().join(jobs.select("job_id"), "job_id", "left_semi")


def one_key_per_id(dimension: DataFrame, id_column: str, key_column: str) -> DataFrame:
    """The smallest key of each id, so that a repeated id cannot multiply the rows joined to it."""
    return dimension.groupBy(id_column).agg(F.min(key_column).alias(key_column))


# ------------------------------------------------------------------------------------------
# Measures
# ------------------------------------------------------------------------------------------

SALARY_STATS_COLUMNS = [
    "postings", "avg_salary_year", "min_salary_year", "max_salary_year",
    "avg_salary_hour", "min_salary_hour", "max_salary_hour",
]


def _partial_stats(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregable salary statistics per key: counts, sums, minima, maxima."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for col, tag in (("salary_year_avg", "y"), ("salary_hour_avg", "h")):
        aggs += [
            F.sum(col).alias(f"_sum_{tag}"),
            F.count(col).alias(f"_cnt_{tag}"),
            F.min(col).alias(f"_min_{tag}"),
            F.max(col).alias(f"_max_{tag}"),
        ]
    return fact.groupBy(*keys).agg(*aggs)


def _final_aggregates() -> list[Column]:
    """``SALARY_STATS_COLUMNS`` from the columns of ``_partial_stats``."""
    aggs = [F.sum("_n").alias("postings")]
    for tag, label in (("y", "year"), ("h", "hour")):
        aggs += [
            (F.sum(f"_sum_{tag}").cast("double") / F.sum(f"_cnt_{tag}")).alias(f"avg_salary_{label}"),
            F.min(f"_min_{tag}").alias(f"min_salary_{label}"),
            F.max(f"_max_{tag}").alias(f"max_salary_{label}"),
        ]
    return aggs


def _final_stats(partial: DataFrame, keys: list[str]) -> DataFrame:
    return partial.groupBy(*keys).agg(*_final_aggregates())


def salary_by_company(jobs: DataFrame, companies_dim: DataFrame) -> DataFrame:
    stats = _final_stats(_partial_stats(jobs, ["company_id"]), ["company_id"])
    return stats.join(companies_dim, "company_id", "left").select("company_key", "company_name", *SALARY_STATS_COLUMNS)


def salary_by_location(jobs: DataFrame, locations_dim: DataFrame) -> DataFrame:
    """Statistics per country; postings without a location or country form the NULL group."""
    partial = _partial_stats(jobs, ["location_id"])
    with_country = partial.join(locations_dim.select("location_id", "country"), "location_id", "left")
    return _final_stats(with_country, ["country"]).select("country", *SALARY_STATS_COLUMNS)


def salary_by_month(fact: DataFrame) -> DataFrame:
    """Statistics per calendar month of posting, read from ``date_key``; undated facts group as NULL."""
    partial = _partial_stats(fact, ["date_key"])
    months = partial.withColumn("year", (F.col("date_key") / 10000).cast("int")).withColumn(
        "month", ((F.col("date_key") / 100).cast("int") % 100).cast("int")
    )
    return _final_stats(months, ["year", "month"]).select("year", "month", *SALARY_STATS_COLUMNS)


def salary_by_job_flags(fact: DataFrame, flags_dim: DataFrame) -> DataFrame:
    stats = _final_stats(_partial_stats(fact, ["flags_key"]), ["flags_key"])
    return stats.join(F.broadcast(flags_dim), "flags_key").select(
        "flags_key", "is_remote", "no_degree_mention", "health_insurance", *SALARY_STATS_COLUMNS
    )


CUBE_KEYS = ("company_name", "country", "month", "flags_key")


def dashboard_cube(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Postings and pay for every combination of company, country, month and job flags, with all subtotals.

    ``summed_over`` tells which attributes a row adds up (8 company, 4 country, 2 month,
    1 flags); they are NULL there, as is a missing value. Postings are reduced to one row
    per combination first, and only those rows are multiplied for the subtotals.
    """
    keyed = with_own_keys(rows).withColumn("month", (F.col("date_key") / 100).cast("int"))
    partial = _partial_stats(keyed, ["company_name", "job_location", "month", "flags_key"])
    countries = locations.select(F.col("location_string").alias("job_location"), "country")
    finest = partial.join(countries, "job_location", "left")
    cube = finest.cube(*CUBE_KEYS).agg(F.grouping_id().cast("int").alias("summed_over"), *_final_aggregates())
    return cube.select("summed_over", *CUBE_KEYS, *SALARY_STATS_COLUMNS)


def postings_by_company(jobs: DataFrame, companies_dim: DataFrame) -> DataFrame:
    counts = jobs.groupBy("company_id").agg(F.count("job_id").alias("postings"))
    return counts.join(companies_dim, "company_id", "left").select("company_key", "company_name", "postings")


def postings_by_posted_day(fact: DataFrame, dates_dim: DataFrame) -> DataFrame:
    counts = fact.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(F.count(F.lit(1)).alias("_n"))
    joined = dates_dim.select("date_key", "day").join(counts, "date_key", "left")
    return joined.select("date_key", "day", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("postings"))


def remote_salary_premium(fact: DataFrame) -> DataFrame:
    """Remote average yearly salary against the overall average (not the non-remote one)."""
    remote = F.col("flags_key").bitwiseAND(F.lit(4)) != 0
    salary = F.col("salary_year_avg")
    avgs = fact.agg(
        F.avg(F.when(remote, salary)).cast("double").alias("remote_avg"),
        F.avg(salary).cast("double").alias("overall_avg"),
    )
    return avgs.select(
        "remote_avg",
        "overall_avg",
        (F.col("remote_avg") - F.col("overall_avg")).alias("premium"),
        F.when(F.col("overall_avg") != 0, F.col("remote_avg") / F.col("overall_avg")).alias("ratio"),
    )
