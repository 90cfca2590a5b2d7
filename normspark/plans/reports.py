"""Reports over staged rows and the model: demand, pay, platforms, reposts, lateness, defects.

Every report is a grouped aggregate with partial (map-side) aggregation, so a hot key such as
one staffing company or the most common skill is reduced before the shuffle. Per-posting skill
work happens inside the posting's row (``explode`` of its own list), which needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normspark.functions.keys import md5_text
from normspark.functions.text import normalized, strip, trim_spaces
from normspark.plans.model import MARTS, STRICT
from normspark.plans.model import skills as skills_table

SECONDS_PER_DAY = 86_400


def _ranked_top(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n; the window sees only those rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _posting_skills(rows: DataFrame, profile: str, *extra: str) -> DataFrame:
    """Distinct ``(job_id, skill)`` pairs per posting with extra posting columns, no shuffle."""
    items = F.col("_skills_marts") if profile == MARTS else F.col("_skills_strict")
    if profile == MARTS:
        items = F.transform(F.filter(items, lambda x: x.isNotNull()), lambda x: trim_spaces(x))
    return rows.select("job_id", *extra, F.explode(F.array_distinct(items)).alias("skill"))


def top_skills_by_postings_and_pay(rows: DataFrame, n: int = 10) -> DataFrame:
    """Skills in the most postings (marts model), with average yearly and hourly pay.

    Junction pairs keep only skills that have a ``skills`` row (a semi-join with the skill
    vocabulary); salaries come with the posting row, so no join with ``jobs`` is needed.
    """
    pairs = _posting_skills(rows, MARTS, "salary_year_avg", "salary_hour_avg")
    known = skills_table(rows, MARTS).select("skill")
    stats = pairs.groupBy("skill").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("salary_year_avg").cast("double").alias("avg_salary_year"),
        F.avg("salary_hour_avg").cast("double").alias("avg_salary_hour"),
    ).join(known, "skill", "left_semi")
    top = _ranked_top(stats, n, [F.col("postings").desc(), F.col("skill").asc()])
    return top.select("rank", "skill", "postings", "avg_salary_year", "avg_salary_hour")


def company_hiring_leaderboard(rows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` employers with most postings and their remote share (NULL flag = not remote)."""
    named = rows.where(F.col("company_name").isNotNull())
    stats = named.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.coalesce(F.col("job_work_from_home"), F.lit(False))).alias("_remote"),
    )
    top = _ranked_top(stats, n, [F.col("postings").desc(), F.col("company_name").asc()])
    return top.select("rank", "company_name", "postings", (F.col("_remote") / F.col("postings")).alias("remote_share"))


def remote_share_by_country(rows: DataFrame) -> DataFrame:
    stats = rows.groupBy("job_country").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("job_work_from_home") == F.lit(True)).alias("remote_postings"),
    )
    return stats.withColumn("remote_share", F.col("remote_postings") / F.col("postings"))


def platform_share_by_title(rows: DataFrame) -> DataFrame:
    pairs = rows.groupBy("job_title_short", "job_via").agg(F.count(F.lit(1)).alias("postings"))
    title_total = F.sum("postings").over(Window.partitionBy("job_title_short"))
    return pairs.withColumn("share", F.col("postings") / title_total)


def platform_share_by_month(rows: DataFrame) -> DataFrame:
    """Postings per month and platform, and their share of the month; undated postings form a month of their own."""
    year, month = F.year("job_posted_date").alias("year"), F.month("job_posted_date").alias("month")
    counts = rows.groupBy(year, month, "job_via").agg(F.count(F.lit(1)).alias("postings"))
    return counts.withColumn("share", F.col("postings") / F.sum("postings").over(Window.partitionBy("year", "month")))


def skill_category_summary(rows: DataFrame) -> DataFrame:
    """Per category: postings with a non-empty item under it, and distinct items under it."""
    entries = rows.select("job_id", F.explode("_type_entries").alias("e"))
    items = entries.select(
        "job_id",
        F.col("e.key").alias("category"),
        F.filter(
            F.transform(F.filter("e.items", lambda x: x.isNotNull()), lambda x: strip(x)),
            lambda x: x != "",
        ).alias("items"),
    ).where(F.size("items") > 0)
    postings = items.groupBy("category").agg(F.count(F.lit(1)).alias("postings"))
    distinct_items = items.select("category", F.explode("items").alias("item")).distinct()
    skill_counts = distinct_items.groupBy("category").agg(F.count(F.lit(1)).alias("skills"))
    return postings.join(skill_counts, "category").select("category", "postings", "skills")


def skill_demand_by_month(rows: DataFrame) -> DataFrame:
    dated = rows.where(F.col("job_posted_date").isNotNull())
    pairs = _posting_skills(dated, STRICT, "job_posted_date")
    return pairs.groupBy(
        F.year("job_posted_date").alias("year"), F.month("job_posted_date").alias("month"), "skill"
    ).agg(F.count(F.lit(1)).alias("postings"))


def skill_pay_by_title(rows: DataFrame) -> DataFrame:
    pairs = _posting_skills(rows, STRICT, "job_title_short", "salary_year_avg")
    return pairs.groupBy("job_title_short", "skill").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("salary_year_avg").alias("salaried"),
        F.avg("salary_year_avg").cast("double").alias("avg_salary_year"),
    )


def skill_cooccurrence_pairs(rows: DataFrame) -> DataFrame:
    """Postings listing both skills, for every unordered pair of different skills.

    Each posting emits the pairs of its own distinct skills in its row (each skill with the
    skills that sort after it; no join), and the pair counts are aggregated with map-side
    combining. String comparison is byte order, so ``skill_a`` sorts before ``skill_b``.
    """
    listed = rows.select(F.array_distinct(F.col("_skills_strict")).alias("s")).where(F.size("s") > 1)
    firsts = listed.select("s", F.explode("s").alias("skill_a"))
    pairs = firsts.select("skill_a", F.explode(F.filter("s", lambda x: x > F.col("skill_a"))).alias("skill_b"))
    return pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("postings"))


def skill_postings(rows: DataFrame) -> DataFrame:
    """Strict skills with their ids and the number of postings using each."""
    pairs = _posting_skills(rows, STRICT)
    counts = pairs.groupBy("skill").agg(F.count(F.lit(1)).alias("postings"))
    return counts.select(md5_text(F.col("skill")).alias("skill_id"), "skill", "postings")


def new_skills_since_last_load(rows: DataFrame, stored_skills: DataFrame) -> DataFrame:
    stored = stored_skills.select("skill_id")
    return skill_postings(rows).join(stored, "skill_id", "left_anti")


def approx_company_count_by_country(rows: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Posting counts and a mergeable HyperLogLog estimate of distinct employers per country.

    With ``lg_config_k`` = 16 the sketch stores exact hashes up to a few thousand values and
    has about 0.4% relative standard error beyond, so estimates stay far inside 5%.
    """
    company_id = md5_text(F.col("company_name"))
    stats = rows.groupBy("job_country").agg(
        F.count(F.lit(1)).alias("postings"),
        F.hll_sketch_agg(company_id, lg_config_k).alias("_sketch"),
    )
    return stats.select("job_country", "postings", F.hll_sketch_estimate("_sketch").alias("companies_approx"))


def approx_skill_reach(rows: DataFrame, lg_config_k: int = 16) -> DataFrame:
    pairs = _posting_skills(rows, STRICT)
    sketch = pairs.groupBy("skill").agg(F.hll_sketch_agg("job_id", lg_config_k).alias("_sketch"))
    return sketch.select("skill", F.hll_sketch_estimate("_sketch").alias("postings_approx"))


def repost_detection(keyed: DataFrame) -> DataFrame:
    """Keys held by two or more staged rows: rows, distinct platforms (NULL is one), first row."""
    per_platform = keyed.groupBy("job_id", "job_via").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("src_row").alias("_first")
    )
    per_key = per_platform.groupBy("job_id").agg(
        F.sum("_rows").alias("raw_rows"),
        F.count(F.lit(1)).alias("platforms"),
        F.min("_first").alias("first_src_row"),
    )
    return per_key.where(F.col("raw_rows") >= 2).select("job_id", "raw_rows", "platforms", "first_src_row")


def surplus_raw_keys(keyed: DataFrame) -> DataFrame:
    totals = keyed.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("job_id").alias("distinct_keys"))
    return totals.withColumn("surplus", F.col("raw_rows") - F.col("distinct_keys"))


def late_postings_report(staged: DataFrame, min_days: int = 30) -> DataFrame:
    """Staged rows loaded more than ``min_days`` after their posting time (read as UTC)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    posted_us = F.timestamp_diff("MICROSECOND", epoch, F.col("job_posted_date"))
    lag_us = F.unix_micros(F.col("loaded_at")) - posted_us
    dated = staged.where(F.col("job_posted_date").isNotNull()).withColumn("_lag_us", lag_us)
    late = dated.where(F.col("_lag_us") > F.lit(min_days * SECONDS_PER_DAY * 1_000_000))
    return late.select(
        "src_row",
        "src_file",
        "job_posted_date",
        "loaded_at",
        F.floor(F.col("_lag_us") / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("bigint").alias("lag_days"),
    )


def company_name_variants(staged: DataFrame) -> DataFrame:
    """Exact employer names whose whitespace-squashed lower-case form is shared by another name."""
    names = staged.where(F.col("company_name").isNotNull()).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    named = names.withColumn("normalized", normalized(F.col("company_name")))
    spread = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return named.withColumn("_names", spread).where(F.col("_names") >= 2).select(
        "normalized", "company_name", "raw_rows"
    )


def find_company_ignore_case(companies: DataFrame, name: str) -> DataFrame:
    """Companies whose name equals ``name`` when both are lower-cased."""
    return companies.where(F.lower(F.col("company_name")) == F.lower(F.lit(name))).select("company_id", "company_name")


def skills_parse_fallback_report(parsed_raw: DataFrame) -> DataFrame:
    """Raw rows per skill notation and the number of skills recovered from each notation."""
    return parsed_raw.groupBy(F.col("_skills_kind").alias("notation")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.sum(F.size("_skills_strict")).cast("bigint").alias("items")
    )


def company_duplicate_candidates(rows: DataFrame) -> DataFrame:
    """Companies whose names differ only in case or spacing, with the id to merge them into.

    Within each normalised-name group of two or more companies the survivor is the company
    with the most postings (ties: smallest ``company_id``). The window runs over companies
    already aggregated per name, so a group holds one row per name variant.
    """
    per_name = rows.where(F.col("company_name").isNotNull()).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("postings")
    )
    named = per_name.select(
        normalized(F.col("company_name")).alias("normalized"),
        md5_text(F.col("company_name")).alias("company_id"),
        "company_name",
        "postings",
    )
    group = Window.partitionBy("normalized")
    ranked = named.withColumn("_names", F.count(F.lit(1)).over(group)).withColumn(
        "merge_into_company_id",
        F.first("company_id").over(group.orderBy(F.col("postings").desc(), F.col("company_id").asc())
                                   .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    )
    return ranked.where(F.col("_names") >= 2).select(
        "normalized", "company_id", "company_name", "postings", "merge_into_company_id"
    )


def salary_outliers_by_title(rows: DataFrame, whisker: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Postings whose yearly salary lies outside the interquartile fences of their title.

    Quartiles per standardised title come from ``percentile_approx`` (a mergeable sketch, so
    the per-title aggregation stays partial before the shuffle); the fences are
    ``q1 - whisker * iqr`` and ``q3 + whisker * iqr``. The quartile table has one row per title.
    """
    paid = rows.where(F.col("salary_year_avg").isNotNull()).select(
        "job_id", "job_title_short", F.col("salary_year_avg").cast("double").alias("salary")
    )
    quartiles = paid.groupBy("job_title_short").agg(
        F.percentile_approx("salary", [0.25, 0.75], accuracy).alias("_q")
    ).select("job_title_short", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    fences = quartiles.select(
        "job_title_short", "q1", "q3",
        (F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1"))).alias("low_fence"),
        (F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))).alias("high_fence"),
    )
    joined = paid.join(fences, paid["job_title_short"].eqNullSafe(fences["job_title_short"])).drop(
        fences["job_title_short"]
    )
    return joined.where((F.col("salary") < F.col("low_fence")) | (F.col("salary") > F.col("high_fence"))).select(
        "job_id", "job_title_short", F.col("salary").alias("salary_year_avg"), "q1", "q3", "low_fence", "high_fence"
    )


def posting_changes_since_last_load(new_jobs: DataFrame, stored_jobs: DataFrame) -> DataFrame:
    """Stored postings delivered again with different values: which columns changed.

    One row per ``job_id`` present in both tables whose values differ in at least one column,
    with ``changed_columns`` in table order. NULL equals NULL (null-safe comparison). Both sides
    grow with the data, so the join is a shuffle join on ``job_id`` chosen by the planner.
    """
    compared = [c for c in new_jobs.columns if c != "job_id" and c in stored_jobs.columns]
    new = new_jobs.select("job_id", *[F.col(c).alias(f"_new_{c}") for c in compared])
    old = stored_jobs.select("job_id", *[F.col(c).alias(f"_old_{c}") for c in compared])
    joined = new.join(old, "job_id")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"_new_{c}").eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    return joined.select("job_id", changed.alias("changed_columns")).where(F.size("changed_columns") > 0)


def skill_demand_growth(rows: DataFrame) -> DataFrame:
    """Per skill and month with postings: postings, the previous month's postings and the change.

    ``previous_postings`` is the count of the calendar month before (0 when that month had none),
    and ``growth`` is the difference. The window runs over monthly counts, so each skill's
    partition holds at most one row per month.
    """
    monthly = skill_demand_by_month(rows).withColumn("_month_index", F.col("year") * 12 + F.col("month") - 1)
    before = Window.partitionBy("skill").orderBy("_month_index")
    prior = F.lag("postings").over(before)
    prior_index = F.lag("_month_index").over(before)
    previous = F.when(prior_index == F.col("_month_index") - 1, prior).otherwise(F.lit(0)).cast("bigint")
    out = monthly.withColumn("previous_postings", previous)
    return out.select(
        "skill", "year", "month", "postings", "previous_postings",
        (F.col("postings") - F.col("previous_postings")).alias("growth"),
    )


def skill_pay_premium(rows: DataFrame) -> DataFrame:
    """Average yearly pay with a skill against the same standardised title without it.

    Per (title, skill): salaried postings with the skill and their average, salaried postings
    of that title without the skill and their average, and the difference. "Without" is the
    title's totals minus the skill's, so only two grouped aggregates and a join of their
    (small) results are needed; a NULL title is its own group.
    """
    salaried = rows.where(F.col("salary_year_avg").isNotNull())
    per_title = salaried.groupBy("job_title_short").agg(
        F.count(F.lit(1)).alias("_n_title"), F.sum("salary_year_avg").alias("_sum_title")
    )
    pairs = _posting_skills(salaried, STRICT, "job_title_short", "salary_year_avg")
    per_skill = pairs.groupBy("job_title_short", "skill").agg(
        F.count(F.lit(1)).alias("with_skill"), F.sum("salary_year_avg").alias("_sum_with")
    )
    joined = per_skill.join(per_title, per_skill["job_title_short"].eqNullSafe(per_title["job_title_short"])).drop(
        per_title["job_title_short"]
    )
    without = F.col("_n_title") - F.col("with_skill")
    avg_with = F.col("_sum_with").cast("double") / F.col("with_skill")
    avg_without = F.when(without > 0, (F.col("_sum_title") - F.col("_sum_with")).cast("double") / without)
    return joined.select(
        "job_title_short", "skill", "with_skill", avg_with.alias("avg_salary_with"),
        without.alias("without_skill"), avg_without.alias("avg_salary_without"),
        (avg_with - avg_without).alias("premium"),
    )


def remote_share_by_month(rows: DataFrame) -> DataFrame:
    """Postings, remote postings and remote share per calendar month of posting (undated: NULL)."""
    stats = rows.groupBy(
        F.year("job_posted_date").alias("year"), F.month("job_posted_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("job_work_from_home") == F.lit(True)).alias("remote_postings"),
    )
    return stats.withColumn("remote_share", F.col("remote_postings") / F.col("postings"))
