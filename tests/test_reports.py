"""Skill reports, approximate counts and dense keys against brute-force Python versions."""

import math
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from normspark import jobs
from normspark.functions import skills as S
from normspark.functions.text import MISSING_TOKENS
from normspark.operators.dense_keys import dense_keys
from normspark.plans import model as M
from normspark.plans import reports as R
from normspark.session import run_dir
from normspark.sources.tables import read_table


def strict_rows(spark, data_dir):
    return M.postings(jobs.raw_rows(spark, data_dir)).cache()


def python_skills(rows):
    return {r["job_id"]: S.extract_skills(None if r["job_skills"] in MISSING_TOKENS else r["job_skills"]) for r in rows}


def test_cooccurrence_matches_brute_force(spark, sf001):
    rows = strict_rows(spark, sf001)
    lists = python_skills(rows.select("job_id", "job_skills").collect())
    expected = Counter()
    for items in lists.values():
        for a, b in combinations(sorted(set(items)), 2):
            expected[(a, b)] += 1
    got = {(r["skill_a"], r["skill_b"]): r["postings"] for r in R.skill_cooccurrence_pairs(rows).collect()}
    assert got == dict(expected)


def test_category_summary_matches_brute_force(spark, sf001):
    rows = strict_rows(spark, sf001)
    postings, items = Counter(), defaultdict(set)
    for r in rows.select("job_type_skills").collect():
        value = None if r[0] in MISSING_TOKENS else r[0]
        for entry in S.object_entries(value)[0]:
            kept = {x.strip() for x in entry["items"] if x is not None and x.strip()}
            if kept:
                postings[entry["key"]] += 1
                items[entry["key"]] |= kept
    got = {r["category"]: (r["postings"], r["skills"]) for r in R.skill_category_summary(rows).collect()}
    assert got == {k: (postings[k], len(items[k])) for k in postings}


def test_top_skills_matches_brute_force(spark, sf001):
    rows = strict_rows(spark, sf001)
    data = rows.select("job_id", "_skills_marts", "salary_year_avg").collect()
    vocabulary = {x for r in data for x in (r["_skills_marts"] or []) if x is not None}
    counts, pay = Counter(), defaultdict(list)
    for r in data:
        for item in {x.strip(" ") for x in (r["_skills_marts"] or []) if x is not None}:
            if item in vocabulary:
                counts[item] += 1
                if r["salary_year_avg"] is not None:
                    pay[item].append(float(r["salary_year_avg"]))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    got = R.top_skills_by_postings_and_pay(rows).orderBy("rank").collect()
    assert [(r["skill"], r["postings"]) for r in got] == ranked
    for r in got:
        values = pay[r["skill"]]
        expected = sum(values) / len(values) if values else None
        assert (r["avg_salary_year"] is None) == (expected is None)
        if expected is not None:
            assert abs(r["avg_salary_year"] - expected) < 1e-6 * max(1.0, expected)


def test_approximate_counts_stay_within_bounds(spark, sf001):
    rows = strict_rows(spark, sf001)
    exact = {r[0]: r[1] for r in rows.groupBy("job_country").agg(F.count_distinct("company_name")).collect()}
    for r in R.approx_company_count_by_country(rows).collect():
        true = exact[r["job_country"]]
        assert (r["companies_approx"] == true) if true <= 100 else abs(r["companies_approx"] - true) <= 0.05 * true
    pairs = R._posting_skills(rows, M.STRICT)
    exact = {r[0]: r[1] for r in pairs.groupBy("skill").agg(F.count_distinct("job_id")).collect()}
    for r in R.approx_skill_reach(rows).collect():
        true = exact[r["skill"]]
        assert (r["postings_approx"] == true) if true <= 100 else abs(r["postings_approx"] - true) <= 0.05 * true


def test_dense_keys_equal_global_positions(spark, sf001):
    companies = M.companies(strict_rows(spark, sf001))
    got = {r["company_id"]: r["k"] for r in dense_keys(companies, "company_id", "k", prefix_len=2).collect()}
    ordered = sorted(got, key=lambda s: s.encode())
    assert got == {cid: i + 1 for i, cid in enumerate(ordered)}


def test_star_laws(spark, sf001):
    paths = jobs.build_star(spark, jobs.raw_rows(spark, sf001), run_dir(spark, "test-star"))
    star = {name: read_table(spark, path) for name, path in paths.items()}
    fact = star["fact_job_postings"]
    assert fact.count() == jobs.build_jobs_strict(spark, sf001).count()
    for key, dim in [("company_key", "dim_company"), ("location_key", "dim_location"), ("date_key", "dim_date"), ("flags_key", "dim_job_flags")]:
        keys = fact.where(F.col(key).isNotNull()).select(key)
        assert keys.join(star[dim].select(key), key, "left_anti").count() == 0
    bridge = star["bridge_job_skills"]
    assert bridge.count() == jobs.build_job_skills_strict(spark, sf001).count()
    per_job = {r["job_id"]: r["skill_count"] for r in jobs.skills_per_job(spark, sf001).collect()}
    from_bridge = Counter(r["job_id"] for r in bridge.collect())
    assert all(per_job[j] == from_bridge.get(j, 0) for j in per_job)


def test_duplicate_candidates_merge_into_busiest_variant(spark, sf001):
    rows = strict_rows(spark, sf001)
    out = R.company_duplicate_candidates(rows).collect()
    groups = defaultdict(list)
    for r in out:
        groups[r["normalized"]].append(r)
    assert groups and all(len(g) >= 2 for g in groups.values())
    for g in groups.values():
        best = sorted(g, key=lambda r: (-r["postings"], r["company_id"]))[0]
        assert {r["merge_into_company_id"] for r in g} == {best["company_id"]}


def test_salary_outliers_lie_outside_their_fences(spark, sf001):
    rows = strict_rows(spark, sf001)
    out = R.salary_outliers_by_title(rows).collect()
    assert all(r["salary_year_avg"] < r["low_fence"] or r["salary_year_avg"] > r["high_fence"] for r in out)
    paid = rows.where(F.col("salary_year_avg").isNotNull()).select("job_title_short", "salary_year_avg").collect()
    by_title = defaultdict(list)
    for r in paid:
        by_title[r[0]].append(float(r[1]))
    for r in out:
        values = sorted(by_title[r["job_title_short"]])
        for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
            rank = max(math.ceil(p * len(values)) - 1, 0)
            assert values[max(rank - 1, 0)] <= q <= values[min(rank + 1, len(values) - 1)]
    flagged = {r["job_id"] for r in out}
    fences = {r["job_title_short"]: (r["low_fence"], r["high_fence"]) for r in out}
    for r in rows.where(F.col("salary_year_avg").isNotNull()).select("job_id", "job_title_short", "salary_year_avg").collect():
        if r[1] in fences:
            low, high = fences[r[1]]
            assert (r[0] in flagged) == (float(r[2]) < low or float(r[2]) > high)


def test_posting_changes_match_brute_force(spark, sf001):
    new = M.jobs(strict_rows(spark, sf001), M.STRICT)
    stored = spark.read.parquet(f"{sf001}/loaded_jobs.parquet")
    got = {r["job_id"]: list(r["changed_columns"]) for r in R.posting_changes_since_last_load(new, stored).collect()}
    old_rows = {r["job_id"]: r.asDict() for r in stored.collect()}
    expected = {}
    for r in new.collect():
        old = old_rows.get(r["job_id"])
        if old is None:
            continue
        changed = [c for c in new.columns if c != "job_id" and r[c] != old[c]]
        if changed:
            expected[r["job_id"]] = changed
    assert got == expected and got


def test_skill_demand_growth_matches_monthly_counts(spark, sf001):
    rows = strict_rows(spark, sf001)
    monthly = {(r["skill"], r["year"], r["month"]): r["postings"] for r in R.skill_demand_by_month(rows).collect()}
    for r in R.skill_demand_growth(rows).collect():
        y, m = (r["year"], r["month"] - 1) if r["month"] > 1 else (r["year"] - 1, 12)
        assert r["postings"] == monthly[(r["skill"], r["year"], r["month"])]
        assert r["previous_postings"] == monthly.get((r["skill"], y, m), 0)
        assert r["growth"] == r["postings"] - r["previous_postings"]


def test_skill_pay_premium_matches_brute_force(spark, sf001):
    rows = strict_rows(spark, sf001)
    data = rows.where(F.col("salary_year_avg").isNotNull()).select("job_title_short", "_skills_strict", "salary_year_avg").collect()
    got = {(r["job_title_short"], r["skill"]): r for r in R.skill_pay_premium(rows).collect()}
    by_title = defaultdict(list)
    for r in data:
        by_title[r[0]].append((set(r[1]), float(r[2])))
    checked = 0
    for (title, skill), r in got.items():
        with_pay = [p for s, p in by_title[title] if skill in s]
        without = [p for s, p in by_title[title] if skill not in s]
        assert r["with_skill"] == len(with_pay) and r["without_skill"] == len(without)
        assert math.isclose(r["avg_salary_with"], sum(with_pay) / len(with_pay), rel_tol=1e-9)
        if without:
            assert math.isclose(r["avg_salary_without"], sum(without) / len(without), rel_tol=1e-9)
        else:
            assert r["avg_salary_without"] is None and r["premium"] is None
        checked += 1
    assert checked == len({(t, s) for t, items in by_title.items() for skills, _ in items for s in skills})
