"""Skill bundles against all combinations, and joins of tables stored by key. All rows are made up for the tests."""

import random
from collections import Counter
from itertools import combinations
from math import prod

from normspark.plans import bundles
from normspark.plans.bundles import skill_bundles
from normspark.plans.lookups import named_pairs, postings_with_names
from normspark.session import run_dir
from normspark.sources.buckets import store_by_key


def test_bundles_equal_all_combinations(spark, monkeypatch):
    monkeypatch.setattr(bundles, "LEAST_SHARE", 0.05)
    draw, names = random.Random(3), ["SQL", "sql", "go", "rust", "é", "c"]
    lists = [draw.sample(names, draw.randrange(7)) for _ in range(300)] + [["sql", "sql", "go"], None]
    got = skill_bundles(spark.createDataFrame([(x,) for x in lists], "_skills_strict array<string>")).collect()
    held = [sorted(set(x), key=str.encode) for x in lists if x]
    counts = Counter(c for x in held for size in range(1, 7) for c in combinations(x, size))
    wanted = {c: n for c, n in counts.items() if len(c) >= 3 and n >= max(10, 0.05 * len(held))}
    assert wanted and {tuple(r.skills): r.postings for r in got} == wanted and len(got) == len(wanted)
    for r in got:
        chance = prod(counts[(s,)] / len(held) for s in r.skills)
        assert abs(r.lift - r.postings / len(held) / chance) < 1e-9 * r.lift


def test_no_bundles_without_skills(spark):
    assert skill_bundles(spark.createDataFrame([([],), (None,)], "_skills_strict array<string>")).collect() == []


def test_stored_by_key_joins_without_moving_rows(spark):
    jobs = [("1", "Cook", None, "a"), ("2", "Nurse", None, "gone"), ("3", None, None, "a")]
    pairs = [("1", "s"), ("1", "s"), ("1", "S"), ("3", "lost"), ("9", "s")]
    jobs = spark.createDataFrame(jobs, "job_id string, job_title string, job_posted_date timestamp_ntz, company_id string")
    skills = spark.createDataFrame([("s", "sql"), ("S", "SQL")], "skill_id string, skill string")
    companies = spark.createDataFrame([("a", "Acme")], "company_id string, company_name string")
    folder = run_dir(spark, "test-by-key")
    by_job = store_by_key(jobs, folder, "jobs", "job_id")
    named = named_pairs(spark.createDataFrame(pairs, "job_id string, skill_id string"), skills)
    by_pair = store_by_key(named, folder, "pairs", "job_id")
    result = postings_with_names(by_job, by_pair, companies)
    assert {(r.job_id, r.company_name, tuple(r.skills)) for r in result.collect()} == {
        ("1", "Acme", ("SQL", "sql")), ("2", None, ()), ("3", "Acme", ())
    }
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(job_id" not in plan
