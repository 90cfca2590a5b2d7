"""Model jobs move and parse no more than their results need. All rows are made up for the tests."""

from pyspark.sql import functions as F

from normspark import jobs
from normspark.operators.merge import absent_rows
from normspark.plans import defects, model as M, unify as U
from normspark.plans.staging import ingest
from normspark.session import run_dir
from normspark.sources.tables import read_table
from tests.helpers import raw_frame

NOTATIONS = ["['b', 'a']", '["a", " a "]', "a, b", None, "", "{'x': ['a']}", "[1, None]", "nan"]


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_defects_and_staging_come_from_one_parse(spark):
    raw = raw_frame(spark, [{"job_skills": s, "job_title": t} for s in NOTATIONS for t in ("A", " NA", None)])
    flagged = defects.staged_with_reasons(raw)
    assert plan_of(flagged).count("ArrowEvalPython") <= 1
    assert sorted(map(repr, flagged.drop("reasons").collect())) == sorted(map(repr, ingest(raw).collect()))


def test_skill_pairs_take_columns_along_without_a_join(spark):
    rows = M.strict_postings(raw_frame(spark, [{}])).withColumn("month", F.lit(202301))
    pairs = M.job_skills(rows, M.STRICT, ("month",))
    assert "Join" not in plan_of(pairs)
    assert [r.month for r in pairs.collect()] == [202301, 202301]


def test_unified_spellings_join_whole_postings_once(spark):
    names = ["Acme", "Acme", "ACME ", "Other", None]
    raw = raw_frame(spark, [{"job_title": str(i), "company_name": n, "job_skills": "['sql', 'SQL']" if i else "['sql', 'b']"} for i, n in enumerate(names)])
    unified = U.unify_spellings(M.strict_postings(raw).localCheckpoint())
    assert plan_of(unified).count("Join LeftOuter") == 1
    found = {r.job_title: (r.company_name, len(r["_skills_strict"])) for r in unified.collect()}
    assert found == {"0": ("Acme", 2), "1": ("Acme", 1), "2": ("Acme", 1), "3": ("Other", 1), "4": (None, 1)}


def test_new_rows_with_keys_of_their_own_are_not_grouped(spark):
    new = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    found = absent_rows(new, new.where("n = 1"), "k")
    assert "Aggregate" not in plan_of(found)
    assert [r.n for r in found.collect()] == [2]


def test_strict_tables_need_only_the_strict_columns(spark):
    raw = raw_frame(spark, [{"job_title": str(i), "job_skills": s} for i, s in enumerate(NOTATIONS)])
    narrow, whole = M.strict_postings(raw), M.postings(raw)
    assert not {"job_skills", "job_type_skills", "_type_entries", "src_file"} & set(narrow.columns)
    for name, table in M.build_model(narrow, M.STRICT).items():
        assert sorted(map(repr, table.collect())) == sorted(map(repr, M.build_model(whole, M.STRICT)[name].collect()))


def test_stored_strict_postings_keep_their_file_but_no_skill_texts(spark):
    folder = run_dir(spark, "test-narrow")
    jobs.normalize(spark, raw_frame(spark, [{}]), folder, M.STRICT)
    columns = read_table(spark, f"{folder}/postings").columns
    assert "src_file" in columns and not {"job_skills", "job_type_skills", "_skills_canon"} & set(columns)
