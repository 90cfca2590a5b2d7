"""Skill notations: the native path and the Python definition agree on every value."""

import json

import pytest
from pyspark.sql import functions as F

from normspark.functions import skills as S
from normspark.functions.text import MISSING_TOKENS
from normspark.operators.notation import parse_skill_notation

# Made-up skill values for the test, in every notation the skill columns arrive in,
# including deliberately broken ones.
SKILL_VALUES = [
    "['Python', 'SQL']", '["A","B"]', "", None, "['sql', 'python']", "['r', None]", "('a',)", "['a',]",
    "[' SQL ']", "['', 'SQL']", "['SQL', 'SQL', 'sql']", "[]", "Python, SQL", "python", "{'a': ['x'], 'b': 'y'}",
    "['a'] junk", "['a', 'b'", "NA", "  ['x']  ", "True", "1, 2", "1.50, 2", "None, None", "true", '"abc"', "'abc'",
    "[1, 2.5, true]", "['café', 'naïve']", "['it\"s']", '["it\'s"]', "[\"tab\\there\"]", "c++, c#", "a,,b, ,c",
    "{'x': ('a', None), 'y': {'z': ['q']}}", "[['nested']]", "{1: ['a']}", "{'a', 'b'}", "1 # note", "[NaN]",
    '["\\ud83d", "sql"]', "['\\ud83d']", '["\\ud83d\\ude00"]',
    "{\"a\": [\"x\"], \"a\": [\"y\"]}", "{'k': ['v1', 'v2'], 'k2': []}", "{}", " ['x'] ",
]
TYPE_VALUES = [
    '{"\\ud83d": ["x\\ude00"]}',
    "{'programming': ['python'], 'databases': ['sql']}", '{"a": ["x", "y"]}', "{'a': 'not a list'}", "{}", None, "",
    "{'a': ['x', None]}", "['x']", "junk", "{'a': ['x'], 'a': ['y']}", "{'a': [1, 2]}", "{\"k\": \"['x']\"}",
]


def _prep(v):
    return None if v is None or v in MISSING_TOKENS else v


def _entries(value):
    return [{"key": e["key"], "items": list(e["items"])} for e in value]


def _comparable(name, value, kind):
    """Entries as plain dicts; canonical JSON text as its JSON value (spacing may differ)."""
    if name == "_type_entries":
        return _entries(value)
    if name.endswith("_canon") and value is not None and kind != S.KIND_TEXT:
        return json.loads(value)
    return value


@pytest.mark.parametrize("which", ["skills", "types"])
def test_native_and_python_paths_agree(spark, which):
    pairs = [(v, t) for v in SKILL_VALUES for t in TYPE_VALUES[:3]] if which == "skills" else [
        (s, t) for t in TYPE_VALUES for s in SKILL_VALUES[:3]]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "src_row bigint, job_skills string, job_type_skills string")
    got = {r["src_row"]: r for r in parse_skill_notation(df).collect()}
    for i, (a, b) in enumerate(pairs):
        expected = S.parse_both(_prep(a), _prep(b))
        row = got[i]
        for name in S.PARSED_COLUMNS:
            kind = expected[name.replace("_canon", "_kind")] if name.endswith("_canon") else None
            value, want = _comparable(name, row[name], kind), _comparable(name, expected[name], kind)
            if name == "_type_entries":
                want = expected[name]
            assert value == want, (a, b, name, value, want)


def test_canonical_json_vectors():
    assert json.loads(S.canonical_json("['Python', 'SQL']")[1]) == ["Python", "SQL"]
    assert S.canonical_json('["A","B"]') == ("json_list", '["A", "B"]')
    assert S.canonical_json('["\\ud83d", "\\ud83d\\ude00"]') == ("json_list", '["\\ud83d", "\U0001f600"]')
    assert S.extract_skills('["\\ud83d"]') == S.extract_skills("['\\ud83d']") == ["\ufffd"]
    assert S.canonical_json("")[1] is None and S.canonical_json(None)[1] is None


def test_strict_extraction_cases():
    assert S.extract_skills("Python, SQL") == ["Python", "SQL"]
    assert S.extract_skills("{'a': ['x'], 'b': 'y'}") == ["x"]
    assert S.extract_skills("['a', None]") == ["a"]
    assert S.extract_skills("('a',)") == ["a"]
    assert S.extract_skills("['a',]") == ["a"]
    assert S.extract_skills("['SQL', 'SQL', 'sql']") == ["SQL", "SQL", "sql"]
    assert S.extract_skills("[' SQL ']") == ["SQL"]
    assert S.extract_skills("['', 'SQL']") == ["SQL"]
    assert S.extract_skills("[]") == [] and S.extract_skills(None) == []
    assert S.extract_skills("['a'] junk") == ["['a'] junk"]


def test_flatten_ignores_values_that_are_not_lists():
    assert S.flatten_type_skills("{'a': ['x', ' y '], 'b': 'z', 'c': \"['q']\"}") == ["x", "y"]
    assert S.flatten_type_skills("['x']") == [] and S.flatten_type_skills("junk") == []


def test_marts_lists_keep_null_items_and_map_needs_string_lists(spark):
    df = spark.createDataFrame([(0, "['r', None]", "{'a': ['x'], 'b': 'y'}"), (1, "r, s", "{'a': ['x']}")],
                               "src_row bigint, job_skills string, job_type_skills string")
    rows = {r["src_row"]: r for r in parse_skill_notation(df).collect()}
    assert rows[0]["_skills_marts"] == ["r", None] and rows[0]["_type_all_lists"] is False
    assert rows[1]["_skills_marts"] is None and rows[1]["_type_all_lists"] is True


def test_regular_shapes_take_the_native_path(spark):
    regular = [("['a', 'b']", "{'k': ['a']}"), ('["a"]', None), ("sql, c++", '{"k": []}'), (None, None)]
    irregular = [("('a',)", None), ("['a', None]", None), ("{'a': ['x']}", None), ("1, 2", None), ("['x']", "{'k': 'v'}")]
    df = spark.createDataFrame(regular + irregular, "job_skills string, job_type_skills string")
    flags = [r[0] for r in df.select(S.native_ok(F.col("job_skills"), F.col("job_type_skills"))).collect()]
    assert flags == [True] * len(regular) + [False] * len(irregular)


def test_all_delivered_rows_agree(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/posting_rows.parquet").select("src_row", "job_skills", "job_type_skills")
    got = {r["src_row"]: r for r in parse_skill_notation(raw).collect()}
    for r in raw.collect():
        expected = S.parse_both(_prep(r["job_skills"]), _prep(r["job_type_skills"]))
        row = got[r["src_row"]]
        for name in S.PARSED_COLUMNS:
            kind = expected[name.replace("_canon", "_kind")] if name.endswith("_canon") else None
            value = _comparable(name, row[name], kind)
            want = expected[name] if name == "_type_entries" else _comparable(name, expected[name], kind)
            assert value == want, (r["src_row"], name)
