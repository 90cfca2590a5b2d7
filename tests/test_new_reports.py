"""Vacancies by day, similar names and exact quantiles against plain versions. All rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from normspark.operators.quantiles import exact_quantiles
from normspark.operators.similar_names import similar_names


def errors(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    draw = random.Random(8)
    names = {"", "a", "é", "ab", "abc", "ba", "🙂a", "x" * 300, "x" * 299 + "y", "x" * 297}
    for _ in range(40):
        name = "".join(draw.choices("abcé ", k=draw.randrange(3, 12)))
        names |= {name, name[1:], name[:2] + "z" + name[2:], name[:-1] + "q", name[::-1]}
    got = similar_names(spark.createDataFrame([(n,) for n in names], "company string"), "company").collect()
    ordered = sorted(names, key=lambda n: n.encode())
    wanted = {(a, b, errors(a, b)) for i, a in enumerate(ordered) for b in ordered[i + 1 :] if abs(len(a) - len(b)) < 3 and errors(a, b) < 3}
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted


def test_quantiles_equal_sorted_groups(spark):
    draw = random.Random(1)
    value = lambda: draw.choice([Decimal(draw.randrange(10**12)) / 10**6, Decimal(draw.randrange(4)), Decimal("-3.5"), None])
    groups = {("a", 1): 1, ("a", None): 2, (None, 2): 3, ("b", 1): 400, ("c", 1): 5}
    rows = [(*g, value()) for g, n in groups.items() for _ in range(n)] + [("max", 0, Decimal("999999999999.999999")), ("none", 0, None)]
    frame = spark.createDataFrame(rows, "title string, level int, pay decimal(18,6)")
    got = exact_quantiles(frame, ["title", "level"], "pay", {"low": 0.25, "median": 0.5, "high": 0.75}).collect()
    sorted_groups = {}
    for title, level, pay in rows:
        if pay is not None:
            sorted_groups.setdefault((title, level), []).append(float(pay))
    assert {(r.title, r.level) for r in got} == set(sorted_groups) and len(got) == len(sorted_groups)
    for r in got:
        held = sorted(sorted_groups[r.title, r.level])
        assert r["values"] == len(held)
        for share, quantile in zip((0.25, 0.5, 0.75), (r.low, r.median, r.high)):
            at = (len(held) - 1) * share
            low, high = held[int(at)], held[min(int(at) + 1, len(held) - 1)]
            assert abs(quantile - (low + (at - int(at)) * (high - low))) <= 1e-9 * max(1, abs(quantile))
