"""Ranked search against scores worked out for every document. All texts are made up for the tests."""

import random
import re
from math import floor, log

import pytest

from normspark.llm import lexical_search
from normspark.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, score string"
ITEMS = "item_id bigint, text string, rank int"


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def every_score(docs, items, wanted):
    held = [(i, terms(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    n_docs, length = len(held), sum(len(t) for _, t in held)
    joined = {}
    for item, text in items:
        joined.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted_terms in joined.items():
        weight = {w: floor(1000 * log((2 * n_docs + 2) / (2 * sum(w in t for _, t in held) + 1))) for w in wanted_terms}
        found = []
        for doc, t in held:
            m = 100 - 50 + 50 * len(t) * n_docs // length
            score = sum(v * (10**9 * t.count(w) // (1000 * t.count(w) + 20 * m)) for w, v in weight.items())
            if score > 0:
                found.append((-score, doc is not None, doc or 0, doc))
        out += [(item, i, f[3], -f[0]) for i, f in enumerate(sorted(found)[:wanted], 1)]
    return sorted(out, key=str)


def corpus():
    draw = random.Random(6)
    words = [f"{a}{b}" for a in ("ka", "Lo", "ÉT", "été", "x_y", "7") for b in ("", "ra", "su", "東")]
    share = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choices(words, share, k=n))
    docs = [(i, text(draw.randrange(1, 60))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(80)]  # more equal scores than places
    docs += [(3, docs[3][1]), (None, docs[5][1]), (2000, None), (2001, ""), (2002, "?!"), (2003, text(50_000))]
    items = [(i, text(draw.randrange(1, 12))) for i in range(12)] + [(50, docs[7][1])]
    return docs, [*items, (1, "ka"), (None, "su 7"), (60, None), (61, ""), (62, "absent")]


@pytest.mark.parametrize("shard, block", [(65_536, 4_000_000), (20, 40)])
def test_equals_every_score(spark, monkeypatch, shard, block):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    docs, items = corpus()
    given = spark.createDataFrame([(*d, "x") for d in docs], DOCS), spark.createDataFrame([(*i, 1) for i in items], ITEMS)
    got = [tuple(r) for r in search(*given, wanted=20).collect()]
    assert sorted(got, key=str) == every_score(docs, items, 20)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "")], DOCS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
