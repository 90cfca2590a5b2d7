"""Removal of repeated passages against a set of all passages. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

from normspark.llm import repeated_passages
from normspark.llm.repeated_passages import COVER, PASSAGE_BYTES, PERIOD, repeat_digests, without_repeats


def brute_force(texts: list[str | None], length: int = PASSAGE_BYTES) -> list[tuple[bytes, list[tuple[int, int]]]]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(d) + 1) if (i > 0 and gone[i - 1]) != (i < len(d) and gone[i])]
        out.append((bytes(b for b, g in zip(d, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def letters(draw: random.Random, n: int) -> str:
    return "".join(draw.choices("abcdefghij é東\n", k=n))


def corpus() -> list[str | None]:
    draw = random.Random(3)
    shared = letters(draw, 900)
    texts = [None, "", "short", "z" * 700, "ab" * 300, shared, shared, letters(draw, 60_000)]
    for size in (199, 200, 201, 256, 257, 300, 899):
        start = draw.randrange(0, 900 - size)
        # Only ASCII around the cut, so that the shared stretch has an exact length in bytes.
        texts.append("<" * draw.randrange(1, 60) + shared[start : start + size] + ">" * draw.randrange(1, 60))
    plain = "".join(draw.choices("klmnopqrst", k=2000))
    for size in (199, 200, 201, 230, 256, 257):
        start = draw.randrange(0, 1700)
        texts.append(f"{size}!" * draw.randrange(1, 40) + plain[start : start + size] + f"?{size}" * draw.randrange(1, 40))
    texts.append(plain)
    edited = list(plain)
    for i in range(150, 2000, 333):
        edited[i] = "#"
    return [*texts, "".join(edited)]


def test_every_difference_is_on_the_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equals_the_set_of_all_passages_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 5000)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, kept string")
    rows = {r.doc_id: (bytes(r.kept), [(s.start, s.end) for s in r.removed]) for r in without_repeats(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == brute_force(texts)


def test_repeated_rows_and_missing_ids_count_as_other_places(spark):
    text = letters(random.Random(5), 400)
    rows = [(1, text), (1, text), (None, text + "!"), (2, None), (None, None)]
    got = repeat_digests(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    size = len(text.encode())
    assert sorted((r.n_bytes, r.n_removed, r.n_spans) for r in got) == [(0, 0, 0)] * 2 + [(size, size, 1)] * 2 + [(size + 1, size, 1)]
    assert {r.kept_sha256 for r in got if r.n_bytes == size} == {hashlib.sha256(b"").hexdigest()}


def test_no_documents(spark):
    assert repeat_digests(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_a_text_of_several_megabytes(spark):
    unique = random.Random(9).randbytes(3_000_000).hex()
    docs = spark.createDataFrame([(1, unique), (2, unique[1_000_001:1_000_301])], "doc_id bigint, text string")
    assert {r.doc_id: (r.n_removed, r.n_spans) for r in repeat_digests(docs).collect()} == {1: (300, 1), 2: (300, 1)}
