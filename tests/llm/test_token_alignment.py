"""Token alignment against a plain byte-by-byte version. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from normspark.llm import token_alignment
from normspark.llm.bpe import token_bytes
from normspark.llm.texts import tokenizer_file
from normspark.llm.token_alignment import align_tokens

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
ZEROS = (0, 0, 0, 0, 0, 0, "")


def texts() -> list[str | None]:
    draw = random.Random(4)
    white = " \t\n\r\x0b\x0c\x1c\x1f\x85\xa0      　"
    odd = ["".join(draw.choices([*white, " ", " ", "a", "é", "ß", "1", "'s", "(", "…", "東", "ж", "🙂", "́"], k=30)) for _ in range(60)]
    words = "Straße niño déjà the tion2024 don't naïve <s> </s> <|endoftext|> <0x41> ![x](y)".split(" ")
    prose = [" ".join(draw.choices(words, k=draw.randrange(1, 200))) for _ in range(20)]
    return [None, "", " ", "  ", "a ", " a", "a\n b ", "x▁y", "tab\t", "nul\x00 l", *odd, *prose, prose[0], "ab" * 10_000]


def plain(texts: list[str | None]) -> list[tuple]:
    tokenizer, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    table, documents, counts = token_bytes(tokenizer), [], Counter()

    def piece(i):
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        sides = [(i, table[i]) for i in a], [(i, piece(i)) for i in b]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            documents.append(None)
            continue
        owners = [[k for k, (_, t) in enumerate(side) for _ in t] for side in sides]
        links = [(a[i], b[j]) for i, j in dict.fromkeys(zip(*owners))]
        ends = [{*accumulate(len(t) for _, t in side)} for side in sides]
        groups, lists = [], ([], [])
        for at, (i, j) in enumerate(zip(*owners), 1):
            for ids, k, side, found in ((a, i, ends[0], lists[0]), (b, j, ends[1], lists[1])):
                if at in side:
                    found.append(str(ids[k]))
            if at in ends[0] and at in ends[1]:
                groups.append("|".join(map(",".join, lists)))
                lists = [], []
        documents.append((len(a), len(b), links, groups))
        counts.update(links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        ZEROS if d is None else
        (d[0], d[1], len(d[3]), len(d[2]), sum(counts[x] == best[x[1]] for x in d[2]), sum(counts[x] for x in d[2]),
         hashlib.sha256(";".join(d[3]).encode()).hexdigest())
        for d in documents
    ]


@pytest.mark.parametrize("pairs_held", [4_000_000, 300])
def test_equals_the_plain_version(spark, monkeypatch, pairs_held):
    monkeypatch.setattr(token_alignment, "PAIRS_HELD", pairs_held)
    given = texts()
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(given)], "doc_id bigint, text string, n_a int")
    rows = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *FILES).collect()}
    for i, wanted in enumerate(plain(given)):
        assert rows[i] == wanted, repr(given[i])[:200]


def test_no_documents_or_no_tokens(spark):
    schema = "doc_id bigint, text string"
    assert align_tokens(spark.createDataFrame([], schema), *FILES).collect() == []
    rows = align_tokens(spark.createDataFrame([(None, None), (1, ""), (1, "")], schema), *FILES).collect()
    assert [tuple(r)[1:] for r in rows] == [ZEROS] * 3
