"""Secrets in text: three fixed patterns, and strings that a primed compressor finds novel.

Fixed kinds, each the leftmost non-overlapping matches of its pattern:

* ``assign``: a keyword such as ``password`` or ``api_key``, ``=`` or ``:``, and a value of
  six or more characters; the span covers the whole assignment.
* ``access``: an access key id of twenty or more characters.
* ``hex``: a run of twenty-four or more lower-case hex digits.

``novel`` spans come from compression. Strings near a sensitive word (key, secret, token,
...) are candidates, and so are those that follow one closely, such as the next line of a
private key or the next entry of a list. A zstandard compressor is primed with the identifiers found around all
candidates of the corpus, and with the text around the candidate. The bytes that the
candidate adds to the compressed context are its marginal cost: words and identifiers cost
little, random credentials nearly their full entropy.

Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from functools import cache

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normspark.llm.texts import map_texts, map_values, sha256_hex, spans_text
from normspark.operators.partitioning import materialize

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}+")
# Candidates: long runs with both letters and digits, within this many characters after a sensitive word.
SENSITIVE = re.compile(r"password|passwd|secret|token|key|credential|auth|bearer|private", re.IGNORECASE | re.ASCII)
REACH = 40
# A candidate carries the context on this far behind its end.
CARRY = 120
CONTEXT = 120
# The short last line of a key belongs to the line before.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}+(?:\s{1,9}+[A-Za-z0-9+/=]{1,15}+(?=\s{1,9}-----END))?")
# Identifiers kept in the priming dictionary, most widespread first.
IDENTIFIER = "([A-Za-z_]{3,31})"
DICTIONARY_WORDS = 4000
# A string is novel when each character adds at least this many compressed bytes (base64 noise: 0.75).
NOVEL_BYTES_PER_CHARACTER = 0.62

FOUND = "base array<struct<kind:string,start:int,end:int>>, candidates array<struct<start:int,end:int,context:string,plain:string,value:string>>"


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, in code points."""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int, str, str, str]]:
    """Strings near a sensitive word, or in a row that starts there.

    Each comes with the text around it, as it is and with all these strings blanked: the
    lines of one key must not make each other familiar.

    Strings that a fixed pattern covers are left out, but carry the row on.
    """
    if not SENSITIVE.search(text):
        return []
    found, word_ends, near = [], [m.end() for m in SENSITIVE.finditer(text)], -1
    word_ends.reverse()
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        while word_ends and word_ends[-1] <= a:
            near = max(near, word_ends.pop() + REACH)
        if a > near or not (re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])):
            continue
        near = b + CARRY
        if not any(a < end and start < b for _, start, end in taken):
            found.append((a, b))
    pieces, last = [], 0
    for a, b in found:
        pieces += [text[last:a], " " * (b - a)]
        last = b
    plain = "".join([*pieces, text[last:]])
    around = lambda t, a, b: t[max(0, a - CONTEXT) : a] + t[b : b + CONTEXT]
    return [(a, b, around(text, a, b), around(plain, a, b), text[a:b]) for a, b in found]


@cache
def _compressor(words: str) -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(words.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False)


def marginal_bytes(context: str, value: str, words: str) -> int:
    """Compressed bytes that ``value`` adds to its context, under a dictionary of ``words``."""
    compressor = _compressor(words)
    return len(compressor.compress((context + "\n" + value).encode())) - len(compressor.compress((context + "\n").encode()))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every document's spans: columns ``doc_id``, ``base`` and ``novel``, lists of (kind, start, end).

    The texts are read once; only spans and the short contexts of candidates are kept for
    the second step, which needs the identifiers of all of them.
    """

    def make_row():
        def row(text):
            if not text:
                return [], []
            base = base_spans(text)
            return (
                [{"kind": k, "start": a, "end": b} for k, a, b in base],
                [{"start": a, "end": b, "context": c, "plain": p, "value": v} for a, b, c, p, v in candidates(text, base)],
            )

        return row

    found = materialize(map_texts(docs, make_row, FOUND))
    contexts = found.select(F.explode("candidates.plain").alias("context"))
    found_words = F.array_distinct(F.regexp_extract_all("context", F.lit(IDENTIFIER)))
    words = contexts.select(F.explode(found_words).alias("word"))
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    # zstandard reaches the end of a dictionary most cheaply, so the most common words stand last.
    primer = " ".join(r.word for r in reversed(common.collect())) or " "

    def make_verdict():
        def row(listed):
            return (
                [
                    {"kind": "novel", "start": c["start"], "end": c["end"]}
                    for c in listed or []
                    if marginal_bytes(c["context"], c["value"], primer) >= NOVEL_BYTES_PER_CHARACTER * len(c["value"])
                ],
            )

        return row

    return map_values(
        found, make_verdict, "novel array<struct<kind:string,start:int,end:int>>", ("doc_id", "base"), "candidates"
    )


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document: counts of the fixed kinds, their digest, and all spans as text."""
    found = find_secrets(docs)

    def make_row():
        def row(spans):
            listed = [(s["kind"], s["start"], s["end"]) for s in spans or []]
            base = [s for s in listed if s[0] != "novel"]
            counts = [sum(k == kind for k, _, _ in base) for kind in KINDS[:3]]
            return (*counts, sha256_hex(spans_text(base, KINDS).encode()), spans_text(listed, KINDS))

        return row

    every = found.select("doc_id", F.concat("base", "novel").alias("spans"))
    schema = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return map_values(every, make_row, schema, ("doc_id",), "spans")
