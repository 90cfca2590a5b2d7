"""Personal data in text: four fixed patterns, and further spans that a trained classifier accepts.

Fixed kinds, each the leftmost non-overlapping matches of its pattern:

* ``email``, an address with a dotted domain;
* ``ip``, four dotted numbers of at most 255;
* ``card``, 14 to 19 digits, singly spaced or dashed, with a valid check digit;
* ``phone``, an international number of 10 to 15 digits.

``other`` spans are found under weak supervision. Numbers, grouped or not, and written-out
addresses are candidates. Labelers vote on each: its shape (regular expressions), the words before it
(a gazetteer of contact words) and its surroundings. Expectation maximisation over the votes
of all candidates estimates how reliable each labeler is; the resulting probabilities train
a logistic classifier, which alone decides on every candidate. A few examples whose answer is
known take part in both, so that texts with hardly any candidates, or with one sort only,
are judged soundly too. Spans of the fixed patterns always stay; looking unlike candidates,
they don't take part.

Null and empty texts have no spans.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normspark.llm.texts import map_texts, map_values, sha256_hex, spans_text
from normspark.operators.partitioning import materialize

KINDS = ("email", "ip", "card", "phone", "other")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){13,}+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

CANDIDATE = re.compile(
    r"(?<![\w.+-])\(?[0-9]{2,}+\)?(?:[\x20./-][0-9]{2,}+){1,5}+(?![\w-])|(?<![\w.+-])[0-9]{7,}+(?![\w-])"
    r"|(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
)
CONTACT_WORDS = (
    "phone", "telephone", "tel", "mobile", "cell", "fax", "call", "text", "whatsapp", "contact", "reach",
    "email", "mail", "address", "ssn", "passport", "iban", "account", "telefon", "anruf", "kontakt", "correo",
    "teléfono", "llamar", "courriel", "téléphone", "appeler",
)
BEFORE = 40
# Votes: 1 personal, 0 not, -1 abstains. Features are 0 or 1.
LABELERS = ("shape", "gazetteer", "context")
FEATURES = ("seven_digits", "phone_groups", "id_groups", "written_address", "contact_word", "colon", "date_like", "money")
# Made-up examples with the span in braces, and whether it is personal. Each counts as several candidates.
EXAMPLES = (
    ("write to {jo [at] example [dot] org}", 1), ("email: {jo (at) example.org}", 1), ("call {030 12345 67}", 1),
    ("phone: {030 1234567}", 1), ("mobile {0612345678}", 1), ("tel: {555-0123}", 1), ("{555-010-0123}", 1), ("ssn {123-45-6789}", 1),
    ("in {1234567890} units", 0), ("{12345678}", 0), ("lot: {1234567}", 0), ("from {10 20 30 40}", 0), ("{12 34}", 0), ("text {12 34}", 0),
    ("on {1990-12-03}", 0), ("call on {03.12.1990}", 0), ("contact: {1990-12-03}", 0), ("in {1990-2000}", 0), ("for ${1234567}", 0), ("account: ${1234567}", 0),
)
EXAMPLE_COUNT = 20
EM_ROUNDS = 30
# Accepted when more likely personal than not.
ACCEPT = 0.5


def passes_check_digit(digits: str) -> bool:
    """The Luhn sum of a card number is divisible by ten."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their ``@``: the name reaches back as far as its characters go."""
    found, free = [], 0
    for m in DOMAIN.finditer(text):
        a = m.start()
        while a > free and text[a - 1] in LOCAL:
            a -= 1
        free = m.start() + 1
        if a < m.start():
            found.append((a, m.end()))
            free = m.end()
    return found


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, in code points."""
    spans = [("email", a, b) for a, b in emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_check_digit(digits)):
                spans.append((kind, *m.span()))
    return spans


def judged(text: str, a: int, b: int) -> tuple[list[int], list[int]]:
    """The labelers' votes on a span, and its features."""
    value, before = text[a:b], text[max(0, a - BEFORE) : a].lower()
    digits = re.sub("[^0-9]", "", value)
    groups = [len(g) for g in re.findall("[0-9]+", value)]
    named = any(re.search(rf"\b{w}\b", before) for w in CONTACT_WORDS)
    colon = bool(re.search(r"[:=#]\s*$", before))
    address = "@" in value or bool(re.search(r"[(\[]at[)\]]", value))
    phone = groups[-2:] == [3, 4]
    date = bool(re.fullmatch(r"(?:[12][0-9]{3}[-/.][01]?[0-9][-/.][0-3]?[0-9]|[0-3]?[0-9][-/.][0-3]?[0-9][-/.](?:[12][0-9])?[0-9]{2})", value))
    span_of_years = groups == [4, 4]
    money = bool(re.search(r"[$€£]\s*$", before))
    votes = [
        1 if address or groups in ([3, 3, 4], [3, 2, 4]) or value[0] == "+" else 0 if date or span_of_years or len(digits) < 7 else -1,
        1 if named else -1 if address else 0,
        0 if money or date else 1 if colon and named else -1,
    ]
    features = [len(digits) >= 7, phone, groups == [3, 2, 4], address, named, colon, date or span_of_years, money]
    return votes, [int(f) for f in features]


def reliabilities(votes: np.ndarray, counts: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Probability that candidates with each pattern of votes are personal data.

    ``votes`` has a line for each distinct pattern and ``counts`` the candidates with it.
    ``known`` holds the answer where there is one, else -1.
    The labelers are taken as independent given the truth.
    """
    chance = np.where(votes == 1, 1.0, 0.0).sum(1) / np.maximum((votes >= 0).sum(1), 1)
    chance = np.where(known >= 0, known, np.clip(chance, 0.05, 0.95))
    for _ in range(EM_ROUNDS):
        log_odds = np.zeros(len(votes))
        for truth, weight in ((1, chance * counts), (0, (1 - chance) * counts)):
            sign = 1 if truth else -1
            log_odds += sign * np.log((weight.sum() + 1) / (counts.sum() + 2))
            for labeler in votes.T:
                held = weight[labeler >= 0].sum()
                # Each labeler starts from the belief that it is right four times in five.
                right = (weight[labeler == truth].sum() + 8) / (held + 10)
                log_odds += sign * np.where(labeler == truth, np.log(right), np.where(labeler >= 0, np.log(1 - right), 0))
        chance = np.where(known >= 0, known, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30))))
    return chance


def fit_classifier(features: np.ndarray, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier of spans, the last one its bias."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (p - chance)) + 0.1 * weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


CANDIDATES = (
    "base array<struct<kind:string,start:int,end:int>>, "
    "judged array<struct<start:int,end:int,fixed:boolean,votes:array<int>,features:array<int>>>"
)


def judged_spans(text: str | None) -> tuple[list[dict], list[dict]]:
    """The fixed patterns' spans, and every candidate span with its votes and features."""
    if not text:
        return [], []
    base = base_spans(text)
    listed = [(a, b, True) for _, a, b in base]
    taken, passed = sorted((a, b) for _, a, b in base), 0
    for m in CANDIDATE.finditer(text):
        while passed < len(taken) and taken[passed][1] <= m.start():
            passed += 1
        if passed == len(taken) or taken[passed][0] >= m.end():
            listed.append((*m.span(), False))
    out = []
    for a, b, fixed in listed:
        votes, features = judged(text, a, b)
        out.append({"start": a, "end": b, "fixed": fixed, "votes": votes, "features": features})
    return [{"kind": k, "start": a, "end": b} for k, a, b in base], out


def train(candidates: DataFrame) -> np.ndarray:
    """The span classifier's weights from the column ``judged``.

    Votes and features take few values, so their counts are small however many candidates there are.
    """
    found = candidates.select(F.explode("judged").alias("j")).where("not j.fixed").groupBy("j.votes", "j.features").count().collect()
    return trained([(r.votes, r.features, r["count"]) for r in found])


def trained(patterns: list[tuple[list[int], list[int], int]]) -> np.ndarray:
    """The classifier's weights from distinct votes and features with their counts, and from the examples."""
    rows = [(*p, -1) for p in sorted(patterns)]
    for example, answer in EXAMPLES:
        a, b = example.index("{"), example.index("}")
        rows.append((*judged(example[:a] + example[a + 1 : b], a, b - 1), EXAMPLE_COUNT, answer))
    votes, features, counts, known = (np.array(column) for column in zip(*rows))
    return fit_classifier(features, reliabilities(votes, counts.astype("f8"), known), counts.astype("f8"))


def accepted(base: list[dict], candidates: list[dict], weights: np.ndarray) -> list[tuple[str, int, int]]:
    """The fixed spans, and the candidates that the classifier takes for personal data."""
    spans = [(s["kind"], s["start"], s["end"]) for s in base]
    for c in candidates:
        if not c["fixed"]:
            if 1 / (1 + np.exp(-(weights[:-1] @ np.array(c["features"]) + weights[-1]))) >= ACCEPT:
                spans.append(("other", c["start"], c["end"]))
    return spans


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, a list of (kind, start, end) in code points. Texts are read once."""
    found = materialize(map_texts(docs, lambda: judged_spans, CANDIDATES))
    weights = train(found)

    def make_row():
        def row(value):
            spans = accepted(value["base"], value["judged"], weights)
            return ([{"kind": k, "start": a, "end": b} for k, a, b in spans],)

        return row

    both = found.select("doc_id", F.struct("base", "judged").alias("value"))
    return map_values(both, make_row, "spans array<struct<kind:string,start:int,end:int>>", ("doc_id",), "value")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; ``n_chars``, if there, follows the new text.

    The texts are read twice, to train and to mask, rather than stored between.
    """
    weights = train(map_texts(docs, lambda: judged_spans, CANDIDATES))

    def make_row():
        return lambda text: (text and mask(text, accepted(*judged_spans(text), weights)),)

    others = tuple(c for c in docs.columns if c != "text")
    result = map_texts(docs, make_row, "text string", others).select(*docs.columns)
    return result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in others else result


def private_data_digests(docs: DataFrame) -> DataFrame:
    """Per document: counts of the fixed kinds, their digest, and all spans as text."""

    def make_row():
        def row(spans):
            listed = [(s["kind"], s["start"], s["end"]) for s in spans]
            base = [s for s in listed if s[0] != "other"]
            counts = [sum(k == kind for k, _, _ in base) for kind in KINDS[:4]]
            return (*counts, sha256_hex(spans_text(base, KINDS).encode()), spans_text(listed, KINDS))

        return row

    schema = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return map_values(find_private_data(docs), make_row, schema, ("doc_id",), "spans")


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    kept, last = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= last:
            kept += [text[last:a], f"[{kind}]"]
        last = max(last, b)
    return "".join([*kept, text[last:]])
