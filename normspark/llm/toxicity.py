"""Toxicity by a chain of linear classifiers.

The chain predicts categories one after another: insults, contempt, then toxicity as
labelled. Every model sees which telling words and word beginnings the text holds, and the
probabilities of the categories before it. Beginnings catch inflected forms. During training those probabilities come from models that have not seen the
text (out-of-fold), as they will be when new texts are scored.

Training uses a bounded sample of labelled documents; every document is scored, whole. Null
and empty texts hold no words and are not toxic.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normspark.llm.texts import map_texts

# Words whose presence in a document labelled toxic marks the category.
CATEGORIES = {
    "insult": ("idiot", "moron", "loser", "clown", "stupid", "scum"),
    "contempt": ("worthless", "pathetic", "trash", "disgusting", "garbage"),
}
FOLDS = 3
# Labelled documents in the training sample: the toxic ones and as many others, at most this many of each.
SAMPLE_PER_CLASS = 3000
# A word or beginning is telling when toxic documents hold it more often by this many standard errors.
TELLING = 5.0
MIN_DOCUMENTS = 3
BEGINNINGS = (4, 5, 6, 7, 8)
THRESHOLD = 0.5
WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def traits_of(text: str | None) -> set[str]:
    """The distinct words of a text and, marked with ``*``, their beginnings."""
    words = set(words_of(text))
    return words | {w[:n] + "*" for w in words for n in BEGINNINGS if len(w) >= n}


def without_near_copies(texts: list[str | None]) -> list[int]:
    """Places of the texts left when texts that share most words with an earlier one are skipped.

    Copies would make every word of a copied toxic text look telling.
    """
    seen, kept = set(), []
    for i, text in enumerate(texts):
        data = [w.encode() for w in set(words_of(text))]
        keys = {(seed, *sorted(crc32(w, seed) for w in data)[:3]) for seed in range(4)}
        if seen.isdisjoint(keys):
            kept.append(i)
        seen |= keys
    return kept


def telling_traits(texts: list[str | None], toxic: list[bool]) -> list[str]:
    """Traits that toxic texts hold clearly more often. Only one text's traits are held beside the counts."""
    n_bad, n_good = max(sum(toxic), 1), max(len(toxic) - sum(toxic), 1)
    with_toxic, with_good = Counter(), Counter()
    for text, bad in zip(texts, toxic):
        if bad:
            with_toxic.update(traits_of(text))
    with_toxic = {t: n for t, n in with_toxic.items() if n >= MIN_DOCUMENTS}
    for text, bad in zip(texts, toxic):
        if not bad:
            with_good.update(traits_of(text) & with_toxic.keys())
    chosen = []
    for t in sorted(with_toxic):
        a, b = with_toxic[t], with_good[t]
        share = (a + b + 1) / (n_bad + n_good + 2)
        if (a / n_bad - b / n_good) / np.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good)) >= TELLING:
            chosen.append(t)
    return chosen


class Linear:
    """Logistic regression on the words present in a text and a few further numbers."""

    def __init__(self, n_words: int, n_more: int):
        self.words, self.more, self.bias = np.zeros(n_words), np.zeros(n_more), 0.0

    def score(self, docs: list[np.ndarray], more: np.ndarray) -> np.ndarray:
        lengths = np.array([len(d) for d in docs], "i8")
        owner = np.repeat(np.arange(len(docs)), lengths)
        flat = np.concatenate(docs) if len(docs) else np.zeros(0, "i8")
        sums = np.bincount(owner, self.words[flat.astype("i8")], len(docs))
        return probability(sums + more @ self.more + self.bias)

    def fit(self, docs: list[np.ndarray], more: np.ndarray, wanted: np.ndarray, steps: int = 150) -> Linear:
        """Adagrad on the whole sample, with a small ridge penalty on the words."""
        lengths = np.array([len(d) for d in docs], "i8")
        owner = np.repeat(np.arange(len(docs)), lengths)
        flat = (np.concatenate(docs) if len(docs) else np.zeros(0, "i8")).astype("i8")
        seen_w, seen_m, seen_b = np.full_like(self.words, 1e-8), np.full_like(self.more, 1e-8), 1e-8
        for _ in range(steps):
            sums = np.bincount(owner, self.words[flat], len(docs))
            error = (probability(sums + more @ self.more + self.bias) - wanted) / max(len(docs), 1)
            by_word = np.bincount(flat, error[owner], len(self.words)) + 1e-5 * self.words
            by_more, by_bias = more.T @ error, error.sum()
            seen_w, seen_m, seen_b = seen_w + by_word**2, seen_m + by_more**2, seen_b + by_bias**2
            self.words -= 0.3 * by_word / np.sqrt(seen_w)
            self.more -= 0.3 * by_more / np.sqrt(seen_m)
            self.bias -= 0.3 * by_bias / np.sqrt(seen_b)
        return self


def probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Chain:
    """The trained models in order, and the words they know. Texts without any of these score 0."""

    def __init__(self, texts: list[str | None], toxic: list[bool]):
        chosen = without_near_copies(texts)
        texts, toxic = [texts[i] for i in chosen], [toxic[i] for i in chosen]
        known = telling_traits(texts, toxic)
        self.numbers = {w: i for i, w in enumerate(known)}
        self.names = [*CATEGORIES, "toxic"]
        self.models: list[Linear] = []
        docs = [np.array(sorted(self.numbers[t] for t in traits_of(x) & self.numbers.keys()), "i8") for x in texts]
        truth = np.array(toxic, "f8")
        fold = np.arange(len(docs)) % FOLDS
        before = np.zeros((len(docs), 0))
        for name in self.names:
            marks = CATEGORIES.get(name)
            wanted = truth if marks is None else truth * np.array([not set(words_of(x)).isdisjoint(marks) for x in texts], "f8")
            held_out = np.zeros(len(docs))
            for k in range(FOLDS):
                seen, unseen = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                model = Linear(len(known), before.shape[1]).fit([docs[i] for i in seen], before[seen], wanted[seen])
                held_out[unseen] = model.score([docs[i] for i in unseen], before[unseen])
            self.models.append(Linear(len(known), before.shape[1]).fit(docs, before, wanted))
            before = np.column_stack([before, held_out])

    def score(self, text: str | None) -> list[float]:
        """The probability of each category."""
        traits = traits_of(text) & self.numbers.keys()
        if not traits:
            return [0.0] * len(self.names)
        numbers = np.array(sorted(map(self.numbers.get, traits)), "i8")
        before: list[float] = []
        for model in self.models:
            sums = model.words[numbers].sum() + model.more @ np.array(before) + model.bias
            before.append(float(probability(sums)))
        return before


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of a bounded sample of labelled documents, the same for equal input."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    order = F.xxhash64("doc_id")
    parts = [known.where(c).orderBy(order, "doc_id").limit(SAMPLE_PER_CLASS) for c in ("toxic", "not toxic")]
    chosen = parts[0].unionByName(parts[1])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "doc_id")


def train(docs: DataFrame, labels: DataFrame) -> bytes:
    """A chain trained on the sample, pickled. One task trains it, on at most twice ``SAMPLE_PER_CLASS`` texts."""

    def run(batches):
        rows = sorted((r["doc_id"], r["text"] or "", r["toxic"]) for b in batches for r in b.to_pylist())
        chain = Chain([r[1] for r in rows], [r[2] for r in rows])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(chain)], pa.binary())], names=["chain"])

    trained = training_sample(docs, labels).repartition(1).mapInArrow(run, "chain binary").first()
    return bytes(trained.chain) if trained else pickle.dumps(Chain([], []))


def score_toxicity(docs: DataFrame, labels: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` columns with the probability of every category and the verdict ``rejected``.

    Without any labelled document nothing is rejected.
    """
    chain = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def make_row():
        held = pickle.loads(chain.value)

        def row(text):
            scores = held.score(text)
            return (*scores, scores[-1] >= THRESHOLD)

        return row

    schema = ", ".join(f"{name} double" for name in [*CATEGORIES, "toxic"]) + ", rejected boolean"
    return map_texts(docs, make_row, schema, keys)
