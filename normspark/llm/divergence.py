"""Quality rules: word statistics of each text, and its distance from the language's usual writing.

For every language two reference histograms are counted over all documents: characters by
class, and common words. A document's own histograms are compared with them by
Jensen-Shannon distance (0: equal, 1: nothing in common). Texts too short for a steady
histogram are not judged by it, nor are texts of a language with too little text for a
reference. Languages never lend each other a reference, so a rare one is judged by its own
writing, and texts in other languages don't change a verdict. Texts without a language form
a group of their own.

Words are runs of characters other than ASCII white space. Null and empty texts have none.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from normspark.llm.texts import map_values
from normspark.operators.partitioning import materialize

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Texts below these lengths are not judged by the respective histogram.
MIN_CLASS_CHARS = 200
MIN_COMMON_WORDS = 100
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.45
# Words are counted by hash bucket, so that a language's counts have a fixed size.
WORD_BUCKETS = 1 << 16
COMMON_WORDS = 64
# A language's histogram is a reference if it holds this many times the text that a document's needs.
REFERENCE_TEXTS = 10
# Classes of bytes: white space, lower and upper case, digits, sentence marks, other ASCII,
# and the bytes of other characters.
CLASS_BYTES = (
    b" \t\n\r\x0b\x0c",
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:!?'\"()-",
)
CLASSES = len(CLASS_BYTES) + 2

_class_of = np.full(256, len(CLASS_BYTES), "u1")
_class_of[128:] = len(CLASS_BYTES) + 1
for _i, _members in enumerate(CLASS_BYTES):
    _class_of[list(_members)] = _i


def class_counts(data: bytes) -> np.ndarray:
    return np.bincount(_class_of, np.bincount(np.frombuffer(data, "u1"), minlength=256), CLASSES)


def word_buckets(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), "u4", len(words)) % WORD_BUCKETS


def distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, with logarithms to base 2."""
    p, q = a / max(a.sum(), 1e-300), b / max(b.sum(), 1e-300)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return float(np.sqrt(max(parts.sum() / 2, 0)))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, twice = set(), set()
    for w in windows:
        (twice if w in seen else seen).add(w)
    covered = np.zeros(len(words), bool)
    for i, w in enumerate(windows):
        if w in twice:
            covered[i : i + 3] = True
    return int(covered.sum())


def repeated_lines(data: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def language_references(docs: DataFrame) -> DataFrame:
    """One row per language: ``lang``, the ``slots`` it keeps with their counts ``held``, and its number of ``words``.

    Slots below ``CLASSES`` are classes of characters, the others buckets of common words.
    Every text is counted; each task adds up its own before the shuffle, and a language
    keeps a fixed number of values.
    """

    def count(batches):
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = (text or "").encode()
                held = sums.setdefault(lang, np.zeros(CLASSES + WORD_BUCKETS, "i8"))
                held[:CLASSES] += class_counts(data).astype("i8")
                np.add.at(held, CLASSES + word_buckets(data.split()).astype("i8"), 1)
                if len(sums) > 64:
                    yield from emitted(sums)
                    sums = {}
        yield from emitted(sums)

    def emitted(sums):
        for lang, held in sums.items():
            slots = held.nonzero()[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slots), pa.string()), pa.array(slots, pa.int32()), pa.array(held[slots])],
                names=["lang", "slot", "n"],
            )

    counts = docs.select("lang", "text").mapInArrow(count, "lang string, slot int, n bigint")
    total = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    words = F.sum(F.when(F.col("slot") >= CLASSES, F.col("n"))).over(Window.partitionBy("lang"))
    ranked = total.withColumn("words", words).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang", F.col("slot") < CLASSES).orderBy(F.desc("n"), "slot"))
    )
    kept = ranked.where((F.col("slot") < CLASSES) | (F.col("place") <= COMMON_WORDS))
    listed = F.sort_array(F.collect_list(F.struct("slot", "n")))
    by_lang = kept.groupBy("lang").agg(listed.alias("kept"), F.coalesce(F.max("words"), F.lit(0)).alias("words"))
    return by_lang.select("lang", F.col("kept.slot").alias("slots"), F.col("kept.n").alias("held"), "words")


def distances(classes: np.ndarray, words: list[bytes], n_chars: int, reference: dict) -> tuple[float | None, float | None]:
    """A text's distances by class and by common word from its language's ``reference``; None where text is lacking."""
    slots, held = np.array(reference["slots"] or [], "i8"), np.array(reference["held"] or [], "f8")
    common = slots >= CLASSES
    by_class = by_word = None
    if n_chars >= MIN_CLASS_CHARS and held[~common].sum() >= REFERENCE_TEXTS * MIN_CLASS_CHARS:
        by_class = distance(classes, np.bincount(slots[~common], held[~common], CLASSES))
    if len(words) >= MIN_COMMON_WORDS and reference["words"] >= REFERENCE_TEXTS * MIN_COMMON_WORDS:
        own = np.bincount(word_buckets(words), minlength=WORD_BUCKETS)[slots[common] - CLASSES]
        usual = np.append(held[common], reference["words"] - held[common].sum())
        by_word = distance(np.append(own, len(words) - own.sum()), usual)
    return by_class, by_word


def quality_rules(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's word statistics, its two distances and the verdict ``kept``.

    A distance is null where the text or all its language's text is too short for it.
    ``base_failed`` marks texts with too few words or mostly repeated ones; they are never kept.
    """
    references = materialize(language_references(docs)).withColumnRenamed("lang", "of")

    def make_row():
        def row(value):
            data = (value["text"] or "").encode()
            words = data.split()
            classes = class_counts(data)
            spaces = int(classes[0])
            repeats = repeated_words(words)
            n_chars = len(value["text"] or "")
            failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
            by_class, by_word = distances(classes, words, n_chars, value)
            kept = not failed and (by_class or 0) <= MAX_CLASS_DISTANCE and (by_word or 0) <= MAX_WORD_DISTANCE
            return (
                len(words), n_chars - spaces, len(data) - len(data.translate(None, SYMBOLS)), repeated_lines(data),
                repeats, failed, kept, by_class, by_word,
            )

        return row

    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, class_distance double, word_distance double"
    )
    # A row of fixed size per language: small enough to send everywhere, so texts aren't shuffled.
    texts = docs.select(*keys, "text", "lang").join(F.broadcast(references), F.col("lang").eqNullSafe(F.col("of")), "left")
    return map_values(texts.withColumn("value", F.struct("text", "slots", "held", "words")), make_row, schema, keys, "value")
