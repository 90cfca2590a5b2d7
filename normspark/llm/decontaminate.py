"""Finds passages of benchmark items in training documents, and removes them.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z
lower-cased. Every ten consecutive words of an item form a window; an item of fewer words
is one window. Each shard of documents gets an FM-index (``word_index``) in which all
windows are searched at once. Words that no benchmark item uses cannot be part of a window,
so a shard indexes only the stretches between them.

Null texts have no words. An item without words has no window; a null ``item_id`` counts
as the empty text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from normspark.llm.texts import slices
from normspark.llm.word_index import WordIndex

WINDOW = 10
# Benchmark text searched at a time; larger benchmarks are searched block by block.
BLOCK_CHARS = 16_000_000
SHARD_CHARS = 32_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_spaces = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_spaces).split()


class Windows:
    """The distinct windows of a block of items, by length, with the items that hold each."""

    def __init__(self, items: list[tuple[str, str | None]]):
        self.numbers: dict[bytes, int] = {}
        held: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 2) for w in words_of(text)]
            for i in range(max(len(ids) - WINDOW, 0) + 1 if ids else 0):
                held[tuple(ids[i : i + WINDOW])].add(item)
        by_length = defaultdict(list)
        for window in held:
            by_length[len(window)].append(window)
        self.phrases = [(n, np.array(ws, "i8"), [held[w] for w in ws]) for n, ws in sorted(by_length.items())]
        self.shortest = min(by_length, default=0)

    def search(self, texts: list[str | None]) -> list[tuple[int, np.ndarray, set[str]]]:
        """Per text: its number of words, which of them are inside a window, and the items found."""
        stretches, starts, owners, out = [], [], [], []
        at, number = 0, self.numbers.get
        for i, text in enumerate(texts):
            words = words_of(text)
            out.append((len(words), np.zeros(0, "i8"), set()))
            ids = np.fromiter((number(w, 1) for w in words), "i8", len(words))
            for a, b in runs(ids > 1, self.shortest):
                stretches += [ids[a:b], ONE]
                starts.append(at - a)
                owners.append((at, i))
                at += b - a + 1
        if not stretches or not self.phrases:
            return out
        index = WordIndex(np.concatenate(stretches))
        begins = np.array([o[0] for o in owners])
        hits: dict[int, list] = defaultdict(list)
        for length, phrases, items in self.phrases:
            which, positions = index.find(phrases)
            stretch = np.searchsorted(begins, positions, "right") - 1
            pairs = np.unique(np.stack([np.array([o[1] for o in owners])[stretch], which]), axis=1)
            for doc, phrase in pairs.T.tolist():
                out[doc][2].update(items[phrase])
            for s, position in zip(stretch.tolist(), positions.tolist()):
                first = position - starts[s]
                hits[owners[s][1]].append((first, first + length))
        for doc, found in hits.items():
            change = np.zeros(out[doc][0] + 1, "i8")
            np.add.at(change, [a for a, _ in found], 1)
            np.add.at(change, [b for _, b in found], -1)
            out[doc] = (out[doc][0], np.flatnonzero(np.cumsum(change[:-1])), out[doc][2])
        return out


# Stands for every word that no item uses.
ONE = np.array([1], "i8")


def runs(mask: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Start and end of each run of true values at least ``shortest`` long."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view("i1"), [0]])))
    pairs = edges.reshape(-1, 2)
    return [(a, b) for a, b in pairs[pairs[:, 1] - pairs[:, 0] >= max(shortest, 1)].tolist()]


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """Benchmark items in blocks of bounded size; an empty benchmark is one empty block."""
    block, held, any_ = [], 0, False
    for r in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("i"), "text").toLocalIterator():
        block.append((r.i, r.text))
        held += len(r.text or "")
        if held >= BLOCK_CHARS:
            yield block
            block, held, any_ = [], 0, True
    if block or not any_:
        yield block


FOUND = {"_n_words": LongType(), "_hit_words": ArrayType(LongType()), "_items": ArrayType(StringType())}


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds `_n_words`, the numbers of the words inside benchmark windows (`_hit_words`), and the `_items` found.

    Other columns of ``docs`` are kept, ``text`` included. Documents are not shuffled.
    """
    result = docs
    earlier = None
    for block in item_blocks(benchmark):
        items = docs.sparkSession.sparkContext.broadcast(block)
        result = _search_block(result, items, earlier)
        earlier = True
    return result


def _search_block(docs: DataFrame, items, earlier) -> DataFrame:
    names = docs.columns[: -len(FOUND)] if earlier else docs.columns
    schema = docs.select(*names).schema
    for field, kind in FOUND.items():
        schema = schema.add(field, kind)
    text = names.index("text")

    def run(batches):
        windows = Windows(items.value)
        for batch in batches:
            for part in slices(batch, text, SHARD_CHARS):
                found = windows.search(part.column(text).to_pylist())
                hits, listed = [f[1].tolist() for f in found], [sorted(f[2]) for f in found]
                if earlier:
                    hits = [sorted({*a, *b}) for a, b in zip(hits, part.column("_hit_words").to_pylist())]
                    listed = [sorted({*a, *b}) for a, b in zip(listed, part.column("_items").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[: len(names)],
                        pa.array([f[0] for f in found], pa.int64()),
                        pa.array(hits, pa.list_(pa.int64())),
                        pa.array(listed, pa.list_(pa.string())),
                    ],
                    names=[*names, *FOUND],
                )

    return docs.mapInArrow(run, schema)


def passage_digests(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items that these come from."""
    found = find_passages(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        F.size("_hit_words").cast("bigint").alias("n_hit"),
        F.size("_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (F.size("_hit_words") > 0).alias("contaminated"),
    )


def cut_words(text: str, numbers: list[int]) -> str:
    """``text`` without the words of these numbers; each gap becomes a paragraph break."""
    gone, kept, last, cut = set(numbers), [], 0, False
    for i, m in enumerate(WORD.finditer(text)):
        if i in gone and not cut:
            kept.append(text[last : m.start()].rstrip())
            cut = True
        elif i not in gone and cut:
            last, cut = m.start(), False
    if not cut:
        kept.append(text[last:])
    return "\n\n".join(k for k in kept if k)


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; ``n_chars``, if there, follows the new text."""
    found = find_passages(docs, benchmark)
    kept, at = docs.schema, docs.columns.index("text")

    def run(batches):
        for batch in batches:
            if not pc.any(pc.greater(pc.list_value_length(batch.column("_hit_words")), 0)).as_py():
                yield batch.select(kept.names)
                continue
            texts, hits = batch.column("text").to_pylist(), batch.column("_hit_words").to_pylist()
            cut = pa.array([cut_words(t, h) if h else t for t, h in zip(texts, hits)], batch.column("text").type)
            yield batch.set_column(at, "text", cut).select(kept.names)

    result = found.mapInArrow(run, kept)
    return result.withColumn("n_chars", F.length("text").cast(kept["n_chars"].dataType)) if "n_chars" in kept.names else result
