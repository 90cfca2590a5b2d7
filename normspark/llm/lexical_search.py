"""Ranks all documents for each query text by shared words, with the Best Position Algorithm.

Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z
lower-cased. A term counts more the fewer documents hold it, and more the larger its share
of a document; see ``weights`` and ``Shard``. Scores are whole numbers and exact.

Documents are searched in shards. For every term a shard holds an impact list: its documents,
highest score for that term first. Lists are read from the top in step. Each document met is
looked up in all other lists at once, which also tells its position there. A list's best
position is the end of its unbroken run of positions seen, by reading or by lookup. No
document unseen can score more than the lists do together at their best positions, so reading
stops once that sum is strictly below the score of the last document wanted; equal scores are
never cut off. Tasks carry their best documents from shard to shard, so later shards stop sooner.

Null texts have no terms. Rows with equal ``item_id`` are one item with the terms of all of
them; rows with equal ``doc_id`` are ranked each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from normspark.llm.texts import slices
from normspark.operators.partitioning import materialize

RESULTS = 50
# Text of items searched at a time; more items are searched block by block.
BLOCK_CHARS = 4_000_000
# Documents in a shard, and documents times terms of one item, which bounds the lookup table.
SHARD_DOCUMENTS = 65_536
SHARD_CELLS = 32_000_000
# Groups in which an item's candidates are ranked before they meet.
GROUPS = 64
NO_ID = np.iinfo("i8").min

_terms = bytes(b if b >= 128 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_terms).split()


def item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """``item_id`` and the set of its terms, in blocks of bounded size."""
    block, held = [], 0
    texts = items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), "\n"))
    for item, text in texts.toLocalIterator():
        block.append((item, {*terms_of(text)}))
        held += len(text)
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any term: ``n_terms``, and the numbers and counts of its terms in ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        numbers = known.value
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words = terms_of(text)
                    if words:
                        counts = Counter(words)
                        found = list(counts.keys() & numbers.keys())
                        rows.append((doc_id, len(words), [numbers[w] for w in found], [counts[w] for w in found]))
                types = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())
                columns = zip(*rows) if rows else ([],) * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names = ["doc_id", "n_terms", "terms", "counts"]
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>")


def weights(holders: np.ndarray, documents: int) -> np.ndarray:
    """1000 times the logarithm of how rare each term is, rounded down; ``holders`` is the number of documents with it."""
    return np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], "i8")


class Shard:
    """Impact lists of some documents.

    A term that makes up ``count`` of a document's terms adds
    ``weight * (10**9 * count // (1000 * count + 20 * m))``, where ``m`` is 50 plus half of
    the document's length in hundredths of the mean length.
    """

    def __init__(self, rows: pa.Table, weight: np.ndarray, documents: int, total: int):
        self.ids = rows.column("doc_id").fill_null(NO_ID).to_numpy()
        m = 50 + 50 * rows.column("n_terms").to_numpy() * documents // max(total, 1)
        lists = rows.column("terms").combine_chunks()
        doc = np.repeat(np.arange(len(self.ids)), lists.value_lengths().to_numpy())
        term = lists.flatten().to_numpy()
        count = rows.column("counts").combine_chunks().flatten().to_numpy().astype("i8")
        impact = weight[term] * (10**9 * count // (1000 * count + 20 * m[doc]))
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.start = np.searchsorted(term[order], np.arange(len(weight) + 1))

    def best(self, terms: list[int], wanted: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``scores`` and ``ids``, the best ``wanted`` documents so far, with those of this shard among them."""
        spans = [(self.start[t], self.start[t + 1]) for t in terms]
        spans = [(a, b) for a, b in spans if b > a and self.impact[a] > 0]
        # For direct access: where each document stands in each list, and how many positions are seen.
        place = np.full((len(spans), len(self.ids)), -1, "i4")
        for row, (a, b) in zip(place, spans):
            row[self.doc[a:b]] = np.arange(b - a)
        seen = [np.zeros(b - a + 1, bool) for a, b in spans]
        position = [0] * len(spans)
        met = np.zeros(len(self.ids), bool)
        depth, step = 0, wanted
        while spans:
            read = np.unique(np.concatenate([self.doc[a + depth : min(a + depth + step, b)] for a, b in spans]))
            new = read[~met[read]]
            met[new] = True
            score, bound = np.zeros(len(new), "i8"), 0
            for i, (a, b) in enumerate(spans):
                at = place[i, new]
                held = at >= 0
                at = at[held]
                score[held] += self.impact[a + at]
                seen[i][at] = True
                position[i] += int(np.argmin(seen[i][position[i] :]))
                bound += int(self.impact[a + position[i] - 1]) if position[i] < b - a else 0
            scores, ids = _top(np.concatenate([scores, score]), np.concatenate([ids, self.ids[new]]), wanted)
            if bound < (scores[-1] if len(scores) == wanted else 1):
                break
            depth, step = depth + step, step * 2
        return scores, ids


def _top(scores: np.ndarray, ids: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:wanted]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def _shard_rows(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            part = batch.slice(at, most)
            if size + part.num_rows > most:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(part)
            size += part.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _candidates(docs: DataFrame, block: list[tuple], item_type, wanted: int) -> DataFrame:
    """For each item of ``block``, the best documents of every task."""
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*(terms for _, terms in block))))}
    counted = materialize(term_counts(docs, vocabulary))
    documents, total = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), "i8")  # one number per term of the block
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    items = [(item, [vocabulary[w] for w in terms]) for item, terms in block]
    longest = max(len(terms) for _, terms in items)
    most = max(1, min(SHARD_DOCUMENTS, SHARD_CELLS // max(longest, 1)))
    search = docs.sparkSession.sparkContext.broadcast((items, weights(holders, documents)))
    arrow_type = to_arrow_type(item_type)

    def run(batches):
        items, weight = search.value
        found = [(np.zeros(0, "i8"), np.zeros(0, "i8"))] * len(items)
        for rows in _shard_rows(batches, most):
            shard = Shard(rows, weight, documents, total)
            found = [shard.best(terms, wanted, *held) for (_, terms), held in zip(items, found)]
        owner = np.repeat(np.arange(len(items)), [len(s) for s, _ in found])
        scores, ids = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        names = pa.array([item for item, _ in items], arrow_type)
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(owner)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=["item_id", "doc_id", "score"]
        )

    return counted.mapInArrow(run, f"item_id {item_type.simpleString()}, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, wanted: int = RESULTS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``wanted`` highest-scoring documents for each item.

    Only documents with a score above 0 are ranked; equal scores by ascending ``doc_id``.
    """
    item_type = items.schema["item_id"].dataType
    found = docs.sparkSession.createDataFrame([], f"item_id {item_type.simpleString()}, doc_id bigint, score bigint")
    for block in item_blocks(items):
        found = found.unionByName(_candidates(docs, block, item_type, wanted))
    order = [F.desc("score"), "doc_id"]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)).alias("group")
    grouped = found.select("*", group)
    rank = F.row_number().over(Window.partitionBy("item_id", "group").orderBy(*order))
    fewer = grouped.withColumn("rank", rank).where(F.col("rank") <= wanted)
    ranked = fewer.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= wanted).select("item_id", "rank", "doc_id", "score")
