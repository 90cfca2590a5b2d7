"""Near-duplicate documents: a Jaccard join on five-word shingles by MinHash prefixes.

Every text becomes a set of hashed shingles. Texts with equal sets form one class, so
copies, however many, are compared once. Each class has several MinHash signatures, whose
prefixes all have the longest length at which a pair of the wanted similarity shares one with
the target recall. Classes that share a prefix form groups, within which the exact similarity
of every pair of sets decides.

Words are runs of characters other than ASCII white space, as written. A text of one to
four words has one shingle, the whole. Null, empty and blank texts have none; they are
alike to no other text, each keeping its own row and group.
"""

from __future__ import annotations

from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normspark.llm.components import connected_components
from normspark.llm.texts import slices
from normspark.operators.partitioning import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 24
MAX_DEPTH = 10
RECALL = 0.999
# Classes, and bytes of their texts, in a block; larger groups are compared block against block.
BLOCK = 1000
BLOCK_BYTES = 4_000_000


def prefix_depth(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES) -> int:
    """The longest prefix at which a pair of this similarity meets in some tree with the target recall."""
    for depth in range(MAX_DEPTH, 1, -1):
        if 1 - (1 - similarity**depth) ** trees >= recall:
            return depth
    return 1


def shingles(text: str | None) -> np.ndarray:
    """The distinct hashed shingles of a text, sorted."""
    words = (text or "").encode().split()
    if not words:
        return np.zeros(0, "u8")
    hashes = np.fromiter(map(crc32, words), "u4", len(words)).astype("u8")
    hashes ^= np.fromiter(map(len, words), "u8", len(words)) << np.uint64(32)
    width = min(SHINGLE_WORDS, len(words))
    mixed = np.zeros(len(words) - width + 1, "u8")
    for i in range(width):
        mixed = mix(mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(words) - width + 1 + i])
    return np.unique(mixed)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole number (a multiply-and-shift finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(1).integers(1, 1 << 32, n, "u8").astype("u4") | np.uint32(1)


def prefixes(found: np.ndarray, depth: int) -> np.ndarray:
    """One number per tree, equal for two sets when the prefixes of their signatures match."""
    low = (found >> np.uint64(16)).astype("u4")
    least = np.array([(low * f).min() for f in _factors(TREES * depth)], "u4").reshape(TREES, depth)
    keys = np.arange(1, TREES + 1, dtype="u8")
    for i in range(depth):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, i])
    return keys


def sketches(docs: DataFrame, depth: int) -> DataFrame:
    """``doc_id``, the class of its shingle set (null without shingles), the prefix keys and the text's ``bytes``."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, 1):
                classes, keys = [], []
                sizes = pc.fill_null(pc.binary_length(part.column(1)), 0).cast(pa.int64())
                for text in part.column(1).to_pylist():
                    found = shingles(text)
                    classes.append(set_number(found) if len(found) else None)
                    keys.append(prefixes(found, depth).view("i8") if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(classes, pa.int64()), pa.array(keys, pa.list_(pa.int64())), sizes],
                    names=["doc_id", "class", "keys", "bytes"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, class bigint, keys array<bigint>, bytes bigint")


def set_number(found: np.ndarray) -> int:
    """A 64-bit number for a shingle set."""
    with np.errstate(over="ignore"):
        total = mix(found + np.uint64(len(found))).sum(dtype="u8")
    return int(np.array([total]).view("i8")[0])


def meeting_groups(classes: DataFrame) -> DataFrame:
    """``class`` and ``family`` of the classes that share a prefix with another one.

    Each prefix links its classes to the smallest of them; linked classes form a family.
    """
    rows = classes.select("class", F.explode("keys").alias("key"))
    met = rows.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    edges = rows.join(met, "key").select(F.col("class").alias("a"), F.col("least").alias("b"))
    return connected_components(edges).select(F.col("node").alias("class"), F.col("component").alias("family"))


def compare(sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pairs (i, j), i from ``left`` and j from ``right``, i < j, whose sets are similar enough.

    The shingles of ``right`` form an inverted index. Each set of ``left`` adds up its
    overlaps with all of them at once.
    """
    if not len(left) or not len(right):
        return np.zeros((0, 2), "i8")
    flat = np.concatenate([sets[j] for j in right])
    owner = np.repeat(np.arange(len(right)), [len(sets[j]) for j in right])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    out = []
    for i in left:
        start, end = np.searchsorted(flat, sets[i], "left"), np.searchsorted(flat, sets[i], "right")
        counts = end - start
        at = np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owner[at], minlength=len(right))
        alike = shared >= SIMILARITY * (sizes[i] + sizes[right] - shared) - 1e-9
        js = right[alike & (right > i)]
        out.append(np.stack([np.full(len(js), i), js], axis=1))
    return np.concatenate(out)


def verified_links(texts: DataFrame) -> DataFrame:
    """Exact comparison of the classes of each ``family`` that share a ``pair`` of blocks.

    Rows hold ``class``, ``copies``, ``text`` and ``half``: 0 and 1 for the blocks of a pair,
    2 where a block is compared with itself. A text of another class (of a repeated
    ``doc_id``) is skipped.
    Returns for every class its number of similar documents found there (``links``) and its
    smallest similar class (``least``). Similar pairs are counted, not listed.
    """

    def run(rows: pa.Table) -> pa.Table:
        sets = [shingles(t) for t in rows.column("text").to_pylist()]
        first_of = {c: i for i, c in reversed(list(enumerate(rows.column("class").to_pylist()))) if set_number(sets[i]) == c}
        rows, sets = rows.take(sorted(first_of.values())), [sets[i] for i in sorted(first_of.values())]
        sizes = np.array([len(s) for s in sets])
        half, copies = rows.column("half").to_numpy(), rows.column("copies").to_numpy()
        classes = rows.column("class").to_numpy()
        place = np.arange(len(sets))
        if (half < 2).any():
            # Two blocks: only pairs across them, in either order.
            first, second = place[half == 0], place[half == 1]
            pairs = np.concatenate([compare(sets, sizes, first, second), compare(sets, sizes, second, first)])
        else:
            pairs = compare(sets, sizes, place, place)
        links, least = np.zeros(len(sets), "i8"), classes.copy()
        np.add.at(links, pairs[:, 0], copies[pairs[:, 1]])
        np.add.at(links, pairs[:, 1], copies[pairs[:, 0]])
        root = spanning_roots(pairs, len(sets))
        np.minimum.at(least, root, classes)  # the smallest class of each component, kept at its root
        return pa.table({"class": classes, "links": links, "least": least[root]})

    return texts.groupBy("family", "pair").applyInArrow(run, "class bigint, links bigint, least bigint")


def spanning_roots(pairs: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places, one place of the component that ``pairs`` put it in."""
    parent = np.arange(n)
    while len(pairs):
        a, b = parent[pairs[:, 0]], parent[pairs[:, 1]]
        apart = a != b
        if not apart.any():
            break
        pairs = pairs[apart]
        np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's ``group_id`` and ``n_links``, plus ``class_id``.

    ``class_id`` is the smallest ``doc_id`` with the same shingles, ``group_id`` the smallest
    one linked directly or through others. ``n_links`` counts the other documents whose
    similarity is high enough, copies included. Repeated rows count as copies. A class whose
    documents all lack a ``doc_id`` is not compared with others.
    """
    seen = materialize(sketches(docs, prefix_depth()))
    classes = materialize(
        seen.where("class is not null").groupBy("class").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("class_id"), F.min("keys").alias("keys"), F.max("bytes").alias("bytes")
        )
    )
    families = materialize(meeting_groups(classes))
    # One text stands for each class that has to be compared.
    chosen = families.join(classes.select("class", "copies", "class_id", "bytes"), "class").where("class_id is not null")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("bytes") / BLOCK_BYTES)).cast("int")
    sizes = chosen.groupBy("family").agg(F.greatest(blocks, F.lit(1)).alias("blocks"))
    block = F.pmod(F.xxhash64("class"), F.col("blocks"))
    chosen = chosen.join(sizes, "family").withColumn("block", block.cast("int"))
    texts = docs.select(F.col("doc_id").alias("class_id"), "text").join(chosen, "class_id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    spread = texts.select("family", "class", "copies", "text", "block", other).select(
        "family",
        "class",
        "copies",
        "text",
        F.struct(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")).alias("pair"),
        F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("half"),
    )
    found = materialize(verified_links(spread))
    linked = connected_components(found.select(F.col("class").alias("a"), F.col("least").alias("b")))
    group = linked.join(classes.select(F.col("class").alias("node"), "class_id"), "node")
    named = group.withColumnRenamed("node", "class").join(
        group.groupBy("component").agg(F.min("class_id").alias("group_id")), "component"
    )
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    result = classes.select("class", "copies", "class_id").join(named.select("class", "group_id"), "class", "left")
    result = result.join(links, "class", "left").select(
        "class",
        "class_id",
        F.coalesce("group_id", "class_id").alias("group_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    # Stored first, so that Spark can split the join where one class has very many copies.
    return seen.select("doc_id", "class").join(materialize(result), "class", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that name their group: one of each group of near-duplicates stays.

    Repeated rows (equal ``doc_id`` and text) stay once. Where different texts share a
    ``doc_id`` they stay if any of them leads its group, so that no group loses all its texts.
    """
    groups = near_duplicates(docs).groupBy("doc_id").agg(
        F.bool_and(F.col("doc_id") != F.col("group_id")).alias("gone"), F.count("*").alias("rows")
    )
    apart = materialize(groups.where("gone or rows > 1"))
    single = docs.join(apart.select("doc_id"), "doc_id", "left_anti")
    repeated = apart.where("not gone").select("doc_id")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
