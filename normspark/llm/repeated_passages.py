"""Removes every byte inside a passage of 200 bytes that also starts anywhere else in the corpus.

The work is that of a suffix array built over a difference cover, without the parts that
passages of a fixed length don't need. ``COVER`` holds residues such that any two positions
of any two texts have an offset below ``PERIOD`` at which both fall on the cover.

1. Positions on the cover are sampled. Each gets a name for the bytes that follow it, and
   equal names are found by sorting. If two passages are equal, they hold equal samples at
   one such offset, so positions without a repeated sample within reach are settled.
2. All positions left are named by their whole passage, and sorted in the same way. A
   passage is repeated if the neighbour in that order is equal.

Texts are dealt into blocks of about ``BLOCK_BYTES``. A block sends each of its names once,
cut into ranges, and gets back which of them other blocks hold too. A name that fills the
corpus therefore counts once per block. Ranges hold about as many names as a block sends;
no more rows are sent than there are names.

Names have 96 bits, of which 32 cover the second half alone, so that unrelated passages are
told apart in a corpus of any size. Null and empty texts lose nothing. Rows that repeat a
text count as other places, whatever their ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normspark.operators.partitioning import freed_shuffles, materialize

PASSAGE_BYTES = 200
# A perfect difference set: each difference modulo PERIOD occurs.
PERIOD = 57
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
BLOCK_BYTES = 4_000_000
# Passages are sent and compared in this many turns, so that less has to lie on disk at once.
TURNS = 3

FACTOR = 0x9E3779B97F4A7C15
MARKS = "block bigint, range bigint, marks binary"


@cache
def _symbols() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 64, 256, "u8")


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to 2**bits of FACTOR and of its inverse modulo 2**64."""
    out = []
    for base in (FACTOR, pow(FACTOR, -1, 1 << 64)):
        row = np.full((1 << bits) + 1, base, "u8")
        row[0] = 1
        out.append(np.cumprod(row, dtype="u8"))
    return out[0], out[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Names:
    """Distinct names in order (``whole``, then ``half``), with each place's name and the number of its places."""

    def __init__(self, whole: np.ndarray, half: np.ndarray):
        order = np.argsort(whole)
        new = np.ones(len(order), bool)
        new[1:] = np.diff(whole[order]) != 0
        if np.any((np.diff(half[order]) != 0) & ~new[1:]):
            order = np.lexsort((half, whole))
            new[1:] = (np.diff(whole[order]) != 0) | (np.diff(half[order]) != 0)
        self.whole, self.half = whole[order[new]], half[order[new]]
        self.of_place = np.empty(len(order), "i8")
        self.of_place[order] = np.cumsum(new) - 1
        self.places = np.bincount(self.of_place, minlength=len(self.whole))

    def repeated(self, marks: np.ndarray) -> np.ndarray:
        """Per place: whether its name has another place here or, by ``marks``, elsewhere."""
        return ((self.places > 1) | marks)[self.of_place]


class Block:
    """The texts of a block end to end, with sums from which any stretch can be named."""

    def __init__(self, texts: list[bytes], length: int):
        self.length = length
        self.sizes = np.array([len(t) for t in texts], "i8")
        self.ends = np.cumsum(self.sizes)
        data = np.frombuffer(b"".join(texts), "u1")
        self.powers, inverse = _powers(max(20, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, "u8")
        np.cumsum(_symbols()[data] * inverse[: len(data)], out=self.sums[1:])

    def _hash(self, at: np.ndarray, size: int) -> np.ndarray:
        return _mixed((self.sums[at + size] - self.sums[at]) * self.powers[at])

    def names(self, at: np.ndarray, size: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> Names:
        """The names of ``size`` bytes from each place; with ``wanted``, only those that it picks by their first part."""
        whole = self._hash(at, size)
        if wanted:
            picked = wanted(whole)
            at, whole = at[picked], whole[picked]
        return Names(whole, (self._hash(at + size // 2, size - size // 2) >> np.uint64(32)).astype("u4"))

    def samples(self) -> np.ndarray:
        """Places on the cover, counted from the start of each text, that can lie in a passage."""
        on_cover = np.zeros(PERIOD, bool)
        on_cover[list(COVER)] = True
        place = np.arange(len(self.sums) - 1) - np.repeat(self.ends - self.sizes, self.sizes)
        left = np.repeat(self.sizes, self.sizes) - place
        return np.flatnonzero(on_cover[place % PERIOD] & (left >= self.sample_size))

    @property
    def sample_size(self) -> int:
        """What a passage holds behind any offset below PERIOD."""
        return self.length - PERIOD + 1

    def within(self, starts: np.ndarray, before: int, after: int) -> np.ndarray:
        """Per byte: whether it is at most ``before`` bytes in front of a start, or under ``after`` behind it."""
        size = len(self.sums)
        opened = np.bincount(np.maximum(starts - before, 0), minlength=size)
        closed = np.bincount(np.minimum(starts + after, size - 1), minlength=size)
        return np.cumsum((opened - closed)[:-1]) > 0

    def open_places(self, repeated: np.ndarray) -> np.ndarray:
        """Starts of passages with a repeated sample within reach."""
        left = np.repeat(self.ends, self.sizes) - np.arange(len(self.sums) - 1)
        return np.flatnonzero(self.within(repeated, PERIOD - 1, 1) & (left >= self.length))


def _ranges(whole: np.ndarray, bits: int) -> np.ndarray:
    """Which of 2**bits ranges each name falls into."""
    return (whole >> np.uint64(63 - bits) >> np.uint64(1)).astype("i8")


def _sent(block: int, names: Names, bits: int) -> pa.Table:
    """The block's names cut into 2**bits ranges, without empty ones."""
    ranges = _ranges(names.whole, bits)
    cuts = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1))
    now = list(zip(cuts, cuts[1:]))
    pieces = [names.whole[a:b].tobytes() + names.half[a:b].tobytes() for a, b in now]
    return pa.table(
        {
            "block": np.full(len(pieces), block),
            "range": pa.array([ranges[a] for a, _ in now], pa.int64()),
            "names": pa.array(pieces, pa.binary()),
        }
    )


def _found_elsewhere(rows: pa.Table) -> pa.Table:
    """For one range: which names of each block others have sent too, as bits in the order sent."""
    pieces = rows.column("names").to_pylist()
    counts = [len(p) // 12 for p in pieces]
    whole = np.concatenate([np.frombuffer(p, "u8", n) for p, n in zip(pieces, counts)])
    half = np.concatenate([np.frombuffer(p, "u4", n, 8 * n) for p, n in zip(pieces, counts)])
    repeated = np.split(Names(whole, half).repeated(np.False_), np.cumsum(counts)[:-1])
    marks = pa.array([np.packbits(r).tobytes() for r in repeated], pa.binary())
    return pa.table({"block": rows.column("block"), "range": rows.column("range"), "marks": marks})


def _marks(rows: pa.Table, names: Names, bits: int) -> np.ndarray:
    """The bits that came back for a block's names, in the order of the names."""
    ranges = _ranges(names.whole, bits)
    numbers, counts = np.unique(ranges, return_counts=True)
    came = dict(zip(rows.column("range").to_pylist(), rows.column("marks").to_pylist()))
    parts = [np.unpackbits(np.frombuffer(came[r], "u1"), count=n) for r, n in zip(numbers.tolist(), counts.tolist())]
    return np.concatenate([*parts, np.zeros(0, "u1")]) == 1


def without_repeats(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``doc_id``, the bytes ``kept`` of each text, and the stretches ``removed`` (``start``, ``end``) in order.

    ``length`` is the shortest passage in bytes, at least twice ``PERIOD``. What is kept may
    begin or end inside a character.
    """
    if length < 2 * PERIOD:
        raise ValueError(f"passages need at least {2 * PERIOD} bytes")
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / BLOCK_BYTES))
    bits = (blocks - 1).bit_length()
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks))
    texts = docs.select(block.alias("block"), "doc_id", F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text"))

    def sampled(rows: pa.Table) -> tuple[Block, np.ndarray, Names]:
        held = Block(rows.column("text").to_pylist(), length)
        at = held.samples()
        return held, at, held.names(at, held.sample_size)

    def narrowed(rows: pa.Table, marks: pa.Table, wanted=None) -> tuple[Block, np.ndarray, Names]:
        held, at, names = sampled(rows)
        at = held.open_places(at[names.repeated(_marks(marks, names, bits))])
        return held, at, held.names(at, length, wanted)

    def send_samples(key, rows):
        return _sent(key[0].as_py(), sampled(rows)[2], bits)

    def send_passages(turn):
        # Names of other turns are neither sorted nor sent.
        now = lambda whole: _ranges(whole, bits) % TURNS == turn
        return lambda key, rows, marks: _sent(key[0].as_py(), narrowed(rows, marks, now)[2], bits)

    def cut(rows: pa.Table, marks: pa.Table) -> pa.Table:
        first = marks.column("passages").to_numpy()
        held, at, names = narrowed(rows, marks.filter(~first))
        gone = held.within(at[names.repeated(_marks(marks.filter(first), names, bits))], 0, length)
        kept, removed = [], []
        for text, end in zip(rows.column("text").to_pylist(), held.ends.tolist()):
            inside = gone[end - len(text) : end]
            edges = np.flatnonzero(np.diff(inside.view("i1"), prepend=0, append=0)).reshape(-1, 2)
            kept.append(np.frombuffer(text, "u1")[~inside].tobytes() if len(edges) else text)
            removed.append([{"start": a, "end": b} for a, b in edges.tolist()])
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": rows.column("doc_id"), "kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, spans)})

    sent = "block bigint, range bigint, names binary"
    meet = lambda names: materialize(names.groupBy("range").applyInArrow(_found_elsewhere, MARKS))
    with freed_shuffles(spark):
        samples = meet(texts.groupBy("block").applyInArrow(send_samples, sent))
        both = samples.withColumn("passages", F.lit(False))
        for turn in range(TURNS):
            narrow = texts.groupBy("block").cogroup(samples.groupBy("block")).applyInArrow(send_passages(turn), sent)
            both = both.unionByName(meet(narrow).withColumn("passages", F.lit(True)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, kept binary, removed array<struct<start: bigint, end: bigint>>"
    return texts.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(cut, schema)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes and stretches removed, and SHA-256 of the bytes that stay."""
    lengths = F.transform("removed", lambda s: s["end"] - s["start"])
    n_removed = F.aggregate(lengths, F.lit(0).cast("bigint"), lambda total, n: total + n)
    return without_repeats(docs).select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
