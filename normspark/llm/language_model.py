"""Quality by perplexity under an interpolated modified Kneser-Ney model of words.

The model is trained on trusted text and scores every document. It has no largest size:
n-grams are dealt by their last word but one, those counted and those looked up alike. All
that agree in it meet in one task, which needs no other counts but those of single words.
No machine holds the whole model. Nor does the disk: a share of the n-grams is counted and
looked up at a time, and only each document's sums stay.

One in ``HELD_OUT`` trusted documents is kept out of training. A model knows the n-grams of
its own training texts, so only the others show how well it predicts good text. A document
is kept unless its perplexity lies well above that of nearly all held-out documents of its
language. Null, empty and very short texts have no perplexity and are kept.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache, partial, reduce
from itertools import chain
from operator import xor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normspark.llm.texts import slices
from normspark.operators.partitioning import freed_shuffles, materialize
from normspark.session import run_dir

ORDER = 3
MIN_CHARS = 40
HELD_OUT = 10
QUANTILE = 0.99
# A document may exceed the quantile of its language by this factor.
SLACK = 1.15
# Characters of scripts written without spaces count as words: Thai, Lao, Burmese, Khmer, Chinese, Japanese.
UNSPACED = "฀-໿က-႟ក-៿⺀-鿿豈-﫿"
# What a word is; ``characters`` tells the same apart by kind, for many texts at once.
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+|[^\w\s]")
# Bytes of text numbered at once: few enough for a processor's cache.
PIECE = 1 << 17
# N-grams gathered in a task before they are added up and passed on.
GATHERED = 1 << 18
# N-grams are worked through in shares, so that only one share's are on disk at a time:
# one for so many bytes of text, but no more than ``SHARES``, since each reads all texts.
SHARE_BYTES = 50_000_000
SHARES = 4
# Bytes of a share's text that one task works on, as far as there are shuffle partitions.
PART_BYTES = 10_000_000
# So many of the most frequent words are known to every task; those that end in others are dealt once more, by that word.
FREQUENT = 1 << 18
# So many words with the most n-grams around them are weighed to make shares even.
MIDDLE = 1000
# Stands for a word that has no rank among them; ranks take three bytes.
UNRANKED = (1 << 24) - 1
NONE = np.zeros(0, "i8")
# Odd factors: one tells a word's characters apart by their place, one spreads what differs over all bits.
PLACE, SPREAD = 0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15
# The words' numbers are turned by so many bits each and joined into the n-gram's number.
TURNS = tuple(64 * i // ORDER for i in range(1, ORDER + 1))
PARTS = tuple(f"w{i}" for i in range(ORDER))
# Lines of numbers that go to one task together: compressed, column by column.
PACKED = "part int, asked boolean, size int, lines binary"


@cache
def characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its kind (0: white space, 1: part of a word, 2: a word by itself) and a random number."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    kinds = np.full(len(every), 2, "u1")
    for pattern, kind in ((rf"[^\S{UNSPACED}]+", 0), (rf"[^\W{UNSPACED}]+", 1)):
        for found in re.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    return kinds, np.random.default_rng(0).integers(1 << 64, size=len(every), dtype="u8")


@lru_cache(4)
def powers(base: int, bits: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(1 << bits, base, "u8"))


def numbered(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words, ``ORDER - 1`` zeros standing before each text, and where each text's begin."""
    kinds, codes = characters()
    points = np.frombuffer("\n".join([t or "" for t in texts] + [""]).encode("utf-32-le"), "<u4")
    kind, bits = kinds[points], len(points).bit_length()
    inside = kind == 1
    joined = inside[1:] & inside[:-1]
    word = kind > 0
    first, last = word.copy(), word
    first[1:] &= ~joined
    last[:-1] &= ~joined
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.zeros(len(points) + 1, "u8")
    np.cumsum(codes[points] * powers(PLACE, bits)[: len(points)], out=sums[1:])
    numbers = (sums[last + 1] - sums[first]) * powers(pow(PLACE, -1, 1 << 64), bits)[first]
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(SPREAD)
    starts = np.cumsum([0] + [len(t or "") + 1 for t in texts])
    starts = np.searchsorted(first, starts)
    padded = np.zeros(len(numbers) + (ORDER - 1) * len(texts), "i8")
    padded[np.arange(len(numbers)) + (ORDER - 1) * np.repeat(np.arange(1, len(texts) + 1), np.diff(starts))] = numbers.view("i8")
    return padded, starts + (ORDER - 1) * np.arange(len(starts))


def share_of(words: np.ndarray, shares: int, shift: int) -> np.ndarray:
    return (words.view("u8") >> np.uint64(shift)) % np.uint64(shares)


def even_shift(words: np.ndarray, sizes: np.ndarray, shares: int) -> int:
    """The bits by which to deal ``words``, so that the largest share is as small as can be."""
    return min(range(48), key=lambda shift: np.bincount(share_of(words, shares, shift).astype("i8"), sizes).max(initial=0))


def ngrams(*texts: str | None, share: tuple[int, int, int] | None = None) -> np.ndarray:
    """A line for each word: the numbers of those before it, 0 standing before a text's start, its own, and its text's place.

    Only lines of one ``share`` (its place, how many there are and by which bits of numbers they are dealt), if given.
    It depends on the last word but one.
    """
    numbers, starts = numbered(texts)
    wanted = np.ones(len(numbers), "?")
    wanted[(starts[:-1, None] + np.arange(ORDER - 1)).ravel()] = False
    if share is not None:
        wanted[1:] &= share_of(numbers[:-1], *share[1:]) == share[0]
    at = np.flatnonzero(wanted)
    return np.stack([*(numbers[at - i] for i in reversed(range(ORDER))), np.searchsorted(starts, at, "right") - 1]).T


def mixed(columns: np.ndarray, first: int = 0, last: int = ORDER) -> np.ndarray:
    """One number for the words from ``first`` up to ``last`` of each n-gram; for all words, that of ``mixed_columns``."""
    words = ((columns[i].view("u8"), TURNS[i]) for i in range(first, last))
    return reduce(xor, (w << np.uint64(by % 64) | w >> np.uint64(64 - by) for w, by in words)).view("i8")


def mixed_columns() -> Column:
    turned = (F.shiftleft(c, by % 64).bitwiseOR(F.shiftrightunsigned(c, 64 - by)) for c, by in zip(PARTS, TURNS))
    return reduce(Column.bitwiseXOR, turned)


def pieces(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """A few rows at a time, by the length of the texts in ``column``."""
    for batch in batches:
        yield from slices(batch, column, PIECE)


def gathered(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Columns of numbers, joined until they have ``GATHERED`` lines."""
    held, size = [], 0
    for columns in chunks:
        held.append(columns)
        size += columns.shape[1]
        if size >= GATHERED:
            yield np.concatenate(held, 1)
            held, size = [], 0
    if size:
        yield np.concatenate(held, 1)


class Table:
    """The value of each of many sorted numbers, which are spread evenly, as those of words and n-grams are.

    Numbers that agree in their first bits are few, and are passed one by one.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        bits = len(keys).bit_length() + 1
        self.shift, self.half, self.default = 64 - bits, 1 << bits - 1, default
        sizes = np.bincount((keys >> self.shift) + self.half, minlength=1 << bits)
        self.starts = (np.cumsum(sizes) - sizes).astype(np.min_scalar_type(len(keys)))
        self.keys, self.values = np.append(keys, np.iinfo("i8").max), np.append(values, default)

    def __getitem__(self, asked: np.ndarray) -> np.ndarray:
        at = self.starts[(asked >> self.shift) + self.half].astype("i8")
        behind = np.flatnonzero(self.keys[at] < asked)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < asked[behind]]
        return np.where(self.keys[at] == asked, self.values[at], self.default)


def ranks(frequent: np.ndarray) -> Table:
    """The place of each word in ``frequent``."""
    order = np.argsort(frequent)
    return Table(frequent[order], order, UNRANKED)


def squeezed(columns: np.ndarray, ranked: Table) -> bytes:
    """N-grams and one more number, which often repeats: frequent words by rank, byte by byte, so that they compress well."""
    words, last = columns[:ORDER], columns[ORDER]
    rank = ranked[words.ravel()].reshape(words.shape)
    low = rank.astype("<u4").view("u1").reshape(*words.shape, 4)[..., :3].transpose(0, 2, 1)
    new = np.diff(last, prepend=~last[:1]) != 0
    parts = np.array([len(last)]), low, np.packbits(new), words[rank == UNRANKED], last[new]
    return b"".join(p.tobytes() for p in parts)


def restored(lines: pa.Buffer, frequent: np.ndarray) -> np.ndarray:
    """The columns that ``squeezed`` was given."""
    size = int(np.frombuffer(lines, "i8", 1)[0])
    low = np.frombuffer(lines, "u1", 3 * ORDER * size, 8).reshape(ORDER, 3, size)
    rank = low[:, 0] | low[:, 1].astype("i4") << 8 | low[:, 2].astype("i4") << 16
    at = 8 + low.size
    new = np.unpackbits(np.frombuffer(lines, "u1", -(-size // 8), at), count=size)
    rest = np.frombuffer(lines, "i8", offset=at + -(-size // 8))
    unranked = rank == UNRANKED
    columns, n = np.empty((ORDER + 1, size), "i8"), np.count_nonzero(unranked)
    columns[:ORDER] = np.append(frequent, 0)[np.minimum(rank, len(frequent))]
    columns[:ORDER][unranked] = rest[:n]
    columns[ORDER] = rest[n:][np.cumsum(new, dtype="i8") - 1]
    return columns


def packed(columns: np.ndarray, by: int, parts: int, asked: bool, pack: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> pa.RecordBatch:
    """The lines dealt into ``parts`` by the numbers in column ``by``."""
    part = (columns[by].view("u8") * np.uint64(SPREAD) >> np.uint64(33)) % np.uint64(parts)
    part = part.astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1, dtype=part.dtype))
    columns, filled, codec = columns[:, order], np.flatnonzero(np.diff(ends)), pa.Codec("zstd", 1)
    sizes, lines = [], []
    for i in filled:
        held = pack(columns[:, ends[i] : ends[i + 1]])
        sizes.append(len(held))
        lines.append(codec.compress(held, asbytes=True))
    arrays = [pa.array(filled, pa.int32()), pa.array([asked] * len(filled), pa.bool_()), pa.array(sizes, pa.int32()), pa.array(lines, pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, names=["part", "asked", "size", "lines"])


def unpacked(batches: Iterable[pa.RecordBatch], unpack: Callable[[pa.Buffer], np.ndarray]) -> Iterator[tuple[bool, np.ndarray]]:
    """For each row of ``packed``, whether it is ``asked``, and its columns."""
    codec = pa.Codec("zstd")
    for batch in batches:
        for asked, size, lines in zip(*(batch.column(name) for name in ("asked", "size", "lines"))):
            yield asked.as_py(), unpack(codec.decompress(lines.as_buffer(), size.as_py()))


def plain(width: int) -> Callable[[pa.Buffer], np.ndarray]:
    return lambda lines: np.frombuffer(lines, "i8").reshape(width, -1)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """The n-grams of the column ``text``: their words ``w0``, ``w1``, ... and count ``n``, to be added up over rows."""

    def run(batches):
        for columns in gathered(ngrams(*p.column(0).to_pylist()).T for p in pieces(batches, 0)):
            _, first, n = np.unique(mixed(columns), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(c[first]) for c in columns[:ORDER]), pa.array(n)], names=[*PARTS, "n"])

    return texts.select("text").mapInArrow(run, ", ".join(f"{c} bigint" for c in (*PARTS, "n")))


def dealt(rows: DataFrame, parts: int, frequent: np.ndarray, asked: bool = False) -> DataFrame:
    """N-grams, followed by one more number, as ``packed`` by their last word but one."""

    def run(batches):
        pack = partial(squeezed, ranked=ranks(frequent))
        for columns in gathered(np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) for b in batches if b.num_rows):
            yield packed(columns, ORDER - 2, parts, asked, pack)

    return rows.mapInArrow(run, PACKED)


def dealt_texts(texts: DataFrame, parts: int, share: tuple[int, int, int], frequent: np.ndarray) -> DataFrame:
    """The n-grams of a share in each text with the text's number ``doc``, as ``dealt`` gives them."""

    def lines(piece):
        columns = ngrams(*piece.column(1).to_pylist(), share=share).T
        columns[ORDER] = piece.column(0).to_numpy()[columns[ORDER]]
        return columns

    def run(batches):
        pack = partial(squeezed, ranked=ranks(frequent))
        for columns in gathered(map(lines, pieces(batches, 1))):
            yield packed(columns, ORDER - 2, parts, True, pack)

    return texts.select("doc", "text").mapInArrow(run, PACKED)


def dealt_counts(texts: DataFrame, parts: int, share: tuple[int, int, int], frequent: np.ndarray) -> DataFrame:
    """The n-grams of a share in all texts, each with the count 1, as ``dealt`` gives them."""

    def lines(piece):
        columns = ngrams(*piece.column(0).to_pylist(), share=share).T
        columns[ORDER] = 1
        return columns

    def run(batches):
        pack = partial(squeezed, ranked=ranks(frequent))
        for columns in gathered(map(lines, pieces(batches, 0))):
            yield packed(columns, ORDER - 2, parts, False, pack)

    return texts.select("text").mapInArrow(run, PACKED)


def distinct(columns: np.ndarray, first: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams without the words before ``first``, once each, by their numbers; the last column is added up."""
    keys = mixed(columns, first)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    n = np.add.reduceat(columns[ORDER][order], starts) if len(starts) else 0
    columns = columns[:, order[starts]]
    columns[ORDER] = n
    return keys[starts], columns


def orders(chunks: Iterable[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """From the longest n-grams down to pairs: the order, each n-gram's number, its words and its count.

    Lower orders use continuation counts: after how many different words an n-gram occurs.
    Repeats are added up on the way, so that memory holds little more than the different n-grams.
    """
    held, size, least = [np.zeros((ORDER + 1, 0), "i8")], 0, 0
    for columns in chunks:
        held.append(columns)
        size += columns.shape[1]
        if size > 2 * least + GATHERED:
            # Only one copy is kept while it is sorted.
            held = [np.concatenate(held, 1)]
            held = [distinct(held.pop())[1]]
            size = least = held[0].shape[1]
    columns = np.concatenate(held, 1)
    held.clear()
    for order in range(ORDER, 1, -1):
        keys, columns = distinct(columns, ORDER - order)
        yield order, keys, columns
        columns[ORDER] = 1


class Lowest(NamedTuple):
    """What all shares of a model have in common: ``discounts`` by order, and each last word's probability ``p``.

    The most ``frequent`` words are held with theirs, the most probable first, and the words in the ``middle``
    of most n-grams with how many these are.
    """

    discounts: dict[int, tuple[float, ...]]
    words: DataFrame
    unseen: float
    frequent: tuple[np.ndarray, np.ndarray]
    middle: tuple[np.ndarray, np.ndarray]


def discounts(found: list[int]) -> tuple[float, ...]:
    """What is taken off counts of 1, 2 and more, given how many n-grams occur once, twice, three and four times."""
    n = [max(i or 0, 1) for i in found]
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) for i in (1, 2, 3))


def lowest_order(shares: Iterable[DataFrame], parts: int) -> Lowest:
    """Counts of counts and the model of single words, from the n-gram counts of every share, ``dealt`` without frequent words.

    N-grams that agree in their last word but one are in one share.
    """

    def run(batches):
        found = []
        for order, _, columns in orders(c for _, c in unpacked(batches, partial(restored, frequent=NONE))):
            n = columns[ORDER]
            found.append((order, np.arange(1, 5), np.bincount(n[n < 5], minlength=5)[1:]))
            if order == ORDER:
                middle, n = np.unique(columns[ORDER - 2], return_counts=True)
                most = np.argsort(-n)[:MIDDLE]
                found.append((0, middle[most], n[most]))
        found.append((1, *np.unique(columns[ORDER - 1], return_counts=True)))
        for order, values, n in found:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), order, "i4")), pa.array(values), pa.array(n)], names=["order", "value", "n"])

    folder, spark = None, None
    for counts in shares:
        spark = counts.sparkSession
        folder = folder or run_dir(spark, "words")
        found = counts.repartitionById(parts, "part").mapInArrow(run, "order int, value bigint, n bigint")
        found.groupBy("order", "value").agg(F.sum("n").alias("n")).write.mode("append").parquet(folder)
    found = materialize(spark.read.parquet(folder).groupBy("order", "value").agg(F.sum("n").alias("n")))
    of = {(r.order, r.value): r.n for r in found.where("order > 1").collect()}
    words = found.where("order = 1")
    row = words.agg(F.sum("n").alias("n"), F.count("*").alias("words"), *(F.count_if(F.col("n") == i).alias(f"of{i}") for i in range(1, 5))).first()
    of |= {(1, i): row[f"of{i}"] for i in range(1, 5)}
    cuts = {order: discounts([of.get((order, i)) for i in range(1, 5)]) for order in range(1, ORDER + 1)}
    once, twice, total = row["of1"], row["of2"], row["n"] or 1
    freed = np.dot(cuts[1], (once, twice, row["words"] - once - twice)) if row["words"] else 1
    # One more word stands for all that were never seen.
    unseen = float(freed / total / (row["words"] + 1))
    cut = F.when(F.col("n") == 1, cuts[1][0]).when(F.col("n") == 2, cuts[1][1]).otherwise(cuts[1][2])
    words = words.select(F.col("value").alias("word"), ((F.col("n") - cut) / total + unseen).alias("p"))
    frequent = words.orderBy(F.desc("p"), "word").limit(FREQUENT).toArrow()
    middle = found.where("order = 0").orderBy(F.desc("n"), "value").limit(MIDDLE).toArrow()
    held = [tuple(c.to_numpy() for c in table.columns[-2:]) for table in (frequent, middle)]
    return Lowest(cuts, words, unseen, *held)


def log_probabilities(asked: DataFrame, counts: DataFrame, lowest: Lowest, parts: int, folder: str) -> DataFrame:
    """For each ``doc``, the last number of the n-grams in ``asked``: the sum ``log_p`` over them and how many they are, ``n``.

    An n-gram's probability is that of its last word after the others. Each order passes the mass of
    its discounts on to the order below; the lowest passes it to all words alike. Rows of a ``doc``
    are to be added up. What is written to ``folder`` takes the place of what was there.
    """
    cuts = {order: np.array(c) for order, c in lowest.discounts.items()}
    (frequent, frequent_p), unseen = lowest.frequent, lowest.unseen

    def model(trained):
        """For each order the n-grams with their own share of the probability, the contexts with what they pass on."""
        for order, keys, columns in orders(trained):
            n = columns[ORDER]
            contexts, place = np.unique(mixed(columns, ORDER - order, ORDER - 1), return_inverse=True)
            cut = cuts[order][np.minimum(n, 3) - 1]
            total = np.bincount(place, n, len(contexts))
            passed = np.bincount(place, cut, len(contexts)) / total
            yield order, Table(keys, (n - cut) / total[place], 0.0), Table(contexts, passed, 1.0)

    def run(batches):
        rows, first = unpacked(batches, partial(restored, frequent=frequent)), []

        def trained():
            for is_asked, columns in rows:
                if is_asked:
                    first.append(columns)
                    return
                yield columns

        levels, order = list(model(trained())), np.argsort(frequent)
        words = Table(frequent[order], frequent_p[order], -1.0)
        for columns in gathered(chain(first, (c for _, c in rows))):
            own, rest = np.zeros(columns.shape[1]), np.ones(columns.shape[1])
            for order, held, passed in levels:
                own += rest * held[mixed(columns, ORDER - order)]
                rest *= passed[mixed(columns, ORDER - order, ORDER - 1)]
            below = words[columns[ORDER - 1]]
            rare = below < 0
            yield packed(np.stack([*columns[ORDER - 1 :, rare], own[rare].view("i8"), rest[rare].view("i8")]), 0, parts, True)
            yield summed(columns[ORDER, ~rare], np.log((own + rest * below)[~rare]))

    def summed(docs, log_p):
        """Sums over neighbours of the same ``doc``."""
        starts = np.flatnonzero(np.diff(docs, prepend=~docs[:1]))
        sums = np.add.reduceat(log_p, starts) if len(starts) else log_p
        return packed(np.stack([docs[starts], sums.view("i8"), np.diff(starts, append=len(docs))]), 0, parts, False)

    def single(batches):
        for columns in gathered(np.stack([c.to_numpy().view("i8") for c in b.columns]) for b in batches if b.num_rows):
            yield packed(columns, 0, parts, False)

    def end(batches):
        """The same for last words that are not frequent, which follow the words of their part."""
        known, p = [np.zeros((2, 0), "i8")], None
        for is_asked, columns in unpacked(batches, plain(2)):
            if not is_asked:
                known.append(columns)
                continue
            if p is None:
                word, value = np.concatenate(known, 1)
                order = np.argsort(word)
                p = Table(word[order], value[order].view("f8"), unseen)
            word, doc, own, rest = columns.reshape(4, -1)
            order = np.argsort(doc)
            yield summed(doc[order], np.log(own.view("f8") + rest.view("f8") * p[word])[order])

    def add(batches):
        for docs, log_p, n in gathered(c for _, c in unpacked(batches, plain(3))):
            docs, place = np.unique(docs, return_inverse=True)
            sums = np.bincount(place, log_p.view("f8")), np.bincount(place, n).astype("i8")
            yield pa.RecordBatch.from_arrays([pa.array(docs), *map(pa.array, sums)], names=["doc", "log_p", "n"])

    def meet(known, asked):
        """A task reads what is known before what is asked."""
        return known.unionByName(asked).repartitionById(parts, "part").sortWithinPartitions("asked")

    meet(counts, asked).mapInArrow(run, PACKED).write.mode("overwrite").parquet(folder)
    scored = asked.sparkSession.read.schema(PACKED).parquet(folder)
    rare = meet(lowest.words.mapInArrow(single, PACKED), scored.where("asked")).mapInArrow(end, PACKED)
    sums = scored.where("not asked").unionByName(rare).repartitionById(parts, "part")
    return sums.mapInArrow(add, "doc bigint, log_p double, n bigint")


def kneser_ney(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """The probability ``p`` of the last word of every n-gram in ``asked`` after the others, given all ``counts``."""
    number = mixed_columns().alias("doc")
    lowest = lowest_order([dealt(counts, 1, NONE)], 1)
    lines, counts = dealt(asked.select(*PARTS, number), 1, lowest.frequent[0], True), dealt(counts, 1, lowest.frequent[0])
    found = log_probabilities(lines, counts, lowest, 1, run_dir(asked.sparkSession, "asked"))
    p = found.groupBy("doc").agg(F.exp(F.sum("log_p") / F.sum("n")).alias("p"))
    return asked.withColumn("doc", number).join(p, "doc").drop("doc")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents labelled good and not toxic."""
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return good.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def perplexities(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``lang``, ``perplexity``, its language's ``threshold`` and the verdict ``kept``.

    A language without held-out trusted documents has no threshold, and keeps all.
    """
    trusted = trusted_ids(labels)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    training = trusted.where(~held_out)
    # Rows that agree in id and text share their number, and so their perplexity.
    numbered = docs.select("doc_id", "lang", "text", F.xxhash64("doc_id", "text").alias("doc"))
    long = numbered.where(F.octet_length("text") >= MIN_CHARS)

    spark = docs.sparkSession
    folder = run_dir(spark, "perplexity")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shares = min(SHARES, 1 + size // SHARE_BYTES)
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size // n_shares // PART_BYTES)
    with freed_shuffles(spark):
        # Both sides grow with the documents, so they are dealt by id, once.
        trained = docs.select("doc_id", "text").join(training.hint("shuffle_hash"), "doc_id", "left_semi").select("text")
        trained.write.option("compression", "zstd").parquet(f"{folder}/trained")
        trained = spark.read.parquet(f"{folder}/trained")
        # Trusted texts alone need fewer shares.
        n_trained = -(-n_shares * (trained.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // max(size, 1))
        lowest = lowest_order((dealt_counts(trained, parts, (i, n_trained, 32), NONE) for i in range(n_trained)), parts)
        shift = even_shift(*lowest.middle, n_shares)
        for share in ((i, n_shares, shift) for i in range(n_shares)):
            asked, counts = (deal(t, parts, share, lowest.frequent[0]) for deal, t in ((dealt_texts, long), (dealt_counts, trained)))
            sums = log_probabilities(asked, counts, lowest, parts, f"{folder}/scored")
            sums.write.mode("append").parquet(f"{folder}/sums")
        by_text = spark.read.parquet(f"{folder}/sums").groupBy("doc").agg(F.exp(-F.sum("log_p") / F.sum("n")).alias("perplexity"))
        scored = materialize(numbered.drop("text").join(by_text, "doc", "left").drop("doc"))

    usual = scored.join(trusted.where(held_out), "doc_id", "left_semi").groupBy("lang")
    limits = usual.agg((SLACK * F.percentile_approx("perplexity", F.lit(QUANTILE), F.lit(10000))).alias("threshold"))
    joined = scored.join(limits.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")), "left")
    return joined.select(
        "doc_id", "lang", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept")
    )
