"""Aligns the tokens of a byte-level BPE vocabulary (A) with those of a piece vocabulary (B).

Both encode a space and the text. Where a token of A and one of B end at the same byte, the
text is cut into groups; tokens that share a byte are linked. How often two ids are linked
in the whole corpus tells which ids mean the same.

All steps work on Arrow columns: lists of ids are flattened with the numbers of their
parents, running sums of token sizes within each parent give the ends, a hash join on parent
and end finds the common ones, and ``Table.group_by`` adds up links per task before Spark
does so for all.

A space behind a character other than white space always begins a new token in both
vocabularies. Texts are therefore cut there, and each distinct fragment of a batch is
encoded and aligned once. Null and empty texts, and texts whose tokens don't add up to the
text, have no tokens.
"""

from __future__ import annotations

import json
import re
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from normspark.llm.bpe import read_spec, token_bytes
from normspark.llm.texts import sha256_hex, slices
from normspark.operators.partitioning import materialize

# Text aligned at a time, in bytes.
SLICE_BYTES = 6_000_000
# Id pairs that a task holds before it passes their counts on, and that are broadcast at a time.
PAIRS_HELD = 4_000_000
# The split pattern of byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_AFTER_SPACE = [c + " " for c in map(chr, range(0x3001)) if c.isspace() or c == "\u180e"]
CUT = re.compile(r"(?<=[^\s\u180e]) (?!\Z)")
# Characters beyond these may count as letters in one version of Unicode only.
BEYOND_LATIN = re.compile("[^\x00-\u024f]")

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def fragments(text: str | None) -> list[str]:
    """The pieces of a space and ``text``, each without the space it begins with."""
    if not text:
        return []
    if " " in (text[0], text[-1]) or any(pair in text for pair in SPACE_AFTER_SPACE):
        return CUT.split(text)
    return text.split(" ")


class Vocabularies:
    """Encodes with both vocabularies: a tokenizer file's JSON text and a piece model's bytes."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        self.exact = Tokenizer.from_str(byte_spec)
        self.exact.encode_special_tokens = True
        self.exact.no_truncation()
        self.exact.no_padding()
        spec = json.loads(byte_spec)
        special = {t["id"] for t in spec.get("added_tokens", [])}
        a_bytes = token_bytes(self.exact)
        ranks = {t: i for i, t in enumerate(a_bytes) if i not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        if any(b" " in t.lstrip(b" ") for t in b_bytes):
            raise ValueError("a piece holds a space behind another character; texts can't be cut at spaces")
        self.bytes = (pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary()))
        self.numerals = pa.array([str(i) for i in range(max(len(a_bytes), len(b_bytes)))])

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of A and of B for a space and each text."""
        exact = [i for i, t in enumerate(texts) if BEYOND_LATIN.search(t)]
        a = [self.fast.encode_ordinary(" " + t) for t in texts]
        for i, ids in zip(exact, self.exact.encode_batch([" " + texts[i] for i in exact], add_special_tokens=False)):
            a[i] = ids.ids
        return a, self.pieces.encode(texts, num_threads=1)


class Alignment:
    """Aligned texts: ``counts`` per text, ``groups`` as text, and all links with the text they are from.

    ``links`` holds ``a * size + b`` for each linked pair of tokens, where ``size`` is B's
    number of ids. ``known`` is false for texts without tokens.
    """

    def __init__(self, vocabularies: Vocabularies, texts: pa.StringArray):
        both = [pa.array(ids, pa.list_(pa.int32())) for ids in vocabularies.encode(texts.to_pylist())]
        wanted = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        known = np.ones(len(texts), bool)
        for ids, size in zip(both, vocabularies.bytes):
            joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, size.take(ids.values)), b"")
            known &= pc.equal(joined, wanted).to_numpy(zero_copy_only=False)
        self.known = known
        sides = [_ends(ids, pc.binary_length(size), known, name) for ids, size, name in zip(both, vocabularies.bytes, "ab")]
        ends = sides[0].join(sides[1], ["text", "end"], join_type="full outer", use_threads=False)
        ends = ends.sort_by([("text", "ascending"), ("end", "ascending")]).combine_chunks()
        text = ends.column("text").to_numpy()
        has = [pc.is_valid(ends.column(c)).to_numpy() for c in "ab"]
        common = has[0] & has[1]
        per_text = lambda rows: np.bincount(text[rows], minlength=len(texts))
        self.counts = np.stack([per_text(has[0]), per_text(has[1]), per_text(common), np.bincount(text, minlength=len(texts))])
        # Every end closes the part that one token of A shares with one of B: the next to end on either side.
        a, b = (pc.fill_null_backward(ends.column(c)).to_numpy() for c in "ab")
        self.links, self.link_text = a.astype("i8") * len(vocabularies.bytes[1]) + b, text
        self.groups = _group_texts(vocabularies.numerals, text, (a, b), has, np.cumsum(common) - common, len(texts))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of one whole number per link."""
        sums = np.concatenate([[0], np.cumsum(values, dtype="i8")])
        ends = np.cumsum(self.counts[3])
        return sums[ends] - sums[ends - self.counts[3]]


def _ends(ids: pa.ListArray, sizes: pa.Array, known: np.ndarray, name: str) -> pa.Table:
    """A row per token of the known texts: its text, the byte it ends at, and its id as ``name``."""
    flat, text = pc.list_flatten(ids), pc.list_parent_indices(ids).to_numpy()
    sums = np.concatenate([[0], np.cumsum(sizes.take(flat).to_numpy(), dtype="i8")])
    before = sums[ids.offsets.to_numpy()[:-1]]
    return pa.table({"text": text, "end": sums[1:] - before[text], name: flat}).filter(pa.array(known[text]))


def _group_texts(numerals, text, tokens, has, group, n) -> pa.StringArray:
    """Per text its groups: ids of A, a bar, ids of B; ids apart by commas, groups by semicolons."""
    rows = [np.flatnonzero(h) for h in has]
    place = np.concatenate([2 * group[rows[0]], 2 * group[rows[1]] + 1])
    order = np.argsort(place, kind="stable")
    place, row = place[order], np.concatenate(rows)[order]
    ids = np.concatenate([tokens[0][rows[0]], tokens[1][rows[1]]])[order]
    # 0 comma, 1 bar, 2 semicolon, 3 nothing behind a text's last id.
    follows = np.full(len(row), 3)
    follows[:-1] = np.where(place[1:] == place[:-1], 0, np.where(place[1:] // 2 == place[:-1] // 2, 1, 2))
    follows[:-1][text[row[1:]] != text[row[:-1]]] = 3
    marks = pa.array([",", "|", ";", ""]).take(pa.array(follows))
    written = pc.binary_join_element_wise(numerals.take(pa.array(ids)), marks, "")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text[row], minlength=n))]).astype("i4")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), written), "")


class Documents:
    """A batch of texts as lists of distinct fragments, with the fragments' alignment."""

    def __init__(self, vocabularies: Vocabularies, texts: list[str | None]):
        lists = [fragments(t) for t in texts]
        self.sizes = np.fromiter(map(len, lists), "i8", len(lists))
        flat = pa.array(chain.from_iterable(lists), pa.string()).dictionary_encode()
        self.fragment = flat.indices.to_numpy()
        self.aligned = Alignment(vocabularies, flat.dictionary)
        self.known = self.sums(~self.aligned.known) == 0

    def sums(self, per_fragment: np.ndarray) -> np.ndarray:
        """Per text the sum over its fragments."""
        sums = np.concatenate([[0], np.cumsum(per_fragment[self.fragment], dtype="i8")])
        ends = np.cumsum(self.sizes)
        return sums[ends] - sums[ends - self.sizes]

    def link_counts(self) -> pa.Table:
        """How often each id pair is linked in the texts that have tokens."""
        used = self.fragment[np.repeat(self.known, self.sizes)]
        uses = np.bincount(used, minlength=len(self.aligned.known))
        return _added(pa.table({"pair": self.aligned.links, "count": uses[self.aligned.link_text]}))

    def group_digests(self) -> list[str]:
        written = self.aligned.groups.take(pa.array(self.fragment))
        offsets = pa.array(np.concatenate([[0], np.cumsum(self.sizes)]).astype("i4"))
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, written.cast(pa.binary())), b";")
        return [sha256_hex(g.as_py()) if k and n else "" for g, k, n in zip(joined, self.known, self.sizes)]


def _added(counts: pa.Table) -> pa.Table:
    added = counts.group_by("pair", use_threads=False).aggregate([("count", "sum")])
    return added.select(["pair", "count_sum"]).rename_columns(["pair", "count"]).filter(pc.greater(pc.field("count"), 0))


def _read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def link_counts(docs: DataFrame, byte_spec: str, piece_model: bytes) -> DataFrame:
    """``pair`` (A's id times B's number of ids, plus B's id) and how often the two are linked in all texts."""
    models = docs.sparkSession.sparkContext.broadcast((byte_spec, piece_model))

    def run(batches):
        vocabularies, held = Vocabularies(*models.value), None
        for batch in batches:
            for part in slices(batch, 0, SLICE_BYTES):
                counts = Documents(vocabularies, part.column(0).to_pylist()).link_counts()
                held = counts if held is None else _added(pa.concat_tables([held, counts]))
                if held.num_rows >= PAIRS_HELD:
                    yield from held.to_batches()
                    held = None
        if held is not None:
            yield from held.to_batches()

    parts = docs.select("text").mapInArrow(run, "pair bigint, count bigint")
    return parts.groupBy("pair").agg(F.sum("count").alias("count"))


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Per document: tokens, groups and links, the links that are best for their B id, and the sum of the links' counts.

    ``byte_tokenizer`` and ``piece_model`` are the paths of A's and B's files. A link is best
    if no other pair with the same B id is linked more often in the corpus. The counts are
    looked up ``PAIRS_HELD`` pairs at a time, each time in one more pass over the texts, so
    that what is broadcast doesn't grow. Repeated rows count each time.
    """
    models = read_spec(byte_tokenizer), _read_model(piece_model)
    spark = docs.sparkSession
    size = SentencePieceProcessor(model_proto=models[1]).get_piece_size()
    counts = materialize(link_counts(docs, *models))
    best = np.zeros(size, "i8")  # one number per B id
    for b, most in counts.groupBy(F.pmod("pair", F.lit(size)).alias("b")).agg(F.max("count")).collect():
        best[b] = most
    rounds = max(1, ceil(counts.count() / PAIRS_HELD))
    result = docs.select("doc_id", "text")
    for i in range(rounds):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(rounds)) == i).orderBy("pair").toArrow()
        table = spark.sparkContext.broadcast((part.column("pair").to_numpy(), part.column("count").to_numpy(), best, models))
        result = _looked_up(result, table, i == 0)
    return result.drop("text")


def _looked_up(docs: DataFrame, table, first: bool) -> DataFrame:
    """Adds the links whose pairs are in ``table`` to ``n_best`` and ``count_sum``; the first pass makes all columns."""
    names = [*COUNTS, "n_best", "count_sum"]
    kept = docs.select("doc_id", "text").schema
    for name in names:
        kept = kept.add(name, "long")
    kept = kept.add("groups_sha256", "string")

    def run(batches):
        pairs, counts, best, models = table.value
        vocabularies = Vocabularies(*models)
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                held = Documents(vocabularies, part.column(1).to_pylist())
                links = held.aligned.links
                place = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
                found = np.where(pairs[place] == links, counts[place], 0) if len(pairs) else np.zeros(len(links), "i8")
                is_best = (found > 0) & (found == best[links % len(best)])
                made = [held.sums(held.aligned.per_text(v)) * held.known for v in (is_best, found)]
                if first:
                    made = [*(held.sums(c) * held.known for c in held.aligned.counts), *made]
                    digests = pa.array(held.group_digests())
                else:
                    made = [*part.columns[2:6], *(old.to_numpy() + new for old, new in zip(part.columns[6:8], made))]
                    digests = part.column(8)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *map(pa.array, made), digests], names=kept.names)

    return docs.mapInArrow(run, kept)
