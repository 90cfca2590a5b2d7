"""Byte-level BPE encoding by certain cuts, and decoding.

A pair of bytes that no vocabulary token contains can never be merged, so wherever it
occurs in a text two tokens meet. Texts are cut at such pairs in front of white space and
between words and punctuation, where the tokenizer's own split pattern starts a new piece or
goes on as before. Each fragment is then encoded on
its own, mostly from a memo of fragments seen before, and the ids are concatenated. The
result equals encoding the whole text at once.

Null and empty texts have no tokens. Strings of special tokens inside a text become their
ids, as the tokenizer file declares them.
"""

from __future__ import annotations

import json
import re
from copy import copy
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from normspark.llm.texts import map_texts, sha256_hex

WHITE_SPACE = b" \t\n\r\x0b\x0c"
# A memo of this many fragments takes about 200 MB; it starts afresh when full.
MEMO_FRAGMENTS = 1_000_000
# The same for a task that keeps its memo to itself: 50 MB.
TASK_FRAGMENTS = 250_000
MEMO_FRAGMENT_BYTES = 40
# White space beyond ASCII, in UTF-8. How it splits depends on what follows.
WIDE_SPACE = [c.encode() for c in map(chr, range(0x80, 0x3001)) if c.isspace() or c == "\u180e"]
# ASCII punctuation without the apostrophe, which may open a contraction.
PUNCTUATION = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
# A word with at most one space before it is one piece of the split pattern.
WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for code points from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token, by id."""
    to_byte = {ord(c): b for b, c in byte_characters().items()}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    table = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, i in vocabulary.items():
        mapped = [to_byte.get(ord(c)) for c in token]
        table[i] = token.encode() if None in mapped else bytes(mapped)
    return table


def cut_pattern(tokens: list[bytes]) -> re.Pattern:
    """Matches the fragments of a text between certain cuts.

    Cuts lie in front of white space that follows another byte, and in front of punctuation
    that follows neither white space nor punctuation, if no token holds the pair of bytes.
    White space beyond ASCII, and bytes that some token joins to white space or punctuation,
    never end a fragment.
    """
    inside = {pair for t in tokens for pair in zip(t, t[1:])}
    marks = WHITE_SPACE + PUNCTUATION
    joined = bytes(sorted({a for a, b in inside if b in marks and a not in marks}))
    if any(b in WHITE_SPACE and a in PUNCTUATION for a, b in inside):
        raise ValueError("a token holds punctuation before white space; these cuts do not apply")
    space, mark, both = (re.escape(x) for x in (WHITE_SPACE, PUNCTUATION, marks))
    # Lookbehinds need one length each.
    ends = [b"|".join(c for c in WIDE_SPACE if len(c) == n) for n in (2, 3)] + [b"[" + re.escape(joined) + b"]"] * bool(joined)
    more = b"(?:(?:" + b"|".join(b"(?<=" + e + b")" for e in ends) + b")[" + both + b"]+[^" + both + b"]*)*"
    # Punctuation may go on with an apostrophe or a mark beyond ASCII: then there is no cut before white space.
    marked = b"[" + mark + b"]+(?:['\x80-\xff][^" + space + b"]*)?"
    return re.compile(b"[" + space + b"]*(?:[^" + both + b"]+" + more + b"|" + marked + b")|[" + space + b"]+")


class _Memo(dict):
    """Fragment to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, encode, limit: int = MEMO_FRAGMENTS):
        self.encode, self.limit = encode, limit

    def __missing__(self, fragment: bytes) -> bytes:
        ids = self.encode(fragment)
        if len(fragment) <= MEMO_FRAGMENT_BYTES:
            if len(self) >= self.limit:
                self.clear()
            self[fragment] = ids
        return ids


class Codec:
    """Encodes and decodes with a byte-level BPE tokenizer file, given as its JSON text."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        splits = (parts.get("pre_tokenizer") or {}).get("type") == "ByteLevel" and parts["pre_tokenizer"]["use_regex"]
        added = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        if not splits or parts["pre_tokenizer"]["add_prefix_space"] or parts.get("normalizer"):
            raise ValueError("certain cuts need a byte-level tokenizer without normalisation or added spaces")
        if any(t[k] for t in parts.get("added_tokens", []) for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("special tokens that depend on the text around them are not supported")
        self.special_ids = {t.encode(): pack("<I", i) for t, i in added.items()}
        self.special = re.compile(b"(" + b"|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True))) + b")")
        self.tokens = token_bytes(self.tokenizer)
        self.fragments = cut_pattern([t for i, t in enumerate(self.tokens) if self.tokenizer.id_to_token(i) not in added])
        self.characters = {b: c for b, c in byte_characters().items() if chr(b) != c}
        self.model = self.tokenizer.model
        self.memo = _Memo(self._encode_fragment)

    def afresh(self) -> Codec:
        """This codec with a smaller memo of its own, which is freed with it."""
        other = copy(self)
        other.memo = _Memo(self._encode_fragment, TASK_FRAGMENTS)
        return other

    def _encode_fragment(self, fragment: bytes) -> bytes:
        bare = fragment.removeprefix(b" ")
        if bare.isalpha() or WORD.fullmatch(fragment):
            word = bare.decode("latin-1")
            word = word if bare.isascii() else word.translate(self.characters)
            word = self.characters[0x20] + word if len(bare) < len(fragment) else word
            ids = [t.id for t in self.model.tokenize(word)]
        else:
            ids = self.tokenizer.encode(fragment.decode(), add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        data = text.encode()
        if self.special_ids and self.special.search(data):
            parts = self.special.split(data)
            return b"".join(self.special_ids[p] if i % 2 else self._encode_plain(p) for i, p in enumerate(parts))
        return self._encode_plain(data)

    def _encode_plain(self, data: bytes) -> bytes:
        return b"".join(map(self.memo.__getitem__, self.fragments.findall(data)))

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode`` returns them; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_codecs: dict[int, Codec] = {}


def codec_for(spec: str) -> Codec:
    """The worker's codec for a tokenizer file, kept with its memo for the tasks that follow."""
    key = hash(spec)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(spec)
    return _codecs[key]


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(df: DataFrame, tokenizer_path: str, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` columns with ``n_tokens`` and ``token_ids`` of each row's text."""
    spec = df.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))

    def make_row():
        codec = codec_for(spec.value).afresh()

        def row(text):
            ids = np.frombuffer(codec.encode(text), "<i4")
            return len(ids), ids

        return row

    return map_texts(df, make_row, "n_tokens bigint, token_ids array<int>", keys)


def decode_ids(df: DataFrame, tokenizer_path: str, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` columns with the ``text`` that each row's ``token_ids`` stand for."""
    spec = df.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))
    kept = df.select(*keys, "token_ids")
    schema = kept.select(*keys).schema.add("text", "string")

    def run(batches):
        codec = codec_for(spec.value)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], "<u4").tobytes()) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string())], names=[*keys, "text"]
            )

    return kept.mapInArrow(run, schema)


def encoding_digests(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: the number of tokens, and SHA-256 of its ids and of the text decoded from them."""
    spec = df.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))

    def make_row():
        codec = codec_for(spec.value).afresh()

        def row(text):
            ids = codec.encode(text)
            return len(ids) // 4, sha256_hex(ids), sha256_hex(codec.decode(ids).encode())

        return row

    return map_texts(df, make_row, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
