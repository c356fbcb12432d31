"""Byte-level BPE encoding and decoding of whole texts.

Token ids equal those of the ``tokenizers`` library for the same file, special
tokens in the text included. A text splits at the vocabulary's word pattern
and each piece is merged on its own; the time for a piece grows faster than
its length, so one unbroken run of a million letters would hold up its task.
Such long pieces are encoded as a tree: the piece is cut into halves until
they are short, these are encoded in parallel, and neighbours are joined
bottom-up. At a join, a growing window of tokens around the cut is encoded
anew until its first and last tokens equal those of the two sides. A sequence
of tokens is a text's encoding exactly if every two neighbours are the
encoding of their own text, so an agreed join is exact.

Null counts as an empty text, which has no tokens. Repeated rows are encoded
each; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

VOCABULARY = "byte_bpe_50k.json"
# The word pattern of byte-level BPE: contractions, letters, numbers, other characters, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces beyond so many characters are encoded as a tree with leaves of at most that length.
LEAF_CHARS = 512

_PIECE = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


class Codec:
    """Encodes and decodes with one vocabulary; ``source`` is the JSON text of a ``tokenizers`` file."""

    def __init__(self, source: str, leaf_chars: int = LEAF_CHARS):
        spec = json.loads(source)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][m] for m in merged]
        if order != sorted(order):
            raise ValueError("token ids must follow the order of the merges")
        self.leaf_chars = leaf_chars
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._ranks = ranks
        self._gap = re.compile(rf"\s{{{leaf_chars}}}")
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    @cached_property
    def piece(self) -> tiktoken.Encoding:
        """Merges a text as a single piece; built only where a long piece turns up."""
        return tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=self._ranks, special_tokens={})

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        if not self._has_long_piece(text):
            return self.words.encode(text, allowed_special="all")
        ids: list[int] = []
        for part in self.special.split(text) if self.special else [text]:
            if self.special and self.special.fullmatch(part):
                ids += self.words.encode(part, allowed_special="all")
                continue
            for piece in _PIECE.findall(part):
                ids += self.piece.encode_ordinary(piece) if len(piece) <= self.leaf_chars else self.encode_long_piece(piece)
        return ids

    def encode_to_array(self, text: str | None) -> np.ndarray:
        """The ids of :meth:`encode` as 32-bit integers, in most cases without a Python object for each."""
        if not text or self._has_long_piece(text):
            return np.array(self.encode(text), np.int32)
        return self.words.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        return self.words.decode_bytes(ids).decode("utf-8", errors="replace")

    def _has_long_piece(self, text: str) -> bool:
        """Whether a piece may be long; white space only forms long pieces in long runs."""
        n = self.leaf_chars
        if len(text) <= n:
            return False
        # A stretch of n characters covers one of these windows whole, so most texts need no closer look.
        half = max(1, n // 2)
        windows = (text[at : at + half] for at in range(0, len(text) - half + 1, half))
        return any(" " not in w or w.isspace() for w in windows) and (max(map(len, text.split(" "))) >= n or self._gap.search(text) is not None)

    def encode_long_piece(self, piece: str) -> list[int]:
        """A piece without word boundaries, encoded as a tree of halves."""
        leaves = [piece]
        while len(leaves[0]) > self.leaf_chars or len(leaves[-1]) > self.leaf_chars:
            leaves = [half for x in leaves for half in (x[: len(x) // 2], x[len(x) // 2 :])]
        level = self.piece.encode_ordinary_batch(leaves, num_threads=2)
        while len(level) > 1:
            level = [self._join(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        return level[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        reach = 1
        while True:
            i, j = max(0, len(left) - reach), min(len(right), reach)
            while i and self._inside_character(left[i]):
                i -= 1
            while j < len(right) and self._inside_character(right[j]):
                j += 1
            window = self.piece.encode_ordinary(self.piece.decode_bytes(left[i:] + right[:j]).decode("utf-8"))
            if (i == 0 or window[0] == left[i]) and (j == len(right) or window[-1] == right[j - 1]):
                return left[:i] + window + right[j:]
            reach *= 2

    def _inside_character(self, token: int) -> bool:
        return self.piece.decode_single_token_bytes(token)[0] & 0xC0 == 0x80


@lru_cache(maxsize=2)
def _codec(source: str) -> Codec:
    return Codec(source)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default that of ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the column ``text`` replaced by its token ids, ``array<int>`` and never null.

    A column that is already called ``ids`` gives way.
    """
    docs = docs if ids == text else docs.drop(ids)
    kept = [f for f in docs.schema.fields if f.name != text]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                parts = [codec.encode_to_array(t.as_py()) for t in part[text]]
                offsets = pa.array(np.cumsum([0, *map(len, parts)], dtype=np.int32))
                tokens = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts)))
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in kept), tokens], [*(f.name for f in kept), ids])

    return docs.mapInArrow(encoded, StructType([*kept, StructField(ids, ArrayType(IntegerType()))]))


def decode(ids: Column, vocabulary: str) -> Column:
    """The text that an ``array<int>`` column of token ids stands for; null gives null."""

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        return pa.array([codec.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in ids], pa.string())

    return text(ids)


def id_bytes(ids: Column) -> Column:
    """Token ids as consecutive little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def packed(ids: pa.Array) -> pa.Array:
        return pa.array([x.values.to_numpy().astype("<u4").tobytes() if x.is_valid else None for x in ids], pa.binary())

    return packed(ids)
