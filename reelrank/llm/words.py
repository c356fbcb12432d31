"""Words of a whole Arrow text column as arrays of 64-bit hashes.

Splitting and hashing run as numpy operations over the column's bytes, a block
at a time, so tasks pay no Python call per word. Words are maximal runs of
bytes outside a separator set; all separators are ASCII, so UTF-8 characters
are never cut. A-Z count as a-z. Equal words always have equal hashes;
different words share one with a probability of about 2^-60.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
# Every ASCII character that is neither a digit nor a letter.
NON_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

# Bytes handled at a time; bounds the working memory of a task to some MB.
BLOCK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15  # odd, so powers of it have inverses modulo 2^64


def word_list(text: Column) -> Column:
    """A text's words between white space, as written; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache
def _byte_values(separators: bytes) -> np.ndarray:
    """A random-looking value for each byte, letters folded; zero for separators."""
    folded = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64)
    values = mix((folded + np.uint64(1)) * np.uint64(_BASE)) | np.uint64(1)
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base, np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's offsets in them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in order, and per text the index of its first word.

    The second array has one more entry than there are texts, so text ``i``
    owns the hashes from ``first[i]`` to ``first[i + 1]``.
    """
    hashes, first, _ = find_words(texts, separators)
    return hashes, first


def find_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`hash_words`, and each word's first byte in :func:`text_bytes`."""
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int64)
    data, offsets = text_bytes(texts)
    values = _byte_values(separators)
    at, end = int(offsets[0]), int(offsets[-1])
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    while at < end:
        stop = min(at + BLOCK_BYTES, end)
        while stop < end and values[data[stop]]:  # no word is cut
            gap = np.flatnonzero(values[data[stop : stop + 4096]] == 0)
            stop = min(stop + (int(gap[0]) if len(gap) else 4096), end)
        block = values[data[at:stop]]
        inside = block != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        lo, hi = np.searchsorted(offsets, [at, stop])
        edges = offsets[lo:hi] - at
        first[edges] = inside[edges]
        begin = np.flatnonzero(first)
        if len(begin):
            size = max(BLOCK_BYTES, 1 << (len(block) - 1).bit_length()) if len(block) > 1 else BLOCK_BYTES
            sums = np.add.reduceat(block * _powers(size, _BASE)[: len(block)], begin)
            starts.append(begin + at)
            hashes.append(mix(sums * _powers(size, pow(_BASE, -1, 1 << 64))[begin]))
        at = stop
    begins = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(begins, offsets), begins


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; the last positions have none."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mix(out)
