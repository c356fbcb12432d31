"""Document quality by attention-based multiple-instance learning.

Only whole documents carry labels, while junk may fill just a part of one. A
document is therefore a bag of passages. Each is encoded from how often one
kind of character follows another, which pairs of letters it has (hashed) and how
often a word repeats the one before, which needs no dictionary and works in any
language. Labels seldom cover every kind of junk, so the network also learns from
good texts whose letters were replaced at random. A gated attention network learns from document labels alone which
passages decide, and the attention-weighted mean of a document's passages
gives its score. The small network is fitted with numpy on a bounded sample;
scoring reads every passage of every document inside the tasks.

Null or empty texts are one empty passage and get a score like any other.
Repeated rows get equal scores. Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reelrank.llm.words import SPACES, find_words, text_bytes

PASSAGE_BYTES = 512
# Labelled documents that the network is fitted on, at most.
SAMPLE_DOCUMENTS = 4000
ACCEPT_SCORE = 0.7
# Bytes of text that are expanded into arrays at a time; a longer text is expanded alone.
PART_BYTES = 1 << 20

# Kinds of characters; what stands in none of them is a byte of a non-ASCII character.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".?!", b",;:'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"]
_KIND = np.full(256, len(_KINDS) + 1, np.int64)
_KIND[:128] = len(_KINDS)  # control characters
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _i
_N = len(_KINDS) + 2
# Buckets that pairs of letters are hashed into; bytes of non-ASCII letters count as letters.
PAIR_BUCKETS = 96
_LETTER = np.array([32 + (b | 32) if chr(b).isalpha() or b >= 128 else 0 for b in range(256)], np.int64)
FEATURES = _N * _N + PAIR_BUCKETS + 2
# One in so many good texts is learned from a second time as junk, with random letters.
SCRAMBLED = 3


def slices(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The columns' texts in order, in slices of about :data:`PART_BYTES`."""
    for texts in columns:
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // PART_BYTES)) + 1 if len(texts) else []
        for lo, hi in zip([0, *cuts], [*cuts, len(texts)]):
            if hi > lo:
                yield texts.slice(lo, hi - lo)


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and per text the index of its first; one more index at the end."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    part = data[offsets[0] : offsets[-1]]
    text = np.repeat(np.arange(len(sizes)), sizes)
    passage = first[text] + (np.arange(len(part)) - (offsets[:-1] - offsets[0])[text]) // PASSAGE_BYTES
    kind = _KIND[part]
    pairs = np.bincount(passage[1:] * _N * _N + kind[:-1] * _N + kind[1:], minlength=first[-1] * _N * _N).reshape(first[-1], -1)
    length = np.bincount(passage, minlength=first[-1])
    one, other = _LETTER[part[:-1]], _LETTER[part[1:]]
    inside = (one > 0) & (other > 0)
    bucket = (one[inside] * 40503 + other[inside] * 9973) % 65521 % PAIR_BUCKETS
    letters = np.bincount(passage[1:][inside] * PAIR_BUCKETS + bucket, minlength=first[-1] * PAIR_BUCKETS).reshape(first[-1], -1)
    shares = np.sqrt(np.column_stack([pairs, letters]) / np.maximum(1, length)[:, None])
    words, _, begins = find_words(texts, SPACES)
    again = begins[1:][words[1:] == words[:-1]] - offsets[0]  # words that repeat the one before
    repeats = np.bincount(passage[again], minlength=first[-1]) * 8 / PASSAGE_BYTES
    return np.column_stack([shares, length / PASSAGE_BYTES, repeats]).astype(np.float32), first


def scrambled(texts: pa.Array, rng: np.random.Generator) -> pa.Array:
    """The texts with every small letter replaced by a random one."""
    data, offsets = text_bytes(texts)
    data = data.copy()
    small = (data >= ord("a")) & (data <= ord("z"))
    data[small] = rng.integers(ord("a"), ord("z") + 1, small.sum())
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and output layer."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    fitted: bool = True

    @classmethod
    def random(cls, width: int = 24, seed: int = 7) -> AttentionModel:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        return cls(draw(FEATURES + 1, width), draw(width, width), draw(width, width), draw(width, 1), draw(width + 1, 1))

    def weights(self) -> list[np.ndarray]:
        return [self.encoder, self.content, self.gate, self.attention, self.output]

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One score per document from its passages' features."""
        if not self.fitted:
            return np.full(len(first) - 1, 0.5)
        return self._forward(x, first)[-1][:, 0]

    def _forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        h = np.tanh(x @ self.encoder[:-1] + self.encoder[-1])
        t, g = np.tanh(h @ self.content), _sigmoid(h @ self.gate)
        e = np.exp((t * g) @ self.attention)  # bounded, as both factors are
        doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
        a = e / np.add.reduceat(e, first[:-1])[doc]
        z = np.add.reduceat(a * h, first[:-1])
        return doc, h, t, g, a, z, _sigmoid(z @ self.output[:-1] + self.output[-1])

    def gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Derivatives of the weighted cross-entropy for each array of :meth:`weights`."""
        doc, h, t, g, a, z, y = self._forward(x, first)
        dy = (weight * (y[:, 0] - labels) / weight.sum())[:, None].astype(np.float32)
        dz = (dy @ self.output[:-1].T)[doc]
        da = (h * dz).sum(axis=1, keepdims=True)
        de = a * (da - np.add.reduceat(a * da, first[:-1])[doc])
        dgated = de @ self.attention.T
        dt, dg = dgated * g * (1 - t * t), dgated * t * g * (1 - g)
        dh = (a * dz + dt @ self.content.T + dg @ self.gate.T) * (1 - h * h)
        return [
            np.vstack([x.T @ dh, dh.sum(axis=0)]),
            h.T @ dt,
            h.T @ dg,
            (t * g).T @ de,
            np.vstack([z.T @ dy, dy.sum(axis=0)]),
        ]


def fit(x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
    """Full-batch Adam with both classes weighted alike."""
    model = AttentionModel.random()
    share = labels.mean()
    weight = np.where(labels == 1, 0.5 / max(share, 1e-6), 0.5 / max(1 - share, 1e-6)) if 0 < share < 1 else np.ones(len(labels))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
    for step in range(1, steps + 1):
        for w, d, (m, v) in zip(model.weights(), model.gradients(x, first, labels, weight), moments):
            d = d + decay * w
            m += 0.1 * (d - m)
            v += 0.001 * (d * d - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a fixed quarter by id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> AttentionModel:
    """A model of ``labels.quality`` (0 or 1) from at most ``sample`` labelled documents outside the held-out quarter."""
    known = labels.where(labels["quality"].isin(0, 1) & labels["doc_id"].isNotNull() & ~held_out(labels["doc_id"]))
    known = known.select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    texts = docs.select(docs["doc_id"], docs["text"]).join(F.broadcast(known), "doc_id")  # at most ``sample`` rows
    rows = texts.orderBy(F.xxhash64("doc_id", "text"), "doc_id").limit(sample).select("quality", "text").toArrow()
    if not rows.num_rows:
        model = AttentionModel.random()
        model.fitted = False
        return model
    good = rows.filter(pc.equal(rows["quality"], 1))["text"]
    good = good.take(np.arange(0, len(good), SCRAMBLED))
    junk = [scrambled(chunk, np.random.default_rng(7)) for chunk in good.chunks]
    parts = [passages(t) for t in slices(rows["text"].chunks + junk)]
    first = np.cumsum(np.concatenate([[0], *(np.diff(f) for _, f in parts)]))
    return fit(np.concatenate([x for x, _ in parts]), first, np.concatenate([rows["quality"].to_numpy(), np.zeros(len(good))]).astype(float))


def score_documents(docs: DataFrame, model: AttentionModel, column: str = "score", at_least: float = 0.0) -> DataFrame:
    """``docs`` with a score from 0 to 1 added; rows below ``at_least`` go."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices([batch["text"]]):
                part = batch.slice(at, len(texts))
                at += len(texts)
                scores = model.score(*passages(texts))
                out = pa.RecordBatch.from_arrays([*part.columns, pa.array(scores.astype(float))], [*part.schema.names, column])
                yield out.filter(pa.array(scores >= at_least)) if at_least else out

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def drop_low_quality(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT_SCORE) -> DataFrame:
    """``docs`` that score ``accept`` or more, columns unchanged."""
    name = "score"
    while name in docs.columns:
        name += "_"
    return score_documents(docs, train(docs, labels), name, at_least=accept).drop(name)
