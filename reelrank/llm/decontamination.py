"""Benchmark text found in documents through a positional inverted index.

The index is a table in the shared folder, sharded by document: each row holds
one document's postings, ``(term, position)`` in term order, for the terms
that the benchmark uses. A posting is stored only where enough such terms
stand together to be part of a match, which loses no match and keeps the table
small. A search visits each window of a benchmark item's words from its rarest
term in the corpus on: it takes that term's positions, shifts them to where
the window would begin, and keeps those that the next rarer terms' shifted
lists hold as well. All of a document's postings lie in its own row, so lists
meet without a shuffle and a phrase that half the corpus repeats burdens no
single task.

Words are runs of digits, a-z (A-Z count as these) and non-ASCII characters.
Null or empty texts have none. Repeated rows are searched each. Items that
share an id count as one item; an item without an id marks words but is not
listed. Without any benchmark words nothing matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import row_key, without, written
from reelrank.llm.words import NON_ALPHANUMERIC, hash_words

WINDOW_WORDS = 10
# How far a word may stand from its place in a proximity match.
SLOP_WORDS = 1
# A benchmark travels to every task. One with more text than this is searched in parts of about this size.
PART_BYTES = 64 << 20

_INDEX = "doc_id long, row_key long, n_words long, terms array<long>, positions array<int>"
_FOUND = "doc_id long, row_key long, n_words long, hits array<struct<start:int,end:int>>, items array<string>, near_items array<string>"


@dataclass
class Windows:
    """A benchmark's windows: terms as indexes into ``vocabulary``, padded with -1 behind short ones."""

    items: list[str | None]
    vocabulary: np.ndarray  # sorted term hashes
    terms: np.ndarray  # (windows, words)
    item: np.ndarray  # index into items

    @property
    def lengths(self) -> np.ndarray:
        return (self.terms >= 0).sum(axis=1)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> Windows:
    """All runs of ``window`` words of each item (``item_id``, ``text``); a shorter item is one run."""
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").distinct().collect()
    words, first = hash_words(pa.array([r[1] for r in rows], pa.string()), NON_ALPHANUMERIC)
    vocabulary, numbers = np.unique(words, return_inverse=True)
    terms, item = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
    for i, (lo, hi) in enumerate(zip(first[:-1], first[1:])):
        if hi > lo:
            own = numbers[lo:hi]
            runs = np.lib.stride_tricks.sliding_window_view(own, window) if len(own) >= window else np.full((1, window), -1)
            if len(own) < window:
                runs[0, : len(own)] = own
            terms.append(runs)
            item.append(np.full(len(runs), i))
    return Windows([r[0] for r in rows], vocabulary, np.concatenate(terms), np.concatenate(item))


def _dense(member: np.ndarray, bounds: np.ndarray, span: int, least: int) -> np.ndarray:
    """Positions within some ``span`` words of one text, of which ``least`` are members."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    counts = np.concatenate([[0], np.cumsum(member)])
    start = np.arange(len(member))
    end = np.minimum(start + span, bounds[text + 1])
    good = counts[end] - counts[start] >= least
    change = np.zeros(len(member) + 1, np.int64)
    np.add.at(change, start[good], 1)
    np.add.at(change, end[good], -1)
    return np.cumsum(change[:-1]) > 0


def build_index(docs: DataFrame, windows: Windows, slop: int = SLOP_WORDS) -> DataFrame:
    """The positional index of ``docs`` over the benchmark's terms, written once."""
    vocabulary = windows.vocabulary
    likely = np.zeros(1 << 16, bool)
    likely[vocabulary & np.uint64(0xFFFF)] = True
    shortest = int(windows.lengths.min(initial=WINDOW_WORDS))
    least = shortest if not slop else int(min((len(set(w[w >= 0].tolist())) for w in windows.terms), default=1))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                words, first = hash_words(part["text"], NON_ALPHANUMERIC)
                maybe = np.flatnonzero(likely[words & np.uint64(0xFFFF)])
                term = np.searchsorted(vocabulary, words[maybe])
                known = vocabulary[np.minimum(term, len(vocabulary) - 1)] == words[maybe] if len(vocabulary) else maybe < 0
                maybe, term = maybe[known], term[known]
                member = np.zeros(len(words), bool)
                member[maybe] = True
                keep = _dense(member, first, shortest + 2 * slop, least)[maybe]
                maybe, term = maybe[keep], term[keep]
                text = np.searchsorted(first, maybe, side="right") - 1
                order = np.lexsort((maybe, term, text))
                offsets = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        part["row_key"],
                        pa.array(np.diff(first)),
                        pa.ListArray.from_arrays(offsets, pa.array(term[order].astype(np.int64))),
                        pa.ListArray.from_arrays(offsets, pa.array((maybe - first[text])[order].astype(np.int32))),
                    ],
                    ["doc_id", "row_key", "n_words", "terms", "positions"],
                )

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), row_key(docs).alias("row_key"), docs["text"].alias("text"))
    return written(rows.mapInArrow(postings, _INDEX), "positional-index")


def _matcher(windows: Windows, frequency: np.ndarray, slop: int) -> Callable:
    """Finds windows in postings; ``frequency`` holds the documents that have each term."""
    rank = np.where(windows.terms >= 0, np.append(frequency, 0)[windows.terms], np.iinfo(np.int64).max)
    places = np.argsort(rank, axis=1, kind="stable")  # each window's words from the rarest on
    terms = np.take_along_axis(windows.terms, places, axis=1)
    lengths = windows.lengths
    by_first = np.argsort(terms[:, 0], kind="stable")
    firsts = terms[by_first, 0]

    def match(keys: np.ndarray, room: int, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows and where they begin; ``keys`` are sorted values of term * room + place."""
        term, place = keys // room, keys % room
        lo, hi = np.searchsorted(firsts, term), np.searchsorted(firsts, term, side="right")
        n = hi - lo
        window = by_first[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lo, n)]
        begin = np.repeat(place, n) - places[window, 0]
        for k in range(1, terms.shape[1]):
            want = terms[window, k] * room + begin + places[window, k]
            at = np.searchsorted(keys, want - slack)
            there = keys[np.minimum(at, len(keys) - 1)] if len(keys) else want
            keep = (terms[window, k] < 0) | ((at < len(keys)) & (there <= want + slack))
            window, begin = window[keep], begin[keep]
        return window, begin

    def searched(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_words = batch["n_words"].to_numpy()
        gap = WINDOW_WORDS + terms.shape[1] + 2 * slop  # no match reaches from one document into the next
        base = np.concatenate([[0], np.cumsum(n_words + gap)]) + gap
        room = int(base[-1]) + gap
        size = np.diff(batch["terms"].offsets.to_numpy())
        place = batch["positions"].flatten().to_numpy() + np.repeat(base[:-1], size)
        keys = np.sort(batch["terms"].flatten().to_numpy() * room + place)

        def listed(window: np.ndarray, begin: np.ndarray) -> pa.Array:
            text = np.searchsorted(base, begin + slop, side="right") - 1
            found: list[set[str]] = [set() for _ in n_words]
            for t, i in set(zip(text.tolist(), windows.item[window].tolist())):
                if windows.items[i] is not None:
                    found[t].add(windows.items[i])
            return pa.array([sorted(x) for x in found], pa.list_(pa.string()))

        window, begin = match(keys, room, 0)
        change = np.zeros(room + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + lengths[window], -1)
        edges = np.diff(np.cumsum(change) > 0, prepend=False, append=False)
        start, end = np.flatnonzero(edges).reshape(-1, 2).T  # stretches of words inside matches, none across documents
        text = np.searchsorted(base, start, side="right") - 1
        stretches = pa.StructArray.from_arrays([pa.array((x - base[text]).astype(np.int32)) for x in (start, end)], ["start", "end"])
        hits = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(n_words) + 1)).astype(np.int32), stretches)
        near = match(keys, room, slop) if slop else (window, begin)
        return pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                batch["row_key"],
                batch["n_words"],
                hits,
                listed(window, begin),
                listed(*near),
            ],
            ["doc_id", "row_key", "n_words", "hits", "items", "near_items"],
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                yield searched(whole.slice(at, 1000))

    return search


def _search(docs: DataFrame, benchmark: DataFrame, window: int, slop: int) -> DataFrame:
    """What each row of ``docs`` holds of a benchmark that fits a task."""
    windows = benchmark_windows(benchmark, window)
    index = build_index(docs, windows, slop)
    counts = index.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count().collect()
    frequency = np.zeros(len(windows.vocabulary), np.int64)  # one number per term of the benchmark
    for term, n in counts:
        frequency[term] = n
    return index.mapInArrow(_matcher(windows, frequency, slop), _FOUND)


def _covered(stretches: Column) -> Column:
    """Words in at least one of the stretches."""
    start = F.struct(F.lit(0).alias("reached"), F.lit(0).cast("long").alias("n"))

    def step(state: Column, x: Column) -> Column:
        fresh = F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], state["reached"]))
        return F.struct(F.greatest(state["reached"], x["end"]).alias("reached"), (state["n"] + fresh).alias("n"))

    return F.aggregate(F.array_sort(stretches), start, step, lambda state: state["n"])


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = SLOP_WORDS, part_bytes: int = PART_BYTES
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the benchmark text it holds.

    ``n_hit`` counts the document's words inside an exact match of a window,
    ``items`` lists the items matched exactly, and ``near_items`` those with a
    window whose every word stands within ``slop`` words of its place. A
    benchmark beyond ``part_bytes`` is searched part by part, with the same result.
    """
    parts = 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    if parts == 1:
        found = _search(docs, benchmark, window, slop)
    else:
        part = F.pmod(F.xxhash64(benchmark["item_id"], benchmark["text"]), F.lit(parts))
        each = [written(_search(docs, benchmark.where(part == i), window, slop), "found-in-part") for i in range(parts)]
        together = reduce(DataFrame.unionByName, each).groupBy("doc_id", "row_key", "n_words")
        union = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c)
        found = together.agg(F.count("*").alias("n"), *map(union, ("hits", "items", "near_items")))
        # Every part lists a repeated row as often as it occurs.
        found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / parts).cast("int")))).drop("n", "copy")
    return found.select("doc_id", "row_key", "n_words", _covered(F.col("hits")).alias("n_hit"), "items", "near_items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark window word for word, columns unchanged."""
    found = written(find_benchmark_text(docs, benchmark, slop=0).where("n_hit > 0").select("row_key").distinct(), "contaminated")
    return without(docs, found)
