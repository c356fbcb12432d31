"""Near-duplicate documents by one-permutation MinHash and star-shaped candidates.

A document's set holds its distinct runs of five words (A-Z as a-z, split at
white space); a shorter text is one run. Two documents are linked when the
Jaccard similarity of their sets reaches a threshold.

1. Documents with equal sets collapse into one node, so exact copies cost
   nothing further, however many there are.
2. One hash per run fills the bins of a signature; an empty bin borrows from a
   bin drawn at random for it, again and again until a full one is met
   (optimal densification). Groups of bins are the bucket keys.
3. In each bucket only the star from its most shared member, the centre, to the
   others is compared, on the full sets. This also gives each member's
   differences from the centre: runs it adds and runs it lacks.
4. Members of one centre whose sets differ from the centre in what most of them
   hold are measured against that common set instead. Counts then settle every
   link between members that share no difference from it: with ``c`` runs in the
   common set and a cost of 100 for each run that a member lacks and 85 for each
   that it adds, two members are linked exactly if their costs add up to at most
   ``15 c + 185 s``, where ``s`` counts the differences that both share. So for
   ``s = 0`` all links lead to the member with the least cost.
5. All other links need shared differences. A join on these, with bounds on how
   many a pair can share, leaves few pairs to compare on their full sets.

No link between two members of a bucket is lost, however large the bucket is.

Null or blank texts have an empty set and are linked with nothing. A null id
never names a component that holds a real id. Repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.tables import row_key, without, written
from reelrank.llm.words import SPACES, hash_runs, hash_words, mix
from reelrank.session import bounded_broadcast

RUN_WORDS = 5
THRESHOLD_PERCENT = 85
# 32 buckets of 7 bins: a pair at similarity 0.85 shares none with a probability of 4e-6.
BANDS, BINS_PER_BAND = 32, 7

_PROBES = 64


def run_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's sorted distinct run hashes."""
    words, first = hash_words(texts, SPACES)
    runs = hash_runs(words, RUN_WORDS)
    sets = []
    for lo, hi in zip(first[:-1], first[1:]):
        n = hi - lo
        sets.append(np.unique(runs[lo : hi - RUN_WORDS + 1]) if n >= RUN_WORDS else hash_runs(words[lo:hi], n)[: min(n, 1)])
    return sets


@lru_cache
def _bins(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower bounds of the hash ranges of ``n`` bins, and the bins each may borrow from, in order."""
    bounds = np.array([(i << 64) // n for i in range(n)], np.uint64)
    probes = mix(np.arange(1, n * _PROBES + 1, dtype=np.uint64)) % np.uint64(n)
    return bounds, probes.reshape(n, _PROBES).astype(np.int64)


def signature(runs: np.ndarray, bins: int) -> np.ndarray:
    """The least hash in each bin of a non-empty sorted set, empty bins densified."""
    bounds, probes = _bins(bins)
    at = np.searchsorted(runs, bounds)
    full = at < np.append(at[1:], len(runs))
    out = runs[np.minimum(at, len(runs) - 1)]
    empty = np.flatnonzero(~full)
    if len(empty):
        hits = full[probes[empty]]
        source = probes[empty, hits.argmax(axis=1)]
        missed = ~hits.any(axis=1)
        if missed.any():  # very short texts: the full bin that a hash of both bins puts first
            some, known = empty[missed], np.flatnonzero(full)
            order = mix(some[:, None].astype(np.uint64) * np.uint64(bins) + known[None, :].astype(np.uint64) + np.uint64(1))
            source[missed] = known[order.argmin(axis=1)]
        out[empty] = out[source]
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = run_sets(part["text"])
            keys = np.zeros((len(sets), 2), np.uint64)
            bands = np.zeros((len(sets), BANDS), np.uint64)
            for i, runs in enumerate(sets):
                if len(runs):
                    keys[i] = mix(runs).sum(), mix(runs ^ np.uint64(0x5555555555555555)).sum()
                    bins = signature(runs, BANDS * BINS_PER_BAND).reshape(BANDS, BINS_PER_BAND)
                    bands[i] = [0] * BANDS
                    for k in range(BINS_PER_BAND):
                        bands[i] = mix(bands[i] + bins[:, k])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    part["row_key"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys[:, 0].view(np.int64)),
                    pa.array(keys[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64))),
                ],
                ["doc_id", "row_key", "n_shingles", "set_a", "set_b", "bands"],
            )


def _similar(threshold: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                both = [part[c].dictionary_encode() for c in ("text_a", "text_b")]  # a star repeats its centre's text
                a, b = (run_sets(x.dictionary) for x in both)
                linked = []
                for i, j in zip(both[0].indices.to_numpy(), both[1].indices.to_numpy()):
                    shared = len(np.intersect1d(a[i], b[j], assume_unique=True))
                    linked.append(100 * shared >= threshold * (len(a[i]) + len(b[j]) - shared))
                keep = pa.array(linked, pa.bool_())
                yield pa.RecordBatch.from_arrays([part["a"].filter(keep), part["b"].filter(keep)], ["a", "b"])

    return compare


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of nodes (``a``, ``b``) with both texts."""
    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(b, "b").join(a, "a")


def _differences(threshold: int):
    """Compares nodes with their centres: whether they are linked, and the runs that a node adds and lacks."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                both = [part[c].dictionary_encode() for c in ("text_a", "text_b")]
                nodes, centres = (run_sets(x.dictionary) for x in both)
                adds, lacks, linked = [], [], []
                for i, j in zip(both[0].indices.to_numpy(), both[1].indices.to_numpy()):
                    adds.append(np.setdiff1d(nodes[i], centres[j], assume_unique=True).view(np.int64))
                    lacks.append(np.setdiff1d(centres[j], nodes[i], assume_unique=True).view(np.int64))
                    shared = len(nodes[i]) - len(adds[-1])
                    linked.append(100 * shared >= threshold * (len(centres[j]) + len(adds[-1])))
                lists = [pa.array(x, pa.list_(pa.int64())) for x in (adds, lacks)]
                columns = [part["a"], part["b"], part["n"], part["centre_n"], pa.array(linked, pa.bool_()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["node", "centre", "n", "centre_n", "linked", "adds", "lacks"])

    return compare


def _tagged(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per difference: ``added`` tells whether the node adds the ``run`` or lacks it."""
    tag = lambda runs, added: F.transform(runs, lambda r: F.struct(F.lit(added).alias("added"), r.alias("run")))
    return rows.select(*keep, F.inline(F.concat(tag("adds", True), tag("lacks", False))))


def _with_centre_facts(members: DataFrame, facts: DataFrame, name: str, how: str = "inner") -> DataFrame:
    """``members`` with the columns of ``facts``, one small row per centre, without gathering a centre's members if it can be helped."""
    return members.join(bounded_broadcast(written(facts, name)), "centre", how)


def _against_common_sets(stars: DataFrame, threshold: int) -> DataFrame:
    """The members of centres that are not linked to all of theirs, with their differences from the members' common set.

    ``cost`` is what the differences cost, ``room`` what two members without a
    shared difference may cost together, and ``core`` the cheapest member.
    """
    groups = stars.groupBy("centre").agg(F.count("*").alias("size"), F.min("linked").alias("closed")).where("size > 2 and not closed")
    members = _with_centre_facts(stars, groups.drop("closed"), "open-centres")
    most = _tagged(members, "centre", "size").groupBy("centre", "size", "added", "run").agg(F.count("*").alias("uses")).where("2 * uses > size")
    common = most.groupBy("centre").agg(F.collect_list(F.expr("if(added, run, null)")).alias("more"), F.collect_list(F.expr("if(added, null, run)")).alias("less"))
    members = _with_centre_facts(members, common, "common-differences", "left")
    for c in ("more", "less"):
        members = members.withColumn(c, F.coalesce(c, F.array().cast("array<long>")))
    # What most members add belongs to the common set, so it is lacked by those who do not add it.
    swapped = lambda own, common_own, common_other, other: F.concat(F.array_except(own, common_own), F.array_except(common_other, other))
    members = members.select(
        "centre",
        "node",
        "n",
        swapped("adds", "more", "less", "lacks").alias("adds"),
        swapped("lacks", "less", "more", "adds").alias("lacks"),
        ((100 - threshold) * (F.col("centre_n") + F.size("more") - F.size("less"))).alias("room"),
    )
    members = written(members.withColumn("cost", 100 * F.size("lacks") + threshold * F.size("adds")), "differences")
    return _with_centre_facts(members, members.groupBy("centre").agg(F.min(F.struct("cost", "node")).alias("core")), "cores")


def _pairs_with_shared_differences(members: DataFrame, labels: DataFrame, threshold: int) -> DataFrame:
    """``(node, other)``: the pairs of different components that shared differences from their common set may link."""
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    split = labelled.groupBy("centre").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    labelled = _with_centre_facts(labelled, split.select("centre"), "split-centres").withColumn("far", F.expr("cost + core.cost > room")).withColumn("n_adds", F.size("adds"))
    rows = _tagged(labelled, "centre", "node", "n", "n_adds", "cost", "room", "label", "far")
    uses = rows.groupBy("centre", "added", "run").agg(F.count("*").alias("uses")).where("uses > 1")
    own = Window.partitionBy("centre", "node")
    rows = rows.join(uses, ["centre", "added", "run"])
    rows = rows.withColumn("r_adds", F.sum(F.expr("int(added)")).over(own)).withColumn("r_lacks", F.sum(F.expr("int(not added)")).over(own))
    rows = written(rows.withColumn("place", F.row_number().over(Window.partitionBy("centre", "node", "added").orderBy("uses", "run"))), "shared-differences")

    both = 100 + threshold  # what a shared difference saves
    # A set shares at least the threshold's part of its runs with a linked one: those that the common set lacks are
    # shared additions. If so many must be shared, one of them is among a set's rarest.
    needed = F.greatest(F.lit(1), F.ceil(threshold * F.col("n") / 100 - (F.col("n") - F.col("n_adds"))))
    adds = rows.where(F.col("added") & (F.col("place") <= F.col("r_adds") - needed + 1))
    # Without a shared addition, shared gaps must make up for the whole excess. Few members have that many.
    gain = (F.col("cost") - both * F.col("r_lacks")).alias("gain")
    lacks = rows.where("not added").withColumn("gain", gain)
    limits = rows.withColumn("gain", gain).groupBy("centre").agg(F.min("gain").alias("best_gain"), F.min(F.expr("if(far, cost, null)")).alias("least_far"))
    lacks = _with_centre_facts(lacks, limits, "limits")
    needed = F.greatest(F.lit(1), F.ceil((F.col("cost") - F.col("room")) / threshold))
    far_lacks = lacks.where(F.col("far") & (F.col("cost") + F.col("best_gain") <= F.col("room")) & (F.col("place") <= F.col("r_lacks") - needed + 1))

    def joined(left: DataFrame, right: DataFrame, shared: str) -> DataFrame:
        a, b = left.alias("a"), right.alias("b")
        pairs = a.join(b, F.expr("a.centre = b.centre and a.run = b.run and a.label <> b.label"))
        near = f"a.cost + b.cost - a.room <= {both} * ({shared}) and 100 * least(a.n, b.n) >= {threshold} * greatest(a.n, b.n)"
        return pairs.where(near).select("a.node", F.col("b.node").alias("other"))

    gaps = "least(a.r_lacks, b.r_lacks)"
    by_adds = joined(adds.where("far"), adds, f"{gaps} + least(a.r_adds, b.r_adds)")
    return by_adds.unionByName(joined(far_lacks, lacks.where("gain + least_far <= room"), gaps))


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its set's size and its component.

    Columns ``doc_id``, ``n_shingles``, ``component_id`` (the least id that
    links lead to, its own included), ``kept`` (whether that is its own) and
    ``row_key``. An empty table gives an empty result.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), row_key(docs).alias("row_key"), docs["text"].alias("text"))
    signed = written(
        rows.mapInArrow(_sign, "doc_id long, row_key long, n_shingles long, set_a long, set_b long, bands array<long>"), "signed"
    )
    sets = signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
    nodes = written(
        sets.agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.first("bands").alias("bands")).withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "nodes",
    )

    # Buckets with two members at least; a node's weight is how many it meets in all its buckets.
    members = nodes.select(F.explode("bands").alias("bucket"), "node", F.col("n_shingles").alias("n"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(members.join(shared, "bucket"), "buckets")
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    members = written(members.join(weights, "node"), "weighted-buckets")
    texts = rows.join(nodes.join(weights, "node", "left_semi").select("node", "row_key"), "row_key").groupBy("node")
    texts = written(texts.agg(F.first("text").alias("text")), "candidate-texts")

    centre = F.max(F.struct("weight", "node", "n")).alias("centre")
    stars = members.join(members.groupBy("bucket").agg(centre), "bucket")
    stars = stars.select(F.col("node").alias("a"), "n", F.col("centre.node").alias("b"), F.col("centre.n").alias("centre_n")).distinct()
    schema = "node long, centre long, n long, centre_n long, linked boolean, adds array<long>, lacks array<long>"
    stars = written(_with_texts(stars, texts).mapInArrow(_differences(threshold), schema), "stars")
    members = written(_against_common_sets(stars, threshold), "members")
    links = stars.where("linked").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    links = links.unionByName(members.where("cost + core.cost <= room").select(F.col("node").alias("a"), F.col("core.node").alias("b")))
    labels = written(connected_components(links), "components")
    pairs = _pairs_with_shared_differences(members, labels, threshold)
    pairs = written(pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct(), "pairs")
    found = written(_with_texts(pairs, texts).mapInArrow(_similar(threshold), "a long, b long"), "links")
    labels = written(connected_components(links.unionByName(found)), "components")

    named = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "component").select("set_a", "set_b", "n_shingles", "component_id")
    out = signed.drop("bands").join(named, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "row_key"
    )


def drop_near_duplicates(docs: DataFrame, threshold: int = THRESHOLD_PERCENT) -> DataFrame:
    """``docs`` with one document of each component left, columns unchanged.

    Rows that repeat an id and its text leave one row. Documents without a
    set all stay, but for such repeats.
    """
    verdicts = written(near_duplicates(docs, threshold).select("row_key", "kept"), "verdicts")
    rows = verdicts.groupBy("row_key").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    once = without(docs, rows.where("not kept or n > 1").select("row_key"))
    repeated = rows.where("kept and n > 1").select("row_key")
    again = docs.join(repeated, row_key(docs) == repeated["row_key"], "left_semi")
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))
