import random

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import near_duplicates as nd
from reelrank.llm.components import connected_components

SCHEMA = "doc_id long, text string, a string, node long"


def brute_force(rows):
    """Every document's component by comparing all pairs of sets of word runs."""
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label):
        least[x] = min(doc_id, least.get(x, doc_id))
    return {doc_id: (len(s), least[x]) for (doc_id, _), s, x in zip(rows, sets, label)}


def edited_copies(rng, n, words):
    base = [f"w{rng.randrange(500)}" for _ in range(words)]
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(words)] = f"v{rng.randrange(500)}"
        yield " ".join(copy)


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [t for n, words in [(40, 120), (9, 60), (5, 12), (3, 400)] for t in edited_copies(rng, n, words)]
    texts += ["short one", "Short  ONE", "short two", "", None, " \n", texts[0], "x " * 3000] + [texts[0]] * 5
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = nd.near_duplicates(spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_versions_near_the_threshold_without_their_original(spark):
    rng = random.Random(5)
    texts = []
    for group in range(2):
        base = [f"g{group}w{i}" for i in range(600)]
        for _ in range(150):
            copy = list(base)
            for at in rng.sample(range(600), 6):
                copy[at] = f"v{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    expected = brute_force(rows)
    assert 10 < len({least for _, least in expected.values()}) < 290
    found = nd.near_duplicates(spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(2, text, "x", 0), (1, text, "y", 0), (1, text, "y", 0), (None, text, "z", 0), (7, None, "n", 0), (8, "", "e", 0), (None, "only", "o", 0)]
    kept = nd.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "a", "node"]
    assert sorted(r.a for r in kept.collect()) == ["e", "n", "o", "y"]
    assert nd.drop_near_duplicates(kept.where("false")).count() == 0


@pytest.mark.parametrize("size", [1, 3, 40, 2000])
def test_signatures_agree_as_often_as_sets_do(size):
    rng = np.random.default_rng(size)
    runs = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
    assert (nd.signature(runs, 224) == nd.signature(runs.copy(), 224)).all()
    if size >= 40:
        other = np.unique(np.concatenate([runs[: size * 9 // 10], rng.integers(0, 2**64, size // 10, dtype=np.uint64)]))
        shared = len(np.intersect1d(runs, other)) / len(np.union1d(runs, other))
        assert abs((nd.signature(runs, 224) == nd.signature(other, 224)).mean() - shared) < 0.2


def test_short_texts_are_one_run():
    assert [len(s) for s in nd.run_sets(pa.array(["a b", "", None, "a b c d e", "a b c d e f"]))] == [1, 0, 0, 1, 2]


def test_connected_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 160)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
