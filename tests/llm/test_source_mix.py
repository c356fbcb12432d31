import random
from collections import defaultdict

import pytest

from reelrank.llm.source_mix import mix_sources

SCHEMA = "doc_id long, source string, text string, target int"


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Shares by weight; what exceeds a source's cap is shared again among the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, held = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in held]
        rest = total - sum(held.values())
        given = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: most * sizes[s] for s in free if given[s] > most * sizes[s]}
        if not above:
            return held | given
        held |= above


def corpus(rng, per_source, longest):
    rows = []
    for source, n in per_source.items():
        rows += [(source, " \n".join(["w"] * int(longest ** rng.random()))) for _ in range(n)]
    return [(i, s, t, 0) for i, (s, t) in enumerate(rows)]


def test_targets_are_met_with_whole_copies(spark):
    rng = random.Random(2)
    rows = corpus(rng, {"a": 300, "b": 2000, "c": 3000, "": 40, "d": 500, None: 200, "é": 100}, 300)
    rows += [(90000, "b", None, 0), (90001, "b", " \t", 0), (90002, "empty", "", 0), (None, "c", "x y", 0), (7, *rows[7][1:]), (7, *rows[7][1:])]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2 and (r.size > 0 or r.copies == 0)
    assert sum(sizes.values()) == sum(len((t or "").split()) for _, _, t, _ in rows)
    want = targets(sizes)
    for r in found:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        assert r.size == 0 or r.copies >= int(r.target / r.source_size + 1e-9)
    assert all(abs(taken[s] - want[s]) <= 150.5 for s in want), (taken, want)
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_drawn_more_often(spark):
    rows = [(i, "a", "w " * (4 if i % 2 else 64), 0) for i in range(20000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    n = defaultdict(int)
    for r in mix_sources(docs, share=0.3).collect():
        n[r.size] += r.copies
    assert n[64] / n[4] == pytest.approx(2, rel=0.06)
    alike = defaultdict(int)
    for r in mix_sources(docs, share=0.3, length_power=0).collect():
        alike[r.size] += r.copies
    assert alike[64] / alike[4] == pytest.approx(1, rel=0.06)
