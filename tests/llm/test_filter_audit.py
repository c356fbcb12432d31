import itertools
import math
import random

from reelrank.llm import filter_audit as fa


def brute_force(rows, quality, toxic):
    """Runs the five filters in every order over (doc_id, source, text) rows."""
    failing = []
    for doc_id, source, text in rows:
        text = text or ""
        words = text.split()
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in rows),
        }
        failing.append((doc_id, source or "", {k for k, v in fails.items() if v}))
    found, by_filter = {}, {}
    for part in {p for _, p, _ in failing}:
        for order in itertools.permutations("ABCDE"):
            left = [(i, f) for i, p, f in failing if p == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failed = sum(name in f for _, f in everyone)
                alone = sum(f == {name} for _, f in everyone)
                lost = sum(quality.get(i) == 1 for i in gone), sum(toxic.get(i) == 1 for i in gone)
                found[part, "".join(order), step] = (len(left), len(gone), failed - len(gone), alone, *lost)
                by_filter[part, name] = by_filter.get((part, name), 0) + len(gone)
    return {k: (*v, by_filter[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_every_order_equals_running_the_filters(spark):
    rng = random.Random(1)
    rows = []
    for i in range(120):
        words = [f"w{rng.randrange(rng.choice([20, 400]))}" for _ in range(rng.choice([10, 49, 50, 80]))]
        words += rng.choice([[], ["#"], ["AAAA BBBB CCCC DDDD EEEE"]])
        rows.append((i, rng.choice(["a", "b", None, ""]), rng.choice([" ", "\n", "  "]).join(words)))
    rows += [(200 + i, "b", rows[3][2]) for i in range(9)] + [(300, "a", None), (301, "a", ""), (None, "a", rows[3][2]), (5, "a", rows[5][2])]
    rng.shuffle(rows)
    quality = {i: rng.choice([0, 1, None]) for i in range(0, 300, 2)}
    toxic = {i: rng.choice([0, 1, None]) for i in range(0, 300, 2)}
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, mask string")
    labels = spark.createDataFrame([(i, quality[i], toxic[i]) for i in quality] + [(0, None, None)], "doc_id long, quality int, toxic int")
    found = fa.audit_text_filters(docs, labels).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == brute_force(rows, quality, toxic)
    assert len(found) == 3 * 120 * 5
    assert fa.audit_text_filters(docs.where("false"), labels).count() == 0


def test_swaps_lead_through_all_orders():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for place in fa.adjacent_swaps(n):
            order[place : place + 2] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert len(seen) == math.factorial(n) == 1 + len(list(fa.adjacent_swaps(n)))


def test_equal_subtrees_are_one_node():
    # Whether the first filter fails changes nothing for the other two.
    root, levels = fa.build_diagram({m: (1 + m // 2,) for m in range(8)}, 3)
    assert root.sums == (20,) and [len(level) for level in levels] == [1, 1, 2]
