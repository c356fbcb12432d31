import hashlib
import itertools
import random

from reelrank.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, place int"


def faults(rows):
    found = []
    for i, (role, text) in enumerate(rows):
        text = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not text else "duplicate" if rows[i] in rows[:i] else "truncated" if text[-1] not in ".!?" else None)
    return found


def brute_force(rows):
    """The cheapest edits, found by trying all of them, and the repaired turns."""
    best, marks = None, faults(rows)
    for edits in itertools.product("DKR", repeat=len(rows)):
        for inserted in itertools.product(range(3), repeat=len(rows) + 1):
            cost, out, legal = 3 * sum(inserted), [], True
            for i in range(len(rows) + 1):
                for _ in range(inserted[i]):
                    out.append(("assistant" if out and out[-1][0][:1] == "u" else "user", ""))
                if i < len(rows):
                    role, text = rows[i]
                    if edits[i] == "D":
                        cost += 4
                        continue
                    legal &= marks[i] not in ("blank", "duplicate")
                    cost += 3 * (marks[i] == "truncated") + 3 * (edits[i] == "R")
                    new = "assistant" if out and out[-1][0][:1] == "u" else "user"
                    out.append((new if edits[i] == "R" else role, text))
            roles = "".join(role[:1] for role, _ in out).removeprefix("s")
            if legal and all(role for role, _ in out) and roles == "ua" * (len(roles) // 2) and (roles or not out):
                initials = "".join("I" * n + e for n, e in zip(inserted, [*edits, ""]))
                best = min(best or (cost, initials, out), (cost, initials, out))
    return best


def test_repairs_equal_trying_all_edits(spark):
    rng = random.Random(4)
    # Made-up turns, many of them broken on purpose.
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "Well. ", "é"]
    conversations = {i: [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool"]), rng.choice(texts)) for _ in range(rng.randrange(1, 5))] for i in range(150)}
    rows = [(i, 10 * t, role, text, 0) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in cv.summarise_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(conversations)
    for i, turns in conversations.items():
        cost, initials, out = brute_force(turns)
        r, marks = found[i], faults(turns)
        assert (r.cost, r.audit) == (cost, initials), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(marks.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert r.gaps == 9 * (len(turns) - 1)


def test_null_and_repeated_rows(spark):
    # Made-up turns; the first has no number.
    rows = [(1, 3, "assistant", "Fine.", 0), (1, None, "user", "How are you?", 0), (1, 3, "assistant", "Fine.", 0), (2, 0, None, None, 0), (None, 1, "user", "Hm.", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    edits = {k: [(r.edit, r.fault, r.role, r.text) for r in sorted(cv.repair_conversations(turns).collect(), key=lambda r: r.place) if r.conv_id == k] for k in (1, 2, None)}
    assert edits[1] == [("K", None, "user", "How are you?"), ("K", None, "assistant", "Fine."), ("D", "duplicate", "assistant", "Fine.")]
    assert edits[2] == [("D", "blank", "", "")]
    assert edits[None] == [("K", None, "user", "Hm."), ("I", None, "assistant", "")]
    assert cv.summarise_repairs(turns.where("conv_id = 1")).first()["gaps"] == 0
    assert cv.repair_conversations(turns.where("false")).count() == 0


def test_edits_leave_the_tree_once_survivors_agree():
    read, written, most = 0, 0, 0

    def rows():
        nonlocal read, most
        for i in range(20000):
            read += 1
            most = max(most, read - written)
            yield ("ua"[i % 2] if i % 97 else "u"), None, i

    for _ in cv.cheapest_edits(rows()):
        written += 1
    assert written == read + 1 and most < 200
