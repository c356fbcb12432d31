"""Repairing the turn structure of conversations with the fewest, cheapest edits.

A conversation should be a system turn or none, then user and assistant in
turn, an assistant last. Broken logs miss turns, repeat them or name the wrong
role. Every row is kept, given another role or deleted, and empty turns may be
inserted between rows; the edits with the least total cost win.

The search is a Viterbi pass with four states, one for each role that the
repaired conversation may end with so far. The survivors' edits hang in a tree
of backpointers. Each node counts the survivors' branches that lead through it:
a node that falls to none is dropped, and once all survivors share a branch
from the root, its edits are final, leave the tree and are written. So a task
holds only the rows on which the survivors still disagree, usually a few,
however long the conversation is. Of equally cheap edits the ones whose initials
come first as text win, which the survivors' whole open branches decide.

Rows come by turn, null turns first; rows of one turn by role, then text. Null
texts and roles count as empty. A conversation without rows does not occur.
Repeated rows are faults of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL_COST = INSERT_COST = 3
DELETE_COST = 4
# What a kept row costs that breaks off in the middle of a sentence.
TRUNCATED_COST = 3
# At this cost any survivor can take over the future of any other: two inserted turns lead to the role it
# needs, and a system turn that only an empty conversation may start with is deleted. Survivors further behind
# the best are lost.
CATCH_UP_COST = 2 * INSERT_COST + DELETE_COST

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

# The roles that may follow what the repaired conversation ends with: nothing yet, or a role's initial.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


def _insertions() -> list[tuple[str, str, str]]:
    """``(from, to, initials)``: the ways to get from one state to another by inserting turns, none included."""
    found = [(state, state, "") for state in NEXT]
    for start, end, roles in found:
        for role in NEXT[end]:
            if role in ROLES and (start, role) not in {x[:2] for x in found}:
                found.append((start, role, roles + role))
    return found


INSERTIONS = _insertions()


class Node:
    """The edits of one row in a survivor's history: inserted roles, then the row's own edit and new role."""

    __slots__ = ("branches", "edit", "inserted", "parent", "role", "row")

    def __init__(self, parent: Node | None, inserted: str = "", edit: str = "", role: str = "", row: tuple | None = None):
        self.parent, self.inserted, self.edit, self.role, self.row = parent, inserted, edit, role, row
        self.branches: list[Node] = []

    def initials(self) -> str:
        return "I" * len(self.inserted) + self.edit


def _comes_first(a: tuple[Node, str], b: tuple[Node, str]) -> bool:
    """Whether history ``a`` (a node and the initials after it) comes before ``b``, equally long in rows, as text.

    Every row's initials end with the edit of that row, so none begins another's
    and the earliest row that differs decides.
    """
    (x, one), (y, other) = a, b
    while x is not y:
        if x.initials() != y.initials():
            one, other = x.initials(), y.initials()
        x, y = x.parent, y.parent
    return one < other


def _choices(initial: str, must_go: bool, truncated: bool) -> list[tuple[int, str, str, str, str, str]]:
    """``(cost, from, to, inserted, edit, role)`` of every way to treat a row."""
    found = []
    for start, at, inserted in INSERTIONS:
        spent = INSERT_COST * len(inserted)
        found.append((spent + DELETE_COST, start, at, inserted, "D", ""))
        for role in "" if must_go else NEXT[at]:
            stays = TRUNCATED_COST * truncated + spent
            if role == initial:
                found.append((stays, start, role, inserted, "K", role))
            elif role in ROLES:
                found.append((stays + RELABEL_COST, start, role, inserted, "R", role))
    return found


CHOICES = {(i, f): _choices(i, f in ("blank", "duplicate"), f == "truncated") for i in ("s", "u", "a", "") for f in ("blank", "duplicate", "truncated", None)}


def cheapest_edits(rows: Iterable[tuple]) -> Iterator[Node]:
    """The edits of one conversation's rows in order, each as soon as all survivors agree on it.

    A row starts with its role's initial (``""`` if that fits no state) and its
    fault. The last node has no row: it holds what is inserted at the end.
    """
    root = Node(None)
    survivors = {"": (0, root)}

    def advance(choices, row) -> None:
        nonlocal survivors
        best: dict[str, tuple] = {}
        for cost, start, end, inserted, edit, role in choices:
            if start in survivors:
                before, node = survivors[start]
                found = (before + cost, node, "I" * len(inserted) + edit, inserted, edit, role)
                held = best.get(end)
                if held is None or found[0] < held[0] or (found[0] == held[0] and _comes_first(found[1:3], held[1:3])):
                    best[end] = found
        ended = [node for _, node in survivors.values()]
        survivors = {}
        least = min(found[0] for found in best.values())
        for end, (cost, node, _, inserted, edit, role) in best.items():
            if cost > least + CATCH_UP_COST:
                continue
            node.branches.append(Node(node, inserted, edit, role, row))
            survivors[end] = cost, node.branches[-1]
        for node in ended:
            while not node.branches and node.parent:
                node.parent.branches.remove(node)
                node = node.parent

    def agreed() -> Iterator[Node]:
        nonlocal root
        while len(root.branches) == 1:
            root = root.branches[0]
            root.parent = None
            yield root

    for row in rows:
        advance(CHOICES[row[0], row[1]], row)
        yield from agreed()
    ends = [(INSERT_COST * len(roles), start, "end", roles, "", "") for start, end, roles in INSERTIONS if end in FINAL]
    advance(ends, None)
    yield from agreed()


SCHEMA = "conv_id long, place long, edit string, fault string, turn long, old_role string, role string, text string, cost int"


def _edited_rows(conv_id: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    place = 0
    for node in cheapest_edits(rows):
        for role in node.inserted:
            yield conv_id, place, "I", None, None, None, ROLES[role], "", INSERT_COST
            place += 1
        if node.row:
            _, fault, turn, role, text = node.row
            cost = {"K": 0, "R": RELABEL_COST, "D": DELETE_COST}[node.edit] + TRUNCATED_COST * (fault == "truncated" and node.edit != "D")
            yield conv_id, place, node.edit, fault, turn, role, ROLES[node.role] if node.edit == "R" else role, text, cost
            place += 1


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, max_rows: int = 2000, max_chars: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches that are bounded by rows and by the characters of their strings."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= max_rows or chars >= max_chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_LONG, _TEXT = pa.int64(), pa.string()
_EDITED = pa.schema(
    [("conv_id", _LONG), ("place", _LONG), ("edit", _TEXT), ("fault", _TEXT), ("turn", _LONG), ("old_role", _TEXT), ("role", _TEXT), ("text", _TEXT), ("cost", pa.int32())]
)
_SUMMARY = pa.schema(
    [(c, _LONG) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", _TEXT), ("repaired_sha256", _TEXT)]
)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_rows(batches), key=lambda row: row[0])
    return _batches((edited for conv_id, rows in conversations for edited in _edited_rows(conv_id, (r[1:] for r in rows))), _EDITED)


def _summary(conv_id: int, rows: Iterable[tuple]) -> tuple:
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first_turn = last_turn = before = None
    turns = illegal = total = 0
    audit, digest, separator = [], hashlib.sha256(), ""
    for _, _, edit, fault, turn, old_role, role, text, cost in rows:
        total += cost
        audit.append(edit)
        if fault:
            counts[fault] += 1
        if edit != "I":
            if before is not None and before[:1] + old_role[:1] not in ("su", "ua", "au"):
                illegal += 1
            before = old_role
            if turn is not None and turn != last_turn:
                first_turn = turn if first_turn is None else first_turn
                last_turn = turn
                turns += 1
        if edit != "D":
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    gaps = last_turn - first_turn + 1 - turns if turns else 0
    return conv_id, gaps, *counts.values(), illegal, total, "".join(audit), digest.hexdigest()


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches((_summary(conv_id, rows) for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0])), _SUMMARY)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each edit of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), in order of ``place``.

    ``edit`` is K for a row that stays, R for one with another role, D for a
    deleted one and I for an inserted turn. ``fault`` is a row's first of
    ``blank``, ``duplicate`` (role and text occurred before) and ``truncated``
    (it does not end with ``.``, ``!`` or ``?``). Blank and duplicate rows are
    always deleted. The repaired conversation is the rows other than D.

    A conversation is read in order by one task, which sorts on disk if need be
    and holds no more than the rows that are not decided yet.
    """
    rows = turns.select(
        turns["conv_id"].cast("long").alias("conv_id"),
        turns["turn"].cast("long").alias("turn"),
        F.coalesce(turns["role"], F.lit("")).alias("role"),
        F.coalesce(turns["text"], F.lit("")).alias("text"),
    ).repartition("conv_id")
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    rows = rows.withColumn("digest", F.sha2("text", 256)).withColumn("occurrence", F.row_number().over(seen)).withColumn("ending", ending)
    fault = F.when(F.col("ending") == "", "blank").when(F.col("occurrence") > 1, "duplicate").when(~F.col("ending").isin(*SENTENCE_ENDS), "truncated")
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("")
    ordered = rows.sortWithinPartitions("conv_id", "turn", "role", "text", "occurrence")
    return ordered.select("conv_id", initial.alias("initial"), fault.alias("fault"), "turn", "role", "text").mapInArrow(_repair, SCHEMA)


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the repair's cost and edits, and a digest of the repaired text.

    ``gaps`` counts turn numbers that are missing, ``illegal`` neighbours in the
    broken conversation whose roles cannot follow each other.
    """
    # Repairs leave each conversation's rows together and in order, so no second shuffle is needed.
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return repair_conversations(turns).mapInArrow(_summarise, f"conv_id long, {counts}, audit string, repaired_sha256 string")
