"""What each filter of a filter chain removes, in every order in which the chain can run.

A document that fails several filters counts against whichever runs first, so
the order decides how harsh each filter looks. Per part of the corpus, all
documents collapse into counts per failure mask (one bit for each filter), at
most ``2^n`` rows however large the part is. These counts form a decision
diagram: one level for each filter, a branch for passing and one for failing
it, equal subtrees shared, and on every node the sums of the documents below.

Swapping two adjacent levels rewrites only those two, and such swaps lead
through all ``n!`` orders. In each order the path on which every filter passes
gives the chain's steps: the failing branch holds what a step removes, the
passing one what it keeps.

Null texts count as empty. A null part is the part ``""``. Repeated rows count
as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import written
from reelrank.llm.words import word_list

# The least words a text needs, the least percentage of different words, and the largest of capital letters.
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 65, 5


class Node:
    """Documents that agree on all filters above: what passes and what fails the filter of this level."""

    __slots__ = ("failed", "passed", "sums")

    def __init__(self, passed: Node | None, failed: Node | None, sums: tuple[int, ...]):
        self.passed, self.failed, self.sums = passed, failed, sums


Level = dict[tuple[Node | None, Node | None], Node]


def _node(level: Level, passed: Node | None, failed: Node | None) -> Node | None:
    """The level's only node with these branches; None where no document leads."""
    if passed is None or failed is None:
        if passed is failed:
            return None
        sums = (passed or failed).sums
    else:
        sums = tuple(map(add, passed.sums, failed.sums))
    if (passed, failed) not in level:
        level[passed, failed] = Node(passed, failed, sums)
    return level[passed, failed]


def build_diagram(masks: Mapping[int, tuple[int, ...]], n: int) -> tuple[Node | None, list[Level]]:
    """Root and levels of the diagram of ``n`` filters; bit ``i`` of a mask is set where filter ``i`` fails."""
    leaves: dict[tuple[int, ...], Node] = {}
    nodes = {mask: leaves.setdefault(tuple(sums), Node(None, None, tuple(sums))) for mask, sums in masks.items()}
    levels: list[Level] = []
    for bit in (1 << i for i in reversed(range(n))):
        level: Level = {}
        nodes = {m: _node(level, nodes.get(m), nodes.get(m | bit)) for m in {m & ~bit for m in nodes}}
        levels.insert(0, level)
    return nodes.get(0), levels


def swap_levels(levels: list[Level], upper: int) -> None:
    """Exchanges level ``upper`` and the one below; nodes above keep pointing to the same documents."""
    changed: Level = {}
    below: Level = {}
    for node in levels[upper].values():
        grandchildren = [(child.passed, child.failed) if child else (None, None) for child in (node.passed, node.failed)]
        node.passed, node.failed = (_node(below, *pair) for pair in zip(*grandchildren))
        changed[node.passed, node.failed] = node
    levels[upper : upper + 2] = changed, below


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, so that ``n`` things pass through all their orders, each once."""
    if n < 2:
        return
    for k, place in enumerate([None, *adjacent_swaps(n - 1)]):
        if place is not None:
            yield place + k % 2  # the last thing stands in front after every other sweep
        yield from range(n - 1) if k % 2 else reversed(range(n - 1))


def _sums_along(root: Node | None, n: int, none: tuple[int, ...]) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
    """What each step keeps and removes when the filters run in the diagram's present order."""
    for _ in range(n):
        removed = root.failed.sums if root and root.failed else none
        root = root.passed if root else None
        yield root.sums if root else none, removed


def audit_part(masks: Mapping[int, tuple[int, ...]], names: list[str]) -> pd.DataFrame:
    """One row for each order and step. The first of a mask's sums counts documents, further ones are lost with them."""
    n = len(names)
    none = (0,) * len(next(iter(masks.values())))
    root, levels = build_diagram(masks, n)
    order, rows = list(range(n)), []
    for place in [None, *adjacent_swaps(n)]:
        if place is not None:
            swap_levels(levels, place)
            order[place : place + 2] = order[place + 1], order[place]
        label = "".join(names[i] for i in order)
        for step, (kept, removed) in enumerate(_sums_along(root, n, none), 1):
            rows.append((label, step, order[step - 1], kept[0], *removed))
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", *[f"lost_{i}" for i in range(1, len(none))]])
    # A filter meets all documents when it runs first, and only those that fail nothing else when it runs last.
    removed = steps.groupby("filter")["removed"]
    steps["redundant"] = steps["filter"].map(steps[steps.step == 1].groupby("filter")["removed"].first()) - steps["removed"]
    steps["unique_fails"] = steps["filter"].map(steps[steps.step == n].groupby("filter")["removed"].first())
    steps["shapley"] = removed.transform("sum")
    return steps


def audit_filters(docs: DataFrame, part: Column, failures: Mapping[str, Column], lost: Mapping[str, Column]) -> DataFrame:
    """The audit of the filters ``failures`` (name to the condition for failing) in all orders.

    One row per ``part``, ``filter_order`` (names run together) and ``step``,
    with counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing it, but removed before), ``unique_fails`` (failing
    no other filter), one column per entry of ``lost`` (removed documents for
    which that condition holds) and ``shapley`` (removed by the step's filter,
    summed over all orders). A null condition counts as false.
    """
    names, losses = list(failures), {f"lost_{i}": k for i, k in enumerate(lost, 1)}
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())]
    rows = docs.select(
        F.coalesce(part, F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("mask"), *[F.when(c, 1).otherwise(0).alias(f"_{k}") for k, c in lost.items()]
    )
    counts = rows.groupBy("part", "mask").agg(F.count("*").alias("_n"), *[F.sum(f"_{k}").alias(f"_{k}") for k in lost])
    masks = counts.groupBy("part").agg(F.collect_list(F.struct("mask", F.array("_n", *[f"_{k}" for k in lost]).alias("sums"))).alias("masks"))
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, entries in zip(batch["part"], batch["masks"]):
                steps = audit_part({x["mask"]: tuple(map(int, x["sums"])) for x in entries}, names)
                yield steps.rename(columns=losses).assign(part=name)[columns]

    kinds = {"part": "string", "filter_order": "string", "step": "int"}
    return masks.mapInPandas(audit, ", ".join(f"`{c}` {kinds.get(c, 'long')}" for c in columns))


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions for failing four common text filters: too short, too repetitive, too many capitals, markup left."""
    text = F.coalesce(text, F.lit(""))
    words = word_list(text)
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_filters` per ``source`` for the four text filters and E, repeating the text of a smaller ``doc_id``.

    ``good_lost`` and ``toxic_lost`` count removed documents that ``labels``
    marks with ``quality`` or ``toxic`` 1; of several rows for one id, any may
    say so. A document without an id repeats nothing, nor is it repeated.
    """
    failures = text_failures(docs["text"])
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    flags = [F.coalesce(c, F.lit(False)).alias(k) for k, c in failures.items()]
    judged = written(docs.select(docs["doc_id"].alias("doc_id"), docs["source"].alias("source"), digest.alias("digest"), *flags), "filter-flags")
    # Joined by text and id together, a text with very many copies spreads over all tasks.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("is_first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = judged.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
    repeats = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return audit_filters(
        rows,
        F.col("source"),
        {k: F.col(k) for k in failures} | {"E": repeats},
        {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1},
    )
