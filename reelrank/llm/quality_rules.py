"""Rule-based quality filter, compiled from a threshold table into one projection.

Every measure is a Spark expression over the text, so the rules run inside the
scan's stage without user functions. Words are runs without white space. A
document fails the base rules if it has fewer than 50 words or if more than
half of its words lie in repeated runs of three; otherwise each row of
``RULES`` must hold.

Null texts count as empty. Repeated rows get equal results, and an empty table an
empty one. A ratio over nothing is null and passes its rule.
Repeated runs are found by 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
RUN_WORDS = 3

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"

# Common function words of English, French, German, Spanish, Italian, Portuguese, Dutch, Polish and Russian.
STOP_WORDS = (
    "a an and are as at be by for from has have in is it of on or that the this to was were with "
    "au aux ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "auf das dem den der die ein eine für im ist mit nicht sich sie und von zu "
    "con como del el las lo los más no por se su una y "
    "che di gli nel della sono non più alla per i "
    "o os as da do dos em não com uma ao mais foi "
    "het een van niet zijn dat voor op met "
    "w z na się nie jest że do "
    "и в не на что с как это по к из он но"
).split()


@dataclass(frozen=True)
class Rule:
    """The ratio ``part / whole`` of two measures must lie within the bounds."""

    name: str
    part: str
    whole: str
    low: float = 0.0
    high: float = float("inf")


RULES = [
    Rule("word_length", "word_chars", "n_words", low=2, high=15),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("capitals", "n_capitals", "word_chars", high=0.3),
    Rule("stop_words", "n_stop_words", "n_alphabetic", low=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    Rule("cut_lines", "n_cut_lines", "n_lines", high=0.3),
]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """Words inside runs of three that the text holds twice or more."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(RUN_WORDS), F.coalesce(F.get(places, k + 1) - p, F.lit(RUN_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(runs: Column) -> Column:
        same = lambda x, other: F.coalesce(other["run"] == x["run"], F.lit(False))
        marked = F.transform(runs, lambda x, k: F.when(same(x, F.get(runs, k - 1)) | same(x, F.get(runs, k + 1)), x["place"]))
        return _let(F.sort_array(F.filter(marked, lambda p: p.isNotNull())), covered)

    def check(runs: Column) -> Column:
        pairs = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("place")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_let(F.array_sort(pairs), repeated))

    places = F.sequence(F.lit(0), F.size(words) - RUN_WORDS)
    runs = F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN_WORDS)]))
    return F.when(F.size(words) > RUN_WORDS, _let(runs, check)).otherwise(0)


def _measures(text: Column, words: Column, lines: Column) -> Column:
    """All counts of one text as a struct; ``lines`` are those with a word."""
    solid = _without(text, _SPACES)
    count = lambda test: F.size(F.filter(lines, test))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(solid),
        "n_symbols": F.length(text) - F.length(_without(text, _SYMBOLS)),
        "n_capitals": F.length(text) - F.length(_without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        # Words in the alphabets of the stop words; texts in other scripts have none to miss.
        "n_alphabetic": F.size(F.filter(words, lambda w: w.rlike("[A-Za-z\u00c0-\u024f\u0400-\u04ff]"))),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count(lambda x: F.ltrim(x).rlike("^[-*•]")),
        "n_cut_lines": count(lambda x: F.rtrim(x).rlike(r"(\.\.\.|…)$")),
        "n_repeat_words": _repeated_words(words),
    }
    return F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])


def _holds(rule: Rule, counts: Column) -> Column:
    ratio = F.try_divide(counts[rule.part], counts[rule.whole])
    return F.coalesce(ratio.between(rule.low, rule.high), F.lit(True))


def quality_verdict(text: Column, rules: list[Rule] = RULES) -> Column:
    """One struct per text: its counts, ``base_failed``, ``failed_rules`` and ``kept``."""

    def judge(counts: Column) -> Column:
        base = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
        failed = F.array_compact(F.array(*[F.when(~_holds(r, counts), F.lit(r.name)) for r in rules]))
        passed = reduce(lambda a, b: a & b, [_holds(r, counts) for r in rules], F.lit(True))
        return F.struct(counts.alias("counts"), base.alias("base_failed"), failed.alias("failed_rules"), (~base & passed).alias("kept"))

    whole = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(whole, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(whole, "\n", -1), lambda x: _without(x, _SPACES) != "")
    return _let(_let(words, lambda w: _let(lines, lambda x: _measures(whole, w, x))), judge)


def apply_rules(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its counts and whether it stays."""
    judged = docs.select(docs["doc_id"], quality_verdict(docs["text"], rules).alias("verdict"))
    return judged.select("doc_id", "verdict.counts.*", "verdict.base_failed", "verdict.failed_rules", "verdict.kept")
