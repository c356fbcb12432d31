"""Secrets in text: known shapes, and strings too random to be words.

Known shapes are assignments of a password or token, access key ids and long
hexadecimal runs. Beyond these, every long run of key-like characters is a
candidate: a window slides over it and the Shannon entropy of the window's
characters is kept up to date from their counts, one character entering and
one leaving. The fewer different characters a kind of key draws from, the less
entropy it needs. Long words, names in code and paths reach the entropy of
random letters too, but most of their neighbouring letters are pairs that words
are made of, which few pairs of random letters are. Candidates on an allow-list
are passed over; known shapes are always reported. All of it is column
expressions.

Positions count code points and ends are exclusive. Null counts as an empty
text, which has no secrets. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEXADECIMAL = r"[0-9a-f]+"
MIN_VALUE, MIN_ACCESS_KEY, MIN_HEXADECIMAL = 6, 20, 24

WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/=_-]{{{WINDOW},}}"
# Bits per character that a window must reach; 20 different characters have 4.3. About 99 of 100 random strings of
# each class reach its bound: hexadecimal, letters of one case with and without digits, of both cases without and with.
MIN_HEX_ENTROPY, MIN_ONE_CASE_ENTROPY, MIN_ONE_CASE_LETTERS_ENTROPY = 2.9, 3.3, 3.2
MIN_LETTERS_ENTROPY, MIN_MIXED_ENTROPY = 3.5, 3.6
# Paths and names joined by hyphens lack digits or one case, as random base64 hardly ever does.
MIN_JOINED_ENTROPY = 3.9
# Harmless candidates: UUIDs, embedded images, documentation samples, one repeated word part.
ALLOWED = [
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^(image/|iVBORw0KGgo|R0lGOD)",
    r"(?i)example|sample|dummy|placeholder",
    r"^(.{1,8})\1+$",
]

# Letter pairs that are frequent in the words of European languages: about a quarter of all pairs.
WORD_PAIRS = (
    "ab ac ad ag ai al am an ap ar as at au av ba be bi bl bo br ca ce ch ci ck cl co cr ct cu da de di do du ea ec ed ef eg ei el em en ep er es et "
    "eu ev ex fa fe fi fo fr ga ge gh gi gr ha he hi ho ia ic id ie if ig il im in io ir is it iv iz ke la ld le li ll lo ls lt lu ly ma me mi mm mo mp "
    "na nc nd ne ng ni no ns nt oc od of og ol om on oo op or os ot ou ov ow pa pe ph pl po pr qu ra rd re ri rm ro rs rt ry sa sc se sh si so sp ss st "
    "su ta te th ti to tr ts tt tu uc ue ul um un ur us ut va ve vi vo"
).split()

KINDS = ["assign", "access", "hex", "entropy"]

_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
# Candidates use the characters from + to z.
_FIRST, _SLOTS = ord("+"), ord("z") - ord("+") + 1


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern`` with their places: splitting at the pattern gives what lies between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["gap"])
        end = at + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), at.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return F.aggregate(pairs, start, step, lambda state: state["spans"])


def _hot_windows(value: Column) -> Column:
    """Offsets of the first and last window of ``value`` with enough entropy; null if there is none."""
    bits = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))
    least = (
        F.when(value.rlike("^([a-z]+|[A-Z]+)$"), MIN_ONE_CASE_LETTERS_ENTROPY)
        .when(value.rlike("^[0-9a-fA-F]+$"), MIN_HEX_ENTROPY)
        .when(value.rlike("^([a-z0-9]+|[A-Z0-9]+)$"), MIN_ONE_CASE_ENTROPY)
        .when(value.rlike("^[A-Za-z]+$"), MIN_LETTERS_ENTROPY)
        .when(value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]"), MIN_MIXED_ENTROPY)
        .otherwise(MIN_JOINED_ENTROPY)
    )
    slots = F.transform(F.split(value, ""), lambda c: F.ascii(c) - _FIRST)

    def slide(codes: Column) -> Column:
        start = F.struct(
            F.array_repeat(F.lit(0), _SLOTS).alias("counts"),
            F.lit(0.0).cast("double").alias("sum"),
            F.lit(None).cast("int").alias("first"),
            F.lit(None).cast("int").alias("last"),
        )

        def step(state: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.coalesce(F.get(codes, i - WINDOW), F.lit(-1))
            n_in, n_out = F.get(state["counts"], enters), F.get(state["counts"], leaves)
            change = F.when(enters == leaves, 0.0).otherwise(
                bits(n_in + 1) - bits(n_in) + F.when(leaves >= 0, bits(n_out - 1) - bits(n_out)).otherwise(0.0)
            )
            counts = F.transform(state["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
            total = state["sum"] + change
            hot = (i >= WINDOW - 1) & (F.log2(F.lit(WINDOW)) - total / WINDOW >= least)
            begin = i - (WINDOW - 1)
            return F.struct(
                counts.alias("counts"),
                total.alias("sum"),
                F.when(hot, F.coalesce(state["first"], begin)).otherwise(state["first"]).alias("first"),
                F.when(hot, begin).otherwise(state["last"]).alias("last"),
            )

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: F.struct(s["first"], s["last"]))

    return _let(slots, slide)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _like_words(value: Column) -> Column:
    """Whether half of the neighbouring letters or more are pairs as in words. Strings of letters and digits alone have too few to tell."""
    lower = F.lower(value)
    pairs = F.filter(F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: F.substr(lower, i, F.lit(2))), lambda p: p.rlike("^[a-z]{2}$"))
    common = F.size(F.filter(pairs, lambda p: p.isin(WORD_PAIRS)))
    return value.rlike("[+/=_-]|^[A-Za-z]+$") & (2 * common >= F.size(pairs)) & (F.size(pairs) > 0)


def _random_strings(text: Column, allowed: list[str]) -> Column:
    """Candidates with letters and a window of high entropy, cut to their random part."""
    lettered = lambda x: x["value"].rlike("[A-Za-z]")
    harmless = lambda x: F.exists(F.array(*map(F.lit, allowed)), lambda p: F.regexp(x["value"], p)) if allowed else F.lit(False)
    candidates = F.filter(_matches(text, CANDIDATE, "entropy"), lambda x: lettered(x) & ~harmless(x))

    def narrowed(x: Column) -> Column:
        def cut(hot: Column) -> Column:
            begin, size = hot["first"], hot["last"] - hot["first"] + WINDOW
            return F.struct(
                x["kind"].alias("kind"),
                (x["start"] + begin).alias("start"),
                (x["start"] + begin + size).alias("end"),
                F.substr(x["value"], begin + 1, size).alias("value"),
            )

        return _let(_hot_windows(x["value"]), cut)

    return F.filter(F.transform(candidates, narrowed), lambda x: x["start"].isNotNull() & ~_like_words(x["value"]))


def rank(span: Column) -> Column:
    """Order of kinds among spans that start together."""
    return F.array_position(F.array(*map(F.lit, KINDS)), span["kind"])


def secret_spans(text: Column, allowed: list[str] = ALLOWED) -> Column:
    """A struct of two arrays of spans: ``known`` shapes, and ``added`` random strings that none of these covers.

    Spans have a kind, start, end and value. Known ones are ordered by start,
    then as assign, access, hex.
    """
    none = F.array().cast(_SPAN)
    text = F.coalesce(text, F.lit(""))
    lower = F.lower(text)
    named = lower.contains("passw") | lower.contains("secret") | lower.contains("token") | lower.contains("api")
    value = lambda x: F.regexp_extract(x["value"], ASSIGNMENT, 1)
    assign = F.when(named, F.filter(_matches(text, ASSIGNMENT, "assign"), lambda x: F.length(value(x)) >= MIN_VALUE))
    longer = lambda spans, n: F.filter(spans, lambda x: x["end"] - x["start"] >= n)
    access = F.when(text.contains("AKIA"), longer(_matches(text, ACCESS_KEY, "access"), MIN_ACCESS_KEY))
    # Runs are maximal, so those long enough are matched alone.
    has_run = text.rlike(CANDIDATE)
    hexadecimal = F.when(has_run, _matches(text, HEXADECIMAL.replace("+", f"{{{MIN_HEXADECIMAL},}}"), "hex"))
    known = F.concat(*[F.coalesce(x, none) for x in (assign, access, hexadecimal)])
    keyed = F.array_sort(F.transform(known, lambda x: F.struct(x["start"].alias("s"), rank(x).alias("r"), x.alias("span"))))

    def add(known: Column) -> Column:
        new = lambda x: ~F.exists(known, lambda k: (k["start"] <= x["start"]) & (x["end"] <= k["end"]))
        added = F.when(has_run, F.filter(_random_strings(text, allowed), new))
        return F.struct(known.alias("known"), F.coalesce(added, none).alias("added"))

    return _let(F.transform(keyed, lambda x: x["span"]), add)


def find_secrets(docs: DataFrame, allowed: list[str] = ALLOWED) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its ``known`` and ``added`` spans."""
    found = docs.select(docs["doc_id"], secret_spans(docs["text"], allowed).alias("found"))
    return found.select("doc_id", "found.known", "found.added")
