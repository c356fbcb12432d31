"""Conversations of any known layout as one training text with a loss mask.

A record is a JSON object. The paths of its fields, without list positions,
are hashed to a fingerprint that selects a declared mapping, so a new source
needs a new ``Layout`` and no code. The mapping yields canonical turns (role
and text), which are written between turn marks. A text that itself contains
a mark gets a backslash inside it, one more than it has already, so every text
can be read back exactly. The loss mask spans the assistant's texts alone.

Null texts count as empty and null roles as an empty role. Records that are
null, no JSON object or of an unknown layout stay in the result without a
text, with the fingerprint that a new layout would need.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    ``turns`` pairs a role with the fields whose texts, joined by blank lines,
    make up that turn. Alternatively ``messages`` names a list, and ``role``
    and ``text`` the fields of its items. ``optional`` fields may be absent.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    optional: tuple[str, ...] = ()

    def fingerprints(self) -> set[str]:
        fields = {f for _, names in self.turns for f in names}
        if self.messages:
            fields |= {self.messages, f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"}
        absent = [set(c) for n in range(len(self.optional) + 1) for c in combinations(self.optional, n)]
        return {fingerprint_of(fields - a) for a in absent}

    def read(self, record: dict) -> list[tuple[str, str]]:
        turns = [(role, [record[f] for f in names if f in record]) for role, names in self.turns]
        out = [(role, "\n\n".join(t or "" for t in texts)) for role, texts in turns if texts]
        items = record[self.messages] if self.messages else []
        return out + [(ROLES.get(m[self.role], m[self.role]) or "", m[self.text] or "") for m in items]


# Names that some layouts give to the usual roles.
ROLES = {"human": "user", "gpt": "assistant"}
LAYOUTS = (
    Layout("messages", messages="messages", role="role", text="content"),
    Layout("exchange", messages="conversations", role="from", text="value"),
    Layout("completion", turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(
        "instruction",
        turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
        optional=("system", "input"),
    ),
)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The paths of all fields below ``value``; items of a list share theirs."""
    if isinstance(value, dict):
        for key, below in value.items():
            yield f"{path}.{key}" if path else key
            yield from field_paths(below, f"{path}.{key}" if path else key)
    elif isinstance(value, list):
        for item in value:
            yield from field_paths(item, f"{path}[]")


def fingerprint_of(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


@lru_cache
def _mappings(layouts: tuple[Layout, ...]) -> dict[str, Layout]:
    return {f: layout for layout in layouts for f in layout.fingerprints()}


def escape(text: str) -> str:
    return re.sub(r"<(\\*/?turn)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*/?turn)", r"<\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The training text of canonical turns and the spans that count for the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<turn {json.dumps(role)}>\n", escape(text)
        if role == TRAINED_ROLE:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, "</turn>\n"]
        at += sum(map(len, parts[-3:]))
    return "".join(parts), spans


_TURN = re.compile(r'<turn ("(?:[^"\\]|\\.)*")>\n(.*?)</turn>\n', re.DOTALL)


def parse(formatted: str) -> list[dict[str, str]]:
    """The turns of a training text; the inverse of :func:`render`."""
    return [{"role": json.loads(m[1]), "text": unescape(m[2])} for m in _TURN.finditer(formatted)]


def _object(record: str | None) -> dict | None:
    try:
        value = json.loads(record) if record is not None else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def format_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, record: str = "record") -> DataFrame:
    """``records`` with the JSON column ``record`` replaced by its training text.

    Adds ``fingerprint``, ``layout``, ``formatted`` and ``loss_spans`` (code
    points, ends exclusive). Columns that are already called so give way.
    """
    added = StructType.fromDDL("fingerprint string, layout string, formatted string, loss_spans array<struct<start:int,end:int>>")
    records = records.drop(*(set(added.names) - {record}))
    kept = [f for f in records.schema.fields if f.name != record]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mappings = _mappings(layouts)
        for batch in batches:
            rows: list[tuple] = []
            for value in map(_object, batch[record].to_pylist()):
                found = fingerprint_of(set(field_paths(value))) if value is not None else None
                layout = mappings.get(found)
                if layout is None and value is not None and not any(value.values()):  # an empty list has no items to tell it by
                    layout = next((x for x in layouts if set(value) == {x.messages}), None)
                rows.append((found, layout.name, *render(layout.read(value))) if layout else (found, None, None, None))
            columns = list(zip(*rows)) or [()] * 4
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [spans])]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *arrays], [f.name for f in [*kept, *added.fields]])

    return records.mapInArrow(formatted, StructType([*kept, *added.fields]))


def turns_of(formatted: Column) -> Column:
    """The turns read back from a training text."""

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def turns(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([parse(t) if t is not None else None for t in texts.to_pylist()], kind)

    return turns(formatted)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask as it was written, in order."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(["".join(unescape(t[s["start"] : s["end"]]) for s in x) if t is not None else None for t, x in pairs], pa.string())

    return masked(formatted, spans)


def summarise(formatted: DataFrame) -> DataFrame:
    """Sizes and digests per conversation (``conv_id``), read back from the training texts."""
    read = formatted.select(
        "conv_id",
        "layout",
        F.length("formatted").cast("long").alias("formatted_chars"),
        turns_of(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )
