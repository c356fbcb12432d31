"""The Spark parser against an independent pure-Python statement of the rules, on random lines."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelrank.sources.text import parse_rating_lines

_INT = re.compile(r"[+-]?[0-9]+")
_FLOAT = re.compile(
    r"[\x00-\x20]*([+-]?)(?:((?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    r"|0[xX]((?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+))[fFdD]?[\x00-\x20]*"
)


def fields_of(value: str) -> list[str]:
    """Left-to-right split on '::', trailing empty fields dropped, '' stays one field."""
    if value == "":
        return [""]
    parts = value.split("::")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def parse_int(text: str, bits: int):
    if not _INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def parse_double(text: str):
    m = _FLOAT.fullmatch(text)
    if not m:
        return None
    sign, dec, hexa = m.groups()
    try:
        v = float(dec) if dec is not None else float.fromhex("0x" + hexa)
    except OverflowError:
        return None
    v = -v if sign == "-" else v
    return v if math.isfinite(v) else None


def expected(value: str):
    f = fields_of(value)
    if len(f) != 4:
        return "field_count", None
    u, m, r, t = parse_int(f[0], 32), parse_int(f[1], 32), parse_double(f[2]), parse_int(f[3], 64)
    for reason, v in (("bad_user_id", u), ("bad_movie_id", m), ("bad_rating", r), ("bad_timestamp", t)):
        if v is None:
            return reason, None
    return None, (u, m, r, t)


# Made-up field pieces, valid and malformed, for random rating lines.
_piece = st.sampled_from(
    ["0", "7", "42", "+3", "-5", "007", "2147483647", "2147483648", "-2147483648", "9223372036854775807",
     "9223372036854775808", "4.5", " 4.5 ", "4.5d", "3F", ".5", "5.", "1e3", "1e999", "1e-400", "0x1p2", "0x.8p1",
     "0x10", "NaN", "Infinity", "1_0", "four", "", " ", "\r", "1\r", "٣", ":", "x", "1.0", "-0"]
)
_line = st.lists(_piece, min_size=0, max_size=6).map(lambda ps: "::".join(ps)) | st.text(
    alphabet=st.sampled_from(list("0123456789:+-.edx \r")), max_size=24
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_line, min_size=300, max_size=300))
def test_parser_matches_python_statement(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id BIGINT, value STRING")
    got = {r["line_id"]: r for r in parse_rating_lines(df).collect()}
    for i, value in enumerate(lines):
        reason, typed = expected(value)
        row = got[i]
        assert row["reason"] == reason, repr(value)
        if typed is not None:
            assert (row["user_id"], row["movie_id"], row["rating"], row["rated_ts"]) == typed, repr(value)
