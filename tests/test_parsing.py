"""Parser rules on hand-written lines, including malformed and unusual ones."""

from __future__ import annotations

import pytest

from reelrank.sources.text import parse_movie_lines, parse_rating_lines, read_lines, with_fields

# Made-up raw lines for the test, valid and malformed.
RATING_CASES = [
    ("1::10::4.5::1000", None, (1, 10, 4.5, 1000)),
    ("1::10::4.5::1000::", None, (1, 10, 4.5, 1000)),
    ("+1::-10::99::0", None, (1, -10, 99.0, 0)),
    ("1::10:: 4.5 ::1000", None, (1, 10, 4.5, 1000)),
    ("1::10::4.5d::1000", None, (1, 10, 4.5, 1000)),
    ("1::10::0x1p2::1000", None, (1, 10, 4.0, 1000)),
    ("1::10::5::1000", None, (1, 10, 5.0, 1000)),
    ("1:: 10::4.5::1000", "bad_movie_id", None),
    ("1::10::1_0::1000", "bad_rating", None),
    ("1::10::4.5", "field_count", None),
    ("1::10::4.5::1000::x", "field_count", None),
    ("1::::4.5::1000", "bad_movie_id", None),
    ("1.0::10::4.5::1000", "bad_user_id", None),
    ("2147483648::10::4.5::1000", "bad_user_id", None),
    ("", "field_count", None),
    ("1::10::NaN::1000", "bad_rating", None),
    ("1::10::Infinity::1000", "bad_rating", None),
    ("1::10::1e999::1000", "bad_rating", None),
    ("٣::10::4.5::1000", "bad_user_id", None),
    ("1::10::4.5::1000\r", "bad_timestamp", None),
    ("1,10,4.5,1000", "field_count", None),
]

MOVIE3_CASES = [
    ("10::Alpha: Part II::Drama", None, "Alpha: Part II"),
    ('10::"Q" x::Drama', None, '"Q" x'),
    ("10::::Drama", None, ""),
    ("10::Alpha:::", None, "Alpha"),
    ("10::Alpha::", "field_count", None),
    ('10::"A::B"::Drama', "field_count", None),
    (" 10::Alpha::Drama", "bad_movie_id", None),
]


def test_rating_lines(spark):
    lines = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(RATING_CASES)], "line_id BIGINT, value STRING")
    got = {r["line_id"]: r for r in parse_rating_lines(lines).collect()}
    for i, (value, reason, typed) in enumerate(RATING_CASES):
        row = got[i]
        assert row["reason"] == reason, value
        if typed is not None:
            assert (row["user_id"], row["movie_id"], row["rating"], row["rated_ts"]) == typed, value


def test_three_field_movie_lines(spark):
    lines = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(MOVIE3_CASES)], "line_id BIGINT, value STRING")
    got = {r["line_id"]: r for r in parse_movie_lines(lines, 3).collect()}
    for i, (value, reason, title) in enumerate(MOVIE3_CASES):
        assert got[i]["reason"] == reason, value
        if title is not None:
            assert got[i]["title"] == title and got[i]["movie_id"] == 10


def test_two_field_movie_lines(spark):
    lines = spark.createDataFrame([(1, "10::Alpha"), (2, "10::Alpha::Drama")], "line_id BIGINT, value STRING")
    got = {r["line_id"]: r["reason"] for r in parse_movie_lines(lines, 2).collect()}
    assert got == {1: None, 2: "field_count"}


@pytest.mark.parametrize(
    "value,fields",
    [
        ("a:::b", ["a", ":b"]),
        ("", [""]),
        ("::", []),
        ("::::", []),
        (":::", ["", ":"]),
        ("1::T:::", ["1", "T", ":"]),
        ("a::::", ["a"]),
        ("a:::::", ["a", "", ":"]),
        ("::a", ["", "a"]),
        ("x\r", ["x\r"]),
    ],
)
def test_split_follows_the_service(spark, value, fields):
    df = spark.createDataFrame([(value,)], "value STRING")
    assert with_fields(df).first()["fields"] == fields


def test_text_files_are_read_line_by_line(spark, out_dir):
    for name, text in (("a.dat", "1::2::3.5::4\n1::3::5::6\r\n\n"), ("b.dat", "7::8::1::9")):
        with open(f"{out_dir}/{name}", "w", newline="") as f:
            f.write(text)
    lines = {(r["source"], r["value"]) for r in read_lines(spark, out_dir).collect()}
    assert lines == {("a.dat", "1::2::3.5::4"), ("a.dat", "1::3::5::6\r"), ("a.dat", ""), ("b.dat", "7::8::1::9")}
