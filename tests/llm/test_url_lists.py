import random
from datetime import datetime

from reelrank.llm import url_lists

DAY = lambda n: datetime(2020, 1, n)
ENTRIES = [
    ("bad.example", "add", DAY(5)),
    ("bad.example", "add", DAY(7)),
    ("https://BAD.example/", "remove", DAY(10)),
    ("bad.example", "add", DAY(20)),
    ("site.example/Forum", "add", DAY(1)),
    ("tie.example", "add", DAY(2)),
    ("tie.example", "remove", DAY(2)),
    (None, "add", DAY(1)),
    ("", "add", DAY(1)),
    ("x.example", "add", None),
    ("x.example", "other", DAY(1)),
]
CAPTURES = [
    ("http://bad.example/x", DAY(4), False),
    ("http://bad.example/x", DAY(5), True),
    ("http://bad.example/x", DAY(5), True),
    ("https://www.Sub.Bad.example:80/?q", DAY(9), True),
    ("http://bad.example", DAY(10), False),
    ("http://bad.example", DAY(25), True),
    ("http://notbad.example", DAY(25), False),
    ("http://site.example/forum/1?p=2", DAY(3), True),
    ("http://site.example/forums", DAY(3), False),
    ("http://tie.example", DAY(3), False),
    ("http://x.example", DAY(3), False),
    ("http://bad.example", None, False),
    (None, DAY(5), False),
    ("not a url", DAY(5), False),
    ("", None, False),
]


def test_urls_with_characters_that_strict_parsers_refuse(spark):
    urls = [
        "http://bad.example/a?x=1|2",
        "http://bad.example/a b/100%",
        "http://my_site.bad.example/a",
        "http://user:word@bad.example:8080?q",
        " https://BAD.example\\a#c",
        "http://under_score.example/f|g/1",
    ]
    harmless = ["http://good.example/?u=http://bad.example/", "http://bad.example@good.example/", "http://score.example/f|g"]
    captures = spark.createDataFrame([(u, DAY(9)) for u in urls + harmless], "url string, fetched_at timestamp")
    entries = [("bad.example", "add", DAY(1)), ("under_score.example/f|g", "add", DAY(1))]
    found = url_lists.judge_captures(captures, spark.createDataFrame(entries, "entry string, action string, listed_at timestamp"))
    assert {r.url for r in found.where("blocked").collect()} == set(urls)


def test_entries_count_only_while_in_force(spark):
    captures = spark.createDataFrame([(*c, i) for i, c in enumerate(CAPTURES)], "url string, fetched_at timestamp, expected boolean, entry int")
    entries = spark.createDataFrame(ENTRIES, "entry string, action string, listed_at timestamp")
    found = url_lists.judge_captures(captures, entries)
    rows = found.collect()
    assert len(rows) == len(CAPTURES)
    assert [r for r in rows if r.blocked != r.expected] == []
    assert url_lists.judge_captures(captures, entries.where("false")).where("blocked").count() == 0
    assert url_lists.judge_captures(captures.where("false"), entries).count() == 0
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def brute_force(url, at, entries):
    """Since when the host's entries have been in force without a break, by replaying the list."""
    since = None
    for entry, action, listed in sorted(entries, key=lambda e: (e[2], e[1] == "remove")):
        if listed <= at and entry == url.split("/")[2]:
            since = None if action == "remove" else since or listed
    return since


def test_any_log_equals_replaying_it(spark):
    rng = random.Random(8)
    entries = [(f"h{rng.randrange(6)}.example", rng.choice(["add", "add", "remove"]), DAY(rng.randrange(1, 25))) for _ in range(60)]
    captures = [(f"http://h{rng.randrange(7)}.example/x", DAY(rng.randrange(1, 28)), "mine") for _ in range(200)]
    found = url_lists.judge_captures(
        spark.createDataFrame(captures, "url string, fetched_at timestamp, blocked string"),
        spark.createDataFrame(entries, "entry string, action string, listed_at timestamp"),
    ).collect()
    assert len(found) == len(captures)
    for r in found:
        assert (r.blocked, r.blocked_since) == ((since := brute_force(r.url, r.fetched_at, entries)) is not None, since)
