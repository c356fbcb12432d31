"""Captures judged by the URL lists that were in force when they were fetched.

A list is a log of dated entries: a host or a host with a path, added or
removed at some time. Successive rows of an entry become validity intervals,
and an as-of join meets each capture with the intervals that contain its fetch
time. An entry covers its subdomains and the paths below its own.

A capture's URL is looked up by its host, the host's parent domains and its
leading path segments, all by equality, so no capture is compared with a whole
list. Captures of one URL at one time are looked up once.

URLs that are null or have no host, and captures without a time, match
nothing. Entries without a time, a name or a known action are ignored; of
several rows for one entry and time, a removal wins. All captures stay in the
result, repeated rows too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import written


# Host and path as browsers find them, whatever characters the rest of the URL has; a user name and a port are left out.
_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\\\s]*@)?(\[[^/\]]*\]|[^/?#\\\s:]*)[^/?#\\]*([^?#]*)"


def _host(url: Column) -> Column:
    return F.regexp_replace(F.lower(F.regexp_extract(url, _URL, 1)), r"^www\.|\.$", "")


def _path(url: Column) -> Column:
    return F.trim(F.regexp_extract(url, _URL, 2))


def _segments(path: Column) -> Column:
    return F.filter(F.split(F.coalesce(path, F.lit("")), r"[/\\]"), lambda x: x != "")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(entry, valid_from, valid_until)`` from rows ``entry, action, listed_at``.

    ``action`` is ``add`` or ``remove``; ``valid_until`` is exclusive and null
    for an entry in force to this day.
    """
    url = F.concat(F.lit("http://"), F.regexp_replace(F.trim(F.lower(entries["entry"])), "^[a-z]+://", ""))
    name = F.concat_ws("/", _host(url), F.array_join(_segments(_path(url)), "/"))
    events = entries.where(entries["action"].isin("add", "remove") & entries["listed_at"].isNotNull()).select(
        F.regexp_replace(name, "/$", "").alias("entry"), entries["listed_at"].alias("valid_from"), (entries["action"] == "add").alias("added")
    )
    events = events.where("entry <> ''").groupBy("entry", "valid_from").agg(F.min("added").alias("added"))
    # An entry added again while in force stays in force since its first addition.
    in_order = Window.partitionBy("entry").orderBy("valid_from")
    events = events.withColumn("before", F.lag("added").over(in_order)).where("before is null or before <> added").drop("before")
    following = F.lead("valid_from").over(in_order)
    return events.withColumn("valid_until", following).where("added").select("entry", "valid_from", "valid_until")


def lookup_names(url: Column, depth: int) -> Column:
    """What entries that cover ``url`` may be called; ``depth`` is the most path segments any entry has."""
    labels = F.split(_host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    if not depth:
        return domains
    parts = F.slice(_segments(_path(url)), 1, depth)
    paths = F.transform(parts, lambda _, i: F.lower(F.array_join(F.slice(parts, 1, i + 1), "/")))
    below = F.transform(paths, lambda p: F.concat(_host(url), F.lit("/"), p))
    return F.array_distinct(F.concat(domains, below))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (``url``, ``fetched_at`` and more) with the entries active at fetch time.

    Adds ``blocked``, ``n_entries`` and, of the longest-standing one,
    ``blocked_by`` and ``blocked_since``. Columns that are already called so
    give way.
    """
    captures = captures.drop("blocked", "n_entries", "blocked_by", "blocked_since")
    intervals = written(validity_intervals(entries), "list-intervals")
    depth = intervals.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0
    fetched = captures.select(captures["url"], captures["fetched_at"]).distinct()
    names = fetched.where(_host(F.col("url")) != "").select("url", "fetched_at", F.explode(lookup_names(F.col("url"), depth)).alias("entry"))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    hits = names.join(intervals, "entry").where(in_force).groupBy("url", "fetched_at")
    hits = hits.agg(F.min(F.struct("valid_from", "entry")).alias("oldest"), F.count("*").alias("n"))
    hits = hits.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at"), "oldest", "n")
    joined = captures.join(hits, (captures["url"] == hits["_url"]) & (captures["fetched_at"] == hits["_at"]), "left")
    return joined.select(
        *[captures[c] for c in captures.columns],
        hits["n"].isNotNull().alias("blocked"),
        F.coalesce(hits["n"], F.lit(0)).alias("n_entries"),
        hits["oldest"]["entry"].alias("blocked_by"),
        hits["oldest"]["valid_from"].alias("blocked_since"),
    )
