"""Boilerplate lines removed by how many of a site's pages carry them.

For each site, the pages that hold a line are divided by all of its pages, and
lines that are surely beyond a ratio are dropped from every page of the site. Pages with the
same lines count as one: copies of an article would otherwise turn its own
sentences into boilerplate. A page that would lose its whole text keeps it, as it is itself the
repeated thing; a column marks such pages, so that they can be left out.

Lines are compared without surrounding spaces. Blank lines are neither
counted nor dropped. Pages without a site form a site of their own. Null texts
stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import written

# Lines that a site repeats on purpose may stand on no more than a twentieth of its pages.
MAX_RATIO = 0.05
# Two pages with a line in common may be versions of one text; a third makes it the site's.
MIN_PAGES = 3
# How sure the ratio must be, in standard deviations: a few pages of a small site may share a line by chance.
CERTAINTY = 2.5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def least_ratio(n: Column, pages: Column) -> Column:
    """The lower end of Wilson's interval for the share of pages that carry a line, given ``n`` of ``pages``."""
    z, share = CERTAINTY, n / pages
    spread = z * F.sqrt(share * (1 - share) / pages + z * z / (4 * pages * pages))
    return (share + z * z / (2 * pages) - spread) / (1 + z * z / pages)


def boilerplate_lines(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site with any: the keys of its boilerplate lines.

    A site's list holds at most its mean number of lines per page divided by
    the ratio, whatever its size.
    """
    text = docs["text"]
    pages = docs.where(F.trim(text) != "").select(
        docs[site].alias("site"),
        F.xxhash64(F.transform(F.filter(_lines(text), lambda x: F.trim(x) != ""), _key)).alias("page"),
        F.array_distinct(F.transform(F.filter(_lines(text), lambda x: F.trim(x) != ""), _key)).alias("lines"),
    )
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    counts = pages.select("site", "page", F.explode("lines").alias("line")).distinct().groupBy("site", "line").agg(F.count("*").alias("n"))
    totals = totals.withColumnRenamed("site", "host")
    common = counts.where(F.col("n") >= min_pages).join(totals, F.col("site").eqNullSafe(F.col("host")))
    return common.where(least_ratio(F.col("n"), F.col("pages")) > max_ratio).groupBy("site").agg(F.collect_set("line").alias("lines"))


def clean_lines(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` in a struct ``doc``, with the cleaned ``text`` and ``n_dropped`` lines beside it.

    ``only_boilerplate`` marks pages that keep their text because nothing else is in it.
    """
    common = written(boilerplate_lines(docs, site, max_ratio, min_pages), "boilerplate")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    joined = rows.join(common, F.col(f"doc.`{site}`").eqNullSafe(common["site"]), "left")
    kept = F.filter(_lines(F.col("doc.text")), lambda x: ~F.array_contains("lines", _key(x)))
    joined = joined.select("doc", F.when(F.col("lines").isNotNull(), kept).alias("kept"))
    changed = F.exists("kept", lambda x: F.trim(x) != "")
    written_on = F.exists(_lines(F.col("doc.text")), lambda x: F.trim(x) != "")
    return joined.select(
        "doc",
        F.when(changed, F.array_join("kept", "\n")).otherwise(F.col("doc.text")).alias("text"),
        F.when(changed, F.size(_lines(F.col("doc.text"))) - F.size("kept")).otherwise(0).cast("long").alias("n_dropped"),
        F.coalesce(~changed & written_on, F.lit(False)).alias("only_boilerplate"),
    )


def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines gone from ``text``, all columns and rows kept."""
    cleaned = clean_lines(docs, site, max_ratio, min_pages)
    return cleaned.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
