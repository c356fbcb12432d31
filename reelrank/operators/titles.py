"""Choosing one title per catalog id and rendering report lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def titles(movies: DataFrame, item: str = "movie_id", title: str = "title") -> DataFrame:
    """One row per catalog id: its smallest non-null title by code-point order.

    Spark compares strings by their UTF-8 bytes, which orders code points.
    Ids whose titles are all null get a null title.
    """
    return movies.groupBy(item).agg(F.min(title).alias(title))


def catalog_ids(movies: DataFrame) -> DataFrame:
    """Distinct catalog ids."""
    return movies.select("movie_id").distinct()


def report_line(position: Column, title: Column) -> Column:
    """``'<position>: <title>'``; a null title leaves the part after ``': '`` empty."""
    return F.concat(position.cast("string"), F.lit(": "), F.coalesce(title, F.lit("")))


def lookup_titles(ids: DataFrame, movies: DataFrame) -> DataFrame:
    """``ids`` (with ``movie_id``) joined to one title per id (left join)."""
    return ids.join(titles(movies), "movie_id", "left")
