"""Parsing the service's ``::``-delimited text files.

Rating lines are ``userId::movieId::rating::timeStamp``; catalog lines are
``movieId::title::genres`` (three fields) or, in the exercise skeleton's form,
``movieId::title``. Every parse is a projection over the raw lines, so it runs
in whole-stage generated code with no Python; the first failing rule of a line
is kept as its reject reason.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.fields import field, split_fields
from reelrank.functions.literals import finite, parse_double_literal, parse_int32, parse_int64


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a text file, or of all files in a folder: ``source`` (the file's name) and ``value``.

    Only line feeds end a line, so a carriage return stays part of its value.
    """
    return spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_name").alias("source"), "value")


def with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``fields`` (ARRAY<STRING>) and ``n_fields`` (INT) to raw lines."""
    return lines.withColumn("fields", split_fields(F.col(value))).withColumn(
        "n_fields", F.size("fields").cast("int")
    )


def parse_rating_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (null when the line is valid).

    Columns: ``keep`` columns, ``value``, ``user_id INT``, ``movie_id INT``,
    ``rating DOUBLE``, ``rated_ts BIGINT``, ``reason STRING``. The typed
    columns are null on invalid lines. The split and each cast run once per
    line: they are computed in separate projections that Catalyst keeps apart
    rather than duplicating them into the reason expression.
    """
    cols = [F.col(c) for c in keep if c != value]
    split = lines.select(*cols, F.col(value), split_fields(F.col(value)).alias("_f"))
    typed = split.select(
        *cols,
        F.col(value),
        F.size("_f").alias("_n"),
        parse_int32(field(F.col("_f"), 0)).alias("_u"),
        parse_int32(field(F.col("_f"), 1)).alias("_m"),
        parse_double_literal(field(F.col("_f"), 2)).alias("_r0"),
        parse_int64(field(F.col("_f"), 3)).alias("_t"),
    )
    typed = typed.withColumn("_r", finite(F.col("_r0"))).drop("_r0")
    reason = (
        F.when(F.col("_n") != 4, F.lit("field_count"))
        .when(F.col("_u").isNull(), F.lit("bad_user_id"))
        .when(F.col("_m").isNull(), F.lit("bad_movie_id"))
        .when(F.col("_r").isNull(), F.lit("bad_rating"))
        .when(F.col("_t").isNull(), F.lit("bad_timestamp"))
    )
    with_reason = typed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return with_reason.select(
        *cols,
        F.col(value),
        F.when(valid, F.col("_u")).alias("user_id"),
        F.when(valid, F.col("_m")).alias("movie_id"),
        F.when(valid, F.col("_r")).alias("rating"),
        F.when(valid, F.col("_t")).alias("rated_ts"),
        F.col("reason"),
    )


def rows_where(parsed: DataFrame, keep_row: Callable[[Column], Column], columns: Sequence[str]) -> DataFrame:
    """The rows of ``parsed`` for which ``keep_row(record)`` holds, as ``columns``.

    Each row is packed into a one-element array, filtered with a
    higher-order function and exploded. Unlike ``where``, this cannot be
    pushed below the parsing projections, where it would re-evaluate the
    whole parse once per column it reads.
    """
    record = F.struct(*[F.col(c) for c in columns])
    kept = F.filter(F.array(record), keep_row)
    return parsed.select(F.explode(kept).alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def valid_ratings(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The accepted lines of :func:`parse_rating_lines` as typed ratings."""
    cols = [*keep, "user_id", "movie_id", "rating", "rated_ts", "reason"]
    return rows_where(parsed, lambda r: r["reason"].isNull(), cols).drop("reason")


def rejected_lines(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",), value: str = "value") -> DataFrame:
    """The rejected lines of a parse, verbatim, with their first reason."""
    return rows_where(parsed, lambda r: r["reason"].isNotNull(), [*keep, value, "reason"])


def parse_movie_lines(lines: DataFrame, n_fields: int = 3, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Catalog lines with ``movie_id INT``, ``title``, ``genres`` and ``reason``.

    A line is valid when it has exactly ``n_fields`` fields and the first is a
    32-bit integer literal. The title is the second field verbatim (it may be
    empty); ``genres`` is the third field when ``n_fields`` is 3, else null.
    """
    cols = [F.col(c) for c in keep if c != value]
    split = lines.select(*cols, F.col(value), split_fields(F.col(value)).alias("_f"))
    typed = split.select(
        *cols,
        F.col(value),
        F.col("_f"),
        parse_int32(field(F.col("_f"), 0)).alias("_m"),
    )
    reason = F.when(F.size("_f") != n_fields, F.lit("field_count")).when(F.col("_m").isNull(), F.lit("bad_movie_id"))
    valid = F.col("reason").isNull()
    genres = field(F.col("_f"), 2) if n_fields >= 3 else F.lit(None).cast("string")
    return typed.withColumn("reason", reason).select(
        *cols,
        F.col(value),
        F.when(valid, F.col("_m")).alias("movie_id"),
        F.when(valid, field(F.col("_f"), 1)).alias("title"),
        F.when(valid, genres).alias("genres"),
        F.col("reason"),
    )


def valid_movies(parsed: DataFrame, columns: Sequence[str] = ("line_id", "movie_id", "title", "genres")) -> DataFrame:
    """The accepted lines of :func:`parse_movie_lines`."""
    return rows_where(parsed, lambda r: r["reason"].isNull(), [*columns, "reason"]).drop("reason")
