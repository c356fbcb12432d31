"""Ingest jobs: raw text lines to typed tables, with rejects quarantined.

Each job parses its lines once and writes every line once, into
``<out_dir>/lines/status=accepted`` (the typed table) or
``<out_dir>/lines/status=rejected`` (the quarantine, raw line and reason).
Outputs are new tables under a caller-given folder; existing tables are
never replaced. Jobs return what they wrote, read back, so the result is
what a downstream reader will see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.metrics import is_real
from reelrank.sources.tables import PERSONAL_SOURCE, read_if_written
from reelrank.sources.text import parse_movie_lines, parse_rating_lines, rows_where, valid_ratings

ACCEPTED_RATING_COLUMNS = ("line_id", "source", "user_id", "movie_id", "rating", "rated_ts")


def corpus_lines(rating_lines: DataFrame) -> DataFrame:
    """Rating lines of the corpus files (the personal file excluded)."""
    return rating_lines.where(F.col("source") != PERSONAL_SOURCE)


def personal_lines(rating_lines: DataFrame) -> DataFrame:
    """Lines of the personal ratings file."""
    return rating_lines.where(F.col("source") == PERSONAL_SOURCE)


def accepted_ratings(rating_lines: DataFrame) -> DataFrame:
    """Valid lines as ``line_id, source, user_id, movie_id, rating, rated_ts``."""
    parsed = parse_rating_lines(rating_lines, keep=("line_id", "source"))
    return valid_ratings(parsed, keep=("line_id", "source"))


def _write(df: DataFrame, path: str) -> None:
    """Writes a new table; an existing path is an error, never replaced."""
    df.write.mode("errorifexists").parquet(path)


def write_outcomes(parsed: DataFrame, path: str) -> None:
    """Writes each parsed line once, under ``status=accepted`` or ``status=rejected``.

    The two partitions are the accepted table and the quarantine. One scan,
    one parse and one write produce both, and every line lands in exactly
    one of them. The raw value is kept only for rejected lines.
    """
    rejected = F.col("reason").isNotNull()
    out = parsed.withColumn("value", F.when(rejected, F.col("value"))).withColumn(
        "status", F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted"))
    )
    out.write.mode("errorifexists").partitionBy("status").parquet(path)


def read_outcome(spark: SparkSession, path: str, status: str, columns: list[str], schema: str) -> DataFrame:
    """One side of :func:`write_outcomes`; empty when no line had that outcome.

    The table root is read and the partition filtered (only that folder is
    listed), so a streaming sink's commit log decides which files count.
    """
    table = read_if_written(spark, path)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.where(F.col("status") == status).select(*columns)


RATING_SCHEMA = "line_id BIGINT, source STRING, user_id INT, movie_id INT, rating DOUBLE, rated_ts BIGINT"
RATING_REJECT_SCHEMA = "line_id BIGINT, source STRING, value STRING, reason STRING"
MOVIE_SCHEMA = "line_id BIGINT, movie_id INT, title STRING, genres STRING"


def accepted_rating_table(spark: SparkSession, path: str) -> DataFrame:
    return read_outcome(spark, path, "accepted", list(ACCEPTED_RATING_COLUMNS), RATING_SCHEMA)


def rating_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_outcome(spark, path, "rejected", ["line_id", "source", "value", "reason"], RATING_REJECT_SCHEMA)


def ingest_rating_files(rating_lines: DataFrame, out_dir: str) -> DataFrame:
    """Valid lines to the accepted table, the rest to the quarantine, in one pass.

    Both live under ``out_dir/lines``: ``status=accepted`` holds typed
    ratings, ``status=rejected`` the raw lines with their first reason.
    """
    spark = rating_lines.sparkSession
    write_outcomes(parse_rating_lines(rating_lines, keep=("line_id", "source")), f"{out_dir}/lines")
    return accepted_rating_table(spark, f"{out_dir}/lines")


def ingest_movie_file(movie_lines: DataFrame, out_dir: str) -> DataFrame:
    """Valid three-field catalog lines to the accepted table, the rest to the quarantine."""
    spark = movie_lines.sparkSession
    write_outcomes(parse_movie_lines(movie_lines, 3), f"{out_dir}/lines")
    return read_outcome(spark, f"{out_dir}/lines", "accepted", ["line_id", "movie_id", "title", "genres"], MOVIE_SCHEMA)


def merge_ratings(log: DataFrame, file_ratings: DataFrame) -> DataFrame:
    """One current rating per (user, movie) from the log and parsed file lines.

    The winner has the largest ``rated_ts`` (null is oldest); on a tie a file
    line beats a log row, then the larger line id, then the larger rating.
    Two hash aggregations, both combining map-side so a hot pair never
    gathers in one task: first per (pair, rated_ts, origin) the best rating
    (the largest line id's for file lines, whose ids are unique; the largest
    for log rows), then per pair the group with the largest (rated_ts,
    origin), packed into one exact DECIMAL key so ``max_by`` has no ties.
    """
    def rows(df: DataFrame, from_file: bool) -> DataFrame:
        return df.select(
            F.col("user_id").cast("bigint").alias("user_id"),
            F.col("movie_id").cast("bigint").alias("movie_id"),
            F.col("rated_ts").cast("bigint").alias("rated_ts"),
            F.lit(1 if from_file else 0).alias("from_file"),
            (F.col("line_id").cast("bigint") if from_file else F.lit(None).cast("bigint")).alias("line_id"),
            F.col("rating").cast("double").alias("rating"),
        )

    candidates = rows(log.where(is_real(F.col("rating"))), False).unionByName(rows(file_ratings, True))
    per_group = candidates.groupBy("user_id", "movie_id", "rated_ts", "from_file").agg(
        F.when(F.first("from_file") == 1, F.max_by("rating", "line_id")).otherwise(F.max("rating")).alias("rating")
    )
    # rated_ts + 2^63 + 1 maps every BIGINT above 0, leaving 0 for null (oldest);
    # doubling and adding the origin puts file lines above log rows on a tie.
    shifted = F.coalesce(
        F.col("rated_ts").cast("decimal(21,0)") + F.lit(str(2**63 + 1)).cast("decimal(21,0)"), F.lit(0).cast("decimal(21,0)")
    )
    key = (shifted * F.lit(2) + F.col("from_file")).cast("decimal(21,0)")
    best = per_group.withColumn("_k", key).groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "_k").alias("rating"), F.max_by("rated_ts", "_k").alias("rated_ts")
    )
    return best


def merge_rating_files(log: DataFrame, rating_lines: DataFrame, out_dir: str) -> DataFrame:
    """Upserts the valid corpus lines into the log; writes the line outcomes and ``merged``.

    Merging the same lines into the merged table again yields the same table:
    a file line that won keeps winning its tie against its own copy in the
    log, and a log row that won still beats the line.
    """
    spark = log.sparkSession
    write_outcomes(parse_rating_lines(corpus_lines(rating_lines), keep=("line_id", "source")), f"{out_dir}/lines")
    merged = merge_ratings(log, accepted_rating_table(spark, f"{out_dir}/lines"))
    _write(merged, f"{out_dir}/merged")
    return spark.read.parquet(f"{out_dir}/merged")


def merge_catalog(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per id of the catalog or the valid update lines.

    The update line with the largest line id wins; ids without updates keep
    the catalog row with the smallest title (nulls last), then the smallest
    genres (nulls last). Titles are compared exactly as stored.
    """
    def key_cols(prio, line, title, genres):
        return F.struct(
            F.lit(prio).alias("prio"),
            line.alias("neg_line"),
            title.isNull().alias("title_null"),
            title.alias("title_key"),
            genres.isNull().alias("genres_null"),
            genres.alias("genres_key"),
            title.alias("title"),
            genres.alias("genres"),
        )

    from_updates = updates.select(
        F.col("movie_id").cast("bigint").alias("movie_id"),
        key_cols(0, -F.col("line_id").cast("bigint"), F.col("title"), F.col("genres")).alias("k"),
    )
    from_catalog = movies.select(
        F.col("movie_id").cast("bigint").alias("movie_id"),
        key_cols(1, F.lit(0).cast("bigint"), F.col("title"), F.col("genres")).alias("k"),
    )
    best = from_updates.unionByName(from_catalog).groupBy("movie_id").agg(F.min("k").alias("k"))
    return best.select("movie_id", F.col("k.title").alias("title"), F.col("k.genres").alias("genres"))


def merge_catalog_update(movies: DataFrame, movie_lines: DataFrame, out_dir: str) -> DataFrame:
    """Upserts the valid catalog update lines; writes the line outcomes and ``catalog``."""
    spark = movies.sparkSession
    write_outcomes(parse_movie_lines(movie_lines, 3), f"{out_dir}/lines")
    updates = read_outcome(spark, f"{out_dir}/lines", "accepted", ["line_id", "movie_id", "title", "genres"], MOVIE_SCHEMA)
    _write(merge_catalog(movies, updates), f"{out_dir}/catalog")
    return spark.read.parquet(f"{out_dir}/catalog")


def resume_rating_ingest(
    rating_lines: DataFrame, out_dir: str, max_sources: int | None = None, group_sources: int = 1000
) -> DataFrame:
    """Loads the corpus files in groups, resumable after a stop.

    Each attempt parses and writes up to ``group_sources`` files in one job,
    into a partition of its own under ``attempts``; only after that write
    finishes are its (source, attempt) pairs appended to ``progress``. A
    restart skips recorded sources and loads the others in new attempts, so
    the partial files of a stopped attempt are never read: readers follow
    ``progress``, not the folder listing. Nothing is deleted.
    ``max_sources`` stops after that many sources (a planned stop); the table
    returned holds what is loaded so far.
    """
    spark = rating_lines.sparkSession
    lines = corpus_lines(rating_lines)
    left = max_sources
    while left is None or left > 0:
        pending = lines.select("source").distinct()
        done = read_if_written(spark, f"{out_dir}/progress")
        if done is not None:
            pending = pending.join(done, "source", "left_anti")
        size = group_sources if left is None else min(group_sources, left)
        names = [r["source"] for r in pending.orderBy("source").limit(size).collect()]  # the names of one group
        if not names:
            break
        attempt = f"run-{uuid.uuid4().hex}"
        parsed = parse_rating_lines(lines.where(F.col("source").isin(names)), keep=("line_id", "source"))
        write_outcomes(parsed, f"{out_dir}/attempts/attempt={attempt}")
        recorded = spark.createDataFrame([(n, attempt) for n in names], "source STRING, attempt STRING")
        recorded.coalesce(1).write.mode("append").parquet(f"{out_dir}/progress")
        left = None if left is None else left - len(names)
    return loaded_ratings(spark, out_dir)


def _recorded(spark: SparkSession, out_dir: str, status: str, columns: list[str], schema: str) -> DataFrame:
    """One outcome of the recorded attempts, in one read however many there were."""
    progress = read_if_written(spark, f"{out_dir}/progress")
    if progress is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(f"{out_dir}/attempts").where(F.col("status") == status)
    return rows.join(progress, ["source", "attempt"], "left_semi").select(*columns)


def loaded_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted rows of the recorded attempts of :func:`resume_rating_ingest`."""
    return _recorded(spark, out_dir, "accepted", list(ACCEPTED_RATING_COLUMNS), RATING_SCHEMA)


def loaded_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines of the recorded attempts of :func:`resume_rating_ingest`."""
    return _recorded(spark, out_dir, "rejected", ["line_id", "source", "value", "reason"], RATING_REJECT_SCHEMA)


class MalformedLineError(ValueError):
    """A strict load met a line the parser rejects."""


def first_invalid_line(parsed: DataFrame, value: str = "value") -> str | None:
    """The value of one rejected line, or None when every line is valid (scans all lines)."""
    row = rows_where(parsed, lambda r: r["reason"].isNotNull(), [value, "reason"]).limit(1).collect()
    return None if not row else f"{row[0]['reason']}: {row[0][value]!r}"


def strict_load_ratings(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Corpus ratings, but only when every rating line and two-field movie line is valid.

    Every line is checked by a scan before any row is returned, so asking
    for part of the result cannot skip the check. The returned plan also
    raises on an invalid line, guarding re-reads of changed inputs.
    """
    ratings = parse_rating_lines(corpus_lines(rating_lines))
    movies = parse_movie_lines(movie_lines, 2)
    for parsed in (ratings, movies):
        bad = first_invalid_line(parsed)
        if bad is not None:
            raise MalformedLineError(f"malformed line, {bad}")
    guarded = ratings.where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed line: "), F.col("value")))
        )
    )
    return valid_ratings(guarded)


def ingest_audit_summary(rating_lines: DataFrame) -> DataFrame:
    """Per source: lines, valid lines, rejects per first reason, repeated lines.

    A line is repeated when an earlier line (smaller line id) of the same
    source has the same value: per (source, value) all lines but the first
    are repeats, so it is a count minus one, with no window over a file.
    """
    parsed = parse_rating_lines(rating_lines, keep=("line_id", "source"))
    reasons = ("field_count", "bad_user_id", "bad_movie_id", "bad_rating", "bad_timestamp")
    counts = parsed.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(f"n_{r}") for r in reasons],
    )
    repeats = (
        rating_lines.groupBy("source", "value")
        .agg((F.count(F.lit(1)) - 1).alias("r"))
        .groupBy("source")
        .agg(F.sum("r").cast("bigint").alias("n_repeated"))
    )
    return counts.join(repeats, "source", "left").select(
        "source",
        *[F.col(c).cast("bigint").alias(c) for c in ["n_lines", "n_valid"] + [f"n_{r}" for r in reasons]],
        F.coalesce(F.col("n_repeated"), F.lit(0)).cast("bigint").alias("n_repeated"),
    )
