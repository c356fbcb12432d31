"""Streaming jobs: line ingest, exact-repeat removal and running daily reports.

Each job reads the Parquet files of its table in a folder as a file stream, runs until all available input
is consumed, and returns its result table read back. Re-running with the
same output folder resumes from the checkpoint: consumed files are not read
again and committed output is not written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from reelrank.functions.metrics import is_real
from reelrank.operators.als import equation_sums, solve_sums, vector_rank
from reelrank.operators.stats import MICROS_PER_DAY, utc_day_of_epoch_seconds, utc_day_of_timestamp
from reelrank.session import bounded_broadcast
from reelrank.sources.tables import PERSONAL_SOURCE, read_if_written
from reelrank.sources.ingest import accepted_rating_table
from reelrank.sources.text import parse_rating_lines
from reelrank.streaming.common import append_to_files, file_stream, latest_by_key, run, upsert_by_batch

# Files per micro-batch: a large backlog is consumed in bounded batches, each
# committed to the checkpoint, so a restart repeats at most one batch.
DEFAULT_FILES_PER_BATCH = 1000

RATING_LINES_SCHEMA = StructType(
    [StructField("line_id", LongType()), StructField("source", StringType()), StructField("value", StringType())]
)
MOVIE_RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("rated_ts", LongType()),
        StructField("arrived_at", TimestampType()),
    ]
)


def stream_ingest_rating_lines(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Streams corpus rating lines into one sink partitioned by outcome.

    ``out_dir/lines/status=accepted`` receives typed ratings and
    ``status=rejected`` the raw lines with their reason; each line is parsed
    once and written once, exactly once across restarts.
    """
    lines = file_stream(spark, folder, RATING_LINES_SCHEMA, max_files_per_trigger)
    parsed = parse_rating_lines(lines.where(F.col("source") != PERSONAL_SOURCE), keep=("line_id", "source"))
    rejected = F.col("reason").isNotNull()
    tagged = parsed.withColumn("value", F.when(rejected, F.col("value"))).withColumn(
        "status", F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted"))
    )
    run(append_to_files(tagged, f"{out_dir}/lines", f"{out_dir}/_checkpoints/lines", ["status"]))
    return accepted_rating_table(spark, f"{out_dir}/lines")


def stream_dedup_ratings(
    spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Streams the ratings log, dropping rows equal in all columns to an earlier row.

    Rows may come in any order and however late. Exact repeats share
    ``arrived_at``, so the output is kept by UTC month of arrival, in order of
    time, and a batch is compared only with the stretch of each month that it
    touches. A batch that runs again after a failure finds its own rows written
    and adds nothing.
    """
    path, columns = f"{out_dir}/ratings", MOVIE_RATINGS_SCHEMA.fieldNames()
    month, at = F.col("arrival_month"), F.col("arrived_at")

    def add_new_rows(batch: DataFrame, _: int) -> None:
        rows = batch.distinct().withColumn("arrival_month", F.trunc(utc_day_of_timestamp(at), "month"))
        earlier = read_if_written(batch.sparkSession, path)
        if earlier is not None:
            seen = month.isNull()
            for touched, first, last in rows.where(month.isNotNull()).groupBy(month).agg(*[F.unix_micros(f(at)) for f in (F.min, F.max)]).collect():
                seen |= (month == F.lit(touched)) & at.between(*[F.timestamp_micros(F.lit(t)) for t in (first, last)])
            earlier = earlier.where(seen)
            rows = rows.join(earlier, [rows[c].eqNullSafe(earlier[c]) for c in columns], "left_anti")
        # One month's rows meet in few files; a month with very many is split.
        rows = rows.hint("rebalance", month).sortWithinPartitions(month, at)
        rows.write.mode("append").partitionBy("arrival_month").parquet(path)

    stream = file_stream(spark, folder, MOVIE_RATINGS_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(add_new_rows)
    run(stream.option("checkpointLocation", f"{out_dir}/_checkpoints/ratings").trigger(availableNow=True).start())
    written = read_if_written(spark, path)
    return spark.createDataFrame([], MOVIE_RATINGS_SCHEMA) if written is None else written.select(columns)


def stream_daily_movie_counts(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Running count and mean rating per (UTC day of rating time, movie).

    No watermark: a rating given long ago still updates its day, so the
    state keeps one entry per (day, movie) seen.
    """
    rows = file_stream(spark, folder, MOVIE_RATINGS_SCHEMA, max_files_per_trigger)
    counts = (
        rows.where(F.col("rated_ts").isNotNull() & is_real(F.col("rating")))
        .groupBy(utc_day_of_epoch_seconds(F.col("rated_ts")).alias("day"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )
    run(upsert_by_batch(counts, f"{out_dir}/updates", f"{out_dir}/_checkpoints/updates"))
    return latest_by_key(
        spark, f"{out_dir}/updates", ["day", "movie_id"], "day DATE, movie_id BIGINT, n_ratings BIGINT, avg_rating DOUBLE"
    )


def stream_late_arrivals(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Per UTC day of arrival: rows, rows that arrived over a day after rating, largest such delay."""
    rows = file_stream(spark, folder, MOVIE_RATINGS_SCHEMA, max_files_per_trigger)
    delay_us = F.unix_micros(F.col("arrived_at")) - F.col("rated_ts") * F.lit(1_000_000)
    late = F.col("rated_ts").isNotNull() & (delay_us > F.lit(MICROS_PER_DAY))
    report = rows.groupBy(utc_day_of_timestamp(F.col("arrived_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(F.when(late, F.floor(delay_us / F.lit(1_000_000)))).cast("bigint").alias("max_delay_s"),
    )
    run(upsert_by_batch(report, f"{out_dir}/updates", f"{out_dir}/_checkpoints/updates"))
    return latest_by_key(spark, f"{out_dir}/updates", ["day"], "day DATE, n_rows BIGINT, n_late BIGINT, max_delay_s BIGINT")


def live_user_vectors(
    spark: SparkSession,
    folder: str,
    items: DataFrame,
    out_dir: str,
    reg_param: float = 0.1,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Every user's vector against fixed movie vectors, kept current while ratings stream in.

    A user's least-squares equations are sums over their ratings, so the state
    is one row of sums for each user, and late ratings count in full. Each
    batch publishes the vectors of the users it changed. ``items`` holds
    ``movie_id, features``, one row for each movie.
    """
    rank = vector_rank(items)
    vectors = bounded_broadcast(items.select("movie_id", F.col("features").alias("_y")))
    rows = file_stream(spark, folder, MOVIE_RATINGS_SCHEMA, max_files_per_trigger).where(is_real(F.col("rating")))
    sums = rows.withColumnRenamed("rating", "_r").join(vectors, "movie_id").groupBy("user_id").agg(*equation_sums(rank), F.max("arrived_at").alias("last_arrived"))
    solved = solve_sums(sums, ["user_id", F.col("_n").alias("n_ratings"), "last_arrived"], rank, reg_param).drop("inverse")
    run(upsert_by_batch(solved, f"{out_dir}/updates", f"{out_dir}/_checkpoints/updates"))
    return latest_by_key(spark, f"{out_dir}/updates", ["user_id"], "user_id BIGINT, n_ratings BIGINT, last_arrived TIMESTAMP, features ARRAY<DOUBLE>")
