"""Reshaping, filtering, combining and splitting rating tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.buckets import keyed_bucket

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_ts")


def conform_schema(ratings: DataFrame) -> DataFrame:
    """The ratings log as the service's rating record, matched by column name.

    ``userId`` and ``movieId`` become 32-bit integers; ``rating`` and
    ``timeStamp`` are copied with their nulls and NaNs; other columns drop.
    """
    return ratings.select(
        F.col("user_id").cast("int").alias("userId"),
        F.col("movie_id").cast("int").alias("movieId"),
        F.col("rating").cast("double").alias("rating"),
        F.col("rated_ts").cast("bigint").alias("timeStamp"),
    )


def as_rating_rows(df: DataFrame) -> DataFrame:
    """``user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_ts BIGINT``."""
    return df.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("movie_id").cast("bigint").alias("movie_id"),
        F.col("rating").cast("double").alias("rating"),
        F.col("rated_ts").cast("bigint").alias("rated_ts"),
    )


def union_ratings(corpus: DataFrame, extra: DataFrame) -> DataFrame:
    """Both inputs as one bag of ratings (``UNION ALL``): every repeat is kept."""
    return as_rating_rows(corpus).unionByName(as_rating_rows(extra))


def filter_subset(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows that satisfy ``predicate``, unchanged."""
    return df.where(predicate)


def filter_repartition(df: DataFrame, predicate: Column, partitions: int) -> DataFrame:
    """Rows that satisfy ``predicate``, spread evenly over ``partitions`` partitions."""
    return df.where(predicate).repartition(partitions)


def filter_union_repartition(df: DataFrame, extra: DataFrame, predicate: Column, partitions: int) -> DataFrame:
    """Filtered ``df`` plus all of ``extra`` (never filtered), over ``partitions`` partitions."""
    return df.where(predicate).unionByName(extra).repartition(partitions)


def split_ratings(ratings: DataFrame, seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Adds ``split`` (0 training, 1 hold-out) from a keyed hash of (user, movie).

    Repeats of a pair always fall on the same side, and the result does not
    depend on partitioning or row order, so every consumer of the split sees
    the same rows without caching it.
    """
    bucket = keyed_bucket(F.col("user_id"), F.col("movie_id"), seed)
    return ratings.withColumn("split", F.when(bucket < train_percent, F.lit(0)).otherwise(F.lit(1)))


def random_split_ratings(ratings: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42) -> DataFrame:
    """Adds ``split``: the index of the weight range a row's draw falls in.

    The draw is a hash of the row's values and the seed, so the split is the
    same for any file layout and cluster. Exact repeats share a side.
    """
    total = float(sum(weights))
    draw = F.pmod(F.xxhash64(F.lit(seed), *ratings.columns), F.lit(1 << 30)) / F.lit(1 << 30)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(draw < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return ratings.withColumn("split", expr.cast("int"))


def rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating joined with every catalog row of its movie (inner join)."""
    return ratings.select("user_id", "movie_id", "rating").join(
        movies.select("movie_id", "title"), "movie_id", "inner"
    ).select("user_id", "movie_id", "title", "rating")
