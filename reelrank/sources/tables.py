"""Loading the service's tables and the usable-rating filter.

Tables are Parquet; readers select only the columns a job needs so the scan's
``ReadSchema`` stays narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.metrics import is_real

# The personal ratings file of the user asking for recommendations, as named in
# rating_lines.source.
PERSONAL_SOURCE = "personalRatings.txt"

TABLES = (
    "movie_ratings",
    "movies",
    "rating_lines",
    "movie_lines",
    "user_factors",
    "item_factors",
    "rec_requests",
)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def usable(ratings: DataFrame, rating: str = "rating") -> DataFrame:
    """Rows whose rating is neither null nor NaN (the rows a model can learn from)."""
    return ratings.where(is_real(F.col(rating)))


def rating_at_least(threshold: float, rating: str = "rating") -> Column:
    """Predicate ``rating >= threshold``; null and NaN fail it."""
    c = F.col(rating)
    return c.isNotNull() & ~F.isnan(c) & (c >= F.lit(threshold))
