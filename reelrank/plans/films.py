"""Jobs on the catalog's films: neighbours by taste, and films listed under several ids."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot
from reelrank.operators.scoring import model_vectors
from reelrank.operators.topk import top_k_by_dot
from reelrank.plans.recommend import DEFAULT_K, candidate_vectors, with_titles
from reelrank.session import bounded_broadcast, cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Similarities that agree to so many decimal places are ties.
SIMILARITY_DECIMALS = 6


def similar_movies(movies: DataFrame, item_factors: DataFrame, model_id: int = 0, k: int = DEFAULT_K) -> DataFrame:
    """Each catalog movie's ``k`` nearest others by the cosine of their vectors, with titles.

    On vectors of length 1 the cosine is a dot product, so the blocked scorer
    ranks them without a table of pairs. Movies without a vector, or with one of
    zeros, have no direction and are left out.
    """
    vectors = candidate_vectors(model_vectors(item_factors, model_id, "movie_id"), movies)
    length = F.sqrt(dot(F.col("features"), F.col("features")))
    vectors = vectors.withColumn("length", length).where("length > 0")
    unit = cut_lineage(vectors.select("movie_id", F.transform("features", lambda x: x.cast("double") / F.col("length")).alias("features")))
    itself = unit.select("movie_id", F.col("movie_id").alias("similar_id"))
    others = unit.withColumnRenamed("movie_id", "similar_id")
    ranked = top_k_by_dot(unit, others, k, itself, columns=("movie_id", "similar_id"), decimals=SIMILARITY_DECIMALS)
    named = with_titles(ranked, movies.select(F.col("movie_id").alias("similar_id"), "title"), "similar_id")
    # Adding 0 turns a rounded -0.0 into 0.0.
    return named.select("movie_id", "position", "similar_id", "title", (F.round("prediction", SIMILARITY_DECIMALS) + 0.0).alias("similarity"))


def _normal_form(titles: pd.Series) -> pd.Series:
    return titles.map(lambda t: " ".join(unicodedata.normalize("NFC", t).lower().split()), na_action="ignore")


def film_ids(movies: DataFrame) -> DataFrame:
    """``movie_id, film_id`` of the ids that are not their film's smallest.

    Two ids are one film if their titles agree once composed, in lower case and
    with single spaces. An id with several titles goes by the smallest of these.
    Each distinct title is normalised once.
    """
    titles = movies.where("title is not null").select("title").distinct().withColumn("normal", F.pandas_udf(_normal_form, "string")("title")).where("normal <> ''")
    named = movies.join(titles, "title").groupBy("movie_id").agg(F.min("normal").alias("normal"))
    films = named.groupBy("normal").agg(F.min("movie_id").alias("film_id"))
    return named.join(films, "normal").where("movie_id <> film_id").select("movie_id", "film_id")


def merge_duplicate_movies(ratings: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """The whole ratings log with ``film_id``, one id for each film, written as a table."""
    films = bounded_broadcast(cut_lineage(film_ids(movies)))
    merged = ratings.join(films, "movie_id", "left").withColumn("film_id", F.coalesce("film_id", "movie_id"))
    merged.select("user_id", "film_id", "movie_id", "rating", "rated_ts").write.parquet(f"{out_dir}/ratings")
    return ratings.sparkSession.read.parquet(f"{out_dir}/ratings")
