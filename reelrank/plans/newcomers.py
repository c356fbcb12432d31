"""Users and movies that the models know nothing of yet: what to ask the first, whom to show the second."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.scoring import model_vectors
from reelrank.operators.titles import catalog_ids, lookup_titles
from reelrank.plans.recommend import DEFAULT_K
from reelrank.session import MAX_BROADCAST_BYTES, cut_lineage
from reelrank.sources.tables import usable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ratings that a user needs before a model of the service's smallest rank can place them.
ENOUGH_RATINGS = 10
NO_GENRES = "(no genres listed)"
# The penalty on the genres' vectors, and the decimal places to which predictions count.
GENRE_PENALTY = 0.1
DECIMALS = 6
# Scores that a task holds at once, about 32 MB.
_BLOCK_CELLS = 4_000_000


def choose_movies_to_rate(ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_K, enough: int = ENOUGH_RATINGS) -> DataFrame:
    """Up to ``k`` movies to ask a new user about, so that nearly everyone has seen ``enough`` of them.

    Each movie in turn is the one that the most users not yet served know; a
    user is served once they know ``enough`` of the list. Only the change in
    each movie's count leaves a pass over the users, at most one number for each
    movie of the catalog. ``n_raters`` counts the users a movie was chosen for
    and ``n_served`` all users served by the list so far.
    """
    known = usable(ratings).select("user_id", "movie_id").distinct().join(catalog_ids(movies), "movie_id", "left_semi")
    users = cut_lineage(known.groupBy("user_id").agg(F.collect_list("movie_id").alias("seen")))

    def counts(of: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = of.select(F.explode("seen").alias("movie_id")).groupBy("movie_id").count().toArrow()
        return table["movie_id"].to_numpy(), table["count"].to_numpy()

    ids, waiting = counts(users)
    order = np.argsort(ids)
    ids, waiting = ids[order], waiting[order].copy()
    listed, rows, served = [], [], 0
    while len(listed) < min(k, len(ids)):
        best = int(np.argmax(waiting))  # the smallest id among equals
        n_raters = int(waiting[best])
        if n_raters <= 0:
            break
        listed.append(int(ids[best]))
        if len(listed) >= enough:
            on_list = F.size(F.array_intersect("seen", F.array(*map(F.lit, listed)).cast("array<bigint>")))
            changed, n = counts(users.where((F.size("seen") >= enough) & F.array_contains("seen", F.lit(listed[-1]).cast("bigint")) & (on_list == enough)))
            served += int(n[changed == listed[-1]].sum())
            waiting[np.searchsorted(ids, changed)] -= n
        waiting[best] = -(1 << 62)
        rows.append((len(rows), listed[-1], n_raters, served))
    chosen = ratings.sparkSession.createDataFrame(rows, "position INT, movie_id BIGINT, n_raters BIGINT, n_served BIGINT")
    return lookup_titles(chosen, movies).select("position", "movie_id", "title", "n_raters", "n_served")


def _genres(text: Column) -> Column:
    """The distinct genre names in a ``|``-separated text; an empty array for null."""
    names = F.array_distinct(F.split(F.coalesce(text, F.lit("")), r"\|"))
    return F.filter(names, lambda g: (g != "") & (g != NO_GENRES))


def genre_vectors(movies: DataFrame, vectors: DataFrame, penalty: float = GENRE_PENALTY) -> DataFrame:
    """``genre, w``: vectors whose sum over a movie's genres comes closest to the movie's own vector.

    A ridge regression of the catalog's vectors on its genres. Spark sums the
    equations; only a number for each pair of genres reaches the driver.
    """
    rows = movies.select("movie_id", F.explode(_genres(F.col("genres"))).alias("genre")).distinct().join(vectors, "movie_id")
    rows = cut_lineage(rows.select("movie_id", "genre", "features"))
    rank = rows.agg(F.max(F.size("features"))).first()[0] or 0
    sums = rows.groupBy("genre").agg(*[F.sum(F.get("features", i).cast("double")).alias(f"y{i}") for i in range(rank)]).orderBy("genre").toPandas()
    other = rows.select("movie_id", F.col("genre").alias("other"))
    place = {genre: i for i, genre in enumerate(sums["genre"])}
    matrix = penalty * np.eye(len(place))
    for a, b, n in rows.join(other, "movie_id").groupBy("genre", "other").count().collect():
        matrix[place[a], place[b]] += n
    w = np.linalg.solve(matrix, sums.drop(columns="genre").to_numpy(dtype=np.float64).reshape(len(place), rank))
    return movies.sparkSession.createDataFrame([(genre, w[i].tolist()) for genre, i in place.items()], "genre STRING, w ARRAY<DOUBLE>")


def _best(movie: np.ndarray, user: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` entries of each movie with the highest scores, ties to the smaller user id."""
    order = np.lexsort((user, -score, movie))
    first = np.searchsorted(movie[order], movie[order])
    kept = order[np.arange(len(order)) - first < k]
    return movie[kept], user[kept], score[kept]


def top_users_by_dot(users: DataFrame, items: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """Each item's ``k`` best users by dot product: ``movie_id, position, user_id, prediction``.

    Users stream past the items, whose vectors every task holds; a task keeps
    ``k`` users for each item, and a last ranking merges the tasks' lists. Items
    beyond a task's memory take further passes. ``rated`` holds pairs to leave
    out. Scores count as rounded to ``DECIMALS`` places, ties go to the smaller
    user id.
    """
    n_items, width = items.agg(F.count(F.lit(1)), F.max(F.size("features"))).first()
    passes = max(1, math.ceil(n_items * 8 * ((width or 0) + 1 + 3 * k) / MAX_BROADCAST_BYTES))
    parts = [items.where(F.pmod(F.xxhash64("movie_id"), F.lit(passes)) == i) for i in range(passes)]
    found = reduce(DataFrame.unionByName, [_task_lists(users, part, rated, k) for part in parts])
    place = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("prediction"), "user_id")) - 1
    return found.withColumn("position", place).where(F.col("position") < k).select("movie_id", "position", "user_id", "prediction")


def _task_lists(users: DataFrame, items: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """Each item's ``k`` best users among those of each task."""
    table = items.select("movie_id", "features").orderBy("movie_id").toArrow()
    ids = table["movie_id"].to_numpy()
    matrix = np.array(table["features"].to_pylist(), np.float64)
    shipped = users.sparkSession.sparkContext.broadcast((ids, matrix))
    lists = rated.join(F.broadcast(items.select("movie_id")), "movie_id", "left_semi").groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix = shipped.value
        held = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        step = max(1, _BLOCK_CELLS // max(1, len(ids)))
        for batch in batches:
            for at in range(0, batch.num_rows if len(ids) else 0, step):
                part = batch.slice(at, step)
                own = part["user_id"].to_numpy()
                scores = matrix @ part["features"].flatten().to_numpy().astype(np.float64).reshape(len(own), -1).T
                scores = np.copysign(np.floor(np.abs(scores) * 10**DECIMALS + 0.5) / 10**DECIMALS, scores) + 0.0
                seen = part["rated"].value_lengths().fill_null(0).to_numpy()
                scores[np.searchsorted(ids, part["rated"].flatten().to_numpy()), np.repeat(np.arange(len(own)), seen)] = -np.inf
                # Whoever scores below an item's k-th best of this block cannot be on its list.
                least = np.partition(scores, -k, axis=1)[:, -k, None] if len(own) > k else -np.inf
                movie, user = np.nonzero((scores >= least) & (scores > -np.inf))
                held = _best(*map(np.concatenate, zip(held, (movie, own[user], scores[movie, user]))), k)
        yield pa.RecordBatch.from_arrays([pa.array(ids[held[0]], pa.int64()), pa.array(held[1]), pa.array(held[2])], ["movie_id", "user_id", "prediction"])

    return users.select("user_id", "features").join(lists, "user_id", "left").mapInArrow(rank, "movie_id BIGINT, user_id BIGINT, prediction DOUBLE")


def find_fans_of_new_movies(
    updates: DataFrame, movies: DataFrame, ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, model_id: int = 0, k: int = DEFAULT_K
) -> DataFrame:
    """For each movie of a catalog update that the catalog lacks, the ``k`` users likely to enjoy it most.

    Nobody has rated these movies, so a movie's vector is the sum of its
    genres' vectors. ``updates`` holds ``line_id, movie_id, title, genres``; an
    id's last line counts. Movies of unknown genres only get no rows.
    """
    latest = updates.groupBy(F.col("movie_id").cast("bigint").alias("movie_id")).agg(F.max_by(F.struct("title", "genres"), "line_id").alias("m"))
    new = cut_lineage(latest.join(catalog_ids(movies), "movie_id", "left_anti").select("movie_id", "m.title", "m.genres"))
    learned = genre_vectors(movies, model_vectors(item_factors, model_id, "movie_id"))
    rank = learned.agg(F.max(F.size("w"))).first()[0] or 0
    features = F.array(*[F.sum(F.get("w", i)) for i in range(rank)]).cast("array<double>")
    items = new.select("movie_id", F.explode(_genres(F.col("genres"))).alias("genre")).join(learned, "genre").groupBy("movie_id").agg(features.alias("features"))
    fans = top_users_by_dot(model_vectors(user_factors, model_id, "user_id"), cut_lineage(items), ratings.select("user_id", "movie_id"), k)
    return fans.join(F.broadcast(new), "movie_id").select("movie_id", "title", "position", "user_id", "prediction")
