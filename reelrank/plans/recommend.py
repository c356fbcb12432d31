"""Ranked, titled recommendations from factor vectors.

All variants share one plan: candidate movies are the catalog's ids that
have a vector, rated pairs are excluded inside the blocked top-k scorer
(:mod:`reelrank.operators.topk`), and titles join at the end, one per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot, dot_of_length
from reelrank.operators.als import solve_side, vector_rank
from reelrank.operators.scoring import model_vectors
from reelrank.operators.titles import report_line, titles
from reelrank.operators.topk import top_k_by_dot
from reelrank.session import bounded_broadcast, cut_lineage, dealt_out

DEFAULT_K = 50


def rated_pairs(*sources: DataFrame) -> DataFrame:
    """``user_id, movie_id`` of every rating row of the sources, whatever its value."""
    pairs = [s.select(F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint")) for s in sources]
    out = pairs[0]
    for p in pairs[1:]:
        out = out.unionByName(p)
    return out


def candidate_vectors(item_vectors: DataFrame, movies: DataFrame, item: str = "movie_id") -> DataFrame:
    """Vectors of the movies that are in the catalog."""
    return item_vectors.join(movies.select(item).distinct(), item, "left_semi")


def recommend(
    user_vectors: DataFrame,
    item_vectors: DataFrame,
    movies: DataFrame | None,
    rated: DataFrame | None,
    k: int = DEFAULT_K,
    columns: tuple[str, str] = ("user_id", "movie_id"),
    lists: DataFrame | None = None,
) -> DataFrame:
    """``user_id, position, movie_id, prediction`` for every user with a vector.

    Without a catalog, every movie with a vector is a candidate. ``columns``
    names user and movie in all inputs and in the result. ``lists`` stands in
    for ``rated`` as in :func:`top_k_by_dot`.
    """
    items = item_vectors if movies is None else candidate_vectors(item_vectors, movies, columns[1])
    return top_k_by_dot(user_vectors, items, k, rated, columns=columns, lists=lists)


def with_titles(recs: DataFrame, movies: DataFrame, item: str = "movie_id", title: str = "title") -> DataFrame:
    """Adds ``title``: the movie's smallest non-null title, or null."""
    return recs.join(titles(movies, item, title), item, "left")


def requesting_users(requests: DataFrame, user_vectors: DataFrame) -> DataFrame:
    """Vectors of the distinct users that asked for recommendations."""
    return user_vectors.join(requests.select("user_id").distinct(), "user_id", "left_semi")


def recommend_for_requests(
    requests: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    movies: DataFrame,
    rated: DataFrame,
    model_id: int = 0,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Top ``k`` unrated catalog movies with titles for each user who asked.

    ``rated`` holds the (user, movie) pairs to exclude; only pairs of asking
    users are kept before they are grouped per user.
    """
    users = requesting_users(requests, model_vectors(user_factors, model_id, "user_id"))
    asked = requests.select(F.col("user_id").cast("bigint")).distinct()
    own = rated.join(asked, "user_id", "left_semi")
    recs = recommend(users, model_vectors(item_factors, model_id, "movie_id"), movies, own, k)
    return with_titles(recs, movies).select("user_id", "position", "movie_id", "title", "prediction")


def recommend_all_users(
    user_factors: DataFrame,
    item_factors: DataFrame,
    movies: DataFrame,
    rated: DataFrame,
    model_id: int = 0,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Top ``k`` unrated catalog movies for every user with a vector in the model."""
    users = model_vectors(user_factors, model_id, "user_id")
    return recommend(users, model_vectors(item_factors, model_id, "movie_id"), movies, rated, k)


def recommend_for_user(
    user_id: int,
    user_vectors: DataFrame,
    item_vectors: DataFrame,
    movies: DataFrame,
    rated: DataFrame | None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """``user_id, position, movie_id, prediction`` for one user."""
    user = user_vectors.where(F.col("user_id") == F.lit(user_id).cast("bigint"))
    own = None if rated is None else rated.where(F.col("user_id") == F.lit(user_id).cast("bigint"))
    return recommend(user, item_vectors, movies, own, k)


def report_lines(recs: DataFrame) -> DataFrame:
    """Adds ``line``: ``'<position>: <title>'``."""
    return recs.withColumn("line", report_line(F.col("position"), F.col("title")))


def write_report(recs: DataFrame, out_dir: str, keys: tuple[str, ...] = ("user_id", "position")) -> DataFrame:
    """Writes report lines as a text folder and as a table; returns the table read back.

    ``recs`` needs ``position`` and ``title`` (and the ``keys``). The text
    folder holds one line per row in UTF-8.
    """
    spark = recs.sparkSession
    lines = report_lines(recs).select(*keys, "line")
    lines.write.parquet(f"{out_dir}/table")
    table = spark.read.parquet(f"{out_dir}/table")
    table.select("line").write.text(f"{out_dir}/lines")
    return table


def explain_recommendations(
    requests: DataFrame,
    ratings: DataFrame,
    rated: DataFrame,
    movies: DataFrame,
    item_factors: DataFrame,
    model_id: int = 1,
    reg_param: float = 0.1,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Each asking user's top ``k``, with the share of every movie they rated in each prediction.

    A user's vector solves least-squares equations over their ratings, so it is
    a sum with one term for each rated movie, and so is every prediction. One
    row per list entry and rated movie; an entry's shares add up to its
    ``prediction``. ``rated`` holds the pairs never to recommend.
    """
    asked = requests.select(F.col("user_id").cast("bigint")).distinct()
    items = cut_lineage(model_vectors(item_factors, model_id, "movie_id"))
    rank = vector_rank(items)
    own = ratings.join(asked, "user_id", "left_semi").select("user_id", "movie_id", "rating")
    users = cut_lineage(solve_side(own, items, "movie_id", "user_id", rank, reg_param, with_inverse=True))
    lists = top_k_by_dot(users, candidate_vectors(items, movies), k, rated.join(asked, "user_id", "left_semi"), decimals=6)

    vectors = bounded_broadcast(items)
    entries = lists.join(vectors, "movie_id").join(users.select("user_id", "inverse"), "user_id")
    # The inverse matrix times the recommended movie's vector.
    pull = F.transform(F.sequence(F.lit(0), F.lit(rank - 1)), lambda i: dot(F.slice("inverse", i * rank + 1, rank), F.col("features")))
    entries = with_titles(entries.select("user_id", "position", "movie_id", "prediction", pull.alias("pull")), movies)
    because = own.groupBy("user_id", "movie_id").agg(F.sum("rating").alias("total")).join(vectors, "movie_id")
    because = with_titles(because, movies).select("user_id", F.col("movie_id").alias("because_id"), F.col("title").alias("because_title"), "total", "features")
    share = dot_of_length(F.col("pull"), F.col("features"), rank) * F.col("total")
    explained = dealt_out(entries, "user_id").join(because, "user_id").withColumn("share", share)
    return explained.select(
        "user_id", "position", "movie_id", "title", "prediction", "because_id", "because_title", F.when(F.abs("share") >= 1e-12, F.col("share")).otherwise(0.0).alias("share")
    )
