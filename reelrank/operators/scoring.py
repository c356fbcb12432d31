"""Scoring rated pairs with factor vectors, metrics and model selection.

Factor tables hold one row per (model, id) with ``features ARRAY<FLOAT>``.
Scoring is two equi-joins and a JVM-side dot product. The movie side is
bounded by the catalog and is broadcast after a size check; the user side
grows with the data and joins by shuffle, where adaptive execution splits a
skewed user (such as a shared guest account) across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.metrics import LARGER_IS_BETTER, is_real, metric_columns
from reelrank.functions.vectors import dot
from reelrank.session import bounded_broadcast


def model_vectors(factors: DataFrame, model_id: int, id_col: str) -> DataFrame:
    """``id_col, features`` of one model, one row per id.

    Repeated rows of an (id, model) are copies, so any one is kept. The
    result is hash-partitioned and sorted by the id, which a sort-merge join
    on the id reuses without another shuffle.
    """
    return factors.where(F.col("model_id") == model_id).select(id_col, "features").dropDuplicates([id_col])


def all_model_vectors(factors: DataFrame, id_col: str) -> DataFrame:
    """``model_id, id_col, features``, one row per (model, id).

    Copies are removed with a hash aggregate; callers join on the id alone,
    so no partitioning is worth preserving here.
    """
    return factors.select("model_id", id_col, "features").distinct()


def score_pairs(rows: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """``rows`` plus ``prediction``: the user-movie dot product, null if a vector is missing.

    ``user_vectors``: ``user_id, features``; ``item_vectors``: ``movie_id, features``.
    """
    u = user_vectors.select("user_id", F.col("features").alias("_uf"))
    i = bounded_broadcast(item_vectors.select("movie_id", F.col("features").alias("_if")))
    joined = rows.join(i, "movie_id", "left").join(u, "user_id", "left")
    return joined.withColumn("prediction", dot(F.col("_uf"), F.col("_if"))).drop("_uf", "_if")


def drop_cold_start(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """Rows whose prediction and label are both real numbers (not null, not NaN)."""
    return scored.where(is_real(F.col(prediction)) & is_real(F.col(label)))


def regression_metrics(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: ``n, rmse, mse, mae, r2`` over the real predictions of ``scored``."""
    m = metric_columns(label, prediction)
    return drop_cold_start(scored, label, prediction).agg(*[c.alias(name) for name, c in m.items()])


def preview_predictions(scored: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` scored rows by movie, user, rating, prediction (nulls first)."""
    return (
        scored.orderBy(
            F.asc("movie_id"), F.asc("user_id"), F.asc("rating"), F.asc_nulls_first("prediction")
        )
        .limit(n)
        .select("movie_id", "user_id", "prediction")
    )


def model_leaderboard(holdout: DataFrame, user_factors: DataFrame, item_factors: DataFrame, metric: str = "rmse") -> DataFrame:
    """Every model of ``user_factors`` evaluated on the same hold-out rows.

    Columns ``model_id, rank, n, rmse, mae, mse, r2, position``; ``position`` orders
    models best first by ``metric`` (ties to the lower model id), from 0.
    Cold-start rows are dropped per model. All models are scored in one pass:
    each hold-out row meets the vectors of every model through the joins.
    """
    users = all_model_vectors(user_factors, "user_id").select("model_id", "user_id", F.col("features").alias("_uf"))
    items = bounded_broadcast(
        all_model_vectors(item_factors, "movie_id").select("model_id", "movie_id", F.col("features").alias("_if"))
    )
    rows = holdout.where(is_real(F.col("rating"))).select("user_id", "movie_id", "rating")
    scored = (
        rows.join(users, "user_id", "inner")
        .join(items, ["model_id", "movie_id"], "inner")
        .withColumn("prediction", dot(F.col("_uf"), F.col("_if")))
    )
    m = metric_columns("rating", "prediction")
    per_model = drop_cold_start(scored).groupBy("model_id").agg(m["n"].alias("n"), m["rmse"].alias("rmse"), m["mae"].alias("mae"), m["mse"].alias("mse"), m["r2"].alias("r2"))
    ranks = user_factors.groupBy("model_id").agg(F.max(F.size("features")).cast("int").alias("rank"))
    board = ranks.join(per_model, "model_id", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    direction = F.desc_nulls_last if LARGER_IS_BETTER[metric] else F.asc_nulls_last
    # One row per model: a handful of rows, so the global window is cheap.
    w = Window.orderBy(direction(F.when(is_real(F.col(metric)), F.col(metric))), F.asc("model_id"))
    return board.withColumn("position", (F.row_number().over(w) - 1).cast("int")).select(
        F.col("model_id").cast("int").alias("model_id"), "rank", "n", "rmse", "mae", "mse", "r2", "position"
    )


def rank_by_each_metric(leaderboard: DataFrame, metrics: Sequence[str] = ("mse", "mae", "r2")) -> DataFrame:
    """``metric, position, model_id, value``: the models ranked by each metric, best first.

    Ties go to the lower model id; a metric that is null or NaN gives null
    and comes last.
    """
    values = [F.when(is_real(F.col(m)), F.col(m)) for m in metrics]
    entries = [
        F.struct(F.lit(m).alias("metric"), v.alias("value"), (-v if LARGER_IS_BETTER[m] else v).alias("cost"))
        for m, v in zip(metrics, values)
    ]
    rows = leaderboard.select("model_id", F.inline(F.array(*entries)))
    best_first = Window.partitionBy("metric").orderBy(F.asc_nulls_last("cost"), "model_id")
    return rows.select("metric", (F.row_number().over(best_first) - 1).cast("int").alias("position"), "model_id", "value")


def select_model(leaderboard: DataFrame, metric: str = "rmse") -> DataFrame:
    """Two rows, ``pick, model_id, <metric>``.

    ``best``: the best real metric in the metric's direction, ties to the
    lowest model id. ``largest``: the literal rule of sorting ascending and
    taking the last row, so the largest metric (NaN counts as largest), ties
    to the highest model id.
    """
    better_desc = LARGER_IS_BETTER[metric]
    real = leaderboard.where(is_real(F.col(metric)))
    best = real.orderBy(F.desc(metric) if better_desc else F.asc(metric), F.asc("model_id")).limit(1)
    largest = leaderboard.where(F.col(metric).isNotNull()).orderBy(F.desc(metric), F.desc("model_id")).limit(1)
    return best.select(F.lit("best").alias("pick"), "model_id", metric).unionByName(
        largest.select(F.lit("largest").alias("pick"), "model_id", metric)
    )


def cold_start_coverage(holdout: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Per model: hold-out rows, rows lacking a user vector, lacking a movie vector, scorable.

    Hold-out rows are first collapsed to weighted (user, movie) pairs so each
    join moves one row per pair, whatever the number of repeats.
    """
    pairs = holdout.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("w"))
    n_rows = holdout.select(F.count(F.lit(1))).scalar()
    users = all_model_vectors(user_factors, "user_id").select("model_id", "user_id")
    items = bounded_broadcast(all_model_vectors(item_factors, "movie_id").select("model_id", "movie_id"))
    with_user = pairs.join(users, "user_id", "inner")
    user_side = (
        with_user.join(items.withColumn("_hit", F.lit(1)), ["model_id", "movie_id"], "left")
        .groupBy("model_id")
        .agg(F.sum("w").alias("with_user"), F.sum(F.when(F.col("_hit").isNotNull(), F.col("w"))).alias("scored"))
    )
    item_side = pairs.join(items, "movie_id", "inner").groupBy("model_id").agg(F.sum("w").alias("with_item"))
    models = user_factors.select("model_id").distinct()
    z = F.lit(0).cast("bigint")
    return (
        models.join(user_side, "model_id", "left")
        .join(item_side, "model_id", "left")
        .select(
            F.col("model_id").cast("int").alias("model_id"),
            n_rows.cast("bigint").alias("n_rows"),
            (n_rows - F.coalesce(F.col("with_user"), z)).cast("bigint").alias("n_no_user"),
            (n_rows - F.coalesce(F.col("with_item"), z)).cast("bigint").alias("n_no_item"),
            F.coalesce(F.col("scored"), z).cast("bigint").alias("n_scored"),
        )
    )
