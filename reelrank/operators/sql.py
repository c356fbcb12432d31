"""Oracle SQL (DuckDB dialect) for the preparation, scoring and report operators.

Each constant states, over views named like the tables, the rows the
matching job returns. The tests run them in DuckDB and compare.
"""

from reelrank.sources.sql import VALID_PERSONAL_RATINGS

_USABLE = "SELECT * FROM movie_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)"
_AT_LEAST_FOUR = "rating IS NOT NULL AND NOT isnan(rating) AND rating >= 4.0"

# The ratings log as the service's rating record.
CONFORMED_RATINGS = """
SELECT CAST(user_id AS INTEGER) AS userId, CAST(movie_id AS INTEGER) AS movieId, rating, rated_ts AS timeStamp
FROM movie_ratings
"""

# Usable ratings plus the personal ratings, as a bag.
UNIONED_RATINGS = f"""
SELECT user_id, movie_id, rating, rated_ts FROM ({_USABLE})
UNION ALL
SELECT CAST(user_id AS BIGINT), CAST(movie_id AS BIGINT), rating, rated_ts FROM ({VALID_PERSONAL_RATINGS})
"""

# Ratings of four stars or more, all columns.
RATINGS_AT_LEAST_FOUR = f"SELECT * FROM movie_ratings WHERE {_AT_LEAST_FOUR}"

# Ratings of four stars or more plus every personal rating.
RATINGS_AT_LEAST_FOUR_WITH_PERSONAL = f"""
SELECT user_id, movie_id, rating, rated_ts FROM movie_ratings WHERE {_AT_LEAST_FOUR}
UNION ALL
SELECT CAST(user_id AS BIGINT), CAST(movie_id AS BIGINT), rating, rated_ts FROM ({VALID_PERSONAL_RATINGS})
"""

# Usable ratings with their keyed split (0 training, 1 hold-out).
KEYED_SPLIT = f"""
SELECT user_id, movie_id, rating, rated_ts,
       CASE WHEN (h * h % 2147483647) * 16807 % 2147483647 % 100 < 80 THEN 0 ELSE 1 END AS split
FROM (SELECT *, ((user_id * 48271 + movie_id * 69621 + 42) % 2147483647 + 2147483647) % 2147483647 AS h
      FROM ({_USABLE}))
"""

_HOLDOUT = f"SELECT user_id, movie_id, rating FROM ({KEYED_SPLIT}) WHERE split = 1"

# Usable ratings joined with every catalog row of their movie.
RATED_MOVIES = f"""
SELECT r.user_id, r.movie_id, m.title, r.rating FROM ({_USABLE}) r JOIN movies m USING (movie_id)
"""


def _vectors(table: str, id_col: str, model: str) -> str:
    return (
        f"SELECT {id_col}, any_value(features) AS features FROM {table} "
        f"WHERE model_id = {model} GROUP BY {id_col}"
    )


def _all_vectors(table: str, id_col: str) -> str:
    return f"SELECT model_id, {id_col}, any_value(features) AS features FROM {table} GROUP BY model_id, {id_col}"


_DOT = "list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[]))"

# Hold-out rows scored with the model-0 vectors; null where a vector is missing.
SCORED_HOLDOUT = f"""
SELECT h.user_id, h.movie_id, h.rating, {_DOT} AS prediction
FROM ({_HOLDOUT}) h
LEFT JOIN ({_vectors('user_factors', 'user_id', '0')}) u ON u.user_id = h.user_id
LEFT JOIN ({_vectors('item_factors', 'movie_id', '0')}) i ON i.movie_id = h.movie_id
"""

# Scored hold-out rows with real predictions only.
SCORED_HOLDOUT_WITHOUT_COLD_STARTS = f"""
SELECT * FROM ({SCORED_HOLDOUT})
WHERE prediction IS NOT NULL AND NOT isnan(prediction) AND rating IS NOT NULL AND NOT isnan(rating)
"""

# Count, RMSE, MSE, MAE and R squared of model 0 on the hold-out.
HOLDOUT_METRICS = f"""
SELECT count(*) AS n,
       CASE WHEN count(*) > 0 THEN sqrt(avg((rating - prediction) * (rating - prediction))) END AS rmse,
       CASE WHEN count(*) > 0 THEN avg((rating - prediction) * (rating - prediction)) END AS mse,
       CASE WHEN count(*) > 0 THEN avg(abs(rating - prediction)) END AS mae,
       CASE WHEN count(*) > 0 AND var_pop(rating) <> 0
            THEN 1 - avg((rating - prediction) * (rating - prediction)) / var_pop(rating) END AS r2
FROM ({SCORED_HOLDOUT_WITHOUT_COLD_STARTS})
"""

# The first 50 scored hold-out rows in (movie, user, rating, prediction) order.
PREDICTION_PREVIEW = f"""
SELECT movie_id, user_id, prediction FROM ({SCORED_HOLDOUT})
ORDER BY movie_id, user_id, rating, prediction NULLS FIRST LIMIT 50
"""

# Every saved model's hold-out metrics and its place by RMSE.
MODEL_LEADERBOARD = f"""
WITH scored AS (
  SELECT u.model_id, h.rating, {_DOT} AS prediction
  FROM ({_HOLDOUT}) h
  JOIN ({_all_vectors('user_factors', 'user_id')}) u ON u.user_id = h.user_id
  JOIN ({_all_vectors('item_factors', 'movie_id')}) i ON i.movie_id = h.movie_id AND i.model_id = u.model_id
), per_model AS (
  SELECT model_id, count(*) AS n, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse,
         avg(abs(rating - prediction)) AS mae
  FROM scored WHERE NOT isnan(prediction) GROUP BY model_id
), ranks AS (
  SELECT model_id, CAST(max(len(features)) AS INTEGER) AS rank FROM user_factors GROUP BY model_id
)
SELECT CAST(r.model_id AS INTEGER) AS model_id, r.rank, CAST(coalesce(p.n, 0) AS BIGINT) AS n, p.rmse, p.mae,
       CAST(row_number() OVER (ORDER BY p.rmse ASC NULLS LAST, r.model_id) - 1 AS INTEGER) AS position
FROM ranks r LEFT JOIN per_model p USING (model_id)
"""

# The saved models ranked by MSE, MAE and R squared.
MODELS_BY_METRIC = f"""
WITH scored AS (
  SELECT u.model_id, h.rating, {_DOT} AS prediction
  FROM ({_HOLDOUT}) h
  JOIN ({_all_vectors('user_factors', 'user_id')}) u ON u.user_id = h.user_id
  JOIN ({_all_vectors('item_factors', 'movie_id')}) i ON i.movie_id = h.movie_id AND i.model_id = u.model_id
), per_model AS (
  SELECT model_id, avg((rating - prediction) * (rating - prediction)) AS mse, avg(abs(rating - prediction)) AS mae,
         1 - sum((rating - prediction) * (rating - prediction)) / nullif(count(*) * var_pop(rating), 0) AS r2
  FROM scored WHERE NOT isnan(prediction) GROUP BY model_id
), long AS (
  SELECT m.model_id, v.metric, CASE v.metric WHEN 'mse' THEN mse WHEN 'mae' THEN mae ELSE r2 END AS value
  FROM (SELECT DISTINCT model_id FROM user_factors) m LEFT JOIN per_model p USING (model_id),
       (VALUES ('mse'), ('mae'), ('r2')) v(metric)
)
SELECT metric, CAST(row_number() OVER (
         PARTITION BY metric ORDER BY CASE WHEN metric = 'r2' THEN -value ELSE value END NULLS LAST, model_id) - 1 AS INTEGER) AS position,
       CAST(model_id AS INTEGER) AS model_id, value
FROM long
"""

# The corrected (lowest RMSE) and literal (largest RMSE) model choices.
SELECTED_MODELS = f"""
WITH b AS ({MODEL_LEADERBOARD})
SELECT * FROM (SELECT 'best' AS pick, model_id, rmse FROM b WHERE rmse IS NOT NULL AND NOT isnan(rmse)
               ORDER BY rmse, model_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'largest' AS pick, model_id, rmse FROM b WHERE rmse IS NOT NULL
               ORDER BY rmse DESC, model_id DESC LIMIT 1)
"""

# Per saved model: hold-out rows, rows without a user vector, without a movie vector, scorable.
COLD_START_COVERAGE = f"""
WITH h AS ({_HOLDOUT}),
models AS (SELECT DISTINCT model_id FROM user_factors),
uv AS (SELECT DISTINCT model_id, user_id FROM user_factors),
iv AS (SELECT DISTINCT model_id, movie_id FROM item_factors)
SELECT CAST(m.model_id AS INTEGER) AS model_id,
       (SELECT count(*) FROM h) AS n_rows,
       (SELECT count(*) FROM h WHERE NOT EXISTS (SELECT 1 FROM uv WHERE uv.model_id = m.model_id AND uv.user_id = h.user_id)) AS n_no_user,
       (SELECT count(*) FROM h WHERE NOT EXISTS (SELECT 1 FROM iv WHERE iv.model_id = m.model_id AND iv.movie_id = h.movie_id)) AS n_no_item,
       (SELECT count(*) FROM h WHERE EXISTS (SELECT 1 FROM uv WHERE uv.model_id = m.model_id AND uv.user_id = h.user_id)
                                 AND EXISTS (SELECT 1 FROM iv WHERE iv.model_id = m.model_id AND iv.movie_id = h.movie_id)) AS n_scored
FROM models m
"""

_TITLES = "SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id"

# Per rated movie: count, distinct raters, mean, min, max and title.
MOVIE_RATING_STATS = f"""
SELECT r.movie_id, t.title, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS avg_rating,
       min(r.rating) AS min_rating, max(r.rating) AS max_rating
FROM ({_USABLE}) r LEFT JOIN ({_TITLES}) t USING (movie_id)
GROUP BY r.movie_id, t.title
"""

# Per user: count, distinct movies, mean rating, first and last rating time.
USER_RATING_STATS = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       min(rated_ts) AS first_ts, max(rated_ts) AS last_ts
FROM ({_USABLE}) GROUP BY user_id
"""

# Rows per rating value, null and NaN included, and their share of all rows.
RATING_HISTOGRAM = """
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY rating
"""

# Pairs rated more than once with repeat and value counts and time range.
DUPLICATE_RATINGS = """
WITH d AS (SELECT user_id, movie_id, count(*) AS d FROM (SELECT DISTINCT * FROM movie_ratings) GROUP BY user_id, movie_id)
SELECT r.user_id, r.movie_id, count(*) AS n_rows, count(*) - any_value(d.d) AS n_exact,
       count(DISTINCT r.rating) AS n_values, min(r.rated_ts) AS first_ts, max(r.rated_ts) AS last_ts
FROM movie_ratings r JOIN d USING (user_id, movie_id)
GROUP BY r.user_id, r.movie_id HAVING count(*) > 1
"""

# Rated movie ids missing from the catalog.
ORPHAN_RATINGS = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM movie_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""

# Catalog ids with several distinct titles.
CATALOG_CONFLICTS = """
SELECT movie_id, count(*) AS n_titles, list_sort(list(title)) AS titles
FROM (SELECT DISTINCT movie_id, title FROM movies WHERE title IS NOT NULL)
GROUP BY movie_id HAVING count(*) >= 2
"""

# Ratings, raters, movies and mean rating per UTC month of the rating time.
MONTHLY_ACTIVITY = f"""
SELECT strftime(DATE '1970-01-01' + CAST(floor(rated_ts / 86400) AS INTEGER), '%Y-%m') AS month,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating
FROM ({_USABLE}) WHERE rated_ts IS NOT NULL GROUP BY 1
"""

# The 100 catalog movies with the highest mean among those with 50 or more ratings.
TOP_RATED_MOVIES = f"""
WITH s AS (
  SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ({_USABLE})
  WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY movie_id HAVING count(*) >= 50
)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movie_id) - 1 AS INTEGER) AS position,
       s.movie_id, t.title, s.n_ratings, s.avg_rating
FROM s LEFT JOIN ({_TITLES}) t USING (movie_id)
ORDER BY position LIMIT 100
"""


def _known_before(key: str) -> str:
    return f"""
  SELECT {key}, t, sum(n) OVER earlier AS n, sum(total) OVER earlier AS total
  FROM (SELECT {key}, known AS t, count(*) AS n, sum(rating) AS total FROM given GROUP BY ALL
        UNION ALL SELECT DISTINCT {key}, rated_ts, 0, 0 FROM given)
  WINDOW earlier AS (PARTITION BY {key} ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


# Every usable rating with what was known of its user and movie before it.
RATINGS_WITH_HISTORY = f"""
WITH given AS (SELECT user_id, movie_id, rating, rated_ts, greatest(rated_ts, epoch_us(arrived_at) // 1000000) AS known
               FROM ({_USABLE}) WHERE rated_ts IS NOT NULL),
     users AS (SELECT user_id, t, any_value(n) AS n, any_value(total) AS total FROM ({_known_before("user_id")}) GROUP BY user_id, t),
     movies AS (SELECT movie_id, t, any_value(n) AS n, any_value(total) AS total FROM ({_known_before("movie_id")}) GROUP BY movie_id, t)
SELECT g.user_id, g.movie_id, rating, rated_ts, CAST(coalesce(u.n, 0) AS BIGINT) AS user_n, CASE WHEN u.n > 0 THEN u.total / u.n END AS user_mean,
       CAST(coalesce(m.n, 0) AS BIGINT) AS movie_n, CASE WHEN m.n > 0 THEN m.total / m.n END AS movie_mean
FROM given g JOIN users u ON u.user_id = g.user_id AND u.t = rated_ts JOIN movies m ON m.movie_id = g.movie_id AND m.t = rated_ts
"""
