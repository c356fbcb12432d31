"""Oracle SQL (DuckDB dialect) for the recommendation jobs on saved factor models.

These state the answers by brute force, scoring every candidate pair, which
is fine for a test oracle on small tables.
"""

from reelrank.operators.sql import KEYED_SPLIT, MODEL_LEADERBOARD
from reelrank.sources.sql import VALID_PERSONAL_RATINGS

_TITLES = "SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id"
_RATED = f"""
SELECT user_id, movie_id FROM movie_ratings
UNION SELECT CAST(user_id AS BIGINT), CAST(movie_id AS BIGINT) FROM ({VALID_PERSONAL_RATINGS})
"""


def _ranked(users: str, model: str, rated: str | None, k: int = 50) -> str:
    exclude = "" if rated is None else f"AND NOT EXISTS (SELECT 1 FROM ({rated}) x WHERE x.user_id = u.user_id AND x.movie_id = i.movie_id)"
    return f"""
SELECT user_id, CAST(rn - 1 AS INTEGER) AS position, movie_id, prediction FROM (
  SELECT u.user_id, i.movie_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS prediction,
         row_number() OVER (PARTITION BY u.user_id
                            ORDER BY list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) DESC, i.movie_id) AS rn
  FROM (SELECT user_id, any_value(features) AS features FROM user_factors WHERE model_id = {model} GROUP BY user_id) u,
       (SELECT movie_id, any_value(features) AS features FROM item_factors WHERE model_id = {model}
          AND movie_id IN (SELECT movie_id FROM movies) GROUP BY movie_id) i
  WHERE u.user_id IN ({users}) {exclude}
) WHERE rn <= {k}
"""


_USER0 = _ranked("SELECT 0", "0", _RATED)

# User 0's top 50 unrated catalog movies under model 0.
USER0_TOP_K = f"SELECT user_id, movie_id, prediction FROM ({_USER0})"

# The same with positions.
USER0_POSITIONS = f"SELECT user_id, position, movie_id, prediction FROM ({_USER0})"

# Titles of user 0's recommended movies.
USER0_TITLES = f"SELECT r.movie_id, t.title FROM ({_USER0}) r LEFT JOIN ({_TITLES}) t USING (movie_id)"

# User 0's report lines.
USER0_REPORT_LINES = f"""
SELECT r.position, CAST(r.position AS VARCHAR) || ': ' || coalesce(t.title, '') AS line
FROM ({_USER0}) r LEFT JOIN ({_TITLES}) t USING (movie_id)
"""

# User 0's top 50 without removing rated movies.
USER0_TOP_K_INCLUDING_RATED = f"""
SELECT r.position, r.movie_id, t.title, r.prediction
FROM ({_ranked('SELECT 0', '0', None)}) r LEFT JOIN ({_TITLES}) t USING (movie_id)
"""

_REQUEST_RECS = f"""
SELECT r.user_id, r.position, r.movie_id, t.title, r.prediction
FROM ({_ranked('SELECT user_id FROM rec_requests', '0', _RATED)}) r LEFT JOIN ({_TITLES}) t USING (movie_id)
"""

# Top 50 titled recommendations for every asking user under model 0.
REQUEST_RECOMMENDATIONS = _REQUEST_RECS

# Report lines of the asking users' recommendations.
REQUEST_REPORT_LINES = f"""
SELECT user_id, position, CAST(position AS VARCHAR) || ': ' || coalesce(title, '') AS line FROM ({_REQUEST_RECS})
"""

# Top 50 for every user with a model-0 vector, excluding movies in the ratings log.
ALL_USER_RECOMMENDATIONS = _ranked(
    "SELECT user_id FROM user_factors WHERE model_id = 0", "0", "SELECT user_id, movie_id FROM movie_ratings"
)

# Top 50 for asking users under the saved model with the lowest hold-out RMSE.
BEST_MODEL_REQUEST_RECOMMENDATIONS = f"""
WITH best AS (SELECT model_id FROM ({MODEL_LEADERBOARD}) WHERE rmse IS NOT NULL AND NOT isnan(rmse) ORDER BY rmse, model_id LIMIT 1)
SELECT (SELECT model_id FROM best) AS model_id, r.user_id, r.position, r.movie_id, t.title, r.prediction
FROM ({_ranked('SELECT user_id FROM rec_requests', '(SELECT model_id FROM best)', _RATED)}) r
LEFT JOIN ({_TITLES}) t USING (movie_id)
"""

_TRAINING_PAIRS = f"SELECT user_id, movie_id FROM ({KEYED_SPLIT}) WHERE split = 0"
_LISTS = " UNION ALL ".join(
    f"SELECT {model} AS model_id, * FROM ({_ranked('SELECT user_id FROM liked', str(model), _TRAINING_PAIRS)})" for model in range(3)
)

# Mean precision, recall and NDCG of the saved models' top 50 on liked hold-out movies.
EVALUATED_TOP_LISTS = f"""
WITH liked AS (SELECT DISTINCT user_id, movie_id FROM ({KEYED_SPLIT}) WHERE split = 1 AND rating >= 4.0),
     users AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id),
     hits AS (SELECT model_id, user_id, count(*) AS hits, sum(1 / log2(position + 2)) AS gain
              FROM ({_LISTS}) JOIN liked USING (user_id, movie_id) GROUP BY model_id, user_id)
SELECT m.model_id, count(*) AS n_users, avg(coalesce(hits, 0) / 50.0) AS precision, avg(coalesce(hits, 0) / n_liked) AS recall,
       avg(coalesce(gain, 0) / list_sum(list_transform(range(least(50, n_liked)), lambda p: 1 / log2(p + 2)))) AS ndcg
FROM (SELECT DISTINCT model_id FROM user_factors) m CROSS JOIN users u
LEFT JOIN hits h ON h.model_id = m.model_id AND h.user_id = u.user_id
GROUP BY m.model_id
"""

# Each catalog movie's 50 nearest others by cosine under model 0.
SIMILAR_MOVIES = f"""
WITH vectors AS (
  SELECT movie_id, any_value(CAST(features AS DOUBLE[])) AS f FROM item_factors
  WHERE model_id = 0 AND movie_id IN (SELECT movie_id FROM movies) GROUP BY movie_id
  HAVING list_dot_product(any_value(CAST(features AS DOUBLE[])), any_value(CAST(features AS DOUBLE[]))) > 0
), pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, round(list_cosine_similarity(a.f, b.f), 6) + 0.0 AS similarity
  FROM vectors a JOIN vectors b ON a.movie_id <> b.movie_id
), ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS rn FROM pairs)
SELECT r.movie_id, CAST(rn - 1 AS INTEGER) AS position, similar_id, title, similarity
FROM ranked r LEFT JOIN ({_TITLES}) t ON t.movie_id = r.similar_id WHERE rn <= 50
"""

# The ratings log with one id for each film.
RATINGS_BY_FILM = r"""
WITH named AS (
  SELECT movie_id, min(name) AS name
  FROM (SELECT movie_id, trim(regexp_replace(lower(nfc_normalize(title)), '\s+', ' ', 'g')) AS name FROM movies)
  WHERE name <> '' GROUP BY movie_id
), films AS (SELECT name, min(movie_id) AS film_id FROM named GROUP BY name)
SELECT user_id, coalesce(film_id, r.movie_id) AS film_id, r.movie_id, rating, rated_ts
FROM movie_ratings r LEFT JOIN named n ON n.movie_id = r.movie_id LEFT JOIN films f ON f.name = n.name
"""
