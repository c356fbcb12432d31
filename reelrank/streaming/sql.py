"""Oracle SQL (DuckDB dialect) for the final results of the streaming jobs."""

from reelrank.sources.sql import INGESTED_RATINGS

# Accepted corpus lines, each once, whatever the batches and restarts.
STREAM_INGESTED_RATINGS = INGESTED_RATINGS

# One row per distinct row of the ratings log.
DISTINCT_RATINGS = "SELECT DISTINCT * FROM movie_ratings"

# Count and mean rating per (UTC day of rating time, movie).
DAILY_MOVIE_COUNTS = """
SELECT DATE '1970-01-01' + CAST(floor(rated_ts / 86400) AS INTEGER) AS day, movie_id,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM movie_ratings WHERE rated_ts IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY 1, 2
"""

# Per UTC day of arrival: rows, late rows (over a day after rating) and the largest delay.
LATE_ARRIVALS = """
WITH r AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(arrived_at) / 86400000000) AS INTEGER) AS day,
         rated_ts IS NOT NULL AND epoch_us(arrived_at) - rated_ts * 1000000 > 86400000000 AS late,
         epoch_us(arrived_at) - rated_ts * 1000000 AS delay_us
  FROM movie_ratings
)
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       CAST(max(floor(delay_us / 1000000)) FILTER (WHERE late) AS BIGINT) AS max_delay_s
FROM r GROUP BY day
"""
