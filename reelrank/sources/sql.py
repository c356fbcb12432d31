"""Oracle SQL (DuckDB dialect) for the text parsers and ingest jobs.

Each constant states, over views named like the tables, the rows a job
returns. The tests run them in DuckDB and compare with the Spark jobs. The
fragments mirror the parsing rules: split on ``::`` after removing an even
run of colons at the end, then validate each field with the same patterns.
"""

INTEGER_PATTERN = "[+-]?[0-9]+"
FLOAT_PATTERN = (
    r"[\x00-\x20]*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+))[fFdD]?[\x00-\x20]*"
)


def _fields(col: str) -> str:
    stripped = f"regexp_replace({col}, '(^|[^:])(::)+$', '\\1')"
    return (
        f"CASE WHEN {col} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, '::') END"
    )


def _int(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{INTEGER_PATTERN}') THEN TRY_CAST({expr} AS {sql_type}) END"


_FLOAT_RAW = f"CASE WHEN regexp_full_match(f[3], '{FLOAT_PATTERN}') THEN TRY_CAST(regexp_extract(f[3], '{FLOAT_PATTERN}', 1) AS DOUBLE) END"

# Every rating line with its typed fields and first failing rule (null when valid).
PARSED_RATING_LINES = f"""
WITH split AS (
  SELECT line_id, source, value, {_fields('value')} AS f FROM rating_lines
), typed AS (
  SELECT line_id, source, value, len(f) AS n,
         {_int('f[1]', 'INTEGER')} AS u,
         {_int('f[2]', 'INTEGER')} AS m,
         {_FLOAT_RAW} AS r0,
         {_int('f[4]', 'BIGINT')} AS t
  FROM split
), checked AS (
  SELECT line_id, source, value, u, m, t,
         CASE WHEN r0 IS NOT NULL AND NOT isnan(r0) AND NOT isinf(r0) THEN r0 END AS r, n
  FROM typed
)
SELECT line_id, source, value, u AS user_id, m AS movie_id, r AS rating, t AS rated_ts,
       CASE WHEN n <> 4 THEN 'field_count' WHEN u IS NULL THEN 'bad_user_id'
            WHEN m IS NULL THEN 'bad_movie_id' WHEN r IS NULL THEN 'bad_rating'
            WHEN t IS NULL THEN 'bad_timestamp' END AS reason
FROM checked
"""


def _parsed_movie_lines(n_fields: int) -> str:
    return f"""
WITH split AS (
  SELECT line_id, value, {_fields('value')} AS f FROM movie_lines
), typed AS (
  SELECT line_id, value, f, len(f) AS n, {_int('f[1]', 'INTEGER')} AS m FROM split
)
SELECT line_id, value, m AS movie_id, f[2] AS title, {'f[3]' if n_fields >= 3 else 'NULL::VARCHAR'} AS genres,
       CASE WHEN n <> {n_fields} THEN 'field_count' WHEN m IS NULL THEN 'bad_movie_id' END AS reason
FROM typed
"""


# Catalog lines parsed in the three-field form.
PARSED_MOVIE_LINES = _parsed_movie_lines(3)
# Catalog lines parsed in the two-field form.
PARSED_TWO_FIELD_MOVIE_LINES = _parsed_movie_lines(2)

# Fields of every raw line of both files.
DELIMITED_FIELDS = f"""
SELECT 'rating_lines' AS "table", line_id, {_fields('value')} AS fields, CAST(len({_fields('value')}) AS INTEGER) AS n_fields FROM rating_lines
UNION ALL
SELECT 'movie_lines' AS "table", line_id, {_fields('value')} AS fields, CAST(len({_fields('value')}) AS INTEGER) AS n_fields FROM movie_lines
"""

# Valid lines of the corpus rating files.
VALID_CORPUS_RATINGS = f"""
SELECT line_id, user_id, movie_id, rating, rated_ts FROM ({PARSED_RATING_LINES})
WHERE reason IS NULL AND source <> 'personalRatings.txt'
"""

# Valid lines of the personal ratings file.
VALID_PERSONAL_RATINGS = f"""
SELECT line_id, user_id, movie_id, rating, rated_ts FROM ({PARSED_RATING_LINES})
WHERE reason IS NULL AND source = 'personalRatings.txt'
"""

# Every rejected rating line with its first failing rule.
REJECTED_RATING_LINES = f"""
SELECT line_id, source, value, reason FROM ({PARSED_RATING_LINES}) WHERE reason IS NOT NULL
"""

# Accepted corpus lines with their source.
INGESTED_RATINGS = f"""
SELECT line_id, source, user_id, movie_id, rating, rated_ts FROM ({PARSED_RATING_LINES})
WHERE reason IS NULL AND source <> 'personalRatings.txt'
"""

# Id and title of valid three-field catalog lines.
VALID_MOVIE_LINES = f"SELECT line_id, movie_id, title FROM ({PARSED_MOVIE_LINES}) WHERE reason IS NULL"

# Id and title of valid two-field catalog lines.
VALID_TWO_FIELD_MOVIE_LINES = f"SELECT line_id, movie_id, title FROM ({PARSED_TWO_FIELD_MOVIE_LINES}) WHERE reason IS NULL"

# Accepted catalog update lines with genres.
INGESTED_MOVIES = f"SELECT line_id, movie_id, title, genres FROM ({PARSED_MOVIE_LINES}) WHERE reason IS NULL"

# Per-source counts of lines, valid lines, rejects by reason and repeated lines.
RATING_FILE_AUDIT = f"""
WITH p AS ({PARSED_RATING_LINES}),
counts AS (
  SELECT source, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
         count(*) FILTER (WHERE reason = 'field_count') AS n_field_count,
         count(*) FILTER (WHERE reason = 'bad_user_id') AS n_bad_user_id,
         count(*) FILTER (WHERE reason = 'bad_movie_id') AS n_bad_movie_id,
         count(*) FILTER (WHERE reason = 'bad_rating') AS n_bad_rating,
         count(*) FILTER (WHERE reason = 'bad_timestamp') AS n_bad_timestamp
  FROM p GROUP BY source
), reps AS (
  SELECT source, count(*) AS n_repeated FROM (
    SELECT source, row_number() OVER (PARTITION BY source, value ORDER BY line_id) AS k FROM rating_lines
  ) WHERE k > 1 GROUP BY source
)
SELECT c.source, c.n_lines, c.n_valid, c.n_field_count, c.n_bad_user_id, c.n_bad_movie_id, c.n_bad_rating,
       c.n_bad_timestamp, CAST(coalesce(r.n_repeated, 0) AS BIGINT) AS n_repeated
FROM counts c LEFT JOIN reps r USING (source)
"""

# The ratings log upserted with the valid corpus lines: one current rating per pair.
MERGED_RATINGS = f"""
WITH cand AS (
  SELECT user_id, movie_id, rating, rated_ts, 0 AS from_file, NULL::BIGINT AS line_id
  FROM movie_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
  UNION ALL
  SELECT CAST(user_id AS BIGINT), CAST(movie_id AS BIGINT), rating, rated_ts, 1, line_id FROM ({VALID_CORPUS_RATINGS})
)
SELECT user_id, movie_id, rating, rated_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_ts DESC NULLS LAST, from_file DESC, line_id DESC NULLS LAST, rating DESC) AS rn
  FROM cand) WHERE rn = 1
"""

# The catalog upserted with the valid update lines: one row per id.
MERGED_CATALOG = f"""
WITH cand AS (
  SELECT CAST(movie_id AS BIGINT) AS movie_id, title, genres, 0 AS prio, line_id FROM ({INGESTED_MOVIES})
  UNION ALL
  SELECT movie_id, title, genres, 1 AS prio, NULL::BIGINT AS line_id FROM movies
)
SELECT movie_id, title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id
                               ORDER BY prio, line_id DESC NULLS LAST, title ASC NULLS LAST, genres ASC NULLS LAST) AS rn
  FROM cand) WHERE rn = 1
"""
