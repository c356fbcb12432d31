"""Runnable jobs over a folder of the service's tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``movie_ratings``, ``movies``, ``rating_lines``, ``movie_lines``,
``user_factors``, ``item_factors``, ``rec_requests``) and returns a
DataFrame. Jobs that write tables put them in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import history, prepare, scoring, stats
from reelrank.operators.scoring import model_vectors
from reelrank.operators.titles import lookup_titles as join_titles
from reelrank.operators.titles import report_line
from reelrank.plans import evaluation, films, newcomers, tuning
from reelrank.plans import recommend as rec
from reelrank.session import new_output_dir
from reelrank.sources import home_folder, ingest, records
from reelrank.sources.tables import load, rating_at_least, usable
from reelrank.sources.text import (
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
    rejected_lines,
    valid_movies,
    valid_ratings,
    with_fields,
)

TARGET_USER = 0
TOP_K = 50
SEED = 42


# --- raw text ------------------------------------------------------------------


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw files split into their ``::`` fields."""
    parts = []
    for name in ("rating_lines", "movie_lines"):
        lines = load(spark, data_dir, name).select("line_id", "value")
        parts.append(with_fields(lines).select(F.lit(name).alias("table"), "line_id", "fields", "n_fields"))
    return parts[0].unionByName(parts[1])


def _parsed_ratings(spark, data_dir, personal: bool) -> DataFrame:
    lines = load(spark, data_dir, "rating_lines")
    lines = ingest.personal_lines(lines) if personal else ingest.corpus_lines(lines)
    return valid_ratings(parse_rating_lines(lines))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from the valid lines of the corpus rating files."""
    return _parsed_ratings(spark, data_dir, personal=False)


def read_personal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from the valid lines of the personal ratings file."""
    return _parsed_ratings(spark, data_dir, personal=True)


def _parsed_movies(spark, data_dir, n_fields) -> DataFrame:
    parsed = parse_movie_lines(load(spark, data_dir, "movie_lines"), n_fields)
    return valid_movies(parsed, ("line_id", "movie_id", "title"))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and title of the valid three-field catalog lines."""
    return _parsed_movies(spark, data_dir, 3)


def read_movies_two_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and title of the valid two-field (id::title) catalog lines."""
    return _parsed_movies(spark, data_dir, 2)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected rating line with its first failing rule."""
    parsed = parse_rating_lines(load(spark, data_dir, "rating_lines"), keep=("line_id", "source"))
    return rejected_lines(parsed, keep=("line_id", "source"))


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rating lines parsed once into an accepted table and a quarantine; returns the accepted rows."""
    lines = ingest.corpus_lines(load(spark, data_dir, "rating_lines"))
    return ingest.ingest_rating_files(lines, new_output_dir(spark, "ingest_rating_files"))


def ingest_movie_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog update lines parsed once into accepted movies (with genres) and a quarantine."""
    return ingest.ingest_movie_file(load(spark, data_dir, "movie_lines"), new_output_dir(spark, "ingest_movie_file"))


def merge_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings log with the valid corpus lines upserted: one current rating per (user, movie)."""
    return ingest.merge_rating_files(
        load(spark, data_dir, "movie_ratings"),
        load(spark, data_dir, "rating_lines"),
        new_output_dir(spark, "merge_rating_files"),
    )


def merge_catalog_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with the valid update lines upserted: the newest line sets an id's title and genres."""
    return ingest.merge_catalog_update(
        load(spark, data_dir, "movies"), load(spark, data_dir, "movie_lines"), new_output_dir(spark, "merge_catalog_update")
    )


def resume_rating_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Corpus files loaded in groups, resumable after a stop without duplicates."""
    return ingest.resume_rating_ingest(load(spark, data_dir, "rating_lines"), run_dir or new_output_dir(spark, "resume_rating_ingest"))


def strict_load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus ratings, failing with the text of a malformed line if any rating or two-field movie line is malformed."""
    return ingest.strict_load_ratings(load(spark, data_dir, "rating_lines"), load(spark, data_dir, "movie_lines"))


def ingest_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating file: lines, valid lines, rejects by first reason and repeated lines."""
    return ingest.ingest_audit_summary(load(spark, data_dir, "rating_lines"))


# --- reshaping and splitting ---------------------------------------------------


def _ratings(spark, data_dir) -> DataFrame:
    return load(spark, data_dir, "movie_ratings")


def _usable(spark, data_dir) -> DataFrame:
    return prepare.as_rating_rows(usable(_ratings(spark, data_dir)))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings log as the service's record (userId, movieId, rating, timeStamp)."""
    return prepare.conform_schema(_ratings(spark, data_dir))


def union_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings plus the personal ratings, every repeat kept."""
    return prepare.union_ratings(_usable(spark, data_dir), read_personal_ratings(spark, data_dir))


def filter_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of four stars or more (null and NaN fail)."""
    return prepare.filter_subset(_ratings(spark, data_dir), rating_at_least(4.0))


def filter_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of four stars or more, spread over eight partitions."""
    return prepare.filter_repartition(_ratings(spark, data_dir), rating_at_least(4.0), 8)


def filter_union_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-star-or-better ratings plus all personal ratings, over eight partitions."""
    ratings = _ratings(spark, data_dir).select("user_id", "movie_id", "rating", "rated_ts")
    personal = prepare.as_rating_rows(read_personal_ratings(spark, data_dir))
    return prepare.filter_union_repartition(ratings, personal, rating_at_least(4.0), 8)


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings with a repeatable keyed split: 0 training (about 80%), 1 hold-out."""
    return prepare.split_ratings(_usable(spark, data_dir), SEED)


def random_split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings with a seeded random 80/20 split, as the service splits."""
    return prepare.random_split_ratings(_usable(spark, data_dir), (0.8, 0.2), SEED)


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings joined with every catalog row of their movie."""
    return prepare.rated_movies(usable(_ratings(spark, data_dir)), load(spark, data_dir, "movies"))


# --- scoring and model selection ------------------------------------------------


def _holdout(spark, data_dir) -> DataFrame:
    return split_ratings(spark, data_dir).where(F.col("split") == 1).drop("split")


def _factors(spark, data_dir):
    return load(spark, data_dir, "user_factors"), load(spark, data_dir, "item_factors")


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows scored with saved model 0; null where a vector is missing."""
    uf, itf = _factors(spark, data_dir)
    holdout = _holdout(spark, data_dir).select("user_id", "movie_id", "rating")
    scored = scoring.score_pairs(holdout, model_vectors(uf, 0, "user_id"), model_vectors(itf, 0, "movie_id"))
    return scored.select("user_id", "movie_id", "rating", "prediction")


def drop_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored hold-out rows that have a real prediction."""
    return scoring.drop_cold_start(score_pairs(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, RMSE, MSE, MAE and R squared of saved model 0 on the hold-out."""
    return scoring.regression_metrics(score_pairs(spark, data_dir))


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 scored hold-out rows in a fixed order, cold starts included."""
    return scoring.preview_predictions(score_pairs(spark, data_dir), 50)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved model's hold-out RMSE and MAE, ranked."""
    uf, itf = _factors(spark, data_dir)
    return scoring.model_leaderboard(_holdout(spark, data_dir), uf, itf).drop("mse", "r2")


def model_leaderboard_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved models ranked by hold-out MSE, MAE and R squared."""
    return scoring.rank_by_each_metric(scoring.model_leaderboard(_holdout(spark, data_dir), *_factors(spark, data_dir)))


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected (lowest RMSE) and literal (largest RMSE) model choices."""
    return scoring.select_model(model_leaderboard(spark, data_dir))


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved model: hold-out rows missing a user vector, a movie vector, or scorable."""
    uf, itf = _factors(spark, data_dir)
    return scoring.cold_start_coverage(_holdout(spark, data_dir), uf, itf)


# --- recommendations from saved factor models ----------------------------------


def _rated_with_personal(spark, data_dir) -> DataFrame:
    return rec.rated_pairs(_ratings(spark, data_dir), read_personal_ratings(spark, data_dir))


def _user0_recs(spark, data_dir, exclude_rated: bool = True, model_id: int = 0) -> DataFrame:
    uf, itf = _factors(spark, data_dir)
    rated = _rated_with_personal(spark, data_dir) if exclude_rated else None
    return rec.recommend_for_user(
        TARGET_USER,
        model_vectors(uf, model_id, "user_id"),
        model_vectors(itf, model_id, "movie_id"),
        load(spark, data_dir, "movies"),
        rated,
        TOP_K,
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """User 0's 50 best unrated catalog movies under saved model 0."""
    return _user0_recs(spark, data_dir).select("user_id", "movie_id", "prediction")


def rank_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """User 0's top 50 with 0-based positions."""
    return _user0_recs(spark, data_dir).select("user_id", "position", "movie_id", "prediction")


def lookup_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title per movie recommended to user 0."""
    ids = _user0_recs(spark, data_dir).select("movie_id")
    return join_titles(ids, load(spark, data_dir, "movies")).select("movie_id", "title")


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """User 0's report lines '<position>: <title>'."""
    recs = rec.with_titles(_user0_recs(spark, data_dir), load(spark, data_dir, "movies"))
    return recs.select("position", report_line(F.col("position"), F.col("title")).alias("line"))


def recommend_including_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """User 0's top 50 under saved model 0 without removing rated movies (the service's literal list)."""
    recs = rec.with_titles(_user0_recs(spark, data_dir, exclude_rated=False), load(spark, data_dir, "movies"))
    return recs.select("position", "movie_id", "title", "prediction")


def recommend_for_requests(spark: SparkSession, data_dir: str, model_id: int = 0) -> DataFrame:
    """Top 50 titled, unrated catalog movies for every user who asked, under saved model ``model_id``."""
    uf, itf = _factors(spark, data_dir)
    return rec.recommend_for_requests(
        load(spark, data_dir, "rec_requests"),
        uf,
        itf,
        load(spark, data_dir, "movies"),
        _rated_with_personal(spark, data_dir),
        model_id,
        TOP_K,
    )


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 unrated catalog movies for every user with a model-0 vector, written as a table."""
    uf, itf = _factors(spark, data_dir)
    recs = rec.recommend_all_users(uf, itf, load(spark, data_dir, "movies"), rec.rated_pairs(_ratings(spark, data_dir)), 0, TOP_K)
    out = new_output_dir(spark, "recommend_all_users")
    recs.write.parquet(out)
    return spark.read.parquet(out)


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asking users' report lines written as a text folder and as a table."""
    recs = recommend_for_requests(spark, data_dir)
    return rec.write_report(recs, new_output_dir(spark, "write_report"))


def recommend_with_best_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for asking users under the saved model with the lowest hold-out RMSE."""
    board = model_leaderboard(spark, data_dir)
    # One small number reaches the driver: the chosen model's id.
    best = scoring.select_model(board).where(F.col("pick") == "best").select("model_id").collect()
    if not best:
        return spark.createDataFrame(
            [], "model_id INT, user_id BIGINT, position INT, movie_id BIGINT, title STRING, prediction DOUBLE"
        )
    model_id = int(best[0]["model_id"])
    recs = recommend_for_requests(spark, data_dir, model_id)
    return recs.select(F.lit(model_id).cast("int").alias("model_id"), "*")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 catalog movies most like each movie, by the vectors of saved model 0."""
    return films.similar_movies(load(spark, data_dir, "movies"), load(spark, data_dir, "item_factors"), 0, TOP_K)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asking users' top 50 under saved model 1, with what each movie they rated adds to every prediction."""
    return rec.explain_recommendations(
        load(spark, data_dir, "rec_requests"),
        union_ratings(spark, data_dir),
        _rated_with_personal(spark, data_dir),
        load(spark, data_dir, "movies"),
        load(spark, data_dir, "item_factors"),
        1,
        0.1,
        TOP_K,
    )


def choose_movies_to_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 50 movies to ask a new user about, so that nearly everyone knows ten of them."""
    return newcomers.choose_movies_to_rate(_ratings(spark, data_dir), load(spark, data_dir, "movies"), TOP_K)


def find_fans_of_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new movie of the catalog update file, the 50 users likely to enjoy it most, judged by its genres."""
    updates = valid_movies(parse_movie_lines(load(spark, data_dir, "movie_lines")))
    return newcomers.find_fans_of_new_movies(updates, load(spark, data_dir, "movies"), _ratings(spark, data_dir), *_factors(spark, data_dir), k=TOP_K)


# --- evaluation ---------------------------------------------------------------


def evaluate_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and NDCG of every saved model's top 50 on the movies that users liked in the hold-out."""
    return evaluation.evaluate_top_lists(_ratings(spark, data_dir), load(spark, data_dir, "movies"), *_factors(spark, data_dir), TOP_K)


def compare_models_with_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The difference in hold-out RMSE of each pair of saved models, with a 95% interval over users."""
    return evaluation.compare_models(_holdout(spark, data_dir), *_factors(spark, data_dir), seed=SEED)


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, a model of the ratings that had arrived before it, tested on that year's ratings."""
    return evaluation.backtest_by_year(_ratings(spark, data_dir), new_output_dir(spark, "backtest_by_year"), SEED)


# --- training -----------------------------------------------------------------


def tune_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-model grid fitted on the training split and ranked by hold-out RMSE."""
    return tuning.tune_als(_ratings(spark, data_dir), seed=SEED)


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rank-10 factorisation of the training split; both factor tables saved."""
    return tuning.als_fit(_ratings(spark, data_dir), new_output_dir(spark, "als_fit"), SEED)


def als_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight grid models fitted and saved, with their vector counts."""
    return tuning.als_grid(_ratings(spark, data_dir), new_output_dir(spark, "als_grid"), seed=SEED)


def resume_als_grid(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Grid tuning that a restart resumes without refitting or re-evaluating finished models."""
    return tuning.resume_als_grid(_ratings(spark, data_dir), run_dir or new_output_dir(spark, "resume_als_grid"), seed=SEED)


def recommend_for_you(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's main job: tune with user 0's ratings, then user 0's 50 best unrated movies."""
    return tuning.recommend_for_you(
        _ratings(spark, data_dir),
        read_personal_ratings(spark, data_dir),
        load(spark, data_dir, "movies"),
        new_output_dir(spark, "recommend_for_you"),
        TARGET_USER,
        seed=SEED,
        k=TOP_K,
    )


def recommend_for_you_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job with the service's literal rules: personal ratings split with the
    rest, the largest-RMSE model kept, already rated movies not removed."""
    return tuning.recommend_for_you(
        _ratings(spark, data_dir),
        read_personal_ratings(spark, data_dir),
        load(spark, data_dir, "movies"),
        new_output_dir(spark, "recommend_for_you_literal"),
        TARGET_USER,
        seed=SEED,
        k=TOP_K,
        personal_in_train=False,
        pick="largest",
        exclude_rated=False,
    )


def recommend_from_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job on the service's own inputs: ratings, personal ratings and the
    catalog are all parsed from the raw text lines, then tuned and ranked for user 0."""
    return tuning.recommend_for_you(
        read_ratings(spark, data_dir),
        read_personal_ratings(spark, data_dir),
        read_movies(spark, data_dir),
        new_output_dir(spark, "recommend_from_text_files"),
        TARGET_USER,
        seed=SEED,
        k=TOP_K,
    )


def recommend_from_home_folder(spark: SparkSession, home_dir: str) -> DataFrame:
    """The main job on a folder of text files (``ratings.dat``, ``movies.dat``, ``personalRatings.txt``) instead of tables."""

    def ratings(name: str) -> DataFrame:
        return valid_ratings(parse_rating_lines(read_lines(spark, f"{home_dir}/{name}"), keep=()), keep=())

    movies = valid_movies(parse_movie_lines(read_lines(spark, f"{home_dir}/movies.dat"), keep=()), ("movie_id", "title"))
    return tuning.recommend_for_you(
        ratings("ratings.dat"),
        ratings("personalRatings.txt"),
        movies,
        new_output_dir(spark, "recommend_from_home_folder"),
        TARGET_USER,
        seed=SEED,
        k=TOP_K,
    )


def train_and_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model on all usable ratings and every user's top 50 unrated catalog movies."""
    return tuning.train_and_recommend_all_users(
        _ratings(spark, data_dir), load(spark, data_dir, "movies"), new_output_dir(spark, "train_and_recommend"), TOP_K, SEED
    )


def recommend_parts_to_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 50 best parts not bought yet, from a model of the quantities they ordered."""
    orders = load(spark, data_dir, "orders").select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("customer_id"))
    lines = load(spark, data_dir, "lineitem").select("l_orderkey", F.col("l_partkey").alias("part_id"), F.col("l_quantity").cast("double").alias("quantity"))
    bought = lines.join(orders, "l_orderkey").where("customer_id is not null and part_id is not null")
    purchases = usable(bought, "quantity").where(F.abs("quantity") < float("inf"))
    recs = tuning.train_and_recommend(
        purchases, bought, new_output_dir(spark, "recommend_parts"), k=TOP_K, seed=SEED, columns=("customer_id", "part_id", "quantity")
    )
    parts = load(spark, data_dir, "part").select(F.col("p_partkey").alias("part_id"), F.col("p_name").alias("name"))
    return rec.with_titles(recs, parts, "part_id", "name").select("customer_id", "position", "part_id", "name", "prediction")


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's vector re-solved against the fixed movie vectors of saved model 1."""
    return tuning.fold_in_users(_ratings(spark, data_dir), load(spark, data_dir, "item_factors"), 1, 0.1)


def warm_start_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model 1 refreshed by two least-squares sweeps on the training split."""
    return tuning.warm_start_als(_ratings(spark, data_dir), load(spark, data_dir, "item_factors"), 1, 2, 0.1, SEED)


# --- catalog and exchange -------------------------------------------------------


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings log with one id for each film that the catalog lists under several."""
    return films.merge_duplicate_movies(_ratings(spark, data_dir), load(spark, data_dir, "movies"), new_output_dir(spark, "merge_duplicate_movies"))


def export_home_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings log, the personal ratings and the catalog as the service's text files, read back."""
    return home_folder.export_home_folder(
        _ratings(spark, data_dir), read_personal_ratings(spark, data_dir), load(spark, data_dir, "movies"), new_output_dir(spark, "export_home_folder")
    )


def load_purchase_files(spark: SparkSession, shop_dir: str) -> DataFrame:
    """A shop's purchases from its text files ``orders.txt`` and ``lineitem.txt`` in a folder, bad lines quarantined."""
    return records.load_purchases(spark, shop_dir, new_output_dir(spark, "load_purchase_files"))


# --- reports ----------------------------------------------------------------------


def rating_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable rating with the count and mean of its user's and its movie's ratings known before it."""
    return history.rating_features_as_of(_ratings(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: count, raters, mean, range and title."""
    return stats.movie_rating_stats(_ratings(spark, data_dir), load(spark, data_dir, "movies"))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: count, distinct movies, mean rating, first and last rating time."""
    return stats.user_rating_stats(_ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value, null and NaN included, with their share."""
    return stats.rating_histogram(_ratings(spark, data_dir))


def duplicate_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rated more than once, with repeat, value and time statistics."""
    return stats.duplicate_ratings_report(_ratings(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalog."""
    return stats.orphan_ratings(_ratings(spark, data_dir), load(spark, data_dir, "movies"))


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids with more than one distinct title."""
    return stats.catalog_conflicts(load(spark, data_dir, "movies"))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters, movies and mean rating per UTC month."""
    return stats.monthly_activity(_ratings(spark, data_dir))


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 best-rated catalog movies among those with at least 50 ratings."""
    return stats.top_rated_movies(_ratings(spark, data_dir), load(spark, data_dir, "movies"))


def approx_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of each movie's distinct raters."""
    return stats.approx_raters_per_movie(_ratings(spark, data_dir))


def approx_median_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of each movie's median rating, with the exact count."""
    return stats.approx_median_rating_per_movie(_ratings(spark, data_dir))


# --- streaming ------------------------------------------------------------------


def _stream_args(data_dir: str, name: str) -> dict:
    return {"folder": f"{data_dir.rstrip('/')}/{name}.parquet*"}


def stream_ingest_rating_lines(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rating lines ingested as a stream, accepted and quarantined, exactly once across restarts."""
    from reelrank.streaming import jobs as sj

    return sj.stream_ingest_rating_lines(spark, out_dir=run_dir or new_output_dir(spark, "stream_ingest"), **_stream_args(data_dir, "rating_lines"))


def stream_dedup_ratings(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The ratings log streamed with exact repeats dropped."""
    from reelrank.streaming import jobs as sj

    return sj.stream_dedup_ratings(spark, out_dir=run_dir or new_output_dir(spark, "stream_dedup"), **_stream_args(data_dir, "movie_ratings"))


def stream_daily_movie_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running count and mean rating per UTC day and movie from the ratings stream."""
    from reelrank.streaming import jobs as sj

    return sj.stream_daily_movie_counts(spark, out_dir=run_dir or new_output_dir(spark, "stream_daily"), **_stream_args(data_dir, "movie_ratings"))


def stream_late_arrivals(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per UTC arrival day: rows, rows arriving over a day late, and the largest delay."""
    from reelrank.streaming import jobs as sj

    return sj.stream_late_arrivals(spark, out_dir=run_dir or new_output_dir(spark, "stream_late"), **_stream_args(data_dir, "movie_ratings"))


def live_user_vectors(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every user's vector against the movies of saved model 1, updated with each batch of the ratings stream."""
    from reelrank.streaming import jobs as sj

    items = model_vectors(load(spark, data_dir, "item_factors"), 1, "movie_id")
    return sj.live_user_vectors(spark, items=items, out_dir=run_dir or new_output_dir(spark, "live_user_vectors"), **_stream_args(data_dir, "movie_ratings"))
