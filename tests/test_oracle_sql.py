"""Every job with an exact answer equals its oracle SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from reelrank import jobs
from reelrank.operators import sql as operator_sql
from reelrank.plans import sql as plan_sql
from reelrank.sources import sql as source_sql
from reelrank.streaming import sql as stream_sql
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "read_delimited": source_sql.DELIMITED_FIELDS,
    "read_ratings": source_sql.VALID_CORPUS_RATINGS,
    "read_personal_ratings": source_sql.VALID_PERSONAL_RATINGS,
    "read_movies": source_sql.VALID_MOVIE_LINES,
    "read_movies_two_field": source_sql.VALID_TWO_FIELD_MOVIE_LINES,
    "validate_records": source_sql.REJECTED_RATING_LINES,
    "ingest_rating_files": source_sql.INGESTED_RATINGS,
    "ingest_movie_file": source_sql.INGESTED_MOVIES,
    "merge_rating_files": source_sql.MERGED_RATINGS,
    "merge_catalog_update": source_sql.MERGED_CATALOG,
    "resume_rating_ingest": source_sql.INGESTED_RATINGS,
    "ingest_audit_summary": source_sql.RATING_FILE_AUDIT,
    "conform_schema": operator_sql.CONFORMED_RATINGS,
    "union_ratings": operator_sql.UNIONED_RATINGS,
    "filter_subset": operator_sql.RATINGS_AT_LEAST_FOUR,
    "filter_repartition": operator_sql.RATINGS_AT_LEAST_FOUR,
    "filter_union_repartition": operator_sql.RATINGS_AT_LEAST_FOUR_WITH_PERSONAL,
    "split_ratings": operator_sql.KEYED_SPLIT,
    "rated_movies": operator_sql.RATED_MOVIES,
    "score_pairs": operator_sql.SCORED_HOLDOUT,
    "drop_cold_start": operator_sql.SCORED_HOLDOUT_WITHOUT_COLD_STARTS,
    "regression_metrics": operator_sql.HOLDOUT_METRICS,
    "preview_predictions": operator_sql.PREDICTION_PREVIEW,
    "model_leaderboard": operator_sql.MODEL_LEADERBOARD,
    "model_leaderboard_by_metric": operator_sql.MODELS_BY_METRIC,
    "select_model": operator_sql.SELECTED_MODELS,
    "cold_start_coverage": operator_sql.COLD_START_COVERAGE,
    "top_k": plan_sql.USER0_TOP_K,
    "rank_positions": plan_sql.USER0_POSITIONS,
    "lookup_titles": plan_sql.USER0_TITLES,
    "format_report": plan_sql.USER0_REPORT_LINES,
    "recommend_including_rated": plan_sql.USER0_TOP_K_INCLUDING_RATED,
    "recommend_for_requests": plan_sql.REQUEST_RECOMMENDATIONS,
    "recommend_all_users": plan_sql.ALL_USER_RECOMMENDATIONS,
    "write_report": plan_sql.REQUEST_REPORT_LINES,
    "recommend_with_best_factor_model": plan_sql.BEST_MODEL_REQUEST_RECOMMENDATIONS,
    "evaluate_top_lists": plan_sql.EVALUATED_TOP_LISTS,
    "similar_movies": plan_sql.SIMILAR_MOVIES,
    "merge_duplicate_movies": plan_sql.RATINGS_BY_FILM,
    "movie_rating_stats": operator_sql.MOVIE_RATING_STATS,
    "user_rating_stats": operator_sql.USER_RATING_STATS,
    "rating_histogram": operator_sql.RATING_HISTOGRAM,
    "duplicate_ratings_report": operator_sql.DUPLICATE_RATINGS,
    "orphan_ratings": operator_sql.ORPHAN_RATINGS,
    "catalog_conflicts": operator_sql.CATALOG_CONFLICTS,
    "monthly_activity": operator_sql.MONTHLY_ACTIVITY,
    "top_rated_movies": operator_sql.TOP_RATED_MOVIES,
    "stream_ingest_rating_lines": stream_sql.STREAM_INGESTED_RATINGS,
    "stream_dedup_ratings": stream_sql.DISTINCT_RATINGS,
    "stream_daily_movie_counts": stream_sql.DAILY_MOVIE_COUNTS,
    "stream_late_arrivals": stream_sql.LATE_ARRIVALS,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_oracle_sql(spark, name, dataset):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), dataset)
    df = getattr(jobs, name)(spark, data_dir)
    columns = df.columns
    got = [tuple(r) for r in df.collect()]
    want = duckdb_rows(data_dir, CASES[name], columns)
    assert_same_rows(got, want)
