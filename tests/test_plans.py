"""Physical-plan properties the jobs rely on for large inputs."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from reelrank import jobs
from reelrank.functions.vectors import dot, dot_of_length
from reelrank.operators.topk import top_k_by_dot
from reelrank.sources.text import parse_rating_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_runs_once_and_stays_in_the_jvm(spark, sf001):
    plan = _plan(jobs.read_ratings(spark, sf001))
    assert "EvalPython" not in plan
    # No filter re-evaluates the parse: row selection happens in a generator.
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in f or "regexp" in f for f in filters)
    assert "Generate" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.filter_subset(spark, sf001))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,4.0)]" in plan
    plan = _plan(jobs.movie_rating_stats(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan


def test_aggregations_combine_map_side(spark, sf001):
    for name in ("movie_rating_stats", "user_rating_stats", "duplicate_ratings_report", "orphan_ratings"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "partial_" in plan, name


def test_lines_are_split_and_numbers_matched_once(spark):
    plan = _plan(parse_rating_lines(spark.createDataFrame([(1, "1::2::3.5::4")], "line_id BIGINT, value STRING")))
    assert "WHEN NOT EndsWith(value" in plan
    assert plan.count("[fFdD]?") == 1


def test_evaluation_gathers_rated_movies_once(spark, sf0001):
    plan = _plan(jobs.evaluate_top_lists(spark, sf0001))
    assert "MapInArrow" in plan and "collect_set" not in plan


def test_movie_side_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(jobs.score_pairs(spark, sf001))


def test_bounded_outputs_use_top_n(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(jobs.preview_predictions(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(jobs.top_rated_movies(spark, sf001))


def test_recommendations_emit_no_pairs(spark, sf001):
    plan = _plan(jobs.recommend_for_requests(spark, sf001))
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_merge_uses_hash_aggregation_only(spark, sf001):
    from reelrank.sources import ingest
    from reelrank.sources.tables import load

    lines = load(spark, sf001, "rating_lines")
    merged = ingest.merge_ratings(load(spark, sf001, "movie_ratings"), ingest.accepted_ratings(ingest.corpus_lines(lines)))
    plan = _plan(merged)
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_no_row_at_a_time_python(spark, sf0001):
    names = [
        "read_ratings", "validate_records", "read_movies", "conform_schema", "split_ratings", "score_pairs",
        "regression_metrics", "model_leaderboard", "cold_start_coverage", "top_k", "recommend_for_requests",
        "movie_rating_stats", "duplicate_ratings_report", "monthly_activity", "approx_raters_per_movie",
        "fold_in_users",
    ]
    for name in names:
        assert "BatchEvalPython" not in _plan(getattr(jobs, name)(spark, sf0001)), name


def test_scoring_tasks_are_not_merged(spark):
    vector = F.array(F.lit(1.0), F.col("id").cast("double")).alias("features")
    users = spark.range(100).select(F.col("id").alias("user_id"), vector).dropDuplicates(["user_id"])
    movies = spark.range(20).select(F.col("id").alias("movie_id"), vector)
    rated = spark.range(100).select(F.col("id").alias("user_id"), F.lit(19).alias("movie_id"))
    recs = top_k_by_dot(users, movies, 3, rated)
    assert recs.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {r.movie_id for r in recs.where("position = 0 and user_id > 0").collect()} == {18}


def test_products_of_explanations_are_compiled(spark, sf0001):
    pair = spark.createDataFrame([([1.5, -2.0, 0.1], [4.0, 0.25, 3.0]), (None, [1.0, 1.0, 1.0])], "a ARRAY<DOUBLE>, b ARRAY<FLOAT>")
    both = pair.select(dot(F.col("a"), F.col("b")).alias("x"), dot_of_length(F.col("a"), F.col("b"), 3).alias("y")).collect()
    assert both[0].x == both[0].y and both[1].x is None and both[1].y is None
    plan = _plan(jobs.explain_recommendations(spark, sf0001))
    assert not [line for line in plan.splitlines() if "AS share" in line and "lambda" in line]
