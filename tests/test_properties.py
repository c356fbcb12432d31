"""Split, partitioning, merge, report and approximation properties."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from reelrank import jobs
from reelrank.operators import prepare
from reelrank.sources import ingest
from reelrank.sources.tables import load


def test_keyed_split_ignores_partitioning(spark, sf001):
    ratings = prepare.as_rating_rows(load(spark, sf001, "movie_ratings").where("rating IS NOT NULL AND NOT isnan(rating)"))
    a = prepare.split_ratings(ratings.repartition(3))
    b = prepare.split_ratings(ratings.repartition(7, "movie_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Every repeat of a pair is on one side.
    assert a.groupBy("user_id", "movie_id").agg(F.countDistinct("split").alias("s")).where("s > 1").count() == 0


def test_random_split_is_complete_disjoint_and_repeatable(spark, sf001):
    df = jobs.random_split_ratings(spark, sf001)
    again = jobs.random_split_ratings(spark, sf001)
    assert df.exceptAll(again).count() == 0
    total = df.count()
    assert total == jobs.split_ratings(spark, sf001).count()
    share = df.where("split = 1").count() / total
    assert abs(share - 0.2) <= 0.02


def test_repartitioned_filters_have_eight_partitions(spark, sf0001):
    assert jobs.filter_repartition(spark, sf0001).rdd.getNumPartitions() == 8
    assert jobs.filter_union_repartition(spark, sf0001).rdd.getNumPartitions() == 8


def test_merge_is_idempotent(spark, sf001, out_dir):
    merged = ingest.merge_rating_files(load(spark, sf001, "movie_ratings"), load(spark, sf001, "rating_lines"), f"{out_dir}/a")
    log = merged.withColumn("arrived_at", F.current_timestamp())
    again = ingest.merge_rating_files(log, load(spark, sf001, "rating_lines"), f"{out_dir}/b")
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0


def test_report_text_round_trip(spark, sf001):
    table = jobs.write_report(spark, sf001)
    folder = table.inputFiles()[0].rsplit("/table/", 1)[0].removeprefix("file:")
    lines = spark.read.text(f"{folder}/lines").withColumnRenamed("value", "line")
    assert lines.exceptAll(table.select("line")).count() == 0
    assert table.select("line").exceptAll(lines).count() == 0


def test_strict_load_fails_quoting_a_line(spark, sf0001):
    import pytest

    with pytest.raises(ingest.MalformedLineError, match="malformed line"):
        jobs.strict_load_ratings(spark, sf0001)


def test_strict_load_accepts_clean_input(spark):
    # Made-up clean files.
    lines = spark.createDataFrame([(1, "r.dat", "1::2::3.5::100"), (2, "r.dat", "2::3::4::200")], "line_id BIGINT, source STRING, value STRING")
    movies = spark.createDataFrame([(1, "2::Two"), (2, "3::Three")], "line_id BIGINT, value STRING")
    assert ingest.strict_load_ratings(lines, movies).count() == 2


def test_resumed_ingest_loads_each_line_once(spark, multi_source_dir, out_dir):
    lines = load(spark, multi_source_dir, "rating_lines")
    sources = sorted(r[0] for r in ingest.corpus_lines(lines).select("source").distinct().collect())
    # A planned stop after the first source.
    partial = ingest.resume_rating_ingest(lines, out_dir, max_sources=1)
    assert [r[0] for r in partial.select("source").distinct().collect()] == sources[:1]
    # A run that died half-way through the next source: files written, never recorded.
    if len(sources) > 1:
        half = ingest.accepted_ratings(lines.where(F.col("source") == sources[1])).limit(10)
        half.withColumn("status", F.lit("accepted")).write.partitionBy("status").parquet(f"{out_dir}/attempts/attempt=stopped")
    final = ingest.resume_rating_ingest(lines, out_dir)
    want = ingest.accepted_ratings(ingest.corpus_lines(lines))
    assert final.count() == want.count()
    assert final.exceptAll(want.select(*final.columns)).count() == 0
    # A further restart has nothing left to do.
    assert ingest.resume_rating_ingest(lines, out_dir).count() == want.count()
    quarantine = ingest.loaded_quarantine(spark, out_dir)
    assert quarantine.count() + final.count() == ingest.corpus_lines(lines).count()


def test_resumed_ingest_of_many_sources(spark, out_dir):
    # Made-up files, one valid and one malformed line each.
    n = 300
    rows = [(2 * i + k, f"r-{i:03}.dat", v) for i in range(n) for k, v in enumerate([f"{i}::2::3.5::100", f"{i}::x::3::200"])]
    lines = spark.createDataFrame(rows, "line_id BIGINT, source STRING, value STRING")
    assert ingest.resume_rating_ingest(lines, out_dir, max_sources=120, group_sources=50).count() == 120
    loaded = ingest.resume_rating_ingest(lines, out_dir, group_sources=100)
    assert sorted(r["user_id"] for r in loaded.collect()) == list(range(n))
    assert {(r["value"], r["reason"]) for r in ingest.loaded_quarantine(spark, out_dir).collect()} == {
        (f"{i}::x::3::200", "bad_movie_id") for i in range(n)
    }


def test_random_split_ignores_the_file_layout(spark, sf0001):
    from reelrank.operators.prepare import random_split_ratings

    ratings = load(spark, sf0001, "movie_ratings")
    split = lambda df: sorted(map(str, random_split_ratings(df).collect()))
    assert split(ratings) == split(ratings.repartition(7))


def test_streaming_restart_adds_nothing(spark, sf0001, out_dir):
    from reelrank.streaming import jobs as sj

    args = {"folder": f"{sf0001}/rating_lines.parquet*", "out_dir": out_dir}
    first = sj.stream_ingest_rating_lines(spark, **args).count()
    second = sj.stream_ingest_rating_lines(spark, **args).count()
    assert first == second == jobs.ingest_rating_files(spark, sf0001).count()
    assert os.path.isdir(f"{out_dir}/_checkpoints/lines")


def test_merge_tie_breaks(spark):
    lo, hi = -(2**63), 2**63 - 1
    # Made-up log rows and file lines covering each tie-break rule.
    log = spark.createDataFrame(
        [
            (1, 1, 3.0, 100), (1, 1, 4.0, 100),          # same time: larger rating wins among log rows
            (2, 2, 5.0, 100),                            # a file line at the same time beats it
            (3, 3, 1.0, None), (3, 3, 2.0, lo),          # a real time, even the smallest, beats null
            (4, 4, 1.0, None),                           # null vs null: the file line wins
            (5, 5, 2.0, hi), (5, 5, float("nan"), 999),  # NaN ratings are not usable
            (6, 6, None, 5),                             # null ratings are not usable
        ],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_ts BIGINT",
    )
    lines = spark.createDataFrame(
        [
            (10, 2, 2, 1.0, 100),
            (11, 7, 7, 1.0, 50), (12, 7, 7, 0.5, 50),    # same time: the larger line id wins
            (13, 4, 4, 3.0, None),
            (14, 5, 5, 4.0, hi - 1),
        ],
        "line_id BIGINT, user_id INT, movie_id INT, rating DOUBLE, rated_ts BIGINT",
    )
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["rated_ts"]) for r in ingest.merge_ratings(log, lines).collect()}
    assert got == {
        (1, 1): (4.0, 100),
        (2, 2): (1.0, 100),
        (3, 3): (2.0, lo),
        (4, 4): (3.0, None),
        (5, 5): (2.0, hi),
        (7, 7): (0.5, 50),
    }


def test_command_line_runs_a_job(spark, sf0001, out_dir):
    from reelrank.__main__ import job_names, main

    assert "recommend_for_requests" in job_names() and "load" not in job_names()
    assert main(["movie_rating_stats", sf0001, f"{out_dir}/stats"], spark) == 0
    assert spark.read.parquet(f"{out_dir}/stats").count() == jobs.movie_rating_stats(spark, sf0001).count()
