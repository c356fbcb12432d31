"""Streaming jobs across several micro-batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank import jobs
from reelrank.sources.tables import load
from reelrank.streaming import jobs as sj
from tests.compare import assert_same_rows


def _write_parts(df, folder, parts):
    # Made-up arrival files: the log cut into parts by arrival order.
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("arrived_at", "user_id", "movie_id")))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(1, parts + 1)]


def _stage(spark, src_dirs, folder):
    os.makedirs(folder, exist_ok=True)
    for d in src_dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(folder, f"{os.path.basename(d)}-{f}"))


def test_repeats_go_in_any_order_and_across_a_restart(spark, odd, out_dir):
    parts = _write_parts(load(spark, odd, "movie_ratings"), f"{out_dir}/parts", 6)
    want = load(spark, odd, "movie_ratings").distinct()
    for i, part in enumerate(reversed(parts)):  # newest first, each run resuming the one before
        _stage(spark, [part], f"{out_dir}/in")
        got = sj.stream_dedup_ratings(spark, f"{out_dir}/in", f"{out_dir}/dedup", max_files_per_trigger=1)
    assert_same_rows(got.select(*want.columns).collect(), want.collect())


def test_streams_read_tables_of_many_files_and_resume(spark, sf0001, out_dir):
    for name in ("movie_ratings", "rating_lines"):
        load(spark, sf0001, name).repartition(3).write.parquet(f"{out_dir}/{name}.parquet")
    for job in (jobs.stream_ingest_rating_lines, jobs.stream_dedup_ratings, jobs.stream_daily_movie_counts, jobs.stream_late_arrivals):
        run_dir = f"{out_dir}/{job.__name__}"
        want = job(spark, sf0001).count()
        assert want > 0 and job(spark, out_dir, run_dir).count() == want
        assert job(spark, out_dir, run_dir).count() == want
