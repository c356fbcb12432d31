"""What was known of a rating's user and movie when it was given."""

import math
import random

from reelrank import jobs
from reelrank.operators.sql import RATINGS_WITH_HISTORY
from tests.compare import duckdb_rows

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_ts bigint, arrived_at timestamp"


def same(one, other):
    return one == other or (isinstance(one, float) and isinstance(other, float) and math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9))


def assert_close(got, want):
    got, want = (sorted(rows, key=lambda r: r[:4]) for rows in (got, want))
    assert len(got) == len(want)
    assert [(g, w) for g, w in zip(got, want) if not all(map(same, g, w))] == []


def test_whole_log_equals_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        found = jobs.rating_features_as_of(spark, folder)
        assert_close([tuple(r) for r in found.collect()], duckdb_rows(folder, RATINGS_WITH_HISTORY, found.columns))


def test_running_totals_share_one_shuffle_by_hour(spark, sf0001):
    plan = jobs.rating_features_as_of(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 6
