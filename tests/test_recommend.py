"""Blocked top-k against hand-worked cases and a brute-force ranking."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.functions.metrics import metric_columns
from reelrank.operators.scoring import select_model
from reelrank.operators.topk import top_k_by_dot
from reelrank.operators.titles import report_line
from reelrank.plans.recommend import recommend, with_titles
from reelrank.session import bounded_broadcast
from pyspark.sql import functions as F

VEC = "features ARRAY<FLOAT>"


def _hand_case(spark):
    users = spark.createDataFrame([(0, [1.0, 0.5]), (1, [0.0, 2.0])], f"user_id BIGINT, {VEC}")
    items = spark.createDataFrame(
        [(10, [4.0, 2.0]), (20, [2.0, 2.0]), (30, [3.0, 0.0]), (40, [1.0, 1.0])], f"movie_id BIGINT, {VEC}"
    )
    movies = spark.createDataFrame(
        [(10, "Alpha"), (20, "Beta"), (30, "Gamma"), (40, "Delta"), (50, "Epsilon")], "movie_id BIGINT, title STRING"
    )
    rated = spark.createDataFrame([(0, 10), (2, 20)], "user_id BIGINT, movie_id BIGINT")
    return users, items, movies, rated


def _lines(df):
    return [r["line"] for r in df.where("user_id = 0").orderBy("position").select(report_line(F.col("position"), F.col("title")).alias("line")).collect()]


def test_hand_worked_top_three(spark):
    users, items, movies, rated = _hand_case(spark)
    recs = with_titles(recommend(users.where("user_id = 0"), items, movies, rated, 3), movies)
    assert _lines(recs) == ["0: Beta", "1: Gamma", "2: Delta"]
    literal = with_titles(recommend(users.where("user_id = 0"), items, movies, None, 3), movies)
    assert _lines(literal) == ["0: Alpha", "1: Beta", "2: Gamma"]


def test_unknown_user_gets_no_rows(spark):
    users, items, movies, rated = _hand_case(spark)
    recs = recommend(users, items, movies, rated, 3)
    assert {r["user_id"] for r in recs.collect()} == {0, 1}


def _brute_force(u, ids, m, k, rated):
    out = {}
    for uid, vec in u.items():
        scores = [(-(np.dot(vec, m[j])), ids[j]) for j in range(len(ids)) if (uid, ids[j]) not in rated]
        out[uid] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def test_matches_brute_force_with_ties_and_chunks(spark):
    rng = np.random.default_rng(7)
    # Made-up vectors on a 1/4 grid so that many scores tie exactly.
    u = {int(i): rng.integers(-4, 5, size=3) / 4 for i in range(40)}
    ids = [int(x) for x in rng.choice(1000, size=60, replace=False)]
    m = rng.integers(-4, 5, size=(60, 3)) / 4
    rated = {(int(a), int(ids[b])) for a, b in zip(rng.integers(0, 40, 300), rng.integers(0, 60, 300))}
    users = spark.createDataFrame([(k, v.tolist()) for k, v in u.items()], f"user_id BIGINT, {VEC}")
    items = spark.createDataFrame([(ids[j], m[j].tolist()) for j in range(60)], f"movie_id BIGINT, {VEC}")
    rated_df = spark.createDataFrame(sorted(rated) + sorted(rated)[:20], "user_id BIGINT, movie_id BIGINT")
    want = _brute_force(u, ids, m, 7, rated)
    for max_items in (1000, 13):
        got = {}
        for r in top_k_by_dot(users, items, 7, rated_df, max_items=max_items).orderBy("user_id", "position").collect():
            got.setdefault(r["user_id"], []).append((r["movie_id"], r["prediction"]))
        assert got == want


def test_wanted_entries_keep_their_positions(spark):
    rng = np.random.default_rng(9)
    users = spark.createDataFrame([(u, (rng.integers(-4, 5, 3) / 4).tolist()) for u in range(12)], f"user_id BIGINT, {VEC}")
    items = spark.createDataFrame([(i, (rng.integers(-4, 5, 3) / 4).tolist()) for i in range(40)], f"movie_id BIGINT, {VEC}")
    # Unknown movies, a null list and an empty one; user 11 has no lists.
    lists = [(u, [u, u + 1, 99] if u % 3 else None, [*range(0, 60, 3)] if u != 5 else []) for u in range(11)]
    rated = spark.createDataFrame([(u, m) for u, seen, _ in lists for m in seen or []], "user_id BIGINT, movie_id BIGINT")
    wanted = {(u, m) for u, _, some in lists for m in some}
    whole = [tuple(r) for r in top_k_by_dot(users, items, 9, rated).collect()]
    given = spark.createDataFrame(lists, "user_id BIGINT, rated ARRAY<BIGINT>, wanted ARRAY<BIGINT>")
    for max_items in (1000, 13):
        found = [tuple(r) for r in top_k_by_dot(users, items, 9, lists=given, max_items=max_items).collect()]
        assert sorted(found) == sorted(r for r in whole if (r[0], r[2]) in wanted)


def test_metrics_hand_case(spark):
    rows = spark.createDataFrame(
        [(5.0, 4.0), (3.0, 4.0), (1.0, 2.0), (3.0, 3.0)], "rating DOUBLE, prediction DOUBLE"
    )
    m = metric_columns()
    r = rows.agg(*[c.alias(k) for k, c in m.items()]).first()
    assert r["n"] == 4 and abs(r["mse"] - 0.75) < 1e-12 and abs(r["rmse"] - 0.8660254) < 1e-6
    assert abs(r["mae"] - 0.75) < 1e-12 and abs(r["r2"] - 0.625) < 1e-12


def test_select_model_rules(spark):
    board = spark.createDataFrame(
        [(0, 1.25), (1, 0.75), (2, 3.5), (3, 0.75), (4, 3.5), (5, float("nan")), (6, None)], "model_id INT, rmse DOUBLE"
    )
    got = {r["pick"]: r["model_id"] for r in select_model(board).collect()}
    assert got["best"] == 1
    # The literal rule takes the largest, and NaN sorts as the largest value.
    assert got["largest"] == 5
    got = {r["pick"]: r["model_id"] for r in select_model(board.where("model_id < 5")).collect()}
    assert got == {"best": 1, "largest": 4}


def test_scored_metrics_hand_case(spark):
    from reelrank.operators.scoring import regression_metrics, score_pairs

    users, items, _, _ = _hand_case(spark)
    rows = spark.createDataFrame(
        [(1, 10, 5.0), (1, 20, 3.0), (1, 40, 1.0), (0, 30, 3.0), (2, 10, 4.0)], "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
    )
    scored = {(r["user_id"], r["movie_id"]): r["prediction"] for r in score_pairs(rows, users, items).collect()}
    assert scored == {(1, 10): 4.0, (1, 20): 4.0, (1, 40): 2.0, (0, 30): 3.0, (2, 10): None}
    m = regression_metrics(score_pairs(rows, users, items)).first()
    assert m["n"] == 4 and abs(m["rmse"] - 0.866025) < 1e-6 and abs(m["mae"] - 0.75) < 1e-12
    assert abs(m["r2"] - 0.625) < 1e-12
    empty = regression_metrics(score_pairs(rows.where("user_id = 2"), users, items)).first()
    assert empty["n"] == 0 and empty["rmse"] is None and empty["r2"] is None


def test_broadcast_is_bounded_by_bytes(spark):
    wide = spark.createDataFrame([(1, "x" * 1000, [1.0] * 100), (2, None, None)], "id BIGINT, t STRING, v ARRAY<DOUBLE>")
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(bounded_broadcast(wide, 2500)) and not hinted(bounded_broadcast(wide, 1500))


@pytest.mark.parametrize("decimals", [None, 1])
def test_grouped_catalog_gives_the_same_lists_as_scoring_every_movie(decimals):
    from reelrank.operators import topk

    rng = np.random.default_rng(8)
    # Multiples of 1/4 make many equal scores; the first user rated nearly everything.
    movies, users = rng.integers(-6, 7, (5000, 4)) / 4, rng.integers(-6, 7, (40, 4)) / 4
    rows = np.r_[np.zeros(4980, int), rng.integers(1, 40, 3000)]
    rated = np.r_[rng.permutation(5000)[:4980], rng.integers(0, 5000, 3000)]
    groups = topk.group_movies(movies)
    assert sorted(groups.places[groups.places >= 0]) == list(range(5000))
    scores = users @ movies.T
    best = np.array([[scores[u, p[p >= 0]].max() for p in groups.places] for u in range(40)])
    assert (groups.bounds(users) >= best - 1e-9).all()
    scores[rows, rated] = -np.inf
    want = topk._top_k_block(scores if decimals is None else topk._rounded(scores, decimals), 30)
    got = topk._top_k_grouped(users, groups, 30, rows, rated, decimals)
    assert np.array_equal(got[0], want[0]) and np.array_equal(got[1], want[1])
    assert np.array_equal(got[2], scores[want[:2]])
