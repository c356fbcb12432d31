"""Choosing movies for new users and users for new movies."""

import random

import numpy as np

from reelrank import jobs
from reelrank.operators.scoring import model_vectors
from reelrank.plans import newcomers
from reelrank.sources.tables import load


def greedy(known, k, enough):
    """The list by its definition, from the set of (user, movie)."""
    listed, rows = [], []
    served = lambda: {u for u, _ in known if sum((u, m) in known for m in listed) >= enough}
    while len(listed) < k:
        done, counts = served(), {}
        for u, m in known:
            if u not in done and m not in listed:
                counts[m] = counts.get(m, 0) + 1
        if not counts:
            break
        best = min(counts, key=lambda m: (-counts[m], m))
        listed.append(best)
        rows.append((len(rows), best, f"t{best}", counts[best], len(served())))
    return rows


def test_movies_to_rate_equal_the_greedy_choice(spark):
    rng = random.Random(5)
    known = {(u, min(int(rng.expovariate(0.15)), 25)) for u in range(60) for _ in range(rng.randrange(1, 15))}
    ratings = [(u, m, 3.0) for u, m in known] * 2 + [(1, 99, 3.0), (99, 1, None), (99, 2, float("nan"))]
    movies = spark.createDataFrame([(m, f"t{m}") for m in range(26)] * 2, "movie_id bigint, title string")
    log = spark.createDataFrame(ratings, "user_id bigint, movie_id bigint, rating double")
    for k, enough in ((50, 3), (5, 10), (12, 2)):
        found = newcomers.choose_movies_to_rate(log, movies, k, enough).orderBy("position").collect()
        assert [tuple(r) for r in found] == greedy(known, k, enough)
    assert newcomers.choose_movies_to_rate(log.where("false"), movies).count() == 0


def genres(text):
    return {g for g in (text or "").split("|") if g not in ("", "(no genres listed)")}


def test_fans_equal_a_plain_regression_and_ranking(spark, odd):
    updates = jobs.valid_movies(jobs.parse_movie_lines(load(spark, odd, "movie_lines"))).collect()
    catalog, vectors = {}, {}
    for r in load(spark, odd, "movies").collect():
        catalog.setdefault(r.movie_id, set()).update(genres(r.genres))
    vectors = {r.movie_id: r.features for r in model_vectors(load(spark, odd, "item_factors"), 0, "movie_id").collect()}
    names = sorted(set().union(*(g for m, g in catalog.items() if m in vectors)))
    known = [m for m in catalog if m in vectors and catalog[m]]
    x = np.array([[g in catalog[m] for g in names] for m in known], float)
    w = np.linalg.solve(x.T @ x + 0.1 * np.eye(len(names)), x.T @ np.array([vectors[m] for m in known]))
    new = {r.movie_id: r for r in sorted(updates, key=lambda r: r.line_id) if r.movie_id not in catalog}
    rated = {(r.user_id, r.movie_id) for r in load(spark, odd, "movie_ratings").select("user_id", "movie_id").collect()}
    users = {r.user_id: np.array(r.features) for r in model_vectors(load(spark, odd, "user_factors"), 0, "user_id").collect()}
    found = {}
    for r in jobs.find_fans_of_new_movies(spark, odd).collect():
        found.setdefault(r.movie_id, []).append(r)
    assert set(found) == {m for m, r in new.items() if genres(r.genres) & set(names)}
    for movie, rows in found.items():
        vector = sum(w[names.index(g)] for g in genres(new[movie].genres) if g in names)
        score = {u: float(f @ vector) for u, f in users.items() if (u, movie) not in rated}
        rows.sort(key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(min(50, len(score)))) and {r.title for r in rows} == {new[movie].title}
        assert all(abs(score[r.user_id] - r.prediction) < 1e-6 for r in rows)
        assert [(-r.prediction, r.user_id) for r in rows] == sorted((-r.prediction, r.user_id) for r in rows)
        assert sorted(score.values())[-len(rows)] <= rows[-1].prediction + 1e-6


def test_best_users_leave_out_rated_pairs_and_break_ties(spark):
    users = spark.createDataFrame([(u, [float(u % 3), 1.0]) for u in range(40)], "user_id bigint, features array<float>").repartition(7)
    items = spark.createDataFrame([(7, [1.0, 0.0]), (9, [-1.0, 0.0])], "movie_id bigint, features array<double>")
    rated = spark.createDataFrame([(2, 7), (2, 7), (5, 7), (0, 9), (1, 8)], "user_id bigint, movie_id bigint")
    found = newcomers.top_users_by_dot(users, items, rated, 4).orderBy("movie_id", "position").collect()
    assert [(r.movie_id, r.user_id, r.prediction) for r in found] == [(7, u, 2.0) for u in (8, 11, 14, 17)] + [(9, u, 0.0) for u in (3, 6, 9, 12)]
    assert newcomers.top_users_by_dot(users, items.where("false"), rated, 4).count() == 0
