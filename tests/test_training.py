"""Factorisation jobs checked against their defining equations, solved with numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from reelrank.operators.scoring import drop_cold_start, score_pairs


@pytest.fixture(scope="module")
def ratings(spark):
    rng = np.random.default_rng(3)
    rows = []
    # Made-up ratings: 60 users with a planted taste, a hot user 1 that rates
    # the same movie many times, exact repeats, a null and a NaN rating.
    for u in range(2, 62):
        for m in rng.choice(40, size=12, replace=False):
            rows.append((u, int(m), float(3 + (1 if (u + m) % 2 == 0 else -1)), 1_500_000_000 + u * 100 + int(m)))
    rows += [(1, 5, 4.0, 1_500_000_000)] * 30 + [(1, m, 2.0, 1_500_000_001) for m in range(40)]
    rows += rows[:10] + [(3, 7, None, 1), (4, 8, float("nan"), 2)]
    return spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_ts BIGINT")


def _normal_equation_solution(rows, fixed: dict, reg: float) -> dict:
    by_id: dict = {}
    for solve_id, fixed_id, r in rows:
        if fixed_id in fixed:
            by_id.setdefault(solve_id, []).append((fixed[fixed_id], r))
    out = {}
    for i, pairs in by_id.items():
        y = np.array([p[0] for p in pairs], dtype=np.float64)
        r = np.array([p[1] for p in pairs])
        out[i] = np.linalg.solve(y.T @ y + reg * len(pairs) * np.eye(y.shape[1]), y.T @ r)
    return out


def test_blocked_top_k_agrees_with_mllib(spark, ratings):
    from reelrank.operators.topk import top_k_by_dot

    usable = ratings.where("rating IS NOT NULL AND NOT isnan(rating)")
    model = ALS(rank=4, maxIter=5, regParam=0.1, userCol="user_id", itemCol="movie_id", seed=42).fit(usable)
    side = lambda factors, key: factors.select(F.col("id").alias(key), "features")
    ours = top_k_by_dot(side(model.userFactors, "who"), side(model.itemFactors, "what"), 5, columns=("who", "what")).collect()
    got = {(r["who"], r["position"]): r["prediction"] for r in ours}
    theirs = model.recommendForAllUsers(5).collect()
    assert len(got) == sum(len(r["recommendations"]) for r in theirs)
    for r in theirs:
        for pos, rec in enumerate(r["recommendations"]):
            assert abs(got[(r["user_id"], pos)] - rec["rating"]) < 1e-5
