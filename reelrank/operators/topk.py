"""Exact top-k recommendations by dot product, without materialising pairs.

Scoring every user against every candidate movie is inherent to exact top-k,
but the (user, movie) pairs are never rows: users stream through
``mapInArrow`` in Arrow batches whose list columns become numpy arrays
without per-row Python, each batch is multiplied against the movie matrix in
blocks that fit in memory, the user's rated movies are masked out
and only the best ``k`` per user leave the task. This is the blocked
matrix-product approach of MLlib's recommenders, with the exclusion of rated
movies and a deterministic tie order (score descending, then movie id).

In a large catalog most movies need no score. Movies with similar vectors form
groups, and a group's box and ball of vectors bound what its movies can score
for a user. Groups whose bound lies below a user's ``k``-th best score so far
are passed over, so the result stays exact.

The movie matrix travels to the executors as a broadcast variable. Its size
is checked first; a catalog beyond it (or ``max_items``) is processed in
id-hashed chunks, each chunk yielding per-user top-k lists that are merged
with a windowed ``row_number`` (a per-user top-k over at most
``k * chunks`` rows).
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import MAX_BROADCAST_BYTES, dealt_out

# Task-side code of this module travels by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = "user_id BIGINT, position INT, movie_id BIGINT, prediction DOUBLE"

# Scores held in memory at once per task (rows x movies), about 64 MB of doubles.
_BLOCK_CELLS = 8_000_000

# Least number of movies in a group and largest number of groups; the movies whose scores set a user's first
# threshold; and the least catalog that is grouped.
_GROUP = 64
_MAX_GROUPS = 1 << 13
_FIRST_MOVIES = 1 << 11
_GROUPED_ITEMS = 2 * _FIRST_MOVIES


@dataclass(frozen=True)
class MovieGroups:
    """Movies' places in groups of similar vectors, and what bounds each group's vectors after a rotation."""

    places: np.ndarray  # (groups, movies); -1 fills up the last group
    vectors: np.ndarray  # (groups, movies, rank)
    rotation: np.ndarray
    corners: np.ndarray  # upper, then lower corner of each group's box
    centers: np.ndarray
    radii: np.ndarray
    longest: float

    def bounds(self, users: np.ndarray) -> np.ndarray:
        """At least the best score of each user in each group."""
        turned = users @ self.rotation
        box = np.concatenate([np.maximum(turned, 0), np.minimum(turned, 0)], axis=1) @ self.corners.T
        ball = turned @ self.centers.T
        ball += np.linalg.norm(users, axis=1)[:, None] * self.radii
        return np.minimum(box, ball, out=box)


def group_movies(matrix: np.ndarray) -> MovieGroups | None:
    """Groups of a catalog's vectors; None where scoring all movies is as cheap."""
    n, rank = matrix.shape
    if n < _GROUPED_ITEMS or not np.isfinite(matrix).all():
        return None
    size = _GROUP
    while size * _MAX_GROUPS < n:
        size *= 2
    rotation = np.linalg.eigh(matrix.T @ matrix)[1]
    turned = matrix @ rotation
    parts, order = [np.arange(n)], []
    while parts:
        part = parts.pop()
        if len(part) <= size:
            order.append(part)
            continue
        # Halves along the widest side; all groups but one are full.
        values = turned[part]
        half = -(-len(part) // (2 * size)) * size
        part = part[np.argpartition(values[:, np.argmax(np.ptp(values, axis=0))], half - 1)]
        parts += [part[half:], part[:half]] if half < len(part) else [part]
    places = np.concatenate(sorted(order, key=len, reverse=True))
    places = np.concatenate([places, np.full(-n % size, -1)]).reshape(-1, size)
    filled = np.where(places < 0, places[:, :1], places)
    boxes = turned[filled]
    centers = (boxes.max(axis=1) + boxes.min(axis=1)) / 2
    radii = np.linalg.norm(boxes - centers[:, None], axis=2).max(axis=1)
    corners = np.concatenate([boxes.max(axis=1), boxes.min(axis=1)], axis=1)
    return MovieGroups(places, matrix[filled], rotation, corners, centers, radii, float(np.linalg.norm(matrix, axis=1).max()))


def _top_k_grouped(
    users: np.ndarray, groups: MovieGroups, k: int, rows: np.ndarray, rated: np.ndarray, decimals: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`_top_k_block`, without the rated pairs (``rows``, ``rated`` places), from the groups that can matter."""
    n_users, n = len(users), groups.places.size
    bounds = groups.bounds(users)
    # Rounding may part a score from its bound, or from the same score computed elsewhere.
    slack = 1e-9 * (1 + np.linalg.norm(users, axis=1) * groups.longest) + (0 if decimals is None else 10.0**-decimals)
    size = groups.places.shape[1]
    n_first = max(1, _FIRST_MOVIES // size)
    best = np.argpartition(-bounds, n_first - 1, axis=1)[:, :n_first]
    first = np.empty((n_users, n_first, size))
    for i in range(n_first):
        first[:, i] = np.matmul(groups.vectors[best[:, i]], users[:, :, None])[:, :, 0]
    first[groups.places[best] < 0] = -np.inf
    slot = np.empty(n, np.int64)
    inside = groups.places.ravel() >= 0
    slot[groups.places.ravel()[inside]] = np.flatnonzero(inside)
    pair, which = np.nonzero(best[rows] == (slot[rated] // size)[:, None])
    first[rows[pair], which, slot[rated[pair]] % size] = -np.inf
    first = first.reshape(n_users, -1)
    least = np.partition(first, first.shape[1] - k, axis=1)[:, first.shape[1] - k] - slack
    found = []
    active = np.ascontiguousarray((bounds >= least[:, None]).T)
    for g in np.flatnonzero(active.any(axis=1)):
        some = np.flatnonzero(active[g])
        scores = users[some] @ groups.vectors[g].T
        row, col = np.nonzero(scores >= least[some, None])
        found.append((some[row], groups.places[g, col], scores[row, col]))
    row, col, score = (np.concatenate(x) for x in zip(*found))
    taken = np.sort(rows * n + rated)
    key = row * n + col
    keep = col >= 0
    if len(taken):
        keep &= taken[np.minimum(np.searchsorted(taken, key), len(taken) - 1)] != key
    row, col, score = row[keep], col[keep], score[keep]
    order = np.lexsort((col, -(score if decimals is None else _rounded(score, decimals)), row))
    order = order[_positions(row[order]) < k]
    return row[order], col[order], score[order]


def _top_k_block(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of each row's best ``k`` finite scores.

    Columns are in ascending movie-id order, so among equal scores the lower
    column wins. Output is sorted by row, score descending, column.
    """
    b, n = scores.shape
    kk = min(k, n)
    if kk == 0 or b == 0:
        empty = np.empty(0, dtype=np.int64)
        return empty, empty, np.empty(0)
    if kk < n:
        kth = np.partition(scores, n - kk, axis=1)[:, n - kk]
    else:
        kth = scores.min(axis=1)
    greater = scores > kth[:, None]
    equal = scores == kth[:, None]
    need = kk - greater.sum(axis=1)
    take = greater | (equal & (np.cumsum(equal, axis=1) <= need[:, None]))
    rows, cols = np.nonzero(take)
    vals = scores[rows, cols]
    finite = np.isfinite(vals)
    rows, cols, vals = rows[finite], cols[finite], vals[finite]
    order = np.lexsort((cols, -vals, rows))
    return rows[order], cols[order], vals[order]


def _positions(rows: np.ndarray) -> np.ndarray:
    """0-based rank of each entry within its run of equal ``rows`` values."""
    if rows.size == 0:
        return np.empty(0, dtype=np.int32)
    starts = np.r_[0, np.flatnonzero(np.diff(rows)) + 1]
    lengths = np.diff(np.r_[starts, rows.size])
    return (np.arange(rows.size) - np.repeat(starts, lengths)).astype(np.int32)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    """Length of each list entry, 0 for null entries."""
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def _matrix(lists: pa.Array, rows: int) -> np.ndarray:
    """A column of equal-length numeric lists as a (rows, k) float64 matrix."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(rows, -1) if rows else np.zeros((0, 0))


def _rated_places(rows: np.ndarray, rated_ids: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place among ``ids`` of each (row, rated id) pair whose id is there."""
    pos = np.searchsorted(ids, rated_ids)
    ok = pos < ids.size
    ok[ok] = ids[pos[ok]] == rated_ids[ok]
    return rows[ok], pos[ok]


def _rounded(scores: np.ndarray, decimals: int) -> np.ndarray:
    """Scores rounded half away from zero, as SQL rounds."""
    scale = 10.0**decimals
    return np.copysign(np.floor(np.abs(scores) * scale + 0.5) / scale, scores)


def _ids_by_row(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each entry's ids start, with the end of the last, and all ids in one array."""
    return np.r_[0, np.cumsum(_list_lengths(lists))], lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _make_scorer(item_bc, k: int, decimals: int | None):
    def score(batches):
        ids, matrix, grouping = item_bc.value
        n = ids.size
        if n == 0:
            return
        groups = MovieGroups(*grouping) if grouping and k <= _FIRST_MOVIES // 2 else None
        block = 0 if groups is None else 2 * _BLOCK_CELLS // (len(groups.places) + _FIRST_MOVIES)
        for batch in batches:
            count = batch.num_rows
            if count == 0:
                continue
            users = batch.column("user_id").to_numpy(zero_copy_only=False).astype(np.int64)
            vecs = _matrix(batch.column("features"), count)
            lists = {name: _ids_by_row(batch.column(name)) for name in ("rated", "wanted") if name in batch.schema.names}

            def places(name: str, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
                starts, listed = lists.get(name, (np.zeros(count + 1, np.int64), np.zeros(0, np.int64)))
                return _rated_places(np.repeat(np.arange(hi - lo), np.diff(starts[lo : hi + 1])), listed[starts[lo] : starts[hi]], ids)

            grouped = groups is not None and np.isfinite(vecs).all()
            step = block if grouped else max(1, _BLOCK_CELLS // n)
            for lo in range(0, count, step):
                hi = min(count, lo + step)
                seen = places("rated", lo, hi)
                if grouped:
                    rows, cols, vals = _top_k_grouped(vecs[lo:hi], groups, k, *seen, decimals)
                else:
                    scores = vecs[lo:hi] @ matrix.T
                    scores[seen] = -np.inf
                    rows, cols, vals = _top_k_block(scores if decimals is None else _rounded(scores, decimals), k)
                    vals = vals if decimals is None else scores[rows, cols]
                positions = _positions(rows)
                if "wanted" in lists:
                    row, place = places("wanted", lo, hi)
                    asked = np.isin(rows * n + cols, row * n + place)
                    rows, cols, vals, positions = rows[asked], cols[asked], vals[asked], positions[asked]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(users[lo:hi][rows], pa.int64()),
                        pa.array(positions, pa.int32()),
                        pa.array(ids[cols], pa.int64()),
                        pa.array(vals, pa.float64()),
                    ],
                    names=["user_id", "position", "movie_id", "prediction"],
                )

    return score


def _broadcast_items(items: DataFrame):
    table = items.select("movie_id", "features").toArrow()
    ids = table.column("movie_id").to_numpy().astype(np.int64)
    matrix = _matrix(table.column("features").combine_chunks(), ids.size)
    order = np.argsort(ids, kind="stable")
    groups = group_movies(matrix[order])
    # Plain arrays, as executors need not have the package installed.
    return items.sparkSession.sparkContext.broadcast((ids[order], matrix[order], groups and tuple(vars(groups).values())))


def top_k_by_dot(
    users: DataFrame,
    items: DataFrame,
    k: int,
    rated: DataFrame | None = None,
    max_items: int | None = None,
    columns: tuple[str, str] = ("user_id", "movie_id"),
    decimals: int | None = None,
    lists: DataFrame | None = None,
) -> DataFrame:
    """Each user's ``k`` best movies by dot product, excluding rated pairs.

    ``users``: ``user_id, features`` with one row per user. ``items``:
    ``movie_id, features`` with one row per movie (the candidates).
    ``rated``: ``user_id, movie_id`` pairs never to recommend, or None.
    Order is score descending then movie id ascending; ``position`` counts
    from 0. Users with fewer candidates get fewer rows, users with no vector
    none. Returns ``user_id BIGINT, position INT, movie_id BIGINT,
    prediction DOUBLE``. ``columns`` names user and movie in all inputs and
    in the result, where they are called otherwise. With ``decimals``, scores
    that are equal once rounded count as ties.

    ``lists`` stands in for ``rated`` where several models rank for the same
    users: one row per user with ``rated``, the movies never to recommend, and
    ``wanted``, the movies whose entries are returned. Positions still count in
    the whole top ``k``. Users without a row there get no entries.
    """
    user, item = (F.col(given).cast("bigint").alias(name) for given, name in zip(columns, ("user_id", "movie_id")))
    items = items.select(item, "features")
    users = users.select(user, "features")
    n_items, rank = items.agg(F.count(F.lit(1)), F.max(F.size("features"))).first()
    max_items = max_items or max(1, MAX_BROADCAST_BYTES // (8 * (1 + (rank or 0))))
    chunks = max(1, math.ceil(n_items / max_items))
    users = dealt_out(users, "user_id")
    if lists is not None:
        lists = lists.select(user, "rated", "wanted")
    results = []
    for chunk in range(chunks):
        part = items if chunks == 1 else items.where(F.pmod(F.xxhash64("movie_id"), F.lit(chunks)) == chunk)
        item_bc = _broadcast_items(part)
        if rated is not None:
            # Rated pairs restricted to this chunk's movies: a user's list is
            # bounded by the (checked) chunk size.
            ids = part.select("movie_id")
            own = (
                rated.select(user, item)
                .join(F.broadcast(ids), "movie_id", "left_semi")
                .groupBy("user_id")
                .agg(F.collect_set("movie_id").alias("rated"))
            )
            scored_in = users.join(own, "user_id", "left")
        elif lists is not None:
            # Lists of several chunks are merged before entries are picked.
            scored_in = users.join(lists if chunks == 1 else lists.drop("wanted"), "user_id")
        else:
            scored_in = users
        results.append(scored_in.mapInArrow(_make_scorer(item_bc, k, decimals), RESULT_SCHEMA))
    named = [F.col("user_id").alias(columns[0]), "position", F.col("movie_id").alias(columns[1]), "prediction"]
    if chunks == 1:
        return results[0].select(*named)
    merged = results[0]
    for r in results[1:]:
        merged = merged.unionByName(r)
    score = F.col("prediction") if decimals is None else F.round("prediction", decimals)
    w = Window.partitionBy("user_id").orderBy(score.desc(), F.asc("movie_id"))
    ranked = merged.withColumn("_rn", F.row_number().over(w))
    ranked = ranked.where(F.col("_rn") <= k).withColumn("position", (F.col("_rn") - 1).cast("int"))
    if lists is not None:
        ranked = ranked.join(lists, "user_id").where(F.array_contains("wanted", F.col("movie_id")))
    return ranked.select(*named)
