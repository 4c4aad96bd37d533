"""Task-local distance computations between a block of queries and nearby points. Distances and radii are squared."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stratafit.functions.arrays import split_at_median

# A query's neighbourhood is dense if its radius contains more than this multiple of k points.
DENSITY_FACTOR = 4
# Number of distances held in memory at a time.
DISTANCES_PER_CHUNK = 2**20
# Groups of points are bisected until they are small or form at most this many pairs with the queries in range.
PAIRS_PER_GROUP = 2**17
SMALL_GROUP_SIZE = 128
# The radius search for a group of nearby queries uses at least this many points outside their bounding box.
N_NEARBY_POINTS = 1024


class Neighbours(NamedTuple):
    """Query and point indices with their squared distance, sorted by query and then distance."""

    query: np.ndarray
    point: np.ndarray
    distance: np.ndarray


def find_search_radius(
    queries: np.ndarray, points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return a squared radius per query that covers a total weight of k in every sample, or infinity.

    Any subset of the points gives a valid upper bound, so for large inputs only nearby points are searched.
    """
    n_nearby = max(N_NEARBY_POINTS, DENSITY_FACTOR * k)
    if len(points) <= 2 * n_nearby or not len(queries):
        return _brute_force_radius(queries, points, weights, k)
    radius = np.empty(len(queries))
    coords = points.T.copy()
    stack = [(np.arange(len(queries)), np.arange(len(points)))]
    while stack:
        query_idx, point_idx = stack.pop()
        box_distances = _bounding_box_distances(
            queries[query_idx].T, coords.take(point_idx, axis=1)
        )
        n_inside = np.count_nonzero(box_distances == 0)
        n_candidates = min(2 * n_inside + n_nearby, len(point_idx))
        point_idx = point_idx[
            box_distances.argpartition(n_candidates - 1)[:n_candidates]
        ]
        if len(query_idx) > 1 and len(query_idx) * n_inside > 2 * SMALL_GROUP_SIZE**2:
            stack += [(half, point_idx) for half in split_at_median(queries, query_idx)]
        else:
            radius[query_idx] = _brute_force_radius(
                queries[query_idx],
                points.take(point_idx, axis=0),
                weights.take(point_idx, axis=0),
                k,
            )
    return radius


def find_radius_and_counts(
    queries: np.ndarray, points: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's search radius, tightened if the bound is loose, and the number of points within it."""
    radius = find_search_radius(queries, points, weights, k)
    counts = count_within_radius(queries, points, radius)
    loose_idx = np.flatnonzero(counts > 2 * k)
    radius[loose_idx] = _tighten_radius(
        queries[loose_idx], points, radius[loose_idx], weights, k
    )
    counts[loose_idx] = count_within_radius(
        queries[loose_idx], points, radius[loose_idx]
    )
    return radius, counts


def iter_neighbourhoods(
    queries: np.ndarray, points: np.ndarray, radius: np.ndarray, max_queries: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of up to `max_queries` nearby queries and their candidate points, skipping groups with none."""
    stack = (
        [(np.arange(len(queries)), np.arange(len(points)), points.T.copy())]
        if len(queries)
        else []
    )
    while stack:
        query_idx, point_idx, coords = stack.pop()
        candidates = np.flatnonzero(
            _bounding_box_distances(queries[query_idx].T, coords)
            <= radius[query_idx].max()
        )
        if len(candidates) and len(query_idx) <= max_queries:
            yield query_idx, point_idx[candidates]
        elif len(candidates):
            point_idx, coords = point_idx[candidates], coords.take(candidates, axis=1)
            stack += [
                (half, point_idx, coords)
                for half in split_at_median(queries, query_idx)
            ]


def find_sorted_pairs(
    queries: np.ndarray, points: np.ndarray, radius: np.ndarray
) -> Neighbours:
    """Return all query-point pairs within the query's radius, with their exact distances."""
    query_idx, point_idx = map(
        np.concatenate,
        zip(np.zeros((2, 0), int), *_iter_candidate_pairs(queries, points, radius)),
    )
    distances = _squared_distances(
        queries.take(query_idx, axis=0), points.take(point_idx, axis=0)
    )
    order = np.lexsort([distances, query_idx.astype(np.min_scalar_type(len(queries)))])
    return Neighbours(query_idx[order], point_idx[order], distances[order])


def count_within_radius(
    queries: np.ndarray, points: np.ndarray, radius: np.ndarray
) -> np.ndarray:
    """Count the points within each query's radius, including those too close to the boundary to exclude cheaply."""
    counts = np.zeros(len(queries), int)
    for query_idx, _ in _iter_candidate_pairs(queries, points, radius):
        np.add.at(counts, query_idx, 1)
    return counts


def iter_pruned_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    radius: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs within each query's radius, tightening the radius for dense neighbourhoods."""
    counts = np.zeros(len(queries), int)
    for query_idx, point_idx in _iter_candidate_pairs(queries, points, radius):
        np.add.at(counts, query_idx, 1)
        is_within_limit = counts[query_idx] <= DENSITY_FACTOR * k
        yield query_idx[is_within_limit], point_idx[is_within_limit]
    dense_idx = np.flatnonzero(counts > DENSITY_FACTOR * k)
    tight_radius = _tighten_radius(
        queries[dense_idx], points, radius[dense_idx], weights, k
    )
    for query_idx, point_idx in _iter_candidate_pairs(
        queries[dense_idx], points, tight_radius
    ):
        yield dense_idx[query_idx], point_idx


def _tighten_radius(
    queries: np.ndarray,
    points: np.ndarray,
    radius: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> np.ndarray:
    """Shrink each query's radius by recomputing it from all points within the current radius."""
    tight_radius = radius.copy()
    for query_idx, point_idx in iter_neighbourhoods(
        queries, points, radius, SMALL_GROUP_SIZE // 8
    ):
        tight_radius[query_idx] = _brute_force_radius(
            queries[query_idx],
            points.take(point_idx, axis=0),
            weights.take(point_idx, axis=0),
            k,
        )
    return np.minimum(radius, tight_radius)


def _brute_force_radius(
    queries: np.ndarray, points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Compute the search radius by comparing every query with every given point."""
    radius = np.full(len(queries), np.inf)
    if not len(queries) or weights.sum(axis=0).min() < k:
        return radius
    for chunk, lower_bounds in _iter_distance_lower_bounds(queries, points):
        pending = np.arange(len(lower_bounds))
        n_candidates = k
        while len(pending):
            n_candidates = min(2 * n_candidates, len(points))
            nearest = np.argpartition(lower_bounds, n_candidates - 1, axis=1)[
                :, :n_candidates
            ]
            distances = _squared_distances(
                queries[chunk][pending, None], points[nearest]
            )
            nearest = np.take_along_axis(nearest, distances.argsort(axis=1), axis=1)
            n_below_k = (weights[nearest].cumsum(axis=1).min(axis=2) < k).sum(axis=1)
            done = n_below_k < n_candidates
            radius[chunk.start + pending[done]] = np.sort(distances, axis=1)[
                done, n_below_k[done]
            ]
            pending = pending[~done]
            lower_bounds = lower_bounds[~done]
    return radius


def _bounding_box_distances(box_coords: np.ndarray, coords: np.ndarray) -> np.ndarray:
    """Return squared distances from the bounding box of `box_coords` to `coords`. Both have one row per axis.

    Terms are summed in the same order as in `_squared_distances`, so rounding never makes a result exceed
    the distance to a point in the box.
    """
    nearest = np.minimum(
        np.maximum(coords, box_coords.min(axis=1, keepdims=True)),
        box_coords.max(axis=1, keepdims=True),
    )
    return sum(np.square(nearest - coords))


def _squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared distances along the last axis, summed in column order so that ties are exact."""
    return sum(
        np.square(queries[..., i] - points[..., i]) for i in range(points.shape[-1])
    )


def _iter_distance_lower_bounds(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield tight lower bounds on the squared distance from every query to every point, in chunks.

    Matrix multiplication is many times faster than exact differences. Shrinking the squared norms slightly
    outweighs its rounding error, so the bounds can prune pairs without false negatives.
    """
    sample = np.sort(points[:: len(points) // 16 + 1], axis=0)
    centre = sample[len(sample) // 2]
    centred_queries = queries - centre
    centred_points = points - centre
    query_sq_norms, point_sq_norms = (
        np.square(x).sum(axis=1) * (1 - 1e-12)
        for x in (centred_queries, centred_points)
    )
    left = np.column_stack(
        [-2 * centred_queries, query_sq_norms, np.ones(len(centred_queries))]
    )
    right = np.vstack([centred_points.T, np.ones(len(centred_points)), point_sq_norms])
    chunk_size = max(1, DISTANCES_PER_CHUNK // len(points))
    for start in range(0, len(queries), chunk_size):
        yield slice(start, start + chunk_size), left[start : start + chunk_size] @ right


def _iter_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, radius: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of query-point pairs that may be within the query's radius, in chunks."""
    query_coords = queries.T.copy()
    point_coords = points.T.copy()
    stack = [(np.arange(len(queries)), np.arange(len(points)))] if len(points) else []
    while stack:
        query_idx, point_idx = stack.pop()
        query_idx = query_idx[
            _bounding_box_distances(
                point_coords.take(point_idx, axis=1),
                query_coords.take(query_idx, axis=1),
            )
            <= radius[query_idx]
        ]
        if (
            len(point_idx) > SMALL_GROUP_SIZE
            and len(point_idx) * len(query_idx) > PAIRS_PER_GROUP
        ):
            stack += [(query_idx, half) for half in split_at_median(points, point_idx)]
        elif len(query_idx):
            for chunk, lower_bounds in _iter_distance_lower_bounds(
                queries.take(query_idx, axis=0), points.take(point_idx, axis=0)
            ):
                rows, cols = np.divmod(
                    np.flatnonzero(~(lower_bounds > radius[query_idx[chunk], None])),
                    len(point_idx),
                )
                yield query_idx[chunk][rows], point_idx[cols]
