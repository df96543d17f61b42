"""Euclidean distances for nearest-neighbour search within one Arrow batch or block.

All distances are squared. Those computed by matrix multiplication have rounding error, so they are
only used to prune candidates, with a tolerance. The final ranking uses directly computed distances.
"""

from collections.abc import Callable, Iterator

import numpy as np

_ROWS_PER_CHUNK = 128
_POINTS_AT_ONCE = 2_048
# Tiles of this size are small enough to multiply without copying the operands.
_POINTS_PER_TILE = 64
_RELATIVE_TOLERANCE = 1e-12
# Squared norms in this range neither underflow nor overflow in float32.
_SINGLE_LEAST, _SINGLE_MOST = 1e-30, 1e30
_NO_NEIGHBOUR_ID = np.iinfo(np.int64).max


def apply_in_chunks(func: Callable[..., np.ndarray], *arrays: np.ndarray) -> np.ndarray:
    """Apply a function to chunks of rows to limit the size of its distance matrices."""
    starts = range(0, len(arrays[0]), _ROWS_PER_CHUNK)
    return np.concatenate(
        [func(*(a[i : i + _ROWS_PER_CHUNK] for a in arrays)) for i in starts]
    )


def approximate_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute approximate pairwise squared distances with a single matrix multiplication."""
    distances = (-2 * queries) @ points.T
    distances += _squared_norms(points)
    distances += _squared_norms(queries)[:, np.newaxis]
    return distances


def find_knn_in_block(
    queries: np.ndarray,
    query_ids: np.ndarray,
    points: np.ndarray,
    point_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query indices, point indices, distances) for each query's k nearest neighbours.

    Self-matches are excluded, and ties are broken by the smaller id.
    """
    approx = approximate_distances(queries, points)
    kth = min(k, len(points) - 1)
    threshold = np.partition(approx, kth, axis=1)[:, kth]
    query_idx, point_idx = np.nonzero(
        approx <= threshold[:, np.newaxis] + _rounding_error_bound(queries, points)
    )
    not_self = query_ids[query_idx] != point_ids[point_idx]
    query_idx = query_idx[not_self]
    point_idx = point_idx[not_self]

    exact = ((queries[query_idx] - points[point_idx]) ** 2).sum(axis=1)
    rank_in_query = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    top_k = np.lexsort((point_ids[point_idx], exact, query_idx))[rank_in_query < k]
    return query_idx[top_k], point_idx[top_k], exact[top_k]


class KnnAccumulator:
    """Tracks each query's k nearest neighbours across batches of points.

    Self-matches are excluded, and ties are broken by the smaller id. Few points are closer than a
    query's current k-th neighbour, so a float32 prefilter prunes the rest.
    """

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> None:
        self._queries = queries
        self._query_ids = query_ids
        self._k = k
        self._distances = np.full((len(queries), k), np.inf)
        self._ids = np.full((len(queries), k), _NO_NEIGHBOUR_ID)
        self._labels = np.zeros((len(queries), k), np.int32)

    def meet(
        self,
        active_idx: np.ndarray,
        points: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        """Update the neighbours of the queries at `active_idx` with a new batch of points."""
        centroid = points.mean(axis=0)
        tolerance = (points.shape[1] + 8) * 2.0**-22
        left, right = self._queries[active_idx] - centroid, points - centroid
        query_norms, point_norms = (
            (1 - tolerance) * _squared_norms(side) for side in (left, right)
        )
        if not max(query_norms.max(), point_norms.max()) < _SINGLE_MOST:
            left, right, query_norms, point_norms = map(
                np.zeros_like, (left, right, query_norms, point_norms)
            )
        left = np.column_stack([-2 * left, np.ones(len(left))]).astype(np.float32)
        right = np.column_stack([right, point_norms]).astype(np.float32)

        for block in _chunk_slices(len(points), _POINTS_AT_ONCE):
            thresholds = (
                (1 + tolerance) * self._distances[active_idx, -1]
                + _SINGLE_LEAST
                - query_norms
            )
            thresholds = thresholds.clip(max=4 * _SINGLE_MOST).astype(np.float32)
            matches = []
            tiles = _tile_points(right[block])
            for rows in _chunk_slices(len(active_idx), _ROWS_PER_CHUNK):
                if candidates := _find_candidate_pairs(
                    left[rows], tiles, thresholds[rows], 4 * self._k
                ):
                    matches += self._measure(
                        active_idx[rows], points[block], ids[block], *candidates
                    )
            if matches:
                query_idx, point_idx, distances = map(np.concatenate, zip(*matches))
                self._merge(
                    query_idx,
                    distances,
                    ids[block][point_idx],
                    labels[block][point_idx],
                )

    def found(self) -> list[np.ndarray]:
        """Return the results as columns: query id, distance, neighbour id and neighbour label."""
        query_idx, rank = np.nonzero(
            (self._ids != _NO_NEIGHBOUR_ID) | (self._distances < np.inf)
        )
        columns = (
            values[query_idx, rank]
            for values in (self._distances, self._ids, self._labels)
        )
        return [self._query_ids[query_idx], *columns]

    def _measure(
        self,
        active_idx: np.ndarray,
        points: np.ndarray,
        ids: np.ndarray,
        is_dense: np.ndarray,
        pairs: tuple[np.ndarray, np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query indices, point indices, exact distances) for the candidate pairs.

        Queries flagged in `is_dense` have too many candidates, so only their top k are yielded.
        """
        if len(dense_idx := active_idx[is_dense]):
            queries_and_ids = self._queries[dense_idx], self._query_ids[dense_idx]
            row_idx, point_idx, distances = find_knn_in_block(
                *queries_and_ids, points, ids, self._k
            )
            yield dense_idx[row_idx], point_idx, distances
        query_idx = active_idx[pairs[0]]
        point_idx = pairs[1]
        not_self = self._query_ids[query_idx] != ids[point_idx]
        query_idx = query_idx[not_self]
        point_idx = point_idx[not_self]
        yield query_idx, point_idx, (
            (self._queries[query_idx] - points[point_idx]) ** 2
        ).sum(axis=1)

    def _merge(self, query_idx: np.ndarray, *updates: np.ndarray) -> None:
        updated_idx = np.unique(query_idx)
        state = (self._distances, self._ids, self._labels)
        query_idx = np.concatenate([updated_idx.repeat(self._k), query_idx])
        merged = [
            np.concatenate([current[updated_idx].ravel(), new])
            for current, new in zip(state, updates)
        ]
        order = np.lexsort((merged[1], merged[0], query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, np.newaxis]
            + np.arange(self._k)
        ]
        for current, values in zip(state, merged):
            current[updated_idx] = values[top_k]


def _tile_points(points: np.ndarray) -> np.ndarray:
    """Split points, whose last column is their squared norm, into equal-sized tiles.

    The last tile is padded with sentinel points that exceed every threshold.
    """
    padding = np.zeros((-len(points) % _POINTS_PER_TILE, points.shape[1]), points.dtype)
    padding[:, -1] = 8 * _SINGLE_MOST
    return np.concatenate([points, padding]).reshape(
        -1, _POINTS_PER_TILE, points.shape[1]
    )


def _find_candidate_pairs(
    queries: np.ndarray, tiles: np.ndarray, thresholds: np.ndarray, max_candidates: int
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]] | None:
    """Find the (query, point) pairs whose dot product is within the query's threshold.

    Returns a mask of the queries with more than `max_candidates` pairs, along with the pairs of
    the remaining queries. A single minimum across tiles prunes most offsets within a tile. Returns
    None if it prunes all of them.
    """
    approx = (tiles @ np.ascontiguousarray(queries.T)).reshape(len(tiles), -1)
    hits = np.flatnonzero(approx.min(axis=0).reshape(-1, len(queries)) <= thresholds)
    if not len(hits):
        return None
    offsets, query_idx = np.divmod(hits, len(queries))
    is_candidate = approx.take(hits, axis=1) <= thresholds[query_idx]
    is_dense = (
        np.bincount(query_idx, is_candidate.sum(axis=0, dtype=np.uint16), len(queries))
        > max_candidates
    )
    tile_idx, hit_idx = np.divmod(
        np.flatnonzero(is_candidate & ~is_dense[query_idx]), len(hits)
    )
    return is_dense, (
        query_idx[hit_idx],
        tile_idx * _POINTS_PER_TILE + offsets[hit_idx],
    )


def _chunk_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _rounding_error_bound(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return _RELATIVE_TOLERANCE * (
        _squared_norms(queries)[:, np.newaxis] + _squared_norms(points).max()
    )
