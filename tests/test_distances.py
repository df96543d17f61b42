import numpy as np
import pytest

from tabulens.functions import distances
from tests import brute_force


@pytest.mark.parametrize("size", [1, 64, 65, 700])
def test_tiled_candidate_pairs_match_full_matrix_product(size):
    rng = np.random.default_rng(22)
    queries, points = (
        rng.integers(-9, 9, (n, 5)).astype(np.float32) for n in (50, size)
    )
    queries[:, -1] = 1
    thresholds = np.float32([4 * distances._SINGLE_MOST, *rng.integers(-150, 0, 49)])
    tiles = distances._tile_points(points)
    is_close = queries @ points.T <= thresholds[:, np.newaxis]
    exceeds_limit, pairs = distances._find_candidate_pairs(
        queries, tiles, thresholds, 20
    )
    assert np.array_equal(exceeds_limit, is_close.sum(axis=1) > 20)
    assert sorted(zip(*pairs)) == list(
        zip(*np.nonzero(is_close & ~exceeds_limit[:, np.newaxis]))
    )
    assert (
        distances._find_candidate_pairs(queries, tiles, np.full(50, -1e4), 20) is None
    )


def test_knn_is_exact_across_multiple_tiles(monkeypatch):
    monkeypatch.setattr(distances, "_POINTS_AT_ONCE", 200)
    # Integer coordinates produce many tied distances.
    matrix = np.random.default_rng(23).integers(0, 5, (700, 6)).astype(float)
    ids = np.arange(700)
    accumulator = distances.KnnAccumulator(matrix[:150], ids[:150], 5)
    accumulator.meet(ids[:150], matrix[::-1], ids[::-1], ids)
    actual = accumulator.found()[2].reshape(150, 5).tolist()
    assert actual == [brute_force.nearest(matrix, row, ids, 5) for row in range(150)]
