"""Build and range-search a flat, robust-pruned proximity graph over one shard of unit vectors.

Based on Vamana (Subramanya et al. 2019). Distances are squared, single precision, and used only to
guide the search. A graph is a matrix with one row of neighbours per node, padded with self-loops.
"""

from collections.abc import Iterator

import numpy as np

from tabulens.llm.batches import lengths_to_offsets

_NUM_ENTRY_POINTS = 8
_VALUES_AT_ONCE = 2**19


def robust_prune(
    points: np.ndarray, max_degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to `max_degree` outgoing edges per point and return their sources and targets.

    Every other point in the shard is a candidate. Each point repeatedly links to its nearest
    candidate and prunes the candidates that are closer to that neighbour than to the point. This
    preserves long-range edges out of each cluster. Remaining slots go to candidates that survive
    when pruning is relaxed by the factor `alpha`.
    """
    distances = np.maximum(2 - 2 * points @ points.T, 0)
    distance_to_selected = np.full_like(distances, np.inf)
    np.fill_diagonal(distance_to_selected, -1)
    degrees = np.zeros(len(points), int)
    sources, targets = [], []
    for factor in (1.0, alpha**2):
        active = np.flatnonzero(degrees < max_degree)
        while len(active):
            active_distances = distances[active]
            candidate_distances = np.where(
                factor * distance_to_selected[active] > active_distances,
                active_distances,
                np.inf,
            )
            has_candidate = np.isfinite(candidate_distances.min(axis=1))
            active = active[has_candidate]
            nearest = candidate_distances.argmin(axis=1)[has_candidate]
            sources.append(active)
            targets.append(nearest)
            distance_to_selected[active] = np.minimum(
                distance_to_selected[active], distances[nearest]
            )
            distance_to_selected[active, nearest] = -1
            degrees[active] += 1
            active = active[degrees[active] < max_degree]
    return np.concatenate(sources), np.concatenate(targets)


def build_undirected_graph(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build a graph that contains the given edges in both directions."""
    edges = np.unique(
        np.concatenate([sources * num_nodes + targets, targets * num_nodes + sources])
    )
    nodes, neighbours = np.divmod(edges, num_nodes)
    degrees = np.bincount(nodes, minlength=num_nodes)
    graph = np.repeat(
        np.arange(num_nodes)[:, np.newaxis], max(degrees.max(), 1), axis=1
    )
    graph[nodes, np.arange(len(edges)) - lengths_to_offsets(degrees)[nodes]] = (
        neighbours
    )
    return graph


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Cluster the points by farthest-point sampling and return each cluster's medoid index."""
    seeds = [0]
    while len(seeds) < min(_NUM_ENTRY_POINTS, len(points)):
        seeds.append((points @ points[seeds].T).max(axis=1).argmin())
    labels = (points @ points[seeds].T).argmax(axis=1)
    clusters = (np.flatnonzero(labels == label) for label in np.unique(labels))
    return np.array(
        [
            members[(points[members] @ points[members].sum(axis=0)).argmax()]
            for members in clusters
        ]
    )


def range_search(
    graph: np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
    squared_radius: float,
    beam_width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, point) index pairs found within `squared_radius`.

    Each query runs a greedy beam search from the medoids, keeping the `beam_width` nearest points.
    The search then expands through points within the radius until none has an unvisited neighbour.
    """
    visited = np.zeros((len(queries), len(points)), bool)

    def visit(query_idx: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Visit each query's row of nodes and return their distances (inf if already visited)."""
        row, slot = np.nonzero(~visited[query_idx[:, np.newaxis], nodes])
        pair_queries = query_idx[row]
        pair_nodes = nodes[row, slot]
        visited[pair_queries, pair_nodes] = True
        distances = np.full(nodes.shape, np.inf, np.float32)
        distances[row, slot] = 2 - 2 * paired_dot_products(
            queries, pair_queries, points, pair_nodes
        )
        return distances

    active = np.arange(len(queries))
    entry_points = find_medoids(points)
    beam = np.zeros((len(queries), max(beam_width, len(entry_points))), int)
    beam[:, : len(entry_points)] = entry_points
    beam_distances = np.full(beam.shape, np.inf, np.float32)
    beam_distances[:, : len(entry_points)] = visit(active, beam[:, : len(entry_points)])
    unexpanded = beam_distances.copy()
    while len(active := active[np.isfinite(unexpanded[active].min(axis=1))]):
        slot = unexpanded[active].argmin(axis=1)
        unexpanded[active, slot] = np.inf
        neighbours = graph[beam[active, slot]]
        new_distances = visit(active, neighbours)
        top_idx = np.hstack([beam_distances[active], new_distances]).argsort(axis=1)[
            :, : beam.shape[1]
        ]
        for state, new_values in (
            (beam, neighbours),
            (beam_distances, new_distances),
            (unexpanded, new_distances),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], new_values]), top_idx, axis=1
            )

    query_idx, slot = np.nonzero(beam_distances <= squared_radius)
    yield from _expand_within_radius(
        graph, points, queries, squared_radius, query_idx, beam[query_idx, slot]
    )


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the row-wise dot products of `left[left_idx]` and `right[right_idx]` in batches."""
    products = np.empty(len(left_idx), left.dtype)
    batch_size = max(1, _VALUES_AT_ONCE // left.shape[1])
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]]
        )
    return products


def _expand_within_radius(
    graph: np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
    squared_radius: float,
    query_idx: np.ndarray,
    node_idx: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the initial pairs, then expand breadth-first through points within the radius."""
    adjacency = np.zeros((len(points), len(points)), np.float32)
    np.put_along_axis(adjacency, graph, 1, axis=1)
    visited = np.zeros((len(queries), len(points)), bool)
    visited[query_idx, node_idx] = True
    while len(query_idx):
        yield query_idx, node_idx
        active, row = np.unique(query_idx, return_inverse=True)
        frontier = np.zeros((len(active), len(points)), np.float32)
        frontier[row, node_idx] = 1
        row, node_idx = np.nonzero((frontier @ adjacency > 0) & ~visited[active])
        query_idx = active[row]
        visited[query_idx, node_idx] = True
        within_radius = (
            2 - 2 * paired_dot_products(queries, query_idx, points, node_idx)
            <= squared_radius
        )
        query_idx = query_idx[within_radius]
        node_idx = node_idx[within_radius]
