import math

import numpy as np
import pytest

from tabulens.llm import embedding_dedup, proximity_graph, queries
from tabulens.llm.embedding_dedup import GraphIndex, find_near_duplicate_vectors
from tests.comparing import rows_by_key
from tests.llm import brute_force


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def embeddings(cluttered):
    return lambda rows: cluttered(rows, "vec_id bigint, embedding array<double>")


@pytest.fixture(scope="module")
def vectors():
    """Generate pairs and chains near the similarity threshold, a cluster and exact duplicates.

    The cluster is dense and holds a third of the rows.
    """
    rng = np.random.default_rng(21)
    base = unit(rng.normal(size=(900, 48)))
    one_hop = unit(base[:400] + 0.3 * unit(rng.normal(size=(400, 48))))
    two_hop = unit(one_hop[:100] + 0.3 * unit(rng.normal(size=(100, 48))))
    cluster = unit(base[-1] + 0.1 * unit(rng.normal(size=(700, 48))))
    return np.vstack([base, one_hop, 5 * two_hop, cluster, base[[0] * 30]])


def assert_no_false_links_and_high_recall(results, vectors):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    expected_degrees = adjacency.sum(axis=1)
    actual_degrees = np.array([results[n].n_links for n in range(len(vectors))])
    assert (actual_degrees <= expected_degrees).all() and actual_degrees.sum() % 2 == 0
    assert actual_degrees.sum() >= 0.95 * expected_degrees.sum()
    is_low_degree = (expected_degrees > 0) & (expected_degrees < 10)
    assert (
        actual_degrees[is_low_degree].sum()
        >= 0.9 * expected_degrees[is_low_degree].sum()
    )
    components = brute_force.components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    for vec_id, row in results.items():
        assert (
            components[row.component_id] == components[vec_id]
            and row.component_id <= vec_id
        )
        assert row.kept == (row.component_id == vec_id) and (
            row.kept or row.n_links > 0
        )
    assert (
        np.mean([row.component_id == components[n] for n, row in results.items()])
        >= 0.95
    )


def test_links_match_brute_force_across_shards_and_blocks(embeddings, vectors):
    df = embeddings(enumerate(vectors.tolist()))
    results = rows_by_key(
        find_near_duplicate_vectors(df, index=GraphIndex(shard_rows=300)), "vec_id"
    )
    assert_no_false_links_and_high_recall(results, vectors)


def test_audit_detects_low_recall_and_widens_index(embeddings, vectors):
    df = embeddings(enumerate(vectors[:1_400].tolist()))
    low_recall_config = {"shard_rows": 200, "overlap": 1}
    assert (
        find_near_duplicate_vectors(
            df, index=GraphIndex(**low_recall_config, widenings=0)
        )
        .first()
        .recall
        < 0.9
    )
    results = rows_by_key(
        find_near_duplicate_vectors(df, index=GraphIndex(**low_recall_config)), "vec_id"
    )
    assert results[0].recall >= 0.95
    assert_no_false_links_and_high_recall(results, vectors[:1_400])


@pytest.mark.parametrize("scale, recall", [(2, 0.0), (-1, None)])
def test_audit_samples_until_rare_link_is_found(
    embeddings, table, vectors, monkeypatch, scale, recall
):
    empty_df = table([], "row_id bigint, links bigint, root bigint")
    monkeypatch.setattr(embedding_dedup, "_search", lambda *_: empty_df)
    df = embeddings(enumerate([*vectors[:19].tolist(), (scale * vectors[0]).tolist()]))
    result_df = find_near_duplicate_vectors(
        df, index=GraphIndex(audit_queries=3, widenings=0)
    )
    assert result_df.first().recall == recall


def test_pruning_keeps_edges_leaving_dense_cluster(vectors):
    points = unit(vectors[1_300:1_700]).astype(np.float32)
    sources, targets = proximity_graph.robust_prune(points, 16, 1.2)
    assert np.bincount(sources).max() == 16 and (sources != targets).all()
    assert len(set(sources[(sources >= 100) & (targets < 100)])) > 10


def test_invalid_vectors_have_no_links(embeddings):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e200, 4e200]),
        (22, [3e-200, 4e-200]),
    ]
    unmatched = [(23, [3.0, 4.0, 0.0]), (24, [-3.0, -4.0]), (None, [3.0, 4.0])]
    result_df = find_near_duplicate_vectors(
        embeddings([*enumerate(invalid), *valid, *unmatched])
    )
    isolated = {n: (0, n, True) for n in (*range(len(invalid)), 23, 24)}
    linked = {n: (2, 20, n == 20) for n in (20, 21, 22)}
    assert {
        n: row[1:4] for n, row in rows_by_key(result_df, "vec_id").items()
    } == isolated | linked
    assert find_near_duplicate_vectors(embeddings([])).count() == 0


def test_job_returns_one_row_per_vector(spark, data_dir):
    results = rows_by_key(queries.embedding_groups(spark, data_dir), "vec_id")
    assert len(results) == spark.read.parquet(f"{data_dir}/embeddings.parquet").count()
