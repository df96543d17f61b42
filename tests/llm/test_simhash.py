import random
from itertools import combinations

import numpy as np
import pytest

from tabulens import runtime
from tabulens.llm import queries, vantage_tree
from tabulens.llm.components import with_component_id
from tabulens.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparing import rows_by_key
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text


def find_near_duplicate_pairs(fingerprints):
    pairs = combinations(sorted(fingerprints), 2)
    return [
        (b, a) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]


@pytest.fixture(scope="module")
def fingerprints():
    """Return fingerprints from random walks (1-5 bit flips per step), plus one dense cluster."""
    rng, values = random.Random(11), set(range(100))
    for _ in range(90):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    return dict(enumerate(values))


def test_sharded_vantage_tree_finds_all_close_pairs(table, fingerprints, monkeypatch):
    monkeypatch.setattr(vantage_tree, "_LEAF_PAIRS", 64)
    signed_fingerprints = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    points_df = table(signed_fingerprints, "node bigint, fingerprint bigint")
    shard_sizes = (
        vantage_tree.build_overlapping_shards(points_df, 3, 300)
        .groupBy("shard")
        .count()
        .collect()
    )
    assert len(shard_sizes) >= 4 and max(row["count"] for row in shard_sizes) <= 300
    assert sorted(vantage_tree.find_close_pairs(points_df, 3, 300).collect()) == sorted(
        find_near_duplicate_pairs(fingerprints)
    )


def test_triangle_inequality_prunes_most_pairs():
    values = np.random.default_rng(12).integers(0, 2**64, 40_000, np.uint64)
    num_comparisons = sum(
        len(a) * len(b) for a, b in vantage_tree._iter_candidate_leaf_pairs(values, 3)
    )
    assert num_comparisons < len(values) ** 2 / 2 / 4


@pytest.mark.parametrize("broadcast_bytes", [runtime.MAX_BROADCAST_BYTES, 0])
def test_connected_components_handle_chain_and_star_graphs(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(runtime, "HOT_KEYS", 2)
    chain = random.Random(13).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((90, n) for n in range(50, 90)),
        (95, 95),
        *[(97, 96)] * 2,
    ]
    nodes = range(-20, 100)
    components_df = with_component_id(
        table(zip(nodes), "node bigint"), table(edges, "a bigint, b bigint")
    )
    assert dict(components_df.collect()) == brute_force.components(nodes, edges)


def test_near_duplicate_groups_match_brute_force(documents):
    words = generate_text(14, 900).split()
    texts = [*EDGE_CASE_TEXTS, generate_text(15, 30_000), "A b A b a B a b"]
    for i in range(60):
        words[i * 13] = "changed"
        texts += [" ".join(words)] * (1 + 20 * (i == 30))
    expected_fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    expected_groups = brute_force.components(
        expected_fingerprints, find_near_duplicate_pairs(expected_fingerprints)
    )
    actual = rows_by_key(
        find_near_duplicate_groups(documents(enumerate(texts)), shard_rows=25), "doc_id"
    )
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == expected_fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == expected_groups
    assert any(
        (expected_fingerprints[a] ^ expected_fingerprints[b]).bit_count() > 3
        for a, b in expected_groups.items()
    )


def test_deduplication_keeps_one_row_per_group(documents):
    text = generate_text(16, 80)
    other_text = generate_text(17, 80)
    expected_rows = [(1, None), (3, text), (6, other_text)]
    df = documents(
        [*expected_rows, (2, ""), (4, text.upper()), (6, other_text), (None, "no id")]
    )
    assert (
        sorted(drop_near_duplicates(df).collect()) == documents(expected_rows).collect()
    )
    assert drop_near_duplicates(documents([])).count() == 0


def test_simhash_job_formats_fingerprints_as_hex(spark, data_dir, corpus):
    expected_fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in corpus["text"].items()
    }
    expected_groups = brute_force.components(
        expected_fingerprints, find_near_duplicate_pairs(expected_fingerprints)
    )
    actual = sorted(queries.simhash_groups(spark, data_dir).collect())
    assert actual == [
        (n, f"{expected_fingerprints[n]:016x}", expected_groups[n])
        for n in sorted(expected_fingerprints)
    ]
