import re
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import Mock

import numpy as np
import pytest

from tabulens import runtime
from tabulens.functions import distances
from tabulens.operators import cells, neighbours, oversampling
from tabulens.operators.neighbours import NeighbourIndex
from tabulens.operators.oversampling import OversamplingError
from tabulens.session import temporary_settings
from tests import brute_force
from tests.comparing import physical_plan


def position(row_id):
    return (int(row_id) - 7) // 3


@pytest.fixture(scope="module")
def cloud():
    """Return two overlapping classes in which a third of the minority rows are identical."""
    rng = np.random.default_rng(7)
    labels = (np.arange(300) % 5 == 0).astype(int)
    matrix = rng.normal(size=(300, 4)) + labels[:, np.newaxis]
    matrix[np.flatnonzero(labels)[::3]] = matrix[0]
    return matrix, labels


def assert_interpolated_between_neighbours(synthetic_rows, matrix, labels):
    minority_indices = np.flatnonzero(labels)
    for row in synthetic_rows.itertuples():
        parent = position(row.parent_id)
        neighbour = position(row.neighbour_id)
        assert row.label == labels[parent] == 1 and 0 <= row.gap < 1
        assert neighbour in brute_force.nearest(matrix, parent, minority_indices, 5)
        expected = matrix[parent] + row.gap * (matrix[neighbour] - matrix[parent])
        assert row.features == pytest.approx(expected)


def test_exact_search_equals_brute_force_across_blocks(examples, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 70)
    # Integer coordinates produce many distance ties and duplicate rows.
    matrix = np.random.default_rng(8).integers(0, 9, (400, 3)).astype(float)
    matrix[::3], matrix[1] = matrix[0], 500
    df = examples(matrix, np.zeros(400, int))
    actual = NeighbourIndex.build(df, 5).search(df).collect()
    assert len(actual) == 400
    for row in actual:
        expected = brute_force.nearest(matrix, position(row.row_id), np.arange(400), 5)
        assert [
            position(neighbour.neighbour_id) for neighbour in row.neighbours
        ] == expected


def test_approximate_search_reaches_target_recall(examples, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 300)
    matrix = np.random.default_rng(9).normal(size=(900, 12))
    df = examples(matrix, np.zeros(900, int))
    hits = 0
    for row in NeighbourIndex.build(df, 5).search(df, recall=0.9).collect():
        exact = brute_force.nearest(matrix, position(row.row_id), np.arange(900), 5)
        assert len(row.neighbours) == 5
        hits += sum(
            position(neighbour.neighbour_id) in exact for neighbour in row.neighbours
        )
    assert 0.85 < hits / (5 * 900) < 1


def test_candidate_pairs_scale_near_linearly_with_row_count(examples, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 600)

    def count_candidate_pairs(n_rows):
        df = examples(
            np.random.default_rng(10).normal(size=(n_rows, 12)), np.zeros(n_rows, int)
        )
        assignments = NeighbourIndex.build(df, 5).cells(df, overlap=3).toPandas()
        return (
            assignments.groupby("cell")["is_query"]
            .agg(lambda mask: mask.sum() * (~mask).sum())
            .sum()
        )

    assert count_candidate_pairs(10_000) < 20 * count_candidate_pairs(1_000)


def test_oversized_cells_are_subdivided(examples, monkeypatch):
    monkeypatch.setattr(cells, "_FAN_OUT", 8)
    df = examples(
        np.random.default_rng(11).normal(size=(1_000, 6)), np.zeros(1_000, int)
    )
    assignments = cells.assign_overlapping_cells(
        df, overlap=2, cell_rows=150
    ).toPandas()
    assert (
        assignments["cell"].nunique() > 8 and assignments["row_id"].nunique() == 1_000
    )
    assert assignments["cell"].value_counts().max() == assignments["size"].max() <= 150


@pytest.mark.parametrize("name", ["borderline_approx", "adasyn_approx"])
def test_approximate_samplers_mostly_use_true_neighbours(
    examples, cloud, monkeypatch, name
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 200)
    matrix, labels = cloud
    oversampled_df = oversampling.OVERSAMPLERS[name](examples(matrix, labels))
    synthetic_rows = oversampled_df.where("synthetic").collect()
    minority_indices = np.flatnonzero(labels)
    is_true_neighbour = [
        position(row.neighbour_id)
        in brute_force.nearest(matrix, position(row.parent_id), minority_indices, 5)
        for row in synthetic_rows
    ]
    assert (
        len(synthetic_rows) == pytest.approx(180, abs=20)
        and np.mean(is_true_neighbour) >= 0.8
    )


def test_smote_balances_classes_identically_across_partitioning_and_join_strategy(
    examples, cloud, monkeypatch
):
    matrix, labels = cloud
    df = examples(matrix, labels)
    sort_cols = ["synthetic", "row_id"]
    actual = oversampling.smote(df).toPandas().sort_values(sort_cols, ignore_index=True)
    synthetic_rows = actual[actual["synthetic"]]
    assert synthetic_rows["row_id"].tolist() == list(range(1, 181))
    assert np.array_equal(np.stack(actual[~actual["synthetic"]]["features"]), matrix)
    assert synthetic_rows["parent_id"].nunique() > 50
    assert_interpolated_between_neighbours(synthetic_rows, matrix, labels)

    monkeypatch.setattr(oversampling, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(runtime, "HOT_KEYS", 3)
    repartitioned = oversampling.smote(df.repartition(7)).toPandas()
    assert actual.equals(repartitioned.sort_values(sort_cols, ignore_index=True))


def test_borderline_smote_uses_only_borderline_parents(examples, cloud):
    matrix, labels = cloud
    borderline = {
        idx
        for idx in np.flatnonzero(labels)
        if 5
        <= np.sum(labels[brute_force.nearest(matrix, idx, np.arange(300), 10)] == 0)
        <= 9
    }
    actual = oversampling.borderline_smote(examples(matrix, labels)).toPandas()
    synthetic_rows = actual[actual["synthetic"]]
    assert set(map(position, actual[actual["borderline"]]["row_id"])) == borderline
    assert (
        len(synthetic_rows) == 180
        and set(map(position, synthetic_rows["parent_id"])) <= borderline
    )
    assert_interpolated_between_neighbours(synthetic_rows, matrix, labels)


def test_adasyn_quotas_are_proportional_to_majority_neighbour_counts(
    examples, cloud, monkeypatch
):
    monkeypatch.setattr(oversampling, "_COPIES_PER_PIECE", 2)
    matrix, labels = cloud
    majority_counts = {
        idx: np.sum(labels[brute_force.nearest(matrix, idx, np.arange(300), 5)] == 0)
        for idx in np.flatnonzero(labels)
    }
    quotas = {
        idx: round(180 * n / sum(majority_counts.values()))
        for idx, n in majority_counts.items()
    }
    actual = oversampling.adasyn(examples(matrix, labels)).toPandas()
    synthetic_rows = actual[actual["synthetic"]]
    expected = [
        (idx, copy + 1) for idx, quota in quotas.items() for copy in range(quota)
    ]
    assert (
        sorted(
            zip(map(position, synthetic_rows["parent_id"]), synthetic_rows["copy_no"])
        )
        == expected
    )
    assert_interpolated_between_neighbours(synthetic_rows, matrix, labels)


def test_well_separated_classes_have_no_borderline_samples(examples):
    labels = (np.arange(40) >= 12).astype(int)
    df = examples((np.arange(40) + 1000.0 * labels)[:, np.newaxis], labels)
    assert (
        oversampling.borderline_smote(df).where("synthetic OR borderline").count() == 0
    )
    with pytest.raises(OversamplingError, match="other class"):
        oversampling.adasyn(df)


def test_smote_raises_on_too_few_minority_rows(examples):
    with pytest.raises(OversamplingError, match="5 rows"):
        oversampling.smote(examples(np.eye(20), (np.arange(20) < 5).astype(int)))


def test_exact_search_cross_joins_blocks_without_exploding_rows(
    examples, cloud, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 70)
    df = examples(*cloud)
    plan = physical_plan(NeighbourIndex.build(df, 5).search(df))
    assert "CartesianProduct" in plan and "Generate" not in plan


def test_cell_overlap_replicates_queries_but_not_indexed_points(examples, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    df = examples(np.random.default_rng(12).normal(size=(400, 12)), np.zeros(400, int))
    assignments_df = NeighbourIndex.build(df, 5).cells(df, overlap=4)
    assert dict(assignments_df.groupBy("is_query").count().collect()) == {
        False: 400,
        True: 4 * 400,
    }


def test_small_borderline_set_is_flagged_without_shuffle(spark, examples, cloud):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        original_df = oversampling.borderline_smote(examples(*cloud)).where(
            "NOT synthetic"
        )
        assert "hashpartitioning" not in physical_plan(original_df)


def test_high_recall_search_materializes_points_once(examples, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 60)
    stored_blocks_spy = Mock(wraps=neighbours.stored_blocks)
    monkeypatch.setattr(neighbours, "stored_blocks", stored_blocks_spy)
    matrix = np.random.default_rng(13).normal(size=(600, 40))
    df = examples(matrix, (np.arange(600) < 100).astype(int))
    hits = 0
    for row in (
        NeighbourIndex.build(df, 10).search(df.where("label = 1"), 0.95).collect()
    ):
        exact = brute_force.nearest(matrix, position(row.row_id), np.arange(600), 10)
        hits += sum(
            position(neighbour.neighbour_id) in exact for neighbour in row.neighbours
        )
    assert hits >= 950 and stored_blocks_spy.call_count == 1


@pytest.mark.parametrize("scale", [1e-25, 1.0, 1e25])
def test_single_precision_pruning_keeps_all_true_neighbours(monkeypatch, scale):
    monkeypatch.setattr(distances, "_POINTS_AT_ONCE", 32)
    matrix = np.random.default_rng(14).normal(size=(300, 6))
    # The points in this cluster are indistinguishable in single precision.
    matrix[::2] = 1_000 + 1e-6 * matrix[::2]
    matrix *= scale
    ids = np.arange(300)
    accumulator = distances.KnnAccumulator(matrix, ids, 5)
    for block in np.split(ids[::-1], [1, 4, 150]):
        accumulator.meet(ids, matrix[block], block, block)
    actual = accumulator.found()[2].reshape(300, 5).tolist()
    assert actual == [brute_force.nearest(matrix, idx, ids, 5) for idx in ids]


def test_neighbour_features_are_shuffled_once(spark, examples, cloud, monkeypatch):
    monkeypatch.setattr(oversampling, "MAX_BROADCAST_BYTES", 0)
    row_positions_spy = Mock(wraps=oversampling.row_positions)
    monkeypatch.setattr(oversampling, "row_positions", row_positions_spy)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        synthetic_df = oversampling.smote(examples(*cloud)).where("synthetic")
        with redirect_stdout(StringIO()) as plan:
            synthetic_df.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", plan.getvalue())
    assert row_positions_spy.call_args.args[0].columns == ["parent_id", "others"]
    assert (
        sum(
            "parent_no#" in exchange and "features#" in exchange
            for exchange in exchanges
        )
        == 1
    )
    assert not any("ends#" in exchange for exchange in exchanges)
