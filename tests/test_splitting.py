import numpy as np
import pandas as pd
import pytest

from tabulens.operators import splitting
from tests.comparing import physical_plan

SCHEMA = "id bigint, label int"
ROWS = [(5 * i, int(i % 11 == 0)) for i in range(1003)]


def test_stratified_split_has_exact_class_counts_regardless_of_partitioning(table):
    split_df = splitting.stratified_split(table([*ROWS, (-1, None)], SCHEMA), "id")
    actual = split_df.toPandas()
    test_set = actual[actual["split"] == "test"]
    assert len(actual) == 1003 and test_set["label"].value_counts().to_dict() == {
        0: 183,
        1: 18,
    }
    assert test_set["id"].mean() == pytest.approx(actual["id"].mean(), rel=0.12)
    assert "hashpartitioning" not in physical_plan(split_df)

    repartitioned_df = splitting.stratified_split(
        table(ROWS[::-1], SCHEMA).repartition(5), "id"
    )
    assert sorted(repartitioned_df.collect()) == sorted(split_df.collect())


def test_stratified_split_breaks_remainder_ties_by_lowest_label(table):
    split_df = splitting.stratified_split(table([(1, 1), (2, 0)], SCHEMA), "id")
    assert sorted(split_df.collect()) == [(1, 1, "train"), (2, 0, "test")]


def test_fold_sizes_differ_by_at_most_one(table):
    actual = splitting.stratified_folds(
        table([*ROWS, (-1, 2), (-2, 2)], SCHEMA), "id"
    ).toPandas()
    sizes = pd.crosstab(actual["label"], actual["fold"]).to_numpy()
    assert (
        sizes.shape == (3, 5)
        and np.ptp(sizes, axis=1).max() == 1
        and np.ptp(sizes.sum(0)) == 0
    )
    assert abs(actual["fold"].corr(actual["id"])) < 0.1


def test_ordered_folds_allows_more_folds_than_rows(table):
    folds_df = splitting.ordered_folds(table([(9, 0), (4, 0)], SCHEMA), "id", 3)
    assert sorted(folds_df.collect()) == [(4, 0, 0), (9, 0, 1)]
    assert splitting.ordered_folds(table([], SCHEMA), "id", 3).count() == 0


def test_label_permutations_preserve_class_counts_and_are_independent(table):
    actual = splitting.permute_labels(table(ROWS, SCHEMA), "id", range(4)).toPandas()
    labels_by_run = actual.pivot(index="id", columns="run", values="shuffled_label")
    assert labels_by_run.sum().tolist() == [92] * 4
    labels_by_run["true"] = [label for _, label in ROWS]
    assert np.abs(labels_by_run.corr().to_numpy() - np.eye(5)).max() < 0.12
