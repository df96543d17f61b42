import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabulens.operators import quantiles
from tabulens.operators.ordering import row_positions, with_running_totals, top_k
from tabulens.operators.selection import get_rows_at_positions
from tests.comparing import rows_by_key, physical_plan


@pytest.fixture
def tiny_spans(monkeypatch):
    """Force multiple refinement passes in the quantile search, as on very large groups."""
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 20)
    monkeypatch.setattr(quantiles, "BINS_PER_SPAN", 16)


def test_positions_and_running_totals_continue_across_range_partitions(table):
    rng = np.random.default_rng(1)
    groups = rng.choice(["hot", "hot", "hot", "a", "z"], 500).tolist()
    rows = list(
        zip(groups, rng.permutation(500).tolist(), rng.integers(0, 9, 500).tolist())
    )
    df = table(rows, "group string, key int, amount int")
    expected = pd.DataFrame(rows, columns=df.columns).sort_values(
        "key", ascending=False
    )
    per_group = expected.groupby("group")["amount"]

    numbered_df = row_positions(df, [F.desc("key")], "position", ["group"])
    totals_df = with_running_totals(
        numbered_df, [F.desc("key")], {"so_far": F.col("amount")}, ["group"]
    )
    actual = totals_df.toPandas().sort_values("key", ascending=False)
    assert actual["position"].tolist() == per_group.cumcount().tolist()
    assert actual["so_far"].tolist() == per_group.cumsum().tolist()
    assert actual["so_far_total"].tolist() == per_group.transform("sum").tolist()
    assert "SinglePartition" not in physical_plan(totals_df)


def test_top_k_returns_top_rows_with_ranks(table):
    df = table([("a", 1), ("b", 3), ("c", 3), ("d", 2)], "name string, score int")
    assert top_k(df, [F.desc("score"), "name"], 2).collect() == [
        ("b", 3, 1),
        ("c", 3, 2),
    ]


def test_quantiles_are_exact_on_edge_case_distributions(table, tiny_spans):
    rng = np.random.default_rng(2)
    groups = {
        "one value a third": [7.0] * 200 + rng.normal(7, 1, 400).tolist(),
        "outliers": [-1e150, 1e150, *rng.normal(size=300)],
        "narrow": (1e9 + rng.normal(0, 1e-4, 300)).tolist(),
        "single": [4.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [("single", math.nan), ("empty", math.inf), ("empty", None), (None, 1.0)]
    probabilities = {
        "lowest": 0.0,
        "p10": 0.1,
        "median": 0.5,
        "p95": 0.95,
        "highest": 1.0,
    }

    summary_df = quantiles.summarize(
        table(rows, "name string, v double"), ["name"], "v", probabilities
    )
    actual = rows_by_key(summary_df, "name")
    assert set(actual) == {*groups, "empty"}
    assert (actual["empty"].n, actual["empty"].median, actual["single"].std) == (
        0,
        None,
        None,
    )
    for name, values in groups.items():
        expected = np.quantile(values, list(probabilities.values()))
        assert [actual[name][q] for q in probabilities] == pytest.approx(
            expected, rel=1e-14
        )


def test_summarize_accepts_extra_aggregates(table):
    df = table([("a", v) for v in (1.0, 2.0, 3.0, 4.0, None)], "name string, v double")
    row = quantiles.summarize(df, ["name"], "v", extra={"total": F.sum("v")}).first()
    assert (row.n, row.mean, row.q1, row.median, row.q3, row.total) == (
        4,
        2.5,
        1.75,
        2.5,
        3.25,
        10,
    )


def test_positions_are_exact_for_ids_beyond_double_precision(table, tiny_spans):
    ids = [-(2**63), *range(2**62, 2**62 + 100), 2**63 - 1]
    df = table(zip(reversed(ids)), "id bigint")
    result_df = get_rows_at_positions(df, "id", lambda n: (0, 37, n - 1, n))
    assert sorted(result_df.collect()) == [(0, ids[0]), (37, ids[37]), (101, ids[101])]
    assert get_rows_at_positions(df.limit(0), "id", lambda n: (0, n - 1)).count() == 0
