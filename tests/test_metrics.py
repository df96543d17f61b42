import math

import numpy as np
import pytest

from tabulens.operators import metrics
from tests import brute_force
from tests.comparing import rows_by_key

SCHEMA = "model string, label int, prob double"
COUNTS_SCHEMA = "model string, tp bigint, fp bigint, fn bigint, tn bigint"
SCORES_BY_MODEL = {
    "mixed": [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)],
    "tied": [(0, 0.5), (1, 0.5)],
    "backwards": [(0, 0.9), (1, 0.001)],
    "no fails": [(0, 0.2), (0, 0.3)],
    "on the ends": [(0, 0.01), (1, 0.99), (1, 1.0)],
}


@pytest.fixture(scope="module")
def scores(table):
    return table(
        [(model, *row) for model, rows in SCORES_BY_MODEL.items() for row in rows],
        SCHEMA,
    )


def test_bootstrap_intervals_match_resampled_rows(table):
    rows = [
        ("usual", 18, 40, 4, 250),
        ("one fail", 1, 0, 0, 99),
        ("no fails", 0, 3, 0, 9),
    ]
    counts_df = table(rows, COUNTS_SCHEMA)
    actual = rows_by_key(metrics.bootstrap_intervals(counts_df, ["model"]), "model")
    assert actual == rows_by_key(
        metrics.bootstrap_intervals(counts_df.repartition(2), ["model"]), "model"
    )
    assert actual["no fails"][1:] == (0, *[None] * 6)
    assert actual["one fail"].n_boot == pytest.approx(1000 * (1 - 0.99**100), abs=60)

    labels, predictions = np.repeat([[1, 0, 1, 0], [1, 1, 0, 0]], rows[0][1:], axis=1)
    samples = np.random.default_rng(11).integers(0, len(labels), (4000, len(labels)))
    resampled = np.array(
        [
            brute_force.recall_and_f1(labels[idx], predictions[idx] == 1)
            for idx in samples
        ]
    )
    expected = [
        (metric.mean(), *np.quantile(metric, [0.025, 0.975])) for metric in resampled.T
    ]
    assert actual["usual"][2:] == pytest.approx(np.ravel(expected), abs=0.025)


def test_best_model_meets_recall_target_or_falls_back_to_highest_recall(table):
    rows = [
        ("met", 1, "sharp", 90, 0, 10, 0),
        ("met", 2, "wide", 100, 900, 0, 0),
        ("met", 3, "just", 95, 50, 5, 0),
        ("met", 4, "also just", 19, 10, 1, 0),
        ("missed", 1, "sharp", 80, 0, 20, 0),
        ("missed", 2, "wide", 90, 500, 10, 0),
    ]
    counts_df = table(rows, f"experiment string, position int, {COUNTS_SCHEMA}")
    best_models_df = metrics.select_best_models(counts_df, ["experiment"], ["position"])
    actual = sorted(
        best_models_df.select("experiment", "model", "target_met").collect()
    )
    assert actual == [("met", "just", True), ("missed", "wide", False)]


def test_regression_metrics_skip_missing_targets(table):
    rows = [("a", 1.0, 2.0), ("a", 5.0, 3.0), ("a", math.nan, 1.0), ("flat", 2.0, 1.0)]
    df = table(rows, "kind string, actual double, guess double")
    actual = sorted(
        metrics.regression_metrics(df, "actual", "guess", ["kind"]).collect()
    )
    assert actual == [("a", 2, 0.5, 1.5, 1 - 5 / 8), ("flat", 1, 1, 1, None)]
