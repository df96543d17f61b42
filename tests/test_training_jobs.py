"""End-to-end tests for the training jobs. Models are small to keep the tests fast."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabulens import cli
from tabulens.plans import (
    prediction,
)
from tabulens.plans.failure_training import SearchBudgets, sensor_failure_training
from tests import brute_force

SMALL_GRID = {"max_depth": (2,), "trees": (2, 4)}
SMALL_FOREST_GRID = {"max_depth": (1, 5), "trees": (9,)}
SMALL_BUDGETS = SearchBudgets(
    null_runs=2,
    narrow_grid=SMALL_GRID,
    wide_grid=SMALL_GRID,
    grid_around=lambda _: SMALL_GRID,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


def assert_metrics_match_scores(scores, metrics):
    expected = brute_force.recall_and_f1(
        scores["label"], scores["prob"] >= metrics.threshold
    )
    assert (metrics.recall, metrics.f1) == pytest.approx(expected)
    assert metrics.auc == pytest.approx(
        brute_force.auc(scores["label"], scores["prob"])
    )


def assert_attributions_sum_to_output(explanations, output_col):
    totals = explanations["base_value"] + explanations["attributions"].map(sum)
    assert totals.to_numpy() == pytest.approx(
        explanations[output_col].to_numpy(), abs=1e-9
    )


def test_cli_runs_job_and_saves_result(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["model_gain_importance", "--data-dir", data_dir, "--result-dir", str(tmp_path)]
    )
    result = pd.read_parquet(tmp_path / "model_gain_importance.parquet")
    assert result.groupby("model")["importance"].sum().to_numpy() == pytest.approx(1)

    argv = ["sensor_failure_training", "--data-dir", "in", "--budgets", '{"wide": 7}']
    assert cli.build_parser().parse_args(argv).budgets == SearchBudgets(wide=7)
