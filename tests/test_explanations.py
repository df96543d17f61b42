from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from tabulens.models import dependence, shapley
from tabulens.models.ensemble import (
    BOOSTED_REGRESSOR,
    FOREST_CLASSIFIER,
    Tree,
    TreeModel,
)
from tabulens.operators import attributions
from tabulens.plans import explanation
from tabulens.plans.explanation import ModelInputs
from tabulens.runtime import materialize
from tabulens.session import temporary_settings
from tabulens.sources.model_store import load_model, get_model_folder, save_model
from tabulens.sources.tables import ResultFolder, load_table
from tests import brute_force
from tests.comparing import rows_by_key, physical_plan

FEATURE_NAMES = ("wide", "steps", "c", "d", "e", "unused")


def random_tree(rng: np.random.Generator, max_depth: int) -> Tree:
    """Build a random unbalanced tree whose paths can split on the same feature more than once."""
    nodes = []

    def build_subtree(cover: float, remaining_depth: int) -> int:
        node_id = len(nodes)
        nodes.append([-1, 0.0, False, -1, -1, rng.normal(), cover, 0.0])
        if remaining_depth and (node_id == 0 or rng.random() < 0.9):
            left_fraction = rng.uniform(0.02, 0.98)
            children = [
                build_subtree(cover * fraction, remaining_depth - 1)
                for fraction in (left_fraction, 1 - left_fraction)
            ]
            split = [rng.integers(5), float(rng.integers(-1, 2)), rng.random() < 0.5]
            nodes[node_id] = [*split, *children, 0.0, cover, 1.0]
        return node_id

    build_subtree(1000.0, max_depth)
    return Tree(*map(np.array, zip(*nodes)))


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(12)
    trees = tuple(random_tree(rng, depth) for depth in (0, 1, 3, 4, 8))
    return TreeModel(BOOSTED_REGRESSOR, FEATURE_NAMES, trees, intercept=2.5)


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(13)
    features = rng.normal(size=(40, 6))
    features[:, 1] = features[:, 1].round()
    return np.where(rng.random(features.shape) < 0.15, np.nan, features)


@pytest.fixture(scope="module")
def rows(table, matrix, model):
    schema = ", ".join(["row int", *(f"{name} double" for name in FEATURE_NAMES)])
    df = table(
        [(row_id, *features) for row_id, features in enumerate(matrix.tolist())], schema
    )
    return ModelInputs.of(model, df, "row").rows


@pytest.fixture(scope="module")
def explained(model, rows):
    return materialize(ModelInputs(model, rows).explained("output"))


@pytest.fixture(scope="module")
def values(model, matrix):
    shap_values = np.array([brute_force.shapley_values(model, row) for row in matrix])
    return np.where(np.abs(shap_values) < 1e-12, 0, shap_values)


def outputs_with_overrides(model, matrix, **overrides):
    modified_matrix = matrix.copy()
    for name, value in overrides.items():
        modified_matrix[:, FEATURE_NAMES.index(name)] = value
    return np.array(
        [brute_force.expected_output(model, row) for row in modified_matrix]
    )


def test_outputs_and_shap_values_match_brute_force(model, matrix, explained, values):
    actual = explained.toPandas().sort_values("row")
    assert actual["output"].to_numpy() == pytest.approx(
        outputs_with_overrides(model, matrix)
    )
    assert np.stack(actual["attributions"]) == pytest.approx(values, abs=1e-11)
    assert model.base_value == pytest.approx(
        brute_force.expected_output(model, matrix[0], set())
    )


def test_reloaded_forest_preserves_outputs_and_shap_additivity(
    spark, model, matrix, rows, tmp_path
):
    forest = replace(model, kind=FOREST_CLASSIFIER, name="forest", threshold=0.25)
    reloaded = save_model(ResultFolder(spark, str(tmp_path)), forest)
    actual = (
        ModelInputs(reloaded, rows).explained("output").toPandas().sort_values("row")
    )
    assert (
        reloaded.threshold == 0.25 and not (tmp_path / "stored_models.parquet").exists()
    )
    assert actual["output"].to_numpy() == pytest.approx(
        outputs_with_overrides(forest, matrix)
    )
    totals = actual["base_value"] + actual["attributions"].map(sum)
    assert totals.to_numpy() == pytest.approx(actual["output"].to_numpy())
    with pytest.raises(ValueError, match="no model named other"):
        load_model(spark, get_model_folder(tmp_path), "other")


def test_ice_and_partial_dependence_match_rescoring_modified_rows(model, matrix, rows):
    grids = dependence.build_feature_grids(rows, model, ["wide", "steps"], points=8)
    assert grids["steps"].tolist() == np.unique(matrix[:, 1])[:-1].tolist()
    assert grids["wide"] == pytest.approx(
        np.linspace(*np.nanpercentile(matrix[:, 0], [5, 95]), 8)
    )

    ice_col = dependence.ice_curve(model, "steps", grids["steps"])
    curves = sorted(rows.select("row", ice_col).collect())
    expected = np.column_stack(
        [outputs_with_overrides(model, matrix, steps=v) for v in grids["steps"]]
    )
    assert np.array([curve for _, curve in curves]) == pytest.approx(expected)

    dependence_1d = dependence.partial_dependence(rows, model, points=8).collect()
    assert {row.feature for row in dependence_1d} == set(FEATURE_NAMES)
    for row in dependence_1d:
        expected = outputs_with_overrides(
            model, matrix, **{row.feature: row.value}
        ).mean()
        assert row.mean_prediction == pytest.approx(expected)

    dependence_2d = dependence.partial_dependence_2d(
        rows, model, "wide", "steps", points=8
    ).collect()
    assert len(dependence_2d) == 8 * len(grids["steps"])
    for row in dependence_2d:
        expected = outputs_with_overrides(
            model, matrix, wide=row.wide, steps=row.steps
        ).mean()
        assert row.mean_prediction == pytest.approx(expected)


@pytest.mark.parametrize("bars", [4, 15])
def test_waterfalls_accumulate_from_base_value_to_output(
    model, explained, values, bars
):
    actual = attributions.waterfalls(
        explained, FEATURE_NAMES, model.base_value, ["row"], bars
    ).toPandas()
    for row_id, steps in actual.sort_values("step").groupby("row"):
        ranked_features = [
            FEATURE_NAMES[i] for i in np.argsort(-np.abs(values[row_id]), kind="stable")
        ]
        expected = (
            ranked_features
            if bars >= len(FEATURE_NAMES)
            else [*ranked_features[: bars - 1], "other"]
        )
        assert steps["feature"].tolist() == expected
        assert steps["step"].tolist() == list(range(1, len(expected) + 1))
        assert steps["start_value"].tolist() == [
            *steps["end_value"][1:],
            model.base_value,
        ]
        assert steps["end_value"].iloc[0] == pytest.approx(
            model.base_value + values[row_id].sum()
        )


def test_force_plot_data_splits_attributions_by_sign(explained, values):
    actual = rows_by_key(
        attributions.compute_force_plot_data(explained, FEATURE_NAMES, ["row"]),
        "row",
        "direction",
    )
    for row_id, shap_values in enumerate(values):
        for direction, sign in (("up", 1), ("down", -1)):
            order = [
                i for i in np.argsort(-np.abs(shap_values)) if sign * shap_values[i] > 0
            ]
            assert actual[row_id, direction].features == [
                FEATURE_NAMES[i] for i in order
            ]
            assert actual[row_id, direction].running == pytest.approx(
                shap_values[order].cumsum()
            )
            assert actual[row_id, direction].total == pytest.approx(
                shap_values[order].sum()
            )


def test_feature_importance_and_binned_summary_match_numpy(matrix, explained, values):
    mean_abs_shap = np.abs(values).mean(axis=0)
    ranked = sorted(
        attributions.importance(explained, FEATURE_NAMES).collect(),
        key=lambda row: row.rank,
    )
    assert [row.feature for row in ranked] == [
        FEATURE_NAMES[i] for i in np.argsort(-mean_abs_shap)
    ]
    assert [row.importance for row in ranked] == pytest.approx(
        np.sort(mean_abs_shap)[::-1]
    )

    summary = attributions.summary_by_value(
        explained, FEATURE_NAMES, top=2, bins=3
    ).collect()
    assert sum(row.n for row in summary) == 2 * len(matrix)
    for row in summary:
        feature_values = matrix[:, FEATURE_NAMES.index(row.feature)]
        normalized = (feature_values - np.nanmin(feature_values)) / (
            np.nanmax(feature_values) - np.nanmin(feature_values)
        )
        bins = np.nan_to_num(np.minimum(2, np.floor(3 * normalized + 1e-9)), nan=-1)
        bin_shap = values[bins == row.bin, FEATURE_NAMES.index(row.feature)]
        assert row.feature == ranked[row.rank - 1].feature
        assert row.n == len(bin_shap)
        assert row[4:] == pytest.approx(
            (bin_shap.mean(), bin_shap.min(), np.median(bin_shap), bin_shap.max())
        )


def test_car_report_matches_saved_predictions(spark, data_dir, tmp_path):
    report = rows_by_key(
        explanation.car_model_report(spark, data_dir, tmp_path), "section", "item"
    )
    predictions = pd.read_parquet(tmp_path / "predictions.parquet")
    labelled = predictions.dropna(subset="residual")
    assert len(report) == 12 and report["metric", "n"].value == len(labelled) < len(
        predictions
    )
    r2 = 1 - (labelled["residual"] ** 2).mean() / labelled["mpg"].var(ddof=0)
    assert report["metric", "r2"].value == pytest.approx(r2)

    car_attributions = explanation.car_attributions(spark, data_dir).toPandas()
    weight_attributions = car_attributions[car_attributions["feature"] == "weight"][
        "attribution"
    ]
    assert report["importance", "weight"].value == pytest.approx(
        weight_attributions.abs().mean()
    )
    model = load_model(spark, data_dir, explanation.CAR_MODEL)
    car_id = car_attributions[car_attributions["feature_value"].isna()]["car_id"].min()
    car = (
        car_attributions[car_attributions["car_id"] == car_id]
        .set_index("feature")
        .loc[list(model.features)]
    )
    expected = brute_force.shapley_values(model, car["feature_value"].to_numpy())
    assert car["attribution"].to_numpy() == pytest.approx(expected, abs=1e-10)


def test_passenger_report_matches_saved_predictions(spark, data_dir, tmp_path):
    report = rows_by_key(
        explanation.passenger_model_report(spark, data_dir, tmp_path), "section", "item"
    )
    predictions = pd.read_parquet(tmp_path / "predictions.parquet")
    recall, f1 = brute_force.recall_and_f1(
        predictions["label"], predictions["prob"] > 0.5
    )
    assert len(report) == 4 * 4 + 1 + 11
    assert (report["1", "recall"].value, report["1", "f1"].value) == pytest.approx(
        (recall, f1)
    )
    assert (
        report["overall", "accuracy"].value
        == (predictions["label"] == predictions["predicted"]).mean()
    )

    stored_df = load_table(spark, str(tmp_path), "predictions")
    per_class = attributions.expand_to_both_classes(
        stored_df, ["passenger_id"]
    ).toPandas()
    totals = per_class["base_value"] + per_class["attributions"].map(sum)
    assert totals.to_numpy() == pytest.approx(per_class["prob"].to_numpy())
    assert per_class.groupby("passenger_id")["prob"].sum().to_numpy() == pytest.approx(
        1
    )


def test_prediction_cards_are_indexed_by_id_and_satisfy_shap_additivity(
    spark, data_dir
):
    cards = (
        explanation.prediction_cards(spark, data_dir).toPandas().sort_values("wafer_id")
    )
    log_odds = (cards["base_value"] + cards["attributions"].map(sum)).to_numpy()
    assert cards["row_index"].tolist() == list(range(len(cards)))
    assert cards["prob"].to_numpy() == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert set(cards["actual"]) == set(cards["predicted"]) == {"Pass", "Fail"}


@pytest.mark.parametrize(
    "waterfall_job, summary_job, bars",
    [
        (explanation.car_waterfalls, explanation.car_attribution_summary, 8),
        (
            explanation.passenger_waterfalls,
            explanation.passenger_attribution_summary,
            10,
        ),
        (explanation.attribution_waterfalls, explanation.attribution_summary, 15),
    ],
)
def test_waterfalls_and_summaries_cover_every_row(
    spark, data_dir, waterfall_job, summary_job, bars
):
    steps = waterfall_job(spark, data_dir).toPandas()
    summary = summary_job(spark, data_dir).toPandas()
    num_rows = steps.iloc[:, 0].nunique()
    assert len(steps) == bars * num_rows and set(
        summary.groupby("feature")["n"].sum()
    ) == {num_rows}
    top_feature_bins = summary[summary["rank"] == 1]
    top_feature_shap = steps[steps["feature"].isin(top_feature_bins["feature"])][
        "attribution"
    ]
    assert top_feature_shap.abs().max() == top_feature_bins[
        ["min_attribution", "max_attribution"]
    ].abs().max(axis=None)


def test_unused_outputs_are_not_computed(spark, data_dir):
    plan = physical_plan(explanation.attribution_importance(spark, data_dir))
    assert "shapley_values" in plan and "sum_leaves" not in plan


def test_explanations_by_split_pattern_match_per_row_explanations(
    model, rows, explained
):
    by_pattern_df = ModelInputs(model, rows.union(rows)).explained_by_pattern("output")
    expected = rows_by_key(explained, "row")
    actual = by_pattern_df.collect()
    assert by_pattern_df.columns == explained.columns and len(actual) == 2 * len(
        expected
    )
    for record in actual:
        assert record.features == expected[record.row].features
        assert record.output == expected[record.row].output
        assert record.attributions == pytest.approx(
            expected[record.row].attributions, abs=1e-12
        )


@pytest.fixture(scope="module")
def deep():
    """Return a model with one deep and one shallow tree, and a large matrix with missing values."""
    rng = np.random.default_rng(31)
    trees = (random_tree(rng, 10), random_tree(rng, 3))
    matrix = rng.normal(size=(30_000, len(FEATURE_NAMES))).round(1)
    matrix[rng.random(matrix.shape) < 0.05] = np.nan
    return TreeModel(BOOSTED_REGRESSOR, FEATURE_NAMES, trees), matrix


@pytest.mark.parametrize("table_keys", [0, 2**18])
def test_deep_tree_shap_evaluates_small_fraction_of_rows_per_leaf(
    deep, monkeypatch, table_keys
):
    model, matrix = deep
    leaf_values_spy = Mock(wraps=shapley._leaf_values)
    monkeypatch.setattr(shapley, "_leaf_values", leaf_values_spy)
    monkeypatch.setattr(shapley, "_TABLE_KEYS", table_keys)
    actual = shapley._compute_model_shap_values(model, matrix)
    assert (
        np.mean([len(call.args[2]) for call in leaf_values_spy.call_args_list])
        < len(matrix) / 10
    )
    outputs = sum(tree.outputs(matrix) for tree in model.trees)
    assert model.base_value + actual.sum(axis=1) == pytest.approx(outputs, abs=1e-10)
    for row_id in (0, np.isnan(matrix[:, :5]).sum(axis=1).argmax()):
        expected = brute_force.shapley_values(model, matrix[row_id])
        assert actual[row_id] == pytest.approx(expected, abs=1e-11)


def test_deep_tree_shap_is_independent_of_arrow_batch_size(spark, examples, deep):
    model, matrix = deep
    df = examples(matrix[:300], np.zeros(300, int))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        actual = ModelInputs(model, df).explained().toPandas().sort_values("row_id")
    expected = shapley._compute_model_shap_values(model, matrix)[:300]
    assert np.stack(actual["attributions"]) == pytest.approx(expected, abs=1e-14)
