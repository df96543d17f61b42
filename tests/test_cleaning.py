import math

import numpy as np
import pandas as pd
import pytest
from tabulens.operators.encoding import Encoding
from tabulens.operators.pruning import Pruning
from tabulens.operators.scaling import Scaling
from tabulens.plans import sensors
from tabulens.sources.tables import ResultFolder
from tests import brute_force
from tests.comparing import rows_by_key


def test_pruning_drops_sparse_constant_and_correlated_features(spark, table):
    columns = {
        "a": [3, 5, -5, -3],
        "near_a": [4, 4, -4, -4],
        "near_that": [-5, -3, 3, 5],
        "half_gone": [1, None, 3, None],
        "mostly_gone": [1, None, None, None],
        "flat": [1, None, 1, 1],
    }
    df = table(zip(map(list, zip(*columns.values()))), "readings array<double>")
    pruning = Pruning.fit(df, "readings", list(columns))
    assert pruning.verdicts == (
        ("a", "kept", 0, None),
        ("near_a", "correlated", 0, "a"),
        ("near_that", "correlated", 0, "near_a"),
        ("half_gone", "kept", 2, None),
        ("mostly_gone", "sparse", None, None),
        ("flat", "constant", None, None),
    )
    assert [row.n_remaining for row in pruning.funnel(spark).collect()] == [6, 5, 4, 2]
    imputed = [
        row[0] for row in df.select(pruning.scaling.filled("readings")).collect()
    ]
    assert imputed == [[3, 1], [5, 2], [-5, 3], [-3, 2]]


def test_pruning_can_drop_all_features(table):
    df = table([[[1.0, None]], [[1.0, None]]], "readings array<double>")
    pruning = Pruning.fit(df, "readings", ["flat", "gone"])
    assert df.select(pruning.scaling.standardized("readings")).first()[0] == []


def test_scaling_imputes_then_standardizes_and_round_trips(spark, table):
    readings = [
        [1e9 + 1, 7.0, None],
        [1e9 + 2, 7.0, None],
        [1e9 + 9, None, None],
        [None, 7.0, None],
    ]
    df = table(zip(readings), "readings array<double>")
    scaling = Scaling.fit(df, "readings", list("abc"))
    assert Scaling.from_table(scaling.to_table(spark)) == scaling

    actual = np.array(
        [row[0] for row in df.select(scaling.standardized("readings")).collect()]
    )
    imputed = np.array([1.0, 2.0, 9.0, 2.0])
    assert actual[:, 0] == pytest.approx((imputed - imputed.mean()) / imputed.std())
    assert not actual[:, 1:].any()


def test_one_hot_encoding_drops_first_category(spark, table):
    df = table([(1, "b"), (None, "a"), (3, None), (4, "c_d")], "size int, kind string")
    encoding = Encoding.fit(df, ["size"], ["kind"])
    assert encoding.names == ["size", "kind_b", "kind_c_d"]
    encoded = [row[0] for row in df.select(encoding.array()).collect()]
    assert encoded == [[1, 1, 0], [None, 0, 0], [3, 0, 0], [4, 0, 1]]
    assert Encoding.from_table(encoding.to_table(spark)) == encoding
    assert Encoding.from_names(df, encoding.names) == encoding
    with pytest.raises(ValueError, match="kind_b, kind_c_d"):
        Encoding.from_names(df.drop("kind"), encoding.names)


@pytest.fixture(scope="module")
def bundle(spark, data_dir, tmp_path_factory):
    """Write an exploration bundle over an interrupted run's output; return its summary and tables."""
    output_dir = tmp_path_factory.mktemp("bundle")
    spark.range(5).write.parquet(str(output_dir / "cleaned.parquet"))
    summary = sensors.sensor_exploration_bundle(spark, data_dir, output_dir).first()
    return summary, {path.stem: pd.read_parquet(path) for path in output_dir.iterdir()}


def test_exploration_bundle_counts_are_consistent(bundle):
    summary, tables = bundle
    assert summary.n_rows == len(tables["cleaned"]) == summary.n_pass + summary.n_fail
    assert (
        summary.n_sparse + summary.n_constant + summary.n_correlated + summary.n_kept
        == 590
    )
    assert (
        summary.n_kept
        == len(tables["scaling"])
        == len(tables["cleaned"]["features"][0])
    )


def test_pca_matches_numpy_svd(bundle):
    summary, tables = bundle
    imputed = np.stack(tables["cleaned"].sort_values("line_no")["features"])
    scaled = (imputed - imputed.mean(axis=0)) / imputed.std(axis=0)
    _, singular_values, axes = np.linalg.svd(scaled, full_matrices=False)
    expected_ratios = (singular_values**2 / scaled.size)[:50]
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])

    variances = tables["explained_variance"].sort_values("component")
    projection = tables["projection"].sort_values("line_no")[["pc1", "pc2"]].to_numpy()
    assert variances["explained_ratio"].to_numpy() == pytest.approx(expected_ratios)
    assert summary.pca_share == pytest.approx(expected_ratios.sum())
    assert projection == pytest.approx(scaled @ axes.T, abs=1e-7)


def test_sensor_anova_f_statistics_match_squared_t_statistics(spark, data_dir, bundle):
    _, tables = bundle
    imputed = np.stack(tables["cleaned"]["features"])
    labels = tables["cleaned"]["label"].to_numpy()
    actual = rows_by_key(sensors.sensor_anova_screen(spark, data_dir), "sensor")
    for name, values in zip(
        tables["scaling"].sort_values("position")["feature"], imputed.T
    ):
        assert actual[name].blocked == any(
            np.ptp(values[labels == c]) == 0 for c in (0, 1)
        )
        if not actual[name].blocked:
            r = np.corrcoef(values, labels)[0, 1]
            expected = r**2 / (1 - r**2) * (len(labels) - 2)
            assert actual[name].f_stat == pytest.approx(expected, rel=1e-6, abs=1e-9)


def test_sensor_vif_matches_per_feature_regressions(spark, table, tmp_path):
    readings = np.random.default_rng(16).normal(5, 1, (60, 4))
    readings[:, 3] = readings[:, :3].sum(axis=1) + 0.1 * readings[:, 3]
    # Synthetic export lines; all sensors after the fourth are missing.
    lines = [
        (line_no, None, " ".join(map(str, row)))
        for line_no, row in enumerate(readings.tolist())
    ]
    sensor_lines_df = table(lines, "line_no bigint, station string, line string")
    label_lines_df = sensor_lines_df.selectExpr("line_no", "'-1' AS line")
    exports = {"sensor_lines": sensor_lines_df, "label_lines": label_lines_df}
    ResultFolder(spark, str(tmp_path)).write_all(exports)

    actual = sensors.sensor_collinearity(spark, str(tmp_path)).collect()
    assert [row.vif for row in actual] == pytest.approx(
        brute_force.inflation_factors(readings)
    )
    assert all(row.n == 60 and row.severe for row in actual)


def test_selected_sensors_are_saved_in_rank_order(spark, data_dir, bundle, tmp_path):
    _, tables = bundle
    top_features = sensors.top_features_by_information(
        spark, data_dir, tmp_path
    ).toPandas()
    top_features = top_features.sort_values("rank")
    assert (
        top_features["mi"].is_monotonic_decreasing
        and top_features["mi"].min() > 0
        and len(top_features) <= 100
    )

    sensor_names = tables["scaling"].sort_values("position")["feature"].tolist()
    imputed = np.stack(tables["cleaned"].sort_values("line_no")["features"])
    selected = pd.read_parquet(tmp_path / "selected.parquet").sort_values("line_no")[
        "features"
    ]
    assert np.array_equal(
        np.stack(selected),
        imputed[:, [sensor_names.index(s) for s in top_features["sensor"]]],
    )
