"""Compare jobs that use a saved model or run with NumPy reference implementations."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tabulens.plans import explanation, prediction, sensors
from tabulens.sources.model_store import load_model
from tabulens.sources.saved_run import SavedRun
from tests import brute_force
from tests.comparing import rows_by_key, physical_plan


@pytest.fixture(scope="module")
def read(data_dir):
    return lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def detector(spark, data_dir):
    return SavedRun.load(spark, data_dir).model


@pytest.fixture(scope="module")
def units(read, detector):
    """Return the detector's features and missing-value mask for each valid sensor line."""
    sensor_stats = read("run_sensors").set_index("sensor").loc[list(detector.features)]
    features_by_line = {}
    for row in read("sensor_lines").itertuples():
        fields = (row.line or "").split()
        if 0 < len(fields) <= 590:
            readings = pd.to_numeric(fields + ["NaN"] * 590, errors="coerce")[
                sensor_stats["sensor_no"]
            ]
            imputed = np.where(
                np.isfinite(readings), readings, sensor_stats["fill_value"]
            )
            scaled = (imputed - sensor_stats["mean"]) / sensor_stats["scale"]
            features_by_line[row.line_no] = scaled.to_numpy(), ~np.isfinite(readings)
    return features_by_line


def raw_outputs(model, pdf):
    def encode_feature(name):
        source = max((col for col in pdf if name.startswith(col)), key=len)
        return pdf[name] if source == name else pdf[source] == name[len(source) + 1 :]

    matrix = np.column_stack(list(map(encode_feature, model.features))).astype(float)
    return np.array([brute_force.expected_output(model, row) for row in matrix])


def test_every_car_gets_a_prediction(spark, data_dir, read):
    cars = read("cars").sort_values("car_id")
    actual = prediction.predict_mpg(spark, data_dir).toPandas().sort_values("car_id")
    expected = raw_outputs(load_model(spark, data_dir, "car_boost"), cars)
    np.testing.assert_allclose(actual["prediction"], expected)
    np.testing.assert_allclose(actual["residual"], cars["mpg"] - expected, atol=1e-9)


def test_every_passenger_gets_a_prediction(spark, data_dir, read):
    passengers = read("passengers").sort_values("passenger_id")
    median_age = passengers["age"][passengers["alive"].isin(["yes", "no"])].median()
    imputed = passengers.fillna({"age": median_age, "embark_town": "Unknown"})
    imputed["family_size"] = passengers["sibsp"] + passengers["parch"] + 1
    model = load_model(spark, data_dir, "passenger_forest")
    actual = (
        prediction.predict_survival(spark, data_dir)
        .toPandas()
        .sort_values("passenger_id")
    )
    np.testing.assert_allclose(actual["prob"], raw_outputs(model, imputed))
    assert (actual["predicted"] == (actual["prob"] > model.threshold)).all()


def test_missing_feature_column_raises(spark, data_dir, tmp_path):
    cars = pq.read_table(f"{data_dir}/cars.parquet")
    pq.write_table(cars.drop_columns("weight"), tmp_path / "cars.parquet")
    with pytest.raises(ValueError, match="weight"):
        prediction.predict_mpg(spark, str(tmp_path), data_dir)


def test_each_line_is_scored_or_quarantined_once(
    spark, data_dir, read, detector, units, tmp_path
):
    scored = rows_by_key(
        prediction.score_sensor_units(spark, data_dir, output_dir=tmp_path), "line_no"
    )
    quarantined = pd.read_parquet(tmp_path / "quarantine.parquet")["line_no"]
    assert set(scored) == set(units)
    assert sorted([*scored, *quarantined]) == sorted(
        set(read("sensor_lines")["line_no"])
    )
    for line_no, (features, missing) in units.items():
        row = scored[line_no]
        assert row.log_odds == pytest.approx(
            brute_force.expected_output(detector, features)
        )
        assert row.n_filled == missing.sum()
        assert row.status == ("Fail" if row.prob >= detector.threshold else "Pass")


def test_filtered_unit_explanations_match_full_run(spark, data_dir, detector, units):
    all_rows = rows_by_key(prediction.explain_sensor_units(spark, data_dir), "line_no")
    statuses = dict(
        sensors.sensor_ingest(spark, data_dir).select("line_no", "status").collect()
    )
    assert {n: row.actual for n, row in all_rows.items()} == {
        n: statuses.get(n) for n in units
    }

    line_nos = sorted(units)[:2]
    result_df = prediction.explain_sensor_units(spark, data_dir, line_nos=line_nos)
    assert "In(line_no" in physical_plan(result_df)
    assert rows_by_key(result_df, "line_no") == {
        line_no: all_rows[line_no] for line_no in line_nos
    }
    for line_no in line_nos:
        row, (features, _) = all_rows[line_no], units[line_no]
        shap = brute_force.shapley_values(detector, features)
        top_indices, other_indices = np.split(
            np.argsort(-np.abs(shap), kind="stable"), [14]
        )
        assert row.features == [detector.features[idx] for idx in top_indices]
        assert row.feature_values == pytest.approx(features[top_indices])
        assert row.attributions == pytest.approx(shap[top_indices])
        sums = shap[other_indices].sum(), shap[shap > 0].sum(), shap[shap < 0].sum()
        assert (row.other, row.push_fail, row.push_pass) == pytest.approx(sums)


@pytest.mark.parametrize(
    "job", [explanation.prediction_cards, explanation.attribution_forces]
)
def test_filtered_wafer_results_match_full_run(spark, data_dir, read, job):
    wafer_ids = [-1, *read("wafers")["wafer_id"][::100]]
    all_rows = job(spark, data_dir).collect()
    expected = sorted(row for row in all_rows if row.wafer_id in wafer_ids)
    assert sorted(job(spark, data_dir, ids=wafer_ids).collect()) == expected != []
