"""Test chart tables against hand-computed values and sensor distributions against NumPy."""

import math

import numpy as np
import pandas as pd
import pytest

from tabulens.plans import comparisons, distributions, evaluation, profiling, sensors
from tabulens.plans.sensor_distributions import sensor_distribution_report
from tests.comparing import rows_by_key


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("charts")
    shop = {
        "sale_id": range(7),
        "town": ["a"] * 5 + ["b", None],
        "till": ["x", "y", "x", "y", "y", "x", "x"],
        "price": [1.0, 2.0, 3.0, 4.0, 21.0, 11.0, 99.0],
        "items": [0.0, 10.0, math.nan, 10.0, 5.0, None, 99.0],
    }
    scores = {"score_id": [1, 2, 3, 4, 4], "model": "m", "label": [1, 0, 1, 0, 0]}
    pd.DataFrame(shop).to_parquet(path / "shop.parquet")
    holdout_scores = pd.DataFrame(scores | {"prob": [0.9, 0.5, 0.5, 0.1, 0.1]})
    holdout_scores.to_parquet(path / "holdout_scores.parquet")
    return str(path)


def gaussian_kernel_sum(values, grid):
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    distances = np.subtract.outer(grid, values) / bandwidth
    return np.exp(-(distances**2) / 2).sum(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )


def grid_bounds(values, margin):
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    return min(values) - margin * bandwidth, max(values) + margin * bandwidth


def test_roc_curve_merges_tied_scores_into_one_point(spark, folder):
    roc_df = (
        evaluation.roc_curves(spark, folder)
        .orderBy("point")
        .select("threshold", "fpr", "tpr")
    )
    assert roc_df.collect() == [
        (math.inf, 0, 0),
        (0.9, 0, 0.5),
        (0.5, 0.5, 1),
        (0.1, 1, 1),
    ]


def test_whiskers_end_at_last_value_within_iqr_fence(spark, folder):
    box_stats_df = distributions.violin_box_stats(
        spark, folder, "shop", "town", "price"
    )
    assert sorted(box_stats_df.collect()) == [
        ("a", 5, 2, 3, 4, 1, 4, 1),
        ("b", 1, 11, 11, 11, 11, 11, 0),
    ]


def test_split_violin_density_for_two_value_group(spark, folder):
    density_df = distributions.split_violin_density(
        spark, folder, "shop", "town", "till", "price"
    )
    actual = rows_by_key(density_df, "town", "till", "point")
    first_point = actual["a", "x", 0]
    bandwidth = 2**0.3
    kernel_sum = math.exp(-2) + math.exp(-((2 + 2 / bandwidth) ** 2) / 2)
    expected_density = kernel_sum / 2 / (bandwidth * math.sqrt(2 * math.pi))
    assert (first_point.x, first_point.density) == pytest.approx(
        (1 - 2 * bandwidth, expected_density)
    )
    assert (first_point.q1, first_point.median, first_point.q3) == (
        1.5,
        2,
        2.5,
    ) and len(actual) == 200


def test_pair_plots_count_complete_pairs_and_weight_groups_by_size(spark, folder):
    args = spark, folder, "shop", "town", ["price", "items"]
    bin_counts_df = distributions.pair_plot_cells(*args).select("x_bin", "y_bin", "n")
    assert sorted(bin_counts_df.collect()) == [
        (0, 0, 1),
        (1, 19, 1),
        (3, 19, 1),
        (19, 10, 1),
    ]
    marginal_df = distributions.pair_plot_marginals(*args).where(
        "column_name = 'price'"
    )
    points = marginal_df.orderBy("point").toPandas()
    assert np.trapezoid(points["density"], points["x"]) == pytest.approx(
        5 / 6, abs=2e-3
    )


def test_interaction_means_have_standard_errors(spark, folder):
    means_df = comparisons.interaction_means(
        spark, folder, "shop", ["town", "till"], "price"
    )
    assert rows_by_key(means_df, "town", "till")["a", "x"][2:5] == pytest.approx(
        (2, 2, 1)
    )


def test_selects_rows_by_value_and_position_from_custom_dataset(spark, folder):
    assert (
        profiling.filter_by_value(spark, folder, "shop", {"price": "21.0"})
        .first()
        .sale_id
        == 4
    )
    assert profiling.row_at_position(spark, folder, "shop", [5]).first().town == "b"


def test_sensor_distributions_from_saved_ingest_match_numpy(spark, data_dir, tmp_path):
    sensors.sensor_ingest(spark, data_dir, tmp_path)
    cleaned = sensors.sensor_clean_features(
        spark, "unread", tmp_path, tmp_path
    ).toPandas()
    sensor_names = pd.read_parquet(tmp_path / "scaling.parquet").sort_values(
        "position"
    )["feature"]
    report_df = sensor_distribution_report(
        spark, output_dir=tmp_path, cleaned_dir=tmp_path
    )
    actual = rows_by_key(report_df, "sensor", "status")
    assert len(actual) == 2 * len(sensor_names) and any(
        row.shares is None for row in actual.values()
    )

    for name, values in zip(sensor_names, np.stack(cleaned["features"]).T):
        groups = {
            status: values[cleaned["status"] == status] for status in ("Pass", "Fail")
        }
        low, high = grid_bounds(values, 3)
        grid = np.linspace(max(low, 0), high, 200)
        kernel_sums = {
            status: gaussian_kernel_sum(group, grid)
            for status, group in groups.items()
            if np.ptp(group)
        }
        for status, group in groups.items():
            row = actual[name, status]
            expected_stats = (
                len(group),
                group.mean(),
                group.std(ddof=1),
                *np.percentile(group, [25, 50, 75]),
            )
            assert row[2:8] == pytest.approx(expected_stats)
            assert (row.violin is None) == (status not in kernel_sums)
            assert (row.shares is None) == (status not in kernel_sums or high <= 0)
            if row.violin:
                expected_density = gaussian_kernel_sum(
                    group, np.linspace(*grid_bounds(group, 2), 100)
                ) / len(group)
                np.testing.assert_allclose(
                    row.violin, expected_density, rtol=1e-5, atol=1e-11
                )
            if row.shares:
                total = sum(kernel_sums.values())
                expected_shares = kernel_sums[status] / np.where(
                    total < 1e-12, np.nan, total
                )
                np.testing.assert_allclose(
                    np.array(row.shares, float), expected_shares, 1e-5, 1e-11
                )
                assert (row.share_low, row.share_high) == pytest.approx(grid[[0, -1]])

    bin_counts = pd.read_parquet(tmp_path / "pair_cells.parquet")
    assert bin_counts["n"].sum() == 10 * len(cleaned)
    assert len(pd.read_parquet(tmp_path / "joint_density.parquet")) == 2 * 200 * 200
