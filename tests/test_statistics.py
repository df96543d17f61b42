import math

import numpy as np
import pandas as pd
import pytest

from tabulens.operators import anova, density, matrix_sums
from tabulens.operators.correlation import correlation_matrix, variance_inflation
from tabulens.operators.joint_density import contour_levels, joint_density
from tabulens.plans import comparisons
from tabulens.runtime import materialize
from tabulens.sources.datasets import CAR_MEASURES
from tests import brute_force
from tests.comparing import rows_by_key


def test_anova_evaluates_or_blocks_each_pair_using_pairwise_complete_rows(table):
    values = [1.0, 2.0, 3.0, 2.0, 3.0, 4.0, 6.0, 7.0, 8.0]
    rows = [
        ("abc"[i // 3], "same", v, v + 1e9, float(i // 3), None)
        for i, v in enumerate(values)
    ]
    rows += [
        (None, "same", 99.0, 0.0, 0.0, None),
        ("d", None, math.nan, None, 1.0, None),
    ]
    measures = ["plain", "shifted", "flat", "empty"]
    df = table(
        rows,
        "group string, single string, " + ", ".join(f"{m} double" for m in measures),
    )

    actual = rows_by_key(
        anova.anova_screen(df, ["group", "single"], measures), "factor", "measure"
    )
    for measure in ("plain", "shifted"):
        assert actual["group", measure][2:] == pytest.approx(
            (3, 9, False, 21, 0.001953125, True)
        )
    assert actual["group", "flat"][2:] == (4, 10, True, None, None, None)
    assert actual["group", "empty"][2:] == (0, 0, True, None, None, None)
    assert actual["single", "plain"].blocked

    moments = rows_by_key(anova.pair_moments(df, ["group"], ["flat"]), "level")
    assert (moments["a"].verdict, moments["d"].verdict) == ("constant", "too_few")


def test_violin_density_skips_constant_groups(table):
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 3.0),
        ("a", math.inf),
        ("b", 5.0),
        ("b", 5.0),
        ("c", 1.0),
    ]
    curves_df = density.violin_density(
        table(rows, "kind string, v double"), ["kind"], "v", points=5
    )
    actual = rows_by_key(curves_df, "kind", "point")
    assert set(actual) == {("a", point) for point in range(5)}
    assert actual["a", 2][2:] == pytest.approx((2, 0.802742, 0.318156), abs=1e-6)


def test_density_share_is_null_where_total_density_is_zero(table):
    rows = [("low", 1.0), ("low", 1.1), ("high", 1000.0), ("high", 1100.0)]
    shares = density.density_share(
        table(rows, "kind string, v double"), ["kind"], "v"
    ).toPandas()
    totals = shares.groupby("point")["share"].sum(min_count=1)
    assert shares["x"].min() == 0 and totals.isna().any()
    assert totals.dropna().to_numpy() == pytest.approx(1)


def test_joint_density_and_contours_approximate_exact_kde(table):
    rng = np.random.default_rng(3)
    points = rng.multivariate_normal([3000, 25], [[6e5, -5400], [-5400, 60]], 500)
    points = np.vstack([points, np.tile(points[0], (250, 1)), [[12_000, 20]]])
    rows = [("cloud", x, y) for x, y in points.tolist()]
    rows += [("line", 0.1 * i, 0.3 * i + 1) for i in range(9)] + [("cloud", None, 1.0)]
    df = table(rows, "kind string, x double, y double")
    grid_df = materialize(joint_density(df, ["kind"], "x", "y"))

    actual = grid_df.toPandas()
    exact = brute_force.joint_density(points, actual[["x", "y"]].to_numpy())
    assert len(actual) == 200 * 200 and set(actual["kind"]) == {"cloud"}
    assert np.abs(actual["density"] - exact).max() < 0.003 * exact.max()

    exact_desc = np.sort(exact)[::-1]
    for row in contour_levels(grid_df, ["kind"]).collect():
        level = exact_desc[
            np.searchsorted(
                exact_desc.cumsum(), (1 - row.mass_outside) * exact_desc.sum()
            )
        ]
        assert row.level == pytest.approx(level, abs=0.005 * exact.max())


def test_correlations_use_pairwise_complete_rows(table):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.normal(size=(200, 3)).round(2), columns=["a", "b", "far"])
    pdf["b"] += pdf["a"]
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf["flat_beside_a"] = np.where(pdf["a"].notna(), 0.1, rng.normal(size=200))
    pdf["gone"] = np.nan
    expected = pdf.corr()
    pdf["far"] += 1e8

    df = table(pdf.to_numpy().tolist(), ", ".join(f"{name} double" for name in pdf))
    actual = rows_by_key(correlation_matrix(df, list(pdf)), "feature_a", "feature_b")
    assert len(actual) == 10
    for (a, b), row in actual.items():
        assert row.n == len(pdf[[a, b]].dropna())
        is_undefined = a == "gone" or (a, b) == ("flat_beside_a", "a")
        assert row.r == (
            None if is_undefined else pytest.approx(expected[a][b], abs=1e-7)
        )


def test_vif_matches_per_feature_regressions(spark, data_dir, tmp_path):
    cars = (
        pd.read_parquet(f"{data_dir}/cars.parquet")[list(CAR_MEASURES)]
        .dropna()
        .to_numpy()
    )
    actual = rows_by_key(
        comparisons.collinearity_report(spark, data_dir, tmp_path), "feature"
    )
    vifs = [actual[name].vif for name in (*CAR_MEASURES, "const")]
    assert vifs == pytest.approx(brute_force.inflation_factors(cars), rel=1e-8)
    assert len(pd.read_parquet(tmp_path / "correlations.parquet")) == 21


def test_vif_is_infinite_only_for_perfectly_collinear_columns(table):
    matrix = np.random.default_rng(5).integers(0, 1000, (40, 3)) * [1000, 1, 1]
    rows = [(a, b, c, a + b, 5) for a, b, c in matrix.tolist()]
    df = table(rows, "a int, b int, c int, total int, flat int")

    def get_infinite_vif_features(*names):
        return {
            row.feature
            for row in variance_inflation(df, names).collect()
            if row.vif > 1e12
        }

    assert get_infinite_vif_features("a", "b", "c", "total") == {"a", "b", "total"}
    assert get_infinite_vif_features("a", "flat") == {"flat", "const"}
    assert variance_inflation(df.limit(0), ["a"]).first() == ("a", 0, None, None)


def test_correlations_are_unaffected_by_batch_chunking(table, monkeypatch):
    monkeypatch.setattr(matrix_sums, "_VALUES_AT_ONCE", 6)
    pdf = pd.DataFrame(
        np.random.default_rng(20).normal(1e6, 1, (50, 2)), columns=["x", "y"]
    )
    pdf.loc[:9, "x"] = math.nan
    df = table(pdf.to_numpy().tolist(), "x double, y double").coalesce(1)
    (actual,) = correlation_matrix(df, ["x", "y"]).collect()
    assert (actual.n, actual.r) == (40, pytest.approx(pdf["x"].corr(pdf["y"])))


def test_matrix_sum_processes_all_rows_in_bounded_chunks(table, monkeypatch):
    monkeypatch.setattr(matrix_sums, "_VALUES_AT_ONCE", 6)
    df = table([[[1.0, 2.0]]] * 50, "values array<double>").coalesce(1)
    sums = matrix_sums.collect_matrix_sum(
        df, "values", 2, lambda x: np.diag([1.0, len(x)]) * len(x)
    )
    assert sums[0, 0] == 50 and sums[1, 1] <= 3 * 50
