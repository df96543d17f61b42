import math

import numpy as np
import pandas as pd
import pytest

from tabulens.operators import profile, selection
from tabulens.operators.quantiles import PERCENTILES, summarize
from tabulens.plans import profiling
from tests.comparing import rows_by_key, physical_plan

MIXED_SCHEMA = "id int, size double, flag boolean, word string"
MIXED_ROWS = [
    (1, 30.0, True, "a"),
    (2, -0.0, False, "A"),
    (3, 0.0, None, ""),
    (4, math.nan, True, None),
    (5, math.inf, True, "a"),
]


@pytest.fixture(scope="module")
def mixed(table):
    return table(MIXED_ROWS, MIXED_SCHEMA)


def test_selects_columns_by_role_or_name(mixed):
    assert selection.get_columns_by_role(mixed, selection.NUMERIC, exclude=["id"]) == [
        "size"
    ]
    assert selection.get_columns_by_role(mixed, selection.CATEGORICAL) == ["word"]
    selected_df = selection.select_features(mixed, "flag", drop=["id", "absent"])
    assert selected_df.columns == ["flag", "size", "word"]
    with pytest.raises(ValueError, match="absent"):
        selection.select_features(mixed, "flag", keep=["absent"])


def test_drops_rows_with_missing_values(mixed):
    assert set(rows_by_key(selection.drop_missing(mixed, ["size", "flag"]), "id")) == {
        1,
        2,
    }


@pytest.mark.parametrize(
    "name, text, ids",
    [
        ("size", "30.0", {1}),
        ("size", "30", set()),
        ("size", "0.0", {3}),
        ("size", "nan", set()),
        ("flag", "False", {2}),
        ("flag", "true", set()),
        ("id", "2", {2}),
        ("id", "02", set()),
        ("id", "two", set()),
        ("word", "a", {1, 5}),
    ],
)
def test_filters_match_exact_string_representation(mixed, name, text, ids):
    assert set(rows_by_key(selection.filter_equals(mixed, name, text), "id")) == ids


def test_every_distinct_value_works_as_a_filter(table):
    df = table(zip([30.0, 30.0, 1e10, 0.1 + 0.2, math.nan, None]), "size double")
    values = [row.value for row in profile.distinct_values(df, "size").collect()]
    assert sorted(selection.filter_equals(df, "size", v).count() for v in values) == [
        1,
        1,
        2,
    ]


def test_arrays_unpack_into_named_columns(table):
    df = table([(1, [2.0, None])], "id int, readings array<double>")
    unpacked_df = selection.unpack_array(df, "readings", ["Sensor_0", "Sensor_7"])
    assert unpacked_df.first().asDict() == {"id": 1, "Sensor_0": 2.0, "Sensor_7": None}


def test_filters_are_pushed_down_to_file_scan(spark, data_dir):
    plan = physical_plan(profiling.filter_by_value(spark, data_dir))
    for predicate in ("EqualTo(class,First)", "EqualTo(age,30.0)", "EqualTo(sibsp,2)"):
        assert predicate in plan


def test_cardinality_ignores_missing_values_and_the_sign_of_zero(mixed):
    actual = rows_by_key(
        profile.cardinality(mixed, ["size", "flag", "word"]), "column_name"
    )
    assert [actual[name][1:] for name in ("size", "flag", "word")] == [
        (2, False, True),
        (2, False, True),
        (3, False, False),
    ]


def test_describe_reports_every_column_of_empty_table(mixed):
    for describe in (profile.describe, profile.describe_approx):
        rows = describe(mixed.limit(0), ["id", "size"]).collect()
        assert sorted(rows) == [(name, 0, *[None] * 9) for name in ("id", "size")]


def test_approximate_percentiles_are_within_rank_error_bound(spark, data_dir):
    line_items = pd.read_parquet(f"{data_dir}/lineitem.parquet")
    for row in profiling.describe_approx(spark, data_dir).collect():
        values = np.sort(line_items[row.column_name].dropna())
        last_idx = len(values) - 1
        assert (row.n, row.mean) == (len(values), pytest.approx(values.mean()))
        for name, q in PERCENTILES.items():
            low = math.floor((q - 0.001) * last_idx)
            high = math.ceil((q + 0.001) * last_idx)
            assert values[low] <= row[name] <= values[high]


def test_approximate_cardinality_is_within_tolerance_and_detects_constants(spark):
    readings_expr = "array(id, id % 3, if(id % 2 = 0, 0D, -0D), NULL) AS readings"
    df = spark.range(60_000).selectExpr(readings_expr)
    actual = rows_by_key(
        profile.feature_cardinality_approx(df, "readings", list("abcd")), "feature"
    )
    assert actual["a"].n_distinct == pytest.approx(60_000, rel=0.05)
    assert [actual[name][1:] for name in "bcd"] == [(3, False), (1, True), (0, True)]


def test_equal_missing_rates_fall_in_the_middle_bin(table):
    df = table([[[None, 1.0, 1.0]], [[1.0, None, 1.0]]], "readings array<double>")
    missing_df = profile.missing_profile(df, "readings", list("abc"))
    assert sorted(missing_df.collect()) == [
        ("a", 1, 0.5, 1),
        ("b", 1, 0.5, 2),
        ("c", 0, 0.0, 3),
    ]
    bins = rows_by_key(profile.missing_histogram(missing_df), "bin")
    assert (bins[0].low_pct, bins[29].high_pct, bins[15].n_features) == (49.5, 50.5, 2)
    assert profile.missing_histogram(missing_df.where("feature = 'c'")).count() == 0


def test_class_balance_total_includes_null_keys(table):
    df = table(
        [("a", 0), ("a", 0), ("a", 1), ("b", 0), (None, 1)], "station string, label int"
    )
    actual = set(profile.class_balance(df, ["station"], with_total=True).collect())
    assert actual == {("a", 2, 1, 2.0), ("b", 1, 0, None), (None, 3, 2, 1.5)}


def test_group_reports_round_half_to_even_and_include_empty_groups(table):
    stats_df = summarize(table([("x", 0.0625)], "kind string, v double"), ["kind"], "v")
    actual = rows_by_key(
        profile.pivot_group_stats(stats_df, "kind", {"x": "one", "y": "none"}),
        "statistic",
    )
    assert [actual[name][1:] for name in ("Count", "Mean", "STD")] == [
        (1, 0),
        (0.062, None),
        (None, None),
    ]
