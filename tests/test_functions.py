import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulens.functions import arrays, scalars, special
from tabulens.functions.draws import uniform
from tabulens.functions.fields import parse_numbers
from tests import brute_force


def column(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_finite_returns_null_for_non_numeric_and_non_finite_values(table):
    df = table(zip(["1.5", "NaN", "-inf", "many", None]), "`odd.name` string")
    assert column(df, scalars.finite("odd.name")) == [1.5, None, None, None, None]


def test_recode_returns_null_for_unmapped_values(table):
    df = table(zip(["yes", "no", "Yes", None]), "alive string")
    assert column(df, scalars.recode("alive", {"yes": 1, "no": 0})) == [
        1,
        0,
        None,
        None,
    ]


def test_exact_ratio_distinguishes_values_beyond_double_precision(table):
    n = 10**11
    assert n / (n + 1) == (n + 1) / (n + 2)
    counts_df = table([(n, n + 1), (n + 1, n + 2), (0, 0)], "a bigint, b bigint")
    lower, higher, undefined = column(
        counts_df, scalars.exact_ratio(F.col("a"), F.col("b"))
    )
    assert undefined == 0 < lower < higher


def test_parse_numbers_accepts_only_finite_decimal_fields(table):
    # Synthetic line with malformed fields.
    line = " 1 -2.5\t+.5e1  7. NaN inf 1e999 1,25 1d 0x10 -- e5 ٣ 1 2 \x011 8\r"
    parsed = column(
        table([[line], [" \t"], [None]], "line string"), parse_numbers("line")
    )
    assert parsed == [[1, -2.5, 5, 7, *[None] * 11, 8], [], None]


def test_literal_arrays_are_exact(spark):
    numbers = [0.1 + 0.2, 5e-324, None, math.inf]
    texts = ["it's", 'a "b"', "\\", "é"]
    array_cols = [
        arrays.literal_array(numbers, "double"),
        arrays.literal_array(texts, "string"),
    ]
    assert spark.range(1).select(*array_cols).first() == (numbers, texts)


def test_f_upper_tail_matches_closed_forms(table):
    def compute_tail_for_four_dof(f_stat, denominator_dof):
        log_x = -math.log1p(4 * f_stat / denominator_dof)
        return math.exp(denominator_dof / 2 * log_x) * (
            1 - denominator_dof / 2 * math.expm1(log_x)
        )

    cases = [
        (21.0, 2, 6),
        (0.0, 3, 9),
        (1.47, 4, 14_995),
        (2.0, 4, 10**13),
        (None, 1, 1),
    ]
    p_value_col = special.f_upper_tail(F.col("f"), F.col("a"), F.col("b"))
    expected = [(1 + 2 * 21 / 6) ** -3, 1.0]
    expected += [
        compute_tail_for_four_dof(1.47, 14_995),
        compute_tail_for_four_dof(2.0, 10**13),
        None,
    ]
    assert column(
        table(cases, "f double, a bigint, b bigint"), p_value_col
    ) == pytest.approx(expected)


def test_digamma_matches_harmonic_sums(spark):
    actual = column(spark.range(1, 60), special.digamma("id"))
    assert actual == pytest.approx(
        [brute_force.digamma(n) for n in range(1, 60)], abs=1e-10
    )


def test_random_samples_are_uniform_and_independent(spark):
    random_cols = [uniform("a", 1, "id"), uniform("a", 2, "id"), uniform("b", 1, "id")]
    samples = np.array(spark.range(20_000).select(*random_cols, "id").collect())
    assert 0 <= samples[:, :3].min() and samples[:, :3].max() < 1
    assert np.abs(np.sort(samples[:, 0]) - np.linspace(0, 1, 20_000)).max() < 0.015
    assert np.abs(np.corrcoef(samples.T) - np.eye(4)).max() < 0.03
