"""Scalar column expressions. Null, NaN and infinite numbers are all treated as missing."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType

# Densities, p-values and attributions this close to zero are rounding noise.
EPSILON = 1e-12


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def finite_sql(name: str) -> str:
    """Return the SQL for `finite`, for use in expressions generated over many columns."""
    number = f"try_cast({quoted(name)} AS double)"
    return f"CASE WHEN abs({number}) < double('inf') THEN {number} END"


def finite(name: str) -> Column:
    """Cast a column to double, returning null for missing or unparseable values."""
    return F.expr(finite_sql(name))


def finite_or_null(number: Column) -> Column:
    """Like `finite`, but for an expression that is already a double."""
    return F.when(F.abs(number) < math.inf, number)


def snap_to_zero(value: Column | str, tolerance: float = EPSILON) -> Column:
    """Replace values within `tolerance` of zero with zero."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(as_column(value))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts to 25 decimal places so that unequal fractions never compare equal."""
    ratio = F.try_divide(
        numerator.cast("decimal(38,25)"), denominator.cast("decimal(19,0)")
    )
    return F.coalesce(ratio, F.lit(0))


def as_text(name: str, data_type: DataType) -> Column:
    """Cast a column to string for reports, with booleans as True/False and missing numbers null."""
    if isinstance(data_type, BooleanType):
        return F.expr(f"initcap(string({quoted(name)}))")
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.expr(f"nvl2({finite_sql(name)}, string({quoted(name)}), NULL)")
    return F.expr(f"string({quoted(name)})")


def recode(value: Column | str, mapping: Mapping) -> Column:
    """Look up the value in `mapping`. Unmapped values become null."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), as_column(value))


def grid_value(start: str, stop: str, index: str, num_points: int) -> Column:
    """Return the value at `index` on an evenly spaced grid from `start` to `stop`, inclusive."""
    last_index = num_points - 1
    return F.expr(
        f"if({index} = {last_index}, {stop}, {start} + {index} * (({stop} - {start}) / {last_index}))"
    )


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the equal-width bin index between `low` and `high`. Edges belong to the upper bin."""
    bin_index = F.floor(F.try_divide(num_bins * (value - low), high - low) + 1e-9)
    capped_index = F.least(F.coalesce(bin_index, F.lit(0)), F.lit(num_bins - 1))
    return F.when(value.isNotNull(), capped_index.cast("int"))
