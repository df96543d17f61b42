"""Array column helpers. Wide rows are stored as one array<double> to keep query plans small."""

import json
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulens.functions.scalars import finite_sql


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, passing it to Spark in a single call regardless of length."""
    items = values.tolist() if isinstance(values, np.ndarray) else list(values)
    return F.from_json(F.lit(json.dumps(items)), f"array<{element_type}>")


def finite_array(col_names: Sequence[str]) -> Column:
    """Combine columns into an array of doubles, replacing non-finite values with null."""
    return F.expr(
        f"cast(array({', '.join(map(finite_sql, col_names))}) AS array<double>)"
    )


def get_name_at(names: Sequence[str], index: Column | str) -> Column:
    """Return the name at a zero-based index."""
    return F.get(literal_array(names, "string"), index)


def select_elements(array_col: str, indices: Iterable[int]) -> Column:
    """Select the elements of an array column at the given indices, in that order."""
    elements = ", ".join(f"{array_col}[{index}]" for index in indices)
    return F.expr(f"cast(array({elements}) AS array<double>)")


def dot(array_col: Column | str, weights: Iterable[float]) -> Column:
    """Compute the dot product of an array column and a constant weight vector."""
    products = F.zip_with(
        array_col, literal_array(weights, "double"), lambda x, w: x * w
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def null_count(array_col: Column | str) -> Column:
    return F.size(F.filter(array_col, lambda element: element.isNull()))


def cumulative_sums(array_col: str, start: float = 0.0) -> Column:
    """Return the running totals of an array column, with `start` as the first element."""
    return F.expr(
        f"aggregate({array_col}, array({start!r}D),"
        " (sums, term) -> array_append(sums, element_at(sums, -1) + term))"
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a (rows, width) matrix. Null elements become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
