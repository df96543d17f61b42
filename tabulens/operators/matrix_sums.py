"""Sums of feature cross-products for tables with hundreds of features.

At that width, Spark cannot plan a query with one aggregate per feature pair. Instead, each task
uses matrix multiplication on its partition, and Spark sums the partial results element-wise.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulens.functions.arrays import to_matrix
from tabulens.functions.scalars import as_column
from tabulens.runtime import MAX_FEATURES

# Each task emits a full matrix, so scans over many files are coalesced into fewer, larger tasks.
_MIN_TASK_LIMIT = 2_000
# Multiplication makes several copies of the rows, so wide batches are sliced to limit memory use.
_VALUES_AT_ONCE = 2**19


def compute_partial_matrix_sums(
    df: DataFrame,
    array: Column | str,
    width: int,
    terms: Sequence[str],
    aggregate_fn: Callable[[Iterator[np.ndarray]], Sequence[np.ndarray]],
) -> DataFrame:
    """Compute one square matrix per term and partition, returning the entries where `a` >= `b`.

    `aggregate_fn` receives the partition's rows as an iterator of matrices, with nulls as NaN.
    """
    if width > MAX_FEATURES:
        raise ValueError(
            f"Cannot multiply out {width} features; the most is {MAX_FEATURES}."
        )

    def iter_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        chunk_rows = _VALUES_AT_ONCE // max(width, 1)
        for batch in batches:
            for start in range(0, max(len(batch), 1), chunk_rows):
                yield to_matrix(batch.column(0).slice(start, chunk_rows), width)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            sums = aggregate_fn(iter_matrices(chain([first_batch], batches)))
            a, b = (index.astype(np.int32) for index in np.tril_indices(len(sums[0])))
            yield pa.record_batch(
                [a, b, *(matrix[a, b] for matrix in sums)], ["a", "b", *terms]
            )

    max_tasks = max(
        _MIN_TASK_LIMIT, 4 * df.sparkSession.sparkContext.defaultParallelism
    )
    schema = ", ".join(["a int", "b int", *(f"{term} double" for term in terms)])
    rows = df.select(as_column(array).alias("values"))
    return rows.coalesce(max_tasks).mapInArrow(aggregate_partition, schema)


def collect_matrix_sum(
    df: DataFrame,
    array: Column | str,
    width: int,
    matrix_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum the symmetric matrix `matrix_fn(rows)` over all batches and collect it to the driver."""
    partial_sums = compute_partial_matrix_sums(
        df, array, width, ["part"], lambda batches: [sum(map(matrix_fn, batches))]
    )
    summed = partial_sums.groupBy("a", "b").agg(F.sum("part")).toArrow()
    a, b, total = (column.to_numpy() for column in summed.columns)
    matrix = matrix_fn(np.zeros((0, width)))
    matrix[a, b] = matrix[b, a] = total
    return matrix
