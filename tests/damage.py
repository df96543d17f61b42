"""Corrupted copies of the test tables: missing values, infinities, edge-case strings and skew."""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

UNCORRUPTED_TABLES = ("candidates", "stored_models", "tree_nodes", "column_notes")
TABLES_WITH_UNIQUE_IDS = ("cars", "passengers", "wafers", "orders")
TABLES_WITH_DUPLICATE_RECORDS = ("sensor_lines", "label_lines", "holdout_scores")

_EDGE_CASE_VALUES = {
    pa.float64(): [None, math.nan, math.inf, -math.inf],
    pa.string(): [None, "", " ", "É"],
}


def write_corrupted_copy(data_dir: str, output_dir: Path) -> None:
    """Write corrupted, shuffled copies of the tables to `output_dir`.

    Duplicates of a single row make up a third of each large table.
    """
    rng = np.random.default_rng(17)
    for name in (
        *UNCORRUPTED_TABLES,
        *TABLES_WITH_UNIQUE_IDS,
        *TABLES_WITH_DUPLICATE_RECORDS,
    ):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        if name in TABLES_WITH_UNIQUE_IDS:
            for i in range(1, table.num_columns):
                table = table.set_column(
                    i, table.field(i), _corrupt_column(table[i], rng)
                )
        if name not in UNCORRUPTED_TABLES:
            duplicates = table.take(np.zeros(table.num_rows // 2, int))
            if name in TABLES_WITH_UNIQUE_IDS:
                new_ids = pa.array(2**62 + np.arange(duplicates.num_rows))
                duplicates = duplicates.set_column(0, table.field(0), new_ids)
            table = pa.concat_tables([table, duplicates])
        pq.write_table(
            table.take(rng.permutation(table.num_rows)), output_dir / f"{name}.parquet"
        )


def _corrupt_column(column: pa.ChunkedArray, rng: np.random.Generator) -> pa.Array:
    values = column.to_pylist()
    edge_cases = _EDGE_CASE_VALUES.get(column.type, [None])
    for row_index in rng.choice(len(values), len(values) // 50):
        values[row_index] = edge_cases[rng.integers(len(edge_cases))]
    return pa.array(values, column.type)
