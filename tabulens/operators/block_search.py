"""Nearest-neighbour search as a block nested loop join, with one materialized copy of each side.

Queries and points are packed into blocks. Each cross join task keeps a few query blocks in memory
and streams its partition of the points, which avoids shuffling a row once per opposing block.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabulens.functions.distances import KnnAccumulator
from tabulens.operators.cells import feature_matrix
from tabulens.runtime import materialize

_VALUES_PER_BLOCK = 2**19
_MIN_QUERIES_PER_TASK = 512
_LIST_COLUMNS = ["row_id", "label", "cell"]
_BLOCK_SCHEMA = (
    "row_id array<bigint>, label array<int>, cell array<int>, features binary"
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        "row_id": "int64",
        "distance": "float64",
        "neighbour_id": "int64",
        "label": "int32",
    }
)

# Maps a feature matrix to a matrix of cell IDs, row by row.
CellAssigner = Callable[[np.ndarray], np.ndarray]


def stored_blocks(rows: DataFrame) -> DataFrame:
    """Materialize consecutive (`row_id`, `label`, `cell`, `features`) rows as blocks with IDs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block_size = math.ceil(_VALUES_PER_BLOCK / len(batch["features"][0]))
            for start in range(0, len(batch), block_size):
                chunk = batch.slice(start, block_size)
                lists = {
                    c: pa.ListArray.from_arrays([0, len(chunk)], chunk[c])
                    for c in _LIST_COLUMNS
                }
                yield pa.record_batch(
                    {**lists, "features": [feature_matrix(chunk).tobytes()]}
                )

    types = {
        "row_id": "bigint",
        "label": "int",
        "cell": "int",
        "features": "array<double>",
    }
    typed = rows.select(*(F.col(name).cast(dtype) for name, dtype in types.items()))
    blocks = typed.mapInArrow(pack, _BLOCK_SCHEMA)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def candidates(
    queries: DataFrame,
    points: DataFrame,
    n_points: int,
    k: int,
    block_rows: int,
    assign_cells: CellAssigner | None = None,
) -> DataFrame:
    """Find each query's k nearest neighbours, excluding itself, in each partition of `points`.

    `points` is the output of `stored_blocks`. Each task handles up to about `block_rows` queries.
    A query searches all points or, if `assign_cells` is given, only those in its assigned cells.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[int, _QueryBlock] = {}
        for batch in batches:
            for point_block, query_block in zip(batch["points"], batch["queries"]):
                if (block_id := query_block["block"].as_py()) not in states:
                    states[block_id] = _QueryBlock(query_block, k, assign_cells)
                states[block_id].meet(point_block)
        for state in states.values():
            yield pa.record_batch(state.nearest.found(), schema=_CANDIDATES_SCHEMA)

    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_queries = queries.count()
    target_parallelism = min(n_cores, math.ceil(n_queries / _MIN_QUERIES_PER_TASK))
    query_partitions = max(1, target_parallelism, math.ceil(n_queries / block_rows))
    # Each point partition yields k candidates per query, so only split points to use idle cores.
    point_partitions = max(
        1, min(n_cores // query_partitions, math.ceil(n_points / (2 * block_rows)))
    )
    query_blocks = stored_blocks(
        queries.repartition(query_partitions, "row_id").withColumn("cell", F.lit(0))
    )
    streamed = points.coalesce(point_partitions).select(F.struct("*").alias("points"))
    buffered = query_blocks.select(F.struct("*").alias("queries")).hint(
        "shuffle_replicate_nl"
    )
    return streamed.crossJoin(buffered).mapInArrow(
        search, from_arrow_schema(_CANDIDATES_SCHEMA)
    )


class _QueryBlock:
    """Search state for a block of queries, indexed by the cells they probe."""

    def __init__(
        self, block: pa.StructScalar, k: int, assign_cells: CellAssigner | None
    ) -> None:
        ids, _, _, features = (array.copy() for array in _unpack_block(block))
        self.nearest = KnnAccumulator(features, ids, k)
        self._cells = None
        self._queries = np.arange(len(ids))
        if assign_cells:
            probe_cells = assign_cells(features)
            order = np.argsort(probe_cells, axis=None, kind="stable")
            self._cells = probe_cells.ravel()[order]
            self._queries = order // probe_cells.shape[1]

    def meet(self, block: pa.StructScalar) -> None:
        ids, labels, cells, features = _unpack_block(block)
        if self._cells is None:
            self.nearest.meet(self._queries, features, ids, labels)
            return
        for cell in np.unique(cells):
            start, end = np.searchsorted(self._cells, [cell, cell + 1])
            if start < end:
                mask = cells == cell
                self.nearest.meet(
                    self._queries[start:end], features[mask], ids[mask], labels[mask]
                )


def _unpack_block(block: pa.StructScalar) -> list[np.ndarray]:
    arrays = [block[name].values.to_numpy() for name in _LIST_COLUMNS]
    return [
        *arrays,
        np.frombuffer(block["features"].as_buffer()).reshape(len(arrays[0]), -1),
    ]
