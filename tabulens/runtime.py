"""Cluster execution utilities: checkpointing, bounded collects and skew-aware joins."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from tabulens.functions.scalars import quoted

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_FEATURES = 3_000
HOT_KEYS = 5_000
MAX_CONCURRENT_JOBS = 12

# Per-row overhead of a broadcast hash table, excluding field data.
_ENTRY_BYTES = 96

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tabulens-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tabulens/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect fitted state to the driver, raising ValueError if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from fitted state via Arrow, so reading it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def repartition_if_small(df: DataFrame, reused: bool = False) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Large scans are returned unchanged. Set `reused` to checkpoint the repartitioned result so
    the shuffle runs only once.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism or df.rdd.getNumPartitions() >= parallelism:
        return df
    repartitioned = df.repartition(parallelism)
    return materialize(repartitioned) if reused else repartitioned


def compute_num_tasks(spark: SparkSession, size: float, per_task: int) -> int:
    """Return the number of tasks for `size` units of work, with at least one task per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / per_task))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Pending actions are cancelled after the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap the action per item, since each thread needs its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            for completed in as_completed(futures):
                completed.result()
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate row size as 8 bytes per field plus the string length of non-numeric fields."""
    non_numeric = (
        quoted(f.name) for f in schema if not isinstance(f.dataType, NumericType)
    )
    length_exprs = (f"zeroifnull(octet_length(string({name})))" for name in non_numeric)
    return F.expr(" + ".join([f"{8 * len(schema)}L", *length_exprs]))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with a few rows per group, computed once and sized to pick a join strategy."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize `df` and, if it is small, collect it so later use triggers no extra jobs."""
        table = materialize(df)
        row_bytes = _estimate_row_bytes(df.schema)
        # Null out rows that exceed the per-row byte budget to keep the collect bounded.
        fits = row_bytes * MAX_BROADCAST_ROWS <= MAX_BROADCAST_BYTES
        masked = (F.when(fits, F.col(quoted(name))).alias(name) for name in df.columns)
        head = (
            table.select(fits.alias("_fits"), *masked)
            .limit(MAX_BROADCAST_ROWS + 1)
            .toArrow()
        )
        if head.num_rows > MAX_BROADCAST_ROWS:
            return cls(table, is_small=False)
        if not head["_fits"].to_numpy().all():
            return cls(
                table, table.agg(F.sum(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES
            )
        return cls(
            df.sparkSession.createDataFrame(head.remove_column(0), df.schema),
            is_small=True,
        )

    @classmethod
    def stored(cls, df: DataFrame, row_bytes: Column | None = None) -> "Lookup":
        """Materialize and size `df` without collecting. Pass `row_bytes` if row width varies."""
        table = materialize(df)
        if row_bytes is None:
            return cls.counted(table, table.count())
        return cls(
            table, (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
        )

    @classmethod
    def counted(cls, table: DataFrame, rows: int) -> "Lookup":
        """Create a lookup from a numeric table, given an upper bound `rows` on its row count."""
        return cls(
            table, rows * (8 * len(table.columns) + _ENTRY_BYTES) <= MAX_BROADCAST_BYTES
        )

    def select(self, *columns: Column | str) -> "Lookup":
        """Project `columns`. The size estimate is reused, so rows must not get much wider."""
        return Lookup(self.table.select(*columns), self.is_small)

    def attach(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the lookup table to `rows` (inner, left or anti), mitigating key skew.

        Small tables are broadcast. For large tables, only the entries for the most frequent keys
        are broadcast, so no key in the shuffle join has more than 1/HOT_KEYS of the rows. Streams
        skip skew handling because their micro-batches are bounded.
        """
        keys = list(on)
        if self.is_small:
            return rows.join(F.broadcast(self.table), keys, how)
        if rows.isStreaming:
            return rows.join(self.table, keys, how)
        top_key_counts = (
            rows.groupBy(*keys).count().orderBy(F.desc("count")).limit(HOT_KEYS)
        )
        hot_keys = F.broadcast(materialize(top_key_counts.select(*keys)))
        hot_entries = F.broadcast(self.table.join(hot_keys, keys, "left_semi"))
        # An inner join with the hot entries already drops other keys, so it needs no pre-filter.
        candidates = rows if how == "inner" else rows.join(hot_keys, keys, "left_semi")
        hot = candidates.join(hot_entries, keys, how)
        return hot.unionByName(
            rows.join(hot_keys, keys, "left_anti").join(self.table, keys, how)
        )
