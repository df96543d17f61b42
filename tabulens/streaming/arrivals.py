"""Helpers for reading file streams and running queries with the available-now trigger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabulens.session import temporary_settings
from tabulens.sources.tables import ResultFolder, table_path

FILES_PER_BATCH = 1_000

# Duplicate and late rows can arrive at any time, so state cannot expire. RocksDB keeps it on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `folder`. Bounded micro-batches also limit the cost of key skew."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def create_checkpointed_writer(
    stream: DataFrame, output: ResultFolder, name: str
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to `progress/<name>` in the output folder."""
    return stream.writeStream.option(
        "checkpointLocation", f"{output.path}/progress/{name}"
    )


def create_append_writer(
    stream: DataFrame, output: ResultFolder, name: str
) -> DataStreamWriter:
    """Create a stream writer that appends to a Parquet table with exactly-once semantics."""
    writer = create_checkpointed_writer(stream, output, name).format("parquet")
    return writer.option("path", table_path(output.path, name))


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Start the streaming query and block until all available data is processed."""
    with temporary_settings(spark, _ROCKSDB_STATE_STORE_CONF):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_output(output: ResultFolder, name: str, stream: DataFrame) -> DataFrame:
    """Read a stream's output table with an explicit schema, so it works even when empty."""
    return output.spark.read.schema(stream.schema).parquet(
        table_path(output.path, name)
    )
