import os
from collections.abc import Callable, Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from tabulens.runtime import create_local_dataframe
from tabulens.session import build_session
from tests.damage import write_corrupted_copy


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        # Keep even tiny tables in multiple partitions to exercise partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    # The suite runs thousands of tiny jobs, which are fastest with the JVM's C1 compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def damaged_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(data_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[Iterable[Sequence], str], DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def examples(table: Callable) -> Callable:
    """Return a factory that builds model inputs from a feature matrix and labels.

    IDs are non-contiguous: row i has ID 3i + 7.
    """

    def build_examples(matrix, labels) -> DataFrame:
        label_type = "double" if labels.dtype.kind == "f" else "int"
        rows = zip(range(7, 3 * len(labels) + 7, 3), labels.tolist(), matrix.tolist())
        return table(rows, f"row_id bigint, label {label_type}, features array<double>")

    return build_examples
