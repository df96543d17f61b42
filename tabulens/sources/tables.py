"""Read and write named Parquet tables in input and result folders."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabulens.runtime import map_concurrently, make_scratch_path


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or folder `<name>.parquet` using its stored schema."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class ResultFolder:
    """A job's output folder, in the layout expected by `load_table`.

    Each write overwrites only the target table, so an interrupted job can safely be rerun.
    """

    spark: SparkSession
    path: str

    @classmethod
    def of(cls, spark: SparkSession, path: str | None, job_name: str) -> "ResultFolder":
        """Return a result folder at `path`, defaulting to a new scratch path."""
        return cls(
            spark, str(path).rstrip("/") if path else make_scratch_path(spark, job_name)
        )

    def subfolder(self, name: str) -> "ResultFolder":
        return ResultFolder(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        return load_table(self.spark, self.path, name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back, so downstream steps don't recompute it."""
        path = table_path(self.path, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        written = map_concurrently(
            self.spark, lambda item: self.write(*item), tables.items()
        )
        return dict(zip(tables, written))
