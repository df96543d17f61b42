"""Read and write CSV folders with headers, round-tripping string values unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabulens.functions.scalars import finite, quoted

# CSV files with quoted line breaks are not splittable, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000

# Standard CSV dialect: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Candidate column types from narrowest to widest, and the patterns that match numeric strings.
_INFERRED_TYPES = ("bigint", "double", "string")
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = (
    r"\A[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new CSV folder, with nulls and non-finite numbers as empty fields."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    writer = df.withColumns({name: finite(name) for name in float_columns}).write
    writer.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder with a header, inferring column types from all rows.

    Integer columns become bigint, other numeric columns double, and the rest string.
    Empty fields are read as null.
    """
    # Set lineSep explicitly: auto-detection also normalizes line breaks inside quoted fields.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True)
    raw_df = reader.csv(path, lineSep="\n")
    if raw_df.columns and raw_df.columns[-1].endswith("\r"):
        raw_df = reader.csv(path, lineSep="\r\n")
    types = _infer_types(raw_df)
    return raw_df.select(
        *(
            F.col(quoted(name)).try_cast(types[name]).alias(name)
            for name in raw_df.columns
        )
    )


def _infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each string column in a single scan."""
    rank_exprs = []
    for name in df.columns:
        col = quoted(name)
        rank_exprs.append(
            f"max(CASE WHEN {col} RLIKE r'{_INTEGER_PATTERN}'"
            f" AND try_cast({col} AS bigint) IS NOT NULL THEN 0"
            f" WHEN {col} RLIKE r'{_NUMBER_PATTERN}' THEN 1 WHEN {col} IS NOT NULL THEN 2 END)"
        )
    ranks = df.selectExpr(*rank_exprs).first()
    return {
        name: _INFERRED_TYPES[-1 if r is None else r]
        for name, r in zip(df.columns, ranks)
    }
