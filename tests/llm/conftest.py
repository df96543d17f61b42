from collections.abc import Callable

import pandas as pd
import pytest
from pyspark.sql import functions as F

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    *(
        "spans",
        "entities",
        "row_no",
        "row",
        "shard",
        "node",
        "fingerprint",
        "component_id",
    ),
    *(
        "score",
        "found",
        "notices",
        "best",
        "ids",
        "topic",
        "doc_key",
        "item_key",
        "size",
    ),
    *(
        "host",
        "path",
        "rule",
        "verdict",
        "features",
        "cell",
        "digest",
        "n",
        "last",
        "position",
    ),
)


@pytest.fixture(scope="session")
def cluttered(table: Callable) -> Callable:
    """Like `table`, but add columns whose names collide with the operators' internal columns."""
    extra_columns = dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("extra"))
    return lambda rows, schema: table(rows, schema).withColumns(extra_columns)


@pytest.fixture(scope="session")
def documents(cluttered: Callable) -> Callable:
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: cluttered(rows, "doc_id bigint, text string")


@pytest.fixture(scope="session")
def corpus(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id")
