"""Encode numeric and categorical columns as a feature array for model input."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.arrays import finite_array
from tabulens.functions.scalars import finite, quoted
from tabulens.operators.profile import value_counts
from tabulens.operators.selection import (
    CATEGORICAL,
    NUMERIC,
    get_columns_by_role,
    require_columns,
)
from tabulens.runtime import MAX_FEATURES, collect_bounded, create_local_dataframe


class Feature(NamedTuple):
    """A numeric column, or the one-hot indicator for a `level` of a categorical column."""

    column: str
    level: str | None = None

    @property
    def name(self) -> str:
        return self.column if self.level is None else f"{self.column}_{self.level}"

    def value(self) -> Column:
        if self.level is None:
            return finite(self.column)
        return F.col(quoted(self.column)).eqNullSafe(self.level).cast("double")


@dataclass(frozen=True)
class Encoding:
    """Ordered features. Missing numbers stay null; null or unseen categories encode as zeros."""

    features: tuple[Feature, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
        drop_first: bool = True,
    ) -> "Encoding":
        """Fit an encoding of the numeric columns followed by one-hot encoded categorical columns.

        Levels are sorted by code point, and `drop_first` omits each column's first level.
        """
        require_columns(df, [*numeric, *categorical])
        features = [Feature(name) for name in numeric]
        if categorical:
            max_levels = MAX_FEATURES - len(numeric)
            level_counts = collect_bounded(
                value_counts(df, categorical), max_levels, "text levels"
            )
            for name in categorical:
                levels = sorted(
                    row.value for row in level_counts if row.column_name == name
                )
                features += [
                    Feature(name, level) for level in levels[int(drop_first) :]
                ]
        return cls(tuple(features))

    @classmethod
    def from_names(cls, df: DataFrame, names: Sequence[str]) -> "Encoding":
        """Parse a model's feature names as numeric columns of `df` or COLUMN_LEVEL indicators."""
        numeric = get_columns_by_role(df, NUMERIC)
        categorical = sorted(
            get_columns_by_role(df, CATEGORICAL), key=len, reverse=True
        )

        def resolve(name: str) -> Feature | None:
            if name in numeric:
                return Feature(name)
            source = next(
                (column for column in categorical if name.startswith(f"{column}_")),
                None,
            )
            return (
                None
                if source is None
                else Feature(source, name.removeprefix(f"{source}_"))
            )

        features = [resolve(name) for name in names]
        missing = [name for name, feature in zip(names, features) if feature is None]
        if missing:
            raise ValueError(
                f"The table lacks the columns of these features: {', '.join(missing)}"
            )
        return cls(tuple(features))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Encoding":
        features_df = table.select("feature_no", "column_name", "level")
        rows = sorted(collect_bounded(features_df, MAX_FEATURES, "features"))
        return cls(tuple(Feature(row.column_name, row.level) for row in rows))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (index, feature.name, *feature)
            for index, feature in enumerate(self.features)
        ]
        schema = "feature_no int, feature string, column_name string, level string"
        return create_local_dataframe(spark, rows, schema)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def array(self) -> Column:
        """Assemble the features into an array column of doubles."""
        if all(feature.level is None for feature in self.features):
            return finite_array(self.names)
        return F.array(*(feature.value() for feature in self.features))
