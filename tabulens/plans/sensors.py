"""Jobs that ingest, clean and profile the raw sensor exports.

If `ingest_dir` is set, jobs skip parsing and read the `units` table `sensor_ingest` wrote there.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.arrays import select_elements
from tabulens.functions.scalars import snap_to_zero
from tabulens.operators import anova, profile
from tabulens.operators.components import PrincipalComponents
from tabulens.operators.correlation import pairwise_correlation
from tabulens.operators.information import most_informative, mutual_information
from tabulens.operators.pruning import PRUNING_RULES, Pruning
from tabulens.operators.quantiles import PERCENTILES
from tabulens.operators.selection import union_by_name, melt_array
from tabulens.runtime import collect_bounded, materialize
from tabulens.sources.datasets import load_sensor_units
from tabulens.sources.sensor_exports import (
    SENSOR_NAMES,
    join_exports,
    build_quarantine_table,
)
from tabulens.sources.tables import ResultFolder, load_table


@dataclass(frozen=True)
class CleanedUnits:
    """Materialized units and the feature pruning fitted on the full dataset."""

    units: DataFrame
    pruning: Pruning

    @classmethod
    def of(cls, units: DataFrame) -> "CleanedUnits":
        return cls(units, Pruning.fit(units, "readings", SENSOR_NAMES))

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, ingest_dir: str | None = None
    ) -> "CleanedUnits":
        """Load units from the raw exports or `ingest_dir` and fit the feature pruning."""
        return cls.of(_load_materialized_units(spark, data_dir, ingest_dir))

    @property
    def names(self) -> list[str]:
        return self.pruning.scaling.names

    @property
    def components(self) -> PrincipalComponents:
        return PrincipalComponents.of(self.pruning.covariance)

    def filled(self, *keep: str) -> DataFrame:
        """Return each unit's retained sensor readings as imputed, unscaled `features`."""
        features = self.pruning.scaling.filled("readings")
        return self.units.select(
            "line_no", "label", "status", features.alias("features"), *keep
        )

    def standardized(self) -> DataFrame:
        """Return the imputed `features`, standardized to zero mean and unit variance."""
        features = self.pruning.scaling.standardized("readings")
        return self.units.select(
            "line_no", "label", "status", features.alias("features")
        )

    def projection(self) -> DataFrame:
        """Project each unit onto the first two principal components, `pc1` and `pc2`."""
        components = self.components
        pc_columns = (
            components.coordinate("features", n).alias(f"pc{n}") for n in (1, 2)
        )
        return self.standardized().select("line_no", *pc_columns, "label", "status")


def _load_materialized_units(
    spark: SparkSession, data_dir: str, ingest_dir: str | None
) -> DataFrame:
    """Load materialized units so jobs that scan them repeatedly do not reparse the exports."""
    units = load_sensor_units(spark, data_dir, ingest_dir)
    return units if ingest_dir else materialize(units.drop("missing_count"))


def _rename_feature_to_sensor(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("feature", "sensor")


def sensor_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and join the exports. Writes typed `units` and rejected lines to `quarantine`.

    Each quarantined line includes its rejection reason.
    """
    output = ResultFolder.of(spark, output_dir, "sensor_ingest")
    exports = [
        load_table(spark, data_dir, name) for name in ("sensor_lines", "label_lines")
    ]
    tables = {
        "units": join_exports(*exports),
        "quarantine": build_quarantine_table(*exports),
    }
    return output.write_all(tables)["units"]


def sensor_describe(
    spark: SparkSession, data_dir: str, ingest_dir: str | None = None
) -> DataFrame:
    """Compute the count, moments and exact percentiles for each raw sensor."""
    units = _load_materialized_units(spark, data_dir, ingest_dir)
    stats = profile.describe_features(units, "readings", SENSOR_NAMES)
    return _rename_feature_to_sensor(
        stats.withColumns({c: snap_to_zero(c) for c in ("mean", *PERCENTILES)})
    )


def cardinality_approx(
    spark: SparkSession, data_dir: str, ingest_dir: str | None = None
) -> DataFrame:
    """Estimate each raw sensor's distinct count. Detection of constant sensors is exact."""
    units = load_sensor_units(spark, data_dir, ingest_dir)
    return _rename_feature_to_sensor(
        profile.feature_cardinality_approx(units, "readings", SENSOR_NAMES)
    )


def sensor_missing_profile(
    spark: SparkSession, data_dir: str, ingest_dir: str | None = None
) -> DataFrame:
    """Rank the raw sensors by missing value count."""
    units = load_sensor_units(spark, data_dir, ingest_dir)
    return _rename_feature_to_sensor(
        profile.missing_profile(units, "readings", SENSOR_NAMES)
    )


def sensor_missing_histogram(
    spark: SparkSession, data_dir: str, ingest_dir: str | None = None
) -> DataFrame:
    """Compute a histogram of missing percentages across sensors that have missing values."""
    histogram = profile.missing_histogram(
        sensor_missing_profile(spark, data_dir, ingest_dir)
    )
    return histogram.withColumnRenamed("n_features", "n_sensors")


def class_balance(
    spark: SparkSession, data_dir: str, ingest_dir: str | None = None
) -> DataFrame:
    """Compute pass/fail counts and the imbalance ratio, per test station and overall."""
    units = load_sensor_units(spark, data_dir, ingest_dir)
    balance = profile.class_balance(units, ["station"], with_total=True)
    scope = F.expr("if(station IS NULL, 'all', 'station') AS scope")
    return balance.select(scope, "*").fillna({"station": "all"})


def sensor_correlation_matrix(
    spark: SparkSession, data_dir: str, ingest_dir: str | None = None
) -> DataFrame:
    """Compute the correlation of each raw sensor pair using pairwise-complete observations."""
    units = load_sensor_units(spark, data_dir, ingest_dir)
    correlations = pairwise_correlation(units, "readings", len(SENSOR_NAMES))
    return correlations.withColumnsRenamed({"a": "sensor_a", "b": "sensor_b"})


def sensor_pruning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ingest_dir: str | None = None,
) -> DataFrame:
    """Report each raw sensor's pruning decision, drop reason and fill value. Writes `funnel`."""
    pruning = CleanedUnits.load(spark, data_dir, ingest_dir).pruning
    ResultFolder.of(spark, output_dir, "sensor_pruning").write(
        "funnel", pruning.funnel(spark)
    )
    return _rename_feature_to_sensor(pruning.audit(spark))


def sensor_clean_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ingest_dir: str | None = None,
) -> DataFrame:
    """Prune sensors and impute missing readings. Writes `cleaned` and `scaling`."""
    output = ResultFolder.of(spark, output_dir, "sensor_clean_features")
    cleaned = CleanedUnits.load(spark, data_dir, ingest_dir)
    tables = {
        "cleaned": cleaned.filled(),
        "scaling": cleaned.pruning.scaling.to_table(spark),
    }
    return output.write_all(tables)["cleaned"]


def sensor_anova_screen(
    spark: SparkSession, data_dir: str, ingest_dir: str | None = None
) -> DataFrame:
    """Run an ANOVA per cleaned sensor to compare the means of passing and failing units."""
    cleaned = CleanedUnits.load(spark, data_dir, ingest_dir)
    long_df = melt_array(cleaned.filled(), "features", keep=["label"])
    moments = anova.group_moments(long_df, ["feature_no", "label"], "value")
    anova_results = anova.anova_from_moments(moments, ["feature_no"])
    report = _rename_feature_to_sensor(
        profile.reindex_by_feature(anova_results, cleaned.names)
    )
    return report.select("sensor", "blocked", "f_stat", "p_value", "significant")


def sensor_collinearity(
    spark: SparkSession, data_dir: str, ingest_dir: str | None = None
) -> DataFrame:
    """Compute the variance inflation factor (VIF) for each cleaned sensor.

    VIF detects multicollinearity that pairwise correlations can miss.
    """
    cleaned = CleanedUnits.load(spark, data_dir, ingest_dir)
    return cleaned.pruning.covariance.variance_inflation(spark, cleaned.names)


def pca_explained_variance(
    spark: SparkSession, data_dir: str, ingest_dir: str | None = None
) -> DataFrame:
    """Return explained variance ratios for the top principal components of the cleaned sensors."""
    return CleanedUnits.load(spark, data_dir, ingest_dir).components.explained_variance(
        spark
    )


def pca_projection(
    spark: SparkSession, data_dir: str, ingest_dir: str | None = None
) -> DataFrame:
    """Return each unit's projection onto the first two principal components, with its label."""
    return CleanedUnits.load(spark, data_dir, ingest_dir).projection()


def top_features_by_information(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ingest_dir: str | None = None,
) -> DataFrame:
    """Select up to 100 cleaned sensors with the highest mutual information with the label.

    Writes all scores to `information`, and the units with only those sensors to `selected`.
    """
    output = ResultFolder.of(spark, output_dir, "top_features")
    cleaned = CleanedUnits.load(spark, data_dir, ingest_dir)
    features_df = cleaned.standardized().withColumnRenamed("line_no", "row_id")
    scores = output.write("information", mutual_information(features_df, cleaned.names))
    top_features = most_informative(scores)
    ranked = collect_bounded(
        top_features.select("rank", "feature_no"), len(SENSOR_NAMES), "sensors"
    )
    selected_features = select_elements(
        "features", (feature_no for _, feature_no in sorted(ranked))
    )
    output.write("selected", cleaned.filled().withColumn("features", selected_features))
    return _rename_feature_to_sensor(top_features).select("sensor", "mi", "rank")


def save_exploration(data_dir: str, output: ResultFolder) -> CleanedUnits:
    """Ingest and clean the exports, then write all tables in the exploration bundle."""
    spark = output.spark
    cleaned = CleanedUnits.of(sensor_ingest(spark, data_dir, output.path))
    output.write_all(
        {
            "missing": _rename_feature_to_sensor(
                profile.missing_profile(cleaned.units, "readings", SENSOR_NAMES)
            ),
            "cleaned": cleaned.filled(),
            "scaling": cleaned.pruning.scaling.to_table(spark),
            "verdicts": _rename_feature_to_sensor(cleaned.pruning.audit(spark)),
            "funnel": cleaned.pruning.funnel(spark),
            "explained_variance": cleaned.components.explained_variance(spark),
            "projection": cleaned.projection(),
        }
    )
    return cleaned


def exploration_summary(bundle: ResultFolder) -> DataFrame:
    """Return a single-row summary of a saved exploration bundle."""
    count_exprs = (
        f"int(count_if(verdict = '{name}')) AS n_{name}"
        for name in (*PRUNING_RULES, "kept")
    )
    metrics = [
        profile.class_balance(bundle.read("cleaned")).selectExpr(
            "n_pass + n_fail AS n_rows", "*"
        ),
        bundle.read("missing").selectExpr(
            "int(count(*)) AS n_sensors",
            "int(count_if(missing_count > 0)) AS n_with_missing",
        ),
        bundle.read("verdicts").selectExpr(*count_exprs),
        bundle.read("explained_variance").selectExpr(
            "max(cumulative_ratio) AS pca_share"
        ),
    ]
    combined = union_by_name(metrics, allow_missing_columns=True)
    return combined.selectExpr(*(f"max({name}) AS {name}" for name in combined.columns))


def sensor_exploration_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sensor exploration bundle and return a single-row summary.

    The bundle contains `units`, `quarantine`, `missing`, `cleaned`, `scaling`, `verdicts`,
    `funnel`, `explained_variance` and `projection`.
    """
    output = ResultFolder.of(spark, output_dir, "sensor_exploration")
    save_exploration(data_dir, output)
    return exploration_summary(output)
