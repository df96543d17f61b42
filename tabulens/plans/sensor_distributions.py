"""Distribution reports comparing cleaned sensor readings for passing and failing units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.arrays import get_name_at, select_elements
from tabulens.functions.scalars import snap_to_zero
from tabulens.operators import density
from tabulens.operators.joint_density import joint_density
from tabulens.operators.quantiles import QUARTILES
from tabulens.operators.scaling import Scaling
from tabulens.operators.selection import melt_array, unpack_array
from tabulens.plans.sensors import CleanedUnits
from tabulens.runtime import materialize, run_concurrently, repartition_if_small
from tabulens.sources.tables import ResultFolder, load_table

PAIR_PLOT_SENSORS = 5


def sensor_distribution_report(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    cleaned_dir: str | None = None,
    by: str = "status",
    sensors: Sequence[str] | None = None,
    pair_sensors: Sequence[str] | None = None,
    joint_sensors: Sequence[str] | None = None,
) -> DataFrame:
    """Compute statistics, box and violin plot data, and density shares per sensor and group.

    Reads the raw exports in `data_dir`, or a cleaning job's output in `cleaned_dir`. Writes
    `distributions` for `sensors` (default: all retained sensors), `pair_cells` and
    `pair_marginals` for `pair_sensors` (default: the first five of `sensors`), and
    `joint_density` for `joint_sensors` (default: the first two of `pair_sensors`).
    """
    output = ResultFolder.of(spark, output_dir, "sensor_distributions")
    units, retained_names = _load_cleaned_units(spark, data_dir, cleaned_dir)
    names = sensors or retained_names
    pair_names = pair_sensors or names[:PAIR_PLOT_SENSORS]
    joint_names = joint_sensors or pair_names[:2]
    if unknown := sorted({*names, *pair_names, *joint_names} - set(retained_names)):
        raise ValueError(
            f"The cleaning kept none of these sensors: {', '.join(unknown)}"
        )

    def select_sensors(subset: Sequence[str]) -> DataFrame:
        return units.select(
            by,
            select_elements("features", map(retained_names.index, subset)).alias(
                "features"
            ),
        )

    def write_plot_data() -> None:
        if len(pair_names) > 1:
            wide_df = materialize(
                unpack_array(select_sensors(pair_names), "features", pair_names)
            )
            output.write(
                "pair_cells", density.pair_plot_bin_counts(wide_df, [by], pair_names)
            )
            output.write(
                "pair_marginals", density.pair_marginals(wide_df, [by], pair_names)
            )
        if len(joint_names) > 1:
            wide_df = materialize(
                unpack_array(select_sensors(joint_names), "features", joint_names)
            )
            output.write("joint_density", joint_density(wide_df, [by], *joint_names))

    def write_distributions() -> DataFrame:
        return output.write(
            "distributions", _compute_distributions(select_sensors(names), by, names)
        )

    return run_concurrently(spark, write_distributions, write_plot_data)[0]


def _load_cleaned_units(
    spark: SparkSession, data_dir: str | None, cleaned_dir: str | None
) -> tuple[DataFrame, list[str]]:
    if cleaned_dir:
        scaling = Scaling.from_table(load_table(spark, cleaned_dir, "scaling"))
        return load_table(spark, cleaned_dir, "cleaned"), scaling.names
    if not data_dir:
        raise ValueError("Name the folder of the exports or that of a cleaned table.")
    cleaned = CleanedUnits.load(spark, data_dir)
    return materialize(cleaned.filled("station")), cleaned.names


def _compute_distributions(
    units: DataFrame, by: str, names: Sequence[str]
) -> DataFrame:
    long_df = melt_array(materialize(repartition_if_small(units)), "features", [by])
    keys = ["feature_no", by]

    def aggregate_curves(
        curves: DataFrame, value_column: str, array_column: str, prefix: str
    ) -> DataFrame:
        return curves.groupBy(*keys).agg(
            F.min_by("x", "point").alias(f"{prefix}_low"),
            F.max_by("x", "point").alias(f"{prefix}_high"),
            F.expr(
                f"sort_array(collect_list(struct(point, {value_column}))).{value_column} AS {array_column}"
            ),
        )

    box_stats, violin_curves, share_curves = run_concurrently(
        units.sparkSession,
        lambda: density.box_stats(long_df, keys, "value", ["mean", "std"]),
        lambda: density.violin_density(long_df, keys, "value"),
        lambda: density.density_share(long_df, [by], "value", within=["feature_no"]),
    )
    columns_to_snap = ("mean", *QUARTILES, "whisker_low", "whisker_high")
    return (
        box_stats.withColumns({name: snap_to_zero(name) for name in columns_to_snap})
        .join(
            aggregate_curves(violin_curves, "density", "violin", "violin"), keys, "left"
        )
        .join(
            aggregate_curves(share_curves, "share", "shares", "share").where(
                "share_high > 0"
            ),
            keys,
            "left",
        )
        .select(get_name_at(names, "feature_no").alias("sensor"), "*")
        .drop("feature_no")
    )
