"""Minority-class oversampling for binary labels by interpolating between nearest neighbours.

Implements SMOTE (Chawla et al. 2002), Borderline-SMOTE (Han et al. 2005) and ADASYN
(He et al. 2008). Input rows need a unique `row_id`, a `label` of 0 or 1 and scaled `features` with
no missing values. The input is scanned several times, so pass a stored or materialized table.

Each method returns the original and generated rows, distinguished by the `synthetic` flag. `gap`
is a synthetic row's interpolation factor from its `parent_id` to its `neighbour_id`.

Neighbour search is exact by default, at quadratic cost. Setting a target `recall` enables
approximate search, which compares only a small fraction of all pairs. In both cases, disk usage
is linear in the row count.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulens.functions.draws import (
    DEFAULT_SEED,
    random_sort_key,
    uniform,
    uniform_index,
)
from tabulens.operators.neighbours import NeighbourIndex
from tabulens.operators.ordering import row_positions
from tabulens.operators.profile import class_balance
from tabulens.runtime import MAX_BROADCAST_BYTES, Lookup, materialize

NEIGHBOURS = 5
BORDER_NEIGHBOURS = 10
APPROXIMATE_RECALL = 0.9
APPROXIMATE_SUFFIX = "_approx"

# Explode each parent's quota in chunks of this size to spread large quotas across tasks.
_COPIES_PER_PIECE = 10_000
_SYNTHETIC_BYTES_PER_TASK = 256 * 2**20
_ENDPOINT_BYTES_PER_TASK = 32 * 2**20

Oversampler = Callable[[DataFrame], DataFrame]


class OversamplingError(ValueError):
    """Raised when the input does not meet the oversampling method's requirements."""


@dataclass(frozen=True)
class _Minority:
    """The minority class and the number of rows needed to balance it with the majority."""

    rows: DataFrame
    label: int
    size: int
    shortfall: int
    row_bytes: int

    @classmethod
    def of(cls, rows: DataFrame, k: int) -> "_Minority":
        balance = class_balance(rows).first()
        label = int(balance.n_fail <= balance.n_pass)
        size = min(balance.n_pass, balance.n_fail)
        if size <= k:
            raise OversamplingError(
                f"The rare class has {size} rows; at least {k + 1} are needed."
            )
        minority_df = materialize(
            rows.where(f"label = {label}").select("row_id", "label", "features")
        )
        row_bytes = 8 * len(minority_df.first().features) + 64
        return cls(
            minority_df, label, size, abs(balance.n_pass - balance.n_fail), row_bytes
        )

    @property
    def tasks(self) -> int:
        """The number of tasks used to generate the synthetic rows."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(
            parallelism,
            math.ceil(self.shortfall * self.row_bytes / _SYNTHETIC_BYTES_PER_TASK),
        )

    @property
    def starts(self) -> DataFrame:
        """The interpolation start points: `parent_id`, `label` and the features as `start`."""
        return self.rows.selectExpr("row_id AS parent_id", "label", "features AS start")

    def can_broadcast(self, rows: int) -> bool:
        return rows * self.row_bytes <= MAX_BROADCAST_BYTES

    def with_rivals(
        self, full_df: DataFrame, k: int, recall: float | None
    ) -> DataFrame:
        """Add `rivals` to each minority row: the majority-class count among its k neighbours."""
        neighbours_df = NeighbourIndex.build(full_df, k).search(self.rows, recall)
        majority_count = F.expr(
            f"size(filter(neighbours, other -> other.label != {self.label})) AS rivals"
        )
        return materialize(
            self.rows.join(neighbours_df.select("row_id", majority_count), "row_id")
        )


def smote(
    rows: DataFrame,
    k: int = NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Balance the classes using uniformly sampled minority parents. Synthetic ids start at 1."""
    minority = _Minority.of(rows, k)
    neighbours_df = NeighbourIndex.build(minority.rows, k).search(minority.rows, recall)
    return _union_with_originals(
        rows, _sample_until_balanced(minority, neighbours_df, k, seed)
    )


def borderline_smote(
    rows: DataFrame,
    k: int = NEIGHBOURS,
    m: int = BORDER_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Apply `smote` with only `borderline` rows as parents. If there are none, no rows are added.

    A minority row is borderline if at least half, but not all, of its m nearest neighbours belong
    to the majority class.
    """
    minority = _Minority.of(rows, k)
    borderline_df = minority.with_rivals(rows, m, recall).where(
        f"2 * rivals >= {m} AND rivals < {m}"
    )
    neighbours_df = NeighbourIndex.build(minority.rows, k).search(borderline_df, recall)
    flags_df = borderline_df.selectExpr("row_id", "true AS borderline")
    if Lookup.counted(flags_df, borderline_df.count()).is_small:
        flags_df = F.broadcast(flags_df)
    flagged_df = rows.join(flags_df, "row_id", "left")
    oversampled_df = _union_with_originals(
        flagged_df, _sample_until_balanced(minority, neighbours_df, k, seed)
    )
    return oversampled_df.fillna({"borderline": False})


def adasyn(
    rows: DataFrame,
    k: int = NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Oversample each minority row in proportion to the majority count among its k neighbours.

    Quotas are rounded half to even, so class balance is approximate. `copy_no` numbers a parent's
    synthetic rows from 1 and is 0 for original rows. Synthetic row ids are hashes.
    """
    minority = _Minority.of(rows, k)
    candidates_df = minority.with_rivals(rows, k, recall).where("rivals > 0")
    total_weight = candidates_df.agg(F.sum("rivals")).first()[0]
    if not total_weight:
        raise OversamplingError(
            "No row of the rare class has a neighbour of the other class."
        )

    quota = F.rint(F.col("rivals") * float(minority.shortfall) / total_weight).cast(
        "bigint"
    )
    parents_df = candidates_df.withColumn("quota", quota).where("quota > 0")
    neighbours_df = NeighbourIndex.build(minority.rows, k).search(parents_df, recall)
    last_copy = f"least(quota, first_copy + {_COPIES_PER_PIECE - 1})"
    samples_df = (
        minority.starts.join(
            _join_endpoint_features(
                minority, _select_neighbour_ids(neighbours_df), "parent_id", k
            ),
            "parent_id",
        )
        .join(parents_df.selectExpr("row_id AS parent_id", "quota"), "parent_id")
        .withColumn(
            "first_copy", F.expr(f"explode(sequence(1L, quota, {_COPIES_PER_PIECE}L))")
        )
        .repartition(minority.tasks, "parent_id", "first_copy")
        .withColumn("copy_no", F.expr(f"explode(sequence(first_copy, {last_copy}))"))
        .withColumn("row_id", random_sort_key("adasyn", seed, "parent_id", "copy_no"))
        .drop("quota", "first_copy")
    )
    return _union_with_originals(rows, _interpolate(samples_df, seed)).fillna(
        {"copy_no": 0}
    )


def _select_neighbour_ids(neighbours_df: DataFrame) -> DataFrame:
    return neighbours_df.selectExpr(
        "row_id AS parent_id", "neighbours.neighbour_id AS others"
    )


def _join_endpoint_features(
    minority: _Minority, links: DataFrame, key: str, k: int
) -> DataFrame:
    """Collect the ids and features of each key's k `others` into `ends`, partitioned by `key`."""
    # A heavily duplicated or very central row is a neighbour of most rows, so it is a hot join key.
    feature_lookup = Lookup(
        minority.rows.drop("label"), minority.can_broadcast(minority.size)
    )
    pairs_df = materialize(links.select(key, F.explode("others").alias("row_id")))
    num_tasks = math.ceil(
        minority.size * k * minority.row_bytes / _ENDPOINT_BYTES_PER_TASK
    )
    return (
        feature_lookup.attach(pairs_df, ["row_id"])
        .repartition(max(num_tasks, minority.tasks), key)
        .groupBy(key)
        .agg(F.expr("sort_array(collect_list(struct(row_id, features))) AS ends"))
    )


def _sample_until_balanced(
    minority: _Minority, neighbours_df: DataFrame, k: int, seed: int
) -> DataFrame:
    """Generate rows to balance the classes, sampling parents uniformly from `neighbours_df`.

    Parents are numbered before features are joined, so their endpoints are shuffled only once, for
    the join with the samples.
    """
    numbered_df = row_positions(
        _select_neighbour_ids(neighbours_df), ["parent_id"], "parent_no"
    )
    num_parents = numbered_df.count()
    starts_df = minority.starts.join(numbered_df.drop("others"), "parent_id")
    parents_df = starts_df.join(
        _join_endpoint_features(minority, numbered_df, "parent_no", k), "parent_no"
    )
    # If there are too many parents to broadcast, none is sampled often enough to skew the join.
    if minority.can_broadcast(num_parents * (k + 1)):
        parents_df = F.broadcast(materialize(parents_df))
    num_samples = minority.shortfall if num_parents else 0
    new_ids_df = parents_df.sparkSession.range(
        1, 1 + num_samples, numPartitions=minority.tasks
    )
    parent_no = uniform_index(max(num_parents, 1), "parent", seed, "id")
    samples_df = new_ids_df.select(
        F.col("id").alias("row_id"), parent_no.alias("parent_no")
    )
    return _interpolate(
        samples_df.join(parents_df, "parent_no").drop("parent_no"), seed
    )


def _interpolate(samples_df: DataFrame, seed: int) -> DataFrame:
    """Interpolate each sample's features between `start` and a random endpoint from `ends`."""
    endpoint_index = uniform_index(F.size("ends"), "neighbour", seed, "row_id").cast(
        "int"
    )
    random_cols = {
        "other": F.get("ends", endpoint_index),
        "gap": uniform("gap", seed, "row_id"),
    }
    output_cols = {
        "neighbour_id": F.col("other.row_id"),
        "features": F.expr(
            "zip_with(start, other.features, (a, b) -> a + gap * (b - a))"
        ),
    }
    return (
        samples_df.withColumns(random_cols)
        .withColumns(output_cols)
        .drop("start", "ends", "other")
    )


def _union_with_originals(rows: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    return rows.withColumn("synthetic", F.lit(False)).unionByName(
        synthetic_df.withColumn("synthetic", F.lit(True)), allowMissingColumns=True
    )


def as_training_rows(oversampled_df: DataFrame) -> DataFrame:
    """Select the training columns, rehashing ids to keep original and synthetic rows distinct."""
    return oversampled_df.selectExpr(
        "xxhash64(synthetic, row_id) AS row_id", "label", "features"
    )


_EXACT_OVERSAMPLERS = {"smote": smote, "borderline": borderline_smote, "adasyn": adasyn}
OVERSAMPLERS: dict[str, Oversampler] = _EXACT_OVERSAMPLERS | {
    name + APPROXIMATE_SUFFIX: partial(sampler, recall=APPROXIMATE_RECALL)
    for name, sampler in _EXACT_OVERSAMPLERS.items()
}
