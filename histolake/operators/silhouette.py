"""Silhouette scores: how much closer rows are to their own group than to the nearest other group.

The exact Euclidean silhouette requires all pairwise distances, so it is estimated from a
fixed-size sample. The squared Euclidean silhouette has a closed form, which is computed exactly
for all rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    try_divide,
    var_pop,
    when,
)

from histolake.functions.columns import literal_array
from histolake.functions.numbers import deterministic_uniform
from histolake.operators.blocks import columns_to_matrix, squared_distances
from histolake.operators.components import Points, squared_distance
from histolake.operators.frames import collect_small

# Minimum expected sample size per group, regardless of the number of groups.
MIN_ROWS_PER_GROUP = 128
# Maximum number of groups for the exact silhouette, which inlines all of them in one expression.
MAX_GROUPS = 200

_ROWS_PER_BATCH = 16


@dataclass(frozen=True)
class Grouping:
    """An assignment of points to groups. Rows whose label isn't in ``sizes`` are excluded."""

    label: Column
    sizes: Mapping[object, int]
    sample_size: int

    @property
    def chances(self) -> list[float]:
        """The sampling fraction for each group."""
        target_size = self.sample_size
        if sum(self.sizes.values()) > self.sample_size:
            target_size = max(self.sample_size / len(self.sizes), MIN_ROWS_PER_GROUP)
        return [target_size / size if size else 0.0 for size in self.sizes.values()]

    def position(self) -> Column:
        """Return the zero-based index of each row's label in ``sizes``, or -1 if not found."""
        return (
            array_position(
                literal_array(self.sizes, "string"), self.label.cast("string")
            )
            - 1
        )


@dataclass(frozen=True)
class SilhouetteScores:
    """Mean silhouette scores per group and over all rows; 0 where undefined."""

    by_group: dict[object, float]
    overall: float


def estimate_mean_silhouettes(
    points: Points, groupings: Sequence[Grouping], seed: int
) -> list[SilhouetteScores]:
    """Estimate Euclidean silhouette scores for several groupings in one pass over the points.

    Uses stratified sampling with the same target size for every group, so small groups are
    estimated as accurately as large ones. The overall score weights groups by their true sizes.
    """
    axes = points.axes

    def compute_group_means(sample: pa.Table) -> pa.Table:
        sorted_sample = sample.sort_by([("group", "ascending"), ("draw", "ascending")])
        groups, sizes = np.unique(sorted_sample["group"].to_numpy(), return_counts=True)
        means = _compute_group_silhouettes(
            columns_to_matrix(sorted_sample, axes), sizes
        )
        grouping = sample["grouping"].slice(0, len(groups))
        return pa.table({"grouping": grouping, "group": groups, "mean": means})

    samples = _draw_stratified_samples(points, groupings, seed).groupBy("grouping")
    estimates_df = samples.applyInArrow(
        compute_group_means, "grouping int, group int, mean double"
    )
    means = {
        (grouping, group): mean for grouping, group, mean in estimates_df.collect()
    }

    results = []
    for grouping_id, grouping in enumerate(groupings):
        by_group = {
            label: means.get((grouping_id, i), 0.0)
            for i, label in enumerate(grouping.sizes)
        }
        weighted_sum = sum(
            by_group[label] * size for label, size in grouping.sizes.items()
        )
        results.append(
            SilhouetteScores(
                by_group, weighted_sum / max(sum(grouping.sizes.values()), 1)
            )
        )
    return results


def with_squared_silhouette(
    df: DataFrame, axes: Sequence[str], label_col: str
) -> DataFrame:
    """Add each row's exact squared Euclidean ``silhouette`` score; 0 where undefined.

    A row's mean squared distance to a group is its squared distance to the group's centroid plus
    the group's variance, so no pairwise distances are needed.
    """
    moments_df = df.groupBy(label_col).agg(
        count("*").alias("size"),
        array(*map(avg, axes)).alias("mean"),
        sum(map(var_pop, axes)).alias("variance"),
    )
    within = between = lit(None).cast("double")
    for label, size, centroid, variance in collect_small(moments_df, MAX_GROUPS):
        distance = squared_distance(axes, centroid) + variance
        is_member = col(label_col).eqNullSafe(label)
        between = least(between, when(~is_member, distance))
        if size > 1:
            within = coalesce(within, when(is_member, distance * (size / (size - 1))))
    score = try_divide(between - within, greatest(between, within))
    return df.withColumn("silhouette", coalesce(score, lit(0.0)))


def _draw_stratified_samples(
    points: Points, groupings: Sequence[Grouping], seed: int
) -> DataFrame:
    random_value = deterministic_uniform(points.key, seed=seed)
    max_fraction = max(
        (fraction for grouping in groupings for fraction in grouping.chances),
        default=0.0,
    )
    groups = array(*(grouping.position().cast("int") for grouping in groupings))
    fractions = array(
        *(literal_array(grouping.chances, "double") for grouping in groupings)
    )
    return (
        points.table.filter(random_value < max_fraction)
        .select(*points.axes, random_value.alias("draw"), groups.alias("groups"))
        .select(
            *points.axes, "draw", posexplode_outer("groups").alias("grouping", "group")
        )
        .filter(col("draw") < get(get(fractions, "grouping"), "group"))
    )


def _compute_group_silhouettes(sample: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the mean silhouette score per group. ``sample`` must be sorted by group."""
    if len(sizes) < 2:
        return np.zeros(len(sizes))
    offsets = np.cumsum(sizes) - sizes
    groups = np.repeat(np.arange(len(sizes)), sizes)
    batches = np.array_split(sample, len(sample) // _ROWS_PER_BATCH + 1)
    distance_sums = np.vstack(
        [
            np.add.reduceat(np.sqrt(squared_distances(batch, sample)), offsets, 1)
            for batch in batches
        ]
    )
    is_member = groups[:, None] == np.arange(len(sizes))
    within = distance_sums[is_member] / np.maximum(sizes[groups] - 1, 1)
    between = np.where(is_member, np.inf, distance_sums / sizes).min(axis=1)
    denominator = np.maximum(within, between)
    is_defined = (sizes[groups] > 1) & (denominator > 0)
    scores = np.divide(
        between - within, denominator, out=np.zeros(len(sample)), where=is_defined
    )
    return np.add.reduceat(scores, offsets) / sizes
