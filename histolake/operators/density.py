"""Distribution summaries for charts: density curves, histograms and scatter grids."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    when,
)

from histolake.functions.columns import literal, quote
from histolake.functions.numbers import equal_width_bin, finite
from histolake.operators.frames import broadcast_join_params, collect_small
from histolake.operators.statistics import describe

# The rule-of-thumb bandwidth factor, and the interquartile range of a standard normal.
BANDWIDTH_FACTOR = 1.059
NORMAL_IQR = 1.349
# Values are grouped into bins of 1/32 bandwidth, which changes the density by well under 1%.
BINS_PER_BANDWIDTH = 32
# Beyond nine bandwidths a Gaussian kernel is below 3e-18 of its peak.
KERNEL_RADIUS = 9

_GRID_FIELDS = ("n", "origin", "step", "bandwidth")
_GRID_SCHEMA = "n bigint, origin double, step double, bandwidth double"


def density_curves(
    values_df: DataFrame, by: Sequence[str], num_points: int
) -> DataFrame:
    """Estimate each group's Gaussian kernel density at evenly spaced points from its min to max.

    Takes long-format input and returns (``by``..., point_no, x, bandwidth, density) for every group
    with at least two distinct values. Values are finely binned before any kernel is evaluated.
    """
    non_constant_df = describe(values_df, by).filter(
        col("min_value") < col("max_value")
    )
    grids = [
        (*stats[: len(by)], *_compute_grid_params(stats, num_points))
        for stats in collect_small(non_constant_df)
    ]
    n, origin, step, bandwidth = map(col, _GRID_FIELDS)
    offset = col("offset")
    point_no = col("point_no")

    bins_df = (
        broadcast_join_params(values_df.dropna(subset="value"), by, grids, _GRID_SCHEMA)
        .withColumn("offset", col("value") - origin)
        .groupBy(*by, *_GRID_FIELDS, rint(offset / bandwidth * BINS_PER_BANDWIDTH))
        .agg(avg(offset).alias("offset"), count("*").alias("weight"))
    )
    first_point = greatest(floor((offset - KERNEL_RADIUS * bandwidth) / step), lit(0))
    last_point = least(
        ceil((offset + KERNEL_RADIUS * bandwidth) / step), lit(num_points - 1)
    )
    distance = (point_no * step - offset) / bandwidth
    kernels_df = bins_df.withColumn(
        "point_no", explode(sequence(first_point, last_point))
    ).select(
        *by,
        *_GRID_FIELDS,
        point_no,
        (col("weight") * exp(-distance * distance / 2)).alias("mass"),
    )
    all_points_df = broadcast_join_params(
        non_constant_df.select(*by), by, grids, _GRID_SCHEMA
    ).select(
        *by, *_GRID_FIELDS, explode(sequence(lit(0), lit(num_points - 1))), lit(0.0)
    )
    density = F.sum("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
    curves_df = (
        kernels_df.union(all_points_df)
        .groupBy(*by, *_GRID_FIELDS, point_no)
        .agg(density.alias("density"))
    )
    x = origin + point_no * step
    return curves_df.select(
        *by, point_no.cast("int"), x.alias("x"), bandwidth, "density"
    )


def histogram(
    df: DataFrame,
    value_col: str,
    low: float,
    high: float,
    num_bins: int,
    **conditions: Column,
) -> DataFrame:
    """Count the rows matching each named condition in equal-width bins from ``low`` to ``high``.

    Returns (bin_no, bin_low, bin_high, ``conditions``...), including empty bins.
    """
    binned_df = df.select(
        equal_width_bin(col(value_col), low, high, num_bins).alias("bin_no"),
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    all_bins_df = df.sparkSession.range(num_bins, numPartitions=1).selectExpr(
        "int(id) AS bin_no"
    )
    counts_df = (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy("bin_no")
        .agg(*(count_if(name).alias(name) for name in conditions))
    )

    def get_bin_edge(index: Column) -> Column:
        return when(index == num_bins, high).otherwise(
            low + index * ((high - low) / num_bins)
        )

    bin_no = col("bin_no")
    return counts_df.select(
        bin_no,
        get_bin_edge(bin_no).alias("bin_low"),
        get_bin_edge(bin_no + 1).alias("bin_high"),
        *conditions,
    )


def scatter_grid(
    df: DataFrame,
    label_col: str,
    ranges: Mapping[str, tuple[float, float]],
    num_bins: int,
) -> DataFrame:
    """Compute a binned scatter matrix for a few columns, given their (min, max) ``ranges``.

    Returns (x_column, y_column, ``label_col``, x_bin, y_bin, count) for each non-empty cell.
    """
    binned_df = df.withColumns(
        {
            name: equal_width_bin(finite(name), *bounds, num_bins)
            for name, bounds in ranges.items()
        }
    )
    pair_structs = ", ".join(
        f"struct({literal(x)} AS x_column, {literal(y)} AS y_column,"
        f" {quote(x)} AS x_bin, {quote(y)} AS y_bin)"
        for x, y in combinations(ranges, 2)
    )
    cells_df = binned_df.selectExpr(label_col, f"inline(array({pair_structs}))").dropna(
        subset=["x_bin", "y_bin"]
    )
    return cells_df.groupBy("x_column", "y_column", label_col, "x_bin", "y_bin").count()


def _compute_grid_params(
    stats: Row, num_points: int
) -> tuple[int, float, float, float]:
    stddev = math.sqrt(stats.variance)
    scale = min(stddev, (stats.p75 - stats.p25) / NORMAL_IQR) or stddev
    step = (stats.max_value - stats.min_value) / (num_points - 1)
    return stats.n, stats.min_value, step, BANDWIDTH_FACTOR * scale * stats.n**-0.2
