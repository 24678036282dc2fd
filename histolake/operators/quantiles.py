"""Exact quantiles without sorting, and approximate quantiles in a single pass.

Spark's exact ``percentile`` collects a group's values in one task. Here each pass counts the
values in order-preserving buckets, which are partially aggregated before the shuffle, and finds
the bucket containing the target rank. The next pass subdivides only that bucket. Measurements with
up to four significant digits take one pass, and full-precision doubles take four.

The grouped functions take long-form input: the grouping columns and a finite or null ``value``.
Groups may be of any size, but the number of groups must be small.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    map_from_arrays,
    posexplode,
    signum,
    spark_partition_id,
    when,
)

from histolake.functions.columns import ColumnOrName, as_column, literal_array
from histolake.operators.frames import broadcast_join_params, collect_small
from histolake.operators.long_form import to_long

# Number of significant bits resolved by the first pass and added by each later pass.
BITS_PER_PASS = 15
# KLL sketch size; its rank error stays below 0.0004 with 99% confidence.
SKETCH_SIZE = 8_192
# A group's per-task sketches are merged into at most this many sketches before the final merge.
SKETCH_PARTITIONS = 256
QUARTILES = (25, 50, 75)

# Rounding a larger magnitude to its leading bits could overflow.
_MAX_ROUNDABLE = 2.0**980


@dataclass
class RankedValues:
    """A group's non-null count, null count and values at the requested ranks."""

    n: int
    gaps: int
    values: dict[str, float] = field(default_factory=dict)


def nearest_rank(percent: int, size: ColumnOrName = "n") -> Column:
    """Return the rank ceil(percent * size / 100)."""
    return ceil(as_column(size) * percent / 100)


def get_values_at_ranks(
    long_df: DataFrame, group_cols: Sequence[str], ranks: Mapping[str, Column]
) -> dict[tuple, RankedValues]:
    """Return each group's values at the named ranks, which are 1-based and ascending.

    Each rank is an expression over the group's non-null count ``n`` and null count ``gaps``.
    Groups with no non-null values are omitted.
    """
    group_window = Window.partitionBy(*group_cols)
    target_ranks = map_from_arrays(
        literal_array(ranks, "string"), array(*ranks.values())
    )
    buckets = _find_rank_buckets(
        _count_buckets(long_df, group_cols, _round_to_significant_bits(col("value")))
        .withColumns(
            {
                "n": F.sum("size").over(group_window),
                "gaps": F.sum("nulls").over(group_window),
            }
        )
        .select("*", explode(target_ranks).alias("target", "rank"))
    )

    results = {
        bucket[: len(group_cols)]: RankedValues(bucket.n, bucket.gaps)
        for bucket in buckets
    }
    while buckets:
        unresolved = []
        for bucket in buckets:
            if bucket.place == 1 or bucket.low == bucket.high:
                results[bucket[: len(group_cols)]].values[bucket.target] = bucket.low
            elif bucket.place == bucket.size:
                results[bucket[: len(group_cols)]].values[bucket.target] = bucket.high
            else:
                unresolved.append(
                    (
                        *bucket[: len(group_cols)],
                        bucket.target,
                        bucket.place,
                        bucket.low,
                        bucket.high,
                    )
                )
        buckets = _refine_buckets(long_df, group_cols, unresolved) if unresolved else []
    return results


def get_column_values_at_ranks(
    df: DataFrame, column: str, **ranks: Column
) -> dict[str, float]:
    """Apply ``get_values_at_ranks`` to a whole column; return an empty dict if it has no values."""
    results = get_values_at_ranks(
        to_long(df, [column], "position"), ["position"], ranks
    )
    return results[(0,)].values if results else {}


def compute_percentile(df: DataFrame, column: str, percent: int) -> float | None:
    """Return a column's value at rank ceil(percent * n / 100), or None if it has no values."""
    return get_column_values_at_ranks(df, column, wanted=nearest_rank(percent)).get(
        "wanted"
    )


def compute_interpolated_quartiles(
    long_df: DataFrame, group_cols: Sequence[str]
) -> dict[tuple, tuple[float, ...]]:
    """Return each group's three quartiles, linearly interpolated at position p * (n - 1)."""
    ranks = {}
    for percent in QUARTILES:
        rank = (col("n") - 1) * percent / 100 + 1
        ranks |= {f"below {percent}": floor(rank), f"above {percent}": ceil(rank)}

    def interpolate(ranked: RankedValues, percent: int) -> float:
        lower = ranked.values[f"below {percent}"]
        upper = ranked.values[f"above {percent}"]
        return lower + (upper - lower) * (percent * (ranked.n - 1) % 100 / 100)

    return {
        group: tuple(interpolate(ranked, percent) for percent in QUARTILES)
        for group, ranked in get_values_at_ranks(long_df, group_cols, ranks).items()
    }


def estimate_percentiles(
    long_df: DataFrame, group_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate each group's percentiles in one pass with a KLL sketch.

    Returns (``group_cols``..., percent, n, estimate). Every estimate is one of the group's values,
    or null if there are none.
    """
    partial_sketches_df = (
        long_df.withColumn("share", spark_partition_id() % SKETCH_PARTITIONS)
        .groupBy(*group_cols, "share")
        .agg(
            count("value").alias("n"),
            kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
        )
    )
    sketches_df = partial_sketches_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    fractions = literal_array([percent / 100 for percent in percents], "double")
    estimates = when(col("n") > 0, kll_sketch_get_quantile_double("sketch", fractions))
    return (
        sketches_df.select(*group_cols, "n", estimates.alias("estimates"))
        .select("*", posexplode(literal_array(percents, "int")).alias("at", "percent"))
        .select(*group_cols, "percent", "n", get("estimates", "at").alias("estimate"))
    )


def _round_to_significant_bits(value: Column) -> Column:
    """Round the value to ``BITS_PER_PASS`` significant bits using Veltkamp splitting."""
    scaled = value * (2.0 ** (53 - BITS_PER_PASS) + 1)
    rounded = scaled - (scaled - value)
    return when(F.abs(value) < _MAX_ROUNDABLE, rounded).otherwise(
        signum(value) * _MAX_ROUNDABLE
    )


def _count_buckets(
    long_df: DataFrame, group_cols: Sequence[str], bucket: Column
) -> DataFrame:
    """Compute each bucket's size, min and max, and the count of the group's values ``before`` it.

    The window runs over a group's buckets, whose number is bounded regardless of the row count.
    """
    buckets_df = long_df.groupBy(*group_cols, bucket.alias("bucket")).agg(
        count("value").alias("size"),
        count_if(isnull("value")).alias("nulls"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return buckets_df.withColumn(
        "before", F.sum("size").over(running_window) - col("size")
    )


def _find_rank_buckets(buckets_df: DataFrame) -> list[Row]:
    """Collect the buckets containing their target ``rank``, with the in-bucket rank as ``place``."""
    ranked_df = buckets_df.withColumn("place", col("rank") - col("before"))
    # Sort so that Spark fetches from all partitions at once instead of scanning incrementally.
    return collect_small(
        ranked_df.filter(col("place").between(1, col("size"))).sort("target")
    )


def _refine_buckets(
    long_df: DataFrame, group_cols: Sequence[str], unresolved: Sequence[tuple]
) -> list[Row]:
    value, start, end = map(col, ("value", "start", "end"))
    joined_df = broadcast_join_params(
        long_df,
        group_cols,
        unresolved,
        "target string, rank bigint, start double, end double",
    )
    sub_bucket = floor((value - start) / (end - start) * 2**BITS_PER_PASS)
    in_range_df = joined_df.filter(value.between(start, end))
    return _find_rank_buckets(
        _count_buckets(in_range_df, [*group_cols, "target", "rank"], sub_bucket)
    )
