"""Window functions over groups that may be too large for one task.

Rows are counted and range-partitioned into slices of similar size. The window runs within each
slice, and a summary with one row per group and slice carries its state across slice boundaries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from histolake.functions.columns import ColumnOrName
from histolake.functions.numbers import total
from histolake.operators.frames import (
    broadcast_join_params,
    collect_small,
    materialise,
    materialise_with_count,
)

ROWS_PER_SLICE = 150_000
MAX_SLICES = 50_000


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    **measures: ColumnOrName,
) -> DataFrame:
    """Add a running sum ``<name>`` and a group total ``<name>_total`` for each integer measure.

    ``order_cols`` must order each group without ties. Groups may be of any size, but the number
    of groups must be small.
    """
    sliced_df, is_split = _assign_slices(df, [*group_cols, *order_cols], ROWS_PER_SLICE)
    slice_window = Window.partitionBy(*group_cols, "_slice")
    running_window = slice_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_cols = {}
    for name, measure in measures.items():
        offset = lit(0)
        group_total = F.sum(measure).over(slice_window)
        if is_split:
            offset = col(f"_before_{name}")
            group_total = col(f"_all_{name}")
        new_cols |= {
            name: offset + F.sum(measure).over(running_window),
            f"{name}_total": group_total,
        }
    input_df = _with_offsets(sliced_df, group_cols, measures) if is_split else sliced_df
    return input_df.withColumns(new_cols).select(*df.columns, *new_cols)


def with_lag(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value: Column,
    rows_per_slice: int,
) -> DataFrame:
    """Add a ``previous`` column with the ``value`` of the group's preceding row, if any.

    Supports any number of groups, of any size.
    """
    sliced_df, is_split = _assign_slices(df, [group_col, *order_cols], rows_per_slice)
    input_df = sliced_df.withColumns({"_value": value, "_is_own": lit(True)})
    if is_split:
        # Copy a group's last row in each slice to the start of the group's next slice.
        sort_key = struct(*order_cols)
        last_rows_df = input_df.groupBy(group_col, "_slice").agg(
            F.max(sort_key).alias("_position"),
            max_by("_value", sort_key).alias("_value"),
        )
        next_slice = lead("_slice").over(
            Window.partitionBy(group_col).orderBy("_slice")
        )
        boundary_df = last_rows_df.select(
            group_col, "_position.*", "_value", next_slice.alias("_slice")
        )
        input_df = input_df.unionByName(
            boundary_df.dropna(subset="_slice"), allowMissingColumns=True
        )
    previous = lag("_value").over(
        Window.partitionBy(group_col, "_slice").orderBy(*order_cols)
    )
    return (
        input_df.withColumn("previous", previous)
        .filter("_is_own")
        .select(*df.columns, "previous")
    )


def rank_summary(summary: DataFrame, score: str, name: str, rank_col: str) -> DataFrame:
    """Rank a summary with one row per table column by descending score, with nulls last.

    Ties are broken by ``name``. All rows are collected into one array, which is safe because the
    row count is bounded by the number of columns in the table's schema.
    """
    entry = struct(isnull(score), -col(score), name, struct("*").alias("row"))
    return (
        summary.select(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("place", "entry"))
        .select("entry.row.*", (col("place") + 1).alias(rank_col))
    )


def _assign_slices(
    df: DataFrame, order_cols: Sequence[ColumnOrName], rows: int
) -> tuple[DataFrame, bool]:
    """Return ``df`` materialised with a ``_slice`` column, and whether it has multiple slices."""
    materialised_df, row_count = materialise_with_count(df.withColumn("_slice", lit(0)))
    if row_count <= rows:
        return materialised_df, False
    partitioned_df = materialised_df.repartitionByRange(
        min(math.ceil(row_count / rows), MAX_SLICES), *order_cols
    )
    # Range bounds come from a sample, so materialise to give every consumer the same boundaries.
    return materialise(partitioned_df.withColumn("_slice", spark_partition_id())), True


def _with_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], measures: dict[str, ColumnOrName]
) -> DataFrame:
    """Add each measure's sum over the group's preceding slices, and its group total."""
    slice_keys = [*group_cols, "_slice"]
    slice_rows = collect_small(
        sliced_df.groupBy(*slice_keys).agg(*map(total, measures.values()))
    )
    totals, prefix_sums = {}, {}
    for row in sorted(slice_rows, key=lambda row: row["_slice"]):
        group, slice_sums = row[: len(group_cols)], row[len(slice_keys) :]
        offsets = prefix_sums[row[: len(slice_keys)]] = totals.get(
            group, [0] * len(measures)
        )
        totals[group] = [sum(pair) for pair in zip(offsets, slice_sums)]
    offset_rows = [
        (*key, *offsets, *totals[key[:-1]]) for key, offsets in prefix_sums.items()
    ]
    schema = ", ".join(
        f"_{prefix}_{name} bigint" for prefix in ("before", "all") for name in measures
    )
    return broadcast_join_params(sliced_df, slice_keys, offset_rows, schema)
