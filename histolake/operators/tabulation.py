"""Frequency tables and cross tabulations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from histolake.functions.columns import ColumnOrName, literal_array
from histolake.functions.numbers import percent
from histolake.operators.frames import TableTooLarge, collect_small, materialise
from histolake.operators.ordered import with_running_totals

# Maximum number of distinct column values to inline in the query plan, as ``pivot`` does.
MOST_LISTED_COLUMNS = 10_000


def with_percent(counts: DataFrame, count: str, name: str) -> DataFrame:
    """Add each row's percentage (0 to 100) of the ``count`` column's total."""
    materialised_df = materialise(counts)
    return materialised_df.withColumn(
        name, percent(count, materialised_df.select(F.sum(count)).scalar())
    )


def frequencies(
    df: DataFrame, by: ColumnOrName, count: str, percent_col: str
) -> DataFrame:
    """Return the count and percentage of rows in each group."""
    return with_percent(
        df.groupBy(by).agg(F.count("*").alias(count)), count, percent_col
    )


def compute_crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """Count the rows for every combination of the values observed in two non-null string columns.

    Returns (``row``, ``column``, count, row_total, column_total), with 0 for empty cells.
    """
    cells = materialise(df.groupBy(row, column).count())
    column_totals_df = cells.groupBy(column).agg(F.sum("count").alias("column_total"))
    try:
        column_totals = dict(collect_small(column_totals_df, MOST_LISTED_COLUMNS))
        crosstab_df = _crosstab_via_map(cells, row, column, column_totals)
    except TableTooLarge:
        crosstab_df = _crosstab_via_join(cells, row, column, column_totals_df)
    return crosstab_df.select(row, column, "count", "row_total", "column_total").fillna(
        0, "count"
    )


def _crosstab_via_map(
    cells: DataFrame, row: str, column: str, column_totals: dict[str, int]
) -> DataFrame:
    totals_map = map_from_arrays(
        literal_array(column_totals, "string"),
        literal_array(column_totals.values(), "bigint"),
    )
    row_totals_df = cells.groupBy(row).agg(
        F.sum("count").alias("row_total"),
        map_from_entries(collect_list(struct(column, "count"))).alias("cells"),
    )
    exploded_df = row_totals_df.select(
        "*", explode(totals_map).alias(column, "column_total")
    )
    return exploded_df.withColumn("count", try_element_at("cells", column))


def _crosstab_via_join(
    cells: DataFrame, row: str, column: str, column_totals_df: DataFrame
) -> DataFrame:
    """Index the column values and explode each row value over the indices, inlining neither."""
    indexed_df = with_running_totals(column_totals_df, [], [column], number=lit(1))
    row_totals_df = cells.groupBy(row).agg(F.sum("count").alias("row_total"))
    exploded_df = row_totals_df.withColumn(
        "number", explode(sequence(lit(1), lit(column_totals_df.count())))
    )
    return exploded_df.join(indexed_df, "number").join(cells, [row, column], "left")
