"""Median imputation and outlier clamping to interquartile range (IQR) bounds."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
)

from histolake.functions.columns import literal
from histolake.functions.numbers import finite_sql
from histolake.operators.frames import create_local_df, with_expressions
from histolake.operators.long_form import to_long
from histolake.operators.quantiles import nearest_rank, get_values_at_ranks
from histolake.operators.schema import floating_columns

# Tukey's rule: the outlier bounds lie this many IQRs outside the quartiles.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class RepairParams:
    """Imputation and clamping parameters for one column. Quartiles are post-imputation."""

    column: str
    present: int = 0
    imputed: int = 0
    median: float | None = None
    q1: float | None = None
    q3: float | None = None

    @property
    def bounds(self) -> tuple[float, float] | tuple[None, None]:
        """The IQR bounds. Both are None if the IQR is 0, to avoid clamping to a constant."""
        return (
            (None, None) if self.q1 == self.q3 else compute_iqr_bounds(self.q1, self.q3)
        )


def compute_iqr_bounds(q1: float, q3: float) -> tuple[float, float]:
    """Return the lower and upper outlier bounds (Tukey's fences)."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def fit_repairs(df: DataFrame, columns: Sequence[str]) -> list[RepairParams]:
    """Compute the exact median and quartiles for all the given columns at once.

    Imputation inserts copies of the median in the middle of the sorted values, so ranks in the
    imputed column map to ranks among the non-missing values. This avoids a second quantile search.
    """
    median_rank = nearest_rank(50)
    missing_count = col("gaps")

    def compute_adjusted_rank(percentile: int) -> Column:
        rank = nearest_rank(percentile, col("n") + missing_count)
        return least(rank, greatest(median_rank, rank - missing_count))

    ranks = {
        "median": median_rank,
        "q1": compute_adjusted_rank(25),
        "q3": compute_adjusted_rank(75),
    }
    stats_by_position = get_values_at_ranks(
        to_long(df, columns, "position"), ["position"], ranks
    )
    repairs = [RepairParams(column) for column in columns]
    for (position,), stats in stats_by_position.items():
        repairs[position] = RepairParams(
            columns[position], stats.n, stats.gaps, **stats.values
        )
    return repairs


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    return with_expressions(
        df, {name: finite_sql(name) for name in floating_columns(df)}
    )


def impute_medians(df: DataFrame, repairs: Sequence[RepairParams]) -> DataFrame:
    """Replace null, NaN and infinite values with the column median."""
    return with_expressions(
        df, {repair.column: _imputed_sql(repair) for repair in repairs}
    )


def impute_and_clamp(df: DataFrame, repairs: Sequence[RepairParams]) -> DataFrame:
    """Impute missing values as in ``impute_medians``, then clamp outliers to the IQR bounds."""

    def build_clamp_sql(repair: RepairParams) -> str:
        # greatest and least skip nulls, so a null bound has no effect.
        lower, upper = map(literal, repair.bounds)
        return f"least(greatest({_imputed_sql(repair)}, {lower}), {upper})"

    return with_expressions(
        df, {repair.column: build_clamp_sql(repair) for repair in repairs}
    )


def count_clamped_values(repairs: Sequence[RepairParams]) -> Column:
    """Return an aggregate expression mapping each column name to its out-of-bounds value count."""

    def build_map_entry_sql(repair: RepairParams) -> str:
        lower, upper = map(literal, repair.bounds)
        value = finite_sql(repair.column)
        return f"{literal(repair.column)}, count_if({value} < {lower} OR {value} > {upper})"

    return expr(f"map({', '.join(map(build_map_entry_sql, repairs))})")


def summarise_repairs(df: DataFrame, repairs: Sequence[RepairParams]) -> DataFrame:
    """Return one row per repaired column: parameters, clamped counts and the mean at each step."""
    params_df = create_local_df(
        df.sparkSession,
        [
            (position, *astuple(repair), *repair.bounds)
            for position, repair in enumerate(repairs)
        ],
        "position int, column_name string, present bigint, imputed bigint, median double,"
        " q1 double, q3 double, lower_bound double, upper_bound double",
    )
    long_df = to_long(df, [repair.column for repair in repairs], "position")
    imputed = coalesce("value", "median")
    # Both broadcast tables have one row per repaired column.
    stats_df = (
        long_df.join(broadcast(params_df), "position")
        .groupBy("position")
        .agg(
            count_if(col("value") < col("lower_bound")).alias("clamped_low"),
            count_if(col("value") > col("upper_bound")).alias("clamped_high"),
            avg("value").alias("mean_present"),
            avg(imputed).alias("mean_filled"),
            avg(least(greatest(imputed, "lower_bound"), "upper_bound")).alias(
                "mean_clamped"
            ),
        )
    )
    report_df = params_df.join(broadcast(stats_df), "position", "left").drop("position")
    return report_df.fillna(0, ["clamped_low", "clamped_high"])


def _imputed_sql(repair: RepairParams) -> str:
    return f"coalesce({finite_sql(repair.column)}, {literal(repair.median)})"
