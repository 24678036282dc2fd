"""Missing-value and range profiles. Each takes one pass, regardless of the number of columns."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from histolake.datasets import RangeRule
from histolake.functions.columns import literal, quote
from histolake.functions.numbers import finite, finite_sql
from histolake.operators.frames import collect_small, create_local_df
from histolake.operators.schema import floating_columns


def is_out_of_range(rule: RangeRule) -> Column:
    """Return whether a value violates the range rule. Missing values are never violations."""
    return finite(rule.column).between(rule.low, rule.high).eqNullSafe(False)


def violates_any_rule(rules: Sequence[RangeRule]) -> Column:
    """Return whether a row violates at least one of the rules."""
    return reduce(operator.or_, map(is_out_of_range, rules))


def count_missing_per_row(df: DataFrame, columns: Iterable[str]) -> Column:
    """Count each row's null, NaN and infinite values in the given columns."""
    return expr(
        " + ".join(
            f"int({predicate})"
            for predicate in _build_missing_predicates(df, columns).values()
        )
    )


def count_missing_per_column(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return an aggregate that maps column names to counts of null, NaN and infinite values."""
    counts = (
        f"{literal(name)}, count_if({predicate})"
        for name, predicate in _build_missing_predicates(df, columns).items()
    )
    return expr(f"map({', '.join(counts)})")


def build_range_report(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Return one row per rule with its bounds and missing, checked and out-of-range counts."""

    def build_rule_metrics(rule: RangeRule) -> Column:
        value = finite(rule.column)
        return struct(
            lit(rule.column).alias("column_name"),
            lit(rule.low).alias("low"),
            lit(rule.high).alias("high"),
            count_if(value.isNull()).alias("missing"),
            count(value).alias("checked"),
            count_if(value < rule.low).alias("below"),
            count_if(value > rule.high).alias("above"),
        )

    return (
        df.select(array(*map(build_rule_metrics, rules)).alias("rules"))
        .select(inline("rules"))
        .withColumn("out_of_range", col("below") + col("above"))
    )


def missing_value_ordinals(df: DataFrame) -> Column:
    """Encode a row's missing values as an array of column ordinals, far smaller than the row.

    A null is encoded as its column's 1-based ordinal, and a NaN or infinity as the negated ordinal.
    """
    float_cols = floating_columns(df)

    def build_ordinal_expr(ordinal: int, name: str) -> str:
        is_non_finite = (
            f"abs({quote(name)}) >= double('inf')" if name in float_cols else "false"
        )
        return (
            f"if(isnull({quote(name)}), {ordinal}, if({is_non_finite}, -{ordinal}, 0))"
        )

    ordinals_sql = ", ".join(
        build_ordinal_expr(*column) for column in enumerate(df.columns, start=1)
    )
    return array_remove(expr(f"array({ordinals_sql})"), 0)


def profile_missing_values(missing_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate a ``gaps`` column of ``missing_value_ordinals`` arrays into per-column counts.

    Returns (column_name, ordinal, null_count, non_finite_count, row_count) for each of the source
    table's ``columns``.
    """
    # Append ordinal 0 to every row as a sentinel, so the same aggregation also counts the rows.
    ordinals_df = missing_df.select(explode(array_append("gaps", 0)).alias("mark"))
    counts = dict(collect_small(ordinals_df.groupBy("mark").count()))
    return create_local_df(
        missing_df.sparkSession,
        [
            (
                name,
                ordinal,
                counts.get(ordinal, 0),
                counts.get(-ordinal, 0),
                counts.get(0, 0),
            )
            for ordinal, name in enumerate(columns, start=1)
        ],
        "column_name string, ordinal int, null_count bigint, non_finite_count bigint,"
        " row_count bigint",
    )


def _build_missing_predicates(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    float_cols = floating_columns(df)
    return {
        name: f"isnull({finite_sql(name) if name in float_cols else quote(name)})"
        for name in columns
    }
