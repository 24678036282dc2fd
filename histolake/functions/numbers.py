"""Numeric parsing, rounding, binning and handling of missing values (null, NaN or infinite)."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    call_function,
    coalesce,
    floor,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from histolake.functions.columns import ColumnOrName, as_column, quote

# Spark's casts also accept "1d", "0x1p3", "NaN" and tab padding. Restricting the input to these
# characters limits them to conventional number formats.
_DECIMAL_CHARS_PATTERN = r"\A[0-9.eE +-]++\z"
_INTEGER_CHARS_PATTERN = r"\A[0-9 +-]++\z"


def finite(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def finite_sql(column: str) -> str:
    """Return the SQL string equivalent of ``finite``, for use in wide projections."""
    number = f"double({quote(column)})"
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def all_finite(values: ColumnOrName) -> Column:
    """Return whether an array of doubles is free of null, NaN and infinite values."""
    # Spark sorts NaN above infinity. With no match, array_contains is null if any element is null.
    has_nan_or_pos_inf = coalesce(array_max(values) >= math.inf, lit(False))
    has_null_or_neg_inf = coalesce(array_contains(values, -math.inf), lit(True))
    return ~(has_nan_or_pos_inf | has_null_or_neg_inf)


def parse_decimal(text: Column) -> Column:
    """Parse a double, allowing space padding. Return null if invalid and infinity on overflow."""
    return when(text.rlike(_DECIMAL_CHARS_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing space padding. Return null if invalid."""
    return when(text.rlike(_INTEGER_CHARS_PATTERN), text.try_cast("bigint"))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage on a 0-100 scale, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide non-negative integers, rounding half up without floating-point error."""
    scale = 10**decimals
    scaled = numerator.cast("decimal(30, 0)") * (2 * scale) + denominator
    return call_function("div", scaled, when(denominator > 0, 2 * denominator)) / float(
        scale
    )


def equal_width_bin(value: Column, low: float, high: float, bins: int) -> Column:
    """Return the zero-based bin index of a value within bounds. The last bin includes ``high``."""
    bin_index = lit(0) if low == high else floor((value - low) / (high - low) * bins)
    return when(value.isNotNull(), least(bin_index, lit(bins - 1)).cast("int"))


def deterministic_uniform(*keys: ColumnOrName, seed: int) -> Column:
    """Hash the keys and seed to a pseudorandom number in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
