"""Helpers for referencing columns and building expressions on wide tables.

Each ``Column`` operation is a round trip to the JVM, which adds up to seconds on a wide table.
Expressions repeated for every column are therefore built as SQL strings and parsed in one call.
"""

import math
import numbers
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, expr

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert an exact column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(quote(value)) if isinstance(value, str) else value


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a string, number or None as a SQL literal. Floats keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # The dollar sign is escaped because Spark substitutes ${...} in SQL text.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, numbers.Integral):
        return f"({value})"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal with the given element type."""
    return expr(
        f"cast(array({', '.join(map(literal, values))}) AS array<{element_type}>)"
    )


def vector(columns: Sequence[str]) -> Column:
    """The named numeric columns as one ``array<double>``."""
    elements = ", ".join(f"double({quote(name)})" for name in columns)
    return expr(f"cast(array({elements}) AS array<double>)")


def elements_at(column: str, indices: Iterable[int]) -> Column:
    """Some elements of an ``array<double>``.

    A lambda over the positions would let Catalyst build the whole array anew for each of them.
    """
    elements = ", ".join(f"{quote(column)}[{index}]" for index in indices)
    return expr(f"cast(array({elements}) AS array<double>)")


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row. Use at most once per projection.

    Catalyst inlines a projected expression into every filter and lambda that references it, but
    never inlines through a generator.
    """
    return explode(array(value))
