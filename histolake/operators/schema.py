"""Schema inspection, enforcement and merging."""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from itertools import compress, count, starmap

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
)

from histolake.functions.columns import quote


def conform_to_schema(
    df: DataFrame, expected_types: Mapping[str, str], keep_others: bool = False
) -> DataFrame:
    """Select and cast the expected columns, optionally followed by any extra columns.

    Missing columns and values that cannot be cast become null.
    """
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}

    def build_select_sql(name: str, data_type: str) -> str:
        if actual_types.get(name.lower()) == data_type:
            return quote(name)
        source = quote(name) if name.lower() in actual_types else "NULL"
        return f"try_cast({source} AS {data_type}) AS {quote(name)}"

    expected_names = {name.lower() for name in expected_types}
    extra_columns = [
        quote(name)
        for name in df.columns
        if keep_others and name.lower() not in expected_names
    ]
    select_exprs = [
        *(build_select_sql(*column) for column in expected_types.items()),
        *extra_columns,
    ]
    return (
        df
        if select_exprs == list(map(quote, df.columns))
        else df.selectExpr(*select_exprs)
    )


def common_type(types: Iterable[DataType]) -> DataType:
    """Return the common type of ``types``, ignoring NullType.

    Mixed integral types widen to bigint, other numeric mixes to double, and any other mix to
    string.
    """
    distinct_types = set(types) - {NullType()}
    if len(distinct_types) == 1:
        return distinct_types.pop()
    if distinct_types and all(
        isinstance(data_type, IntegralType) for data_type in distinct_types
    ):
        return LongType()
    if distinct_types and all(
        isinstance(data_type, NumericType) for data_type in distinct_types
    ):
        return DoubleType()
    return StringType()


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null and widening mismatched types.

    A column falls back to string if casting it to double would lose precision.
    """
    fields_by_name: dict[str, list[tuple[DataFrame, StructField]]] = {}
    for table in tables:
        for field in table.schema:
            fields_by_name.setdefault(field.name.lower(), []).append((table, field))

    def resolve_type(columns: list[tuple[DataFrame, StructField]]) -> str:
        widened_type = common_type(
            field.dataType for _, field in columns
        ).simpleString()
        is_lossy = widened_type == "double" and not all(starmap(_fits_double, columns))
        return "string" if is_lossy else widened_type

    merged_schema = {
        columns[0][1].name: resolve_type(columns) for columns in fields_by_name.values()
    }
    return reduce(
        DataFrame.union, (conform_to_schema(table, merged_schema) for table in tables)
    )


def numeric_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order. Booleans and timestamps aren't numeric."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in without
    ]


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can hold NaN and infinity."""
    return [name for name, data_type in df.dtypes if data_type in ("float", "double")]


def find_column_by_name(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """Return the first candidate that is a column of ``df``, or None."""
    return next((name for name in candidates if name in df.columns), None)


def find_column_by_substring(df: DataFrame, substrings: Sequence[str]) -> str | None:
    """Return the first column whose lower-cased name contains any of the substrings, or None."""
    return next(
        (name for name in df.columns if any(s in name.lower() for s in substrings)),
        None,
    )


def empty_columns(df: DataFrame) -> list[str]:
    """Return the sorted names of the all-null columns, or an empty list if there are no rows.

    A single row rules out most columns, so only those that are null in it are scanned in full.
    """
    null_checks = ", ".join(f"isnull({quote(name)})" for name in df.columns)
    first_row = df.selectExpr(f"array({null_checks}) AS is_null").first()
    candidates = list(compress(df.columns, first_row.is_null)) if first_row else []
    if not candidates:
        return []
    non_null_counts = df.selectExpr(
        *(f"count({quote(name)})" for name in candidates)
    ).first()
    return sorted(
        name
        for name, non_null_count in zip(candidates, non_null_counts)
        if not non_null_count
    )


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str]
) -> dict[str, str]:
    """Map source column names to unique, sanitised names.

    Spark column names are case-insensitive, so a name gets a numeric suffix if it collides with an
    earlier one, is in ``taken`` or is empty. Characters that are unsafe in SQL text become '_'.
    """
    used_names = {"", *(name.lower() for name in taken)}
    name_mapping = {}
    for name in names:
        sanitised = re.sub(r"[$\x00-\x1f]", "_", name)
        candidates = (
            sanitised if suffix == 1 else f"{sanitised}_{suffix}" for suffix in count(1)
        )
        name_mapping[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name_mapping[name].lower())
    return name_mapping


def _fits_double(table: DataFrame, field: StructField) -> bool:
    if not isinstance(field.dataType, LongType | DecimalType):
        return True
    column = quote(field.name)
    data_type = field.dataType.simpleString()
    return table.filter(
        f"NOT try_cast(double({column}) AS {data_type}) <=> {column}"
    ).isEmpty()
