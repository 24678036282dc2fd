"""Parse CSV files with per-file headers using built-in Spark expressions.

Spark's CSV source applies one schema to all files by position, and exposes neither record numbers
nor field counts. Columns vary between deliveries, so this module splits each file into records
and fields with regular expressions and maps them to the expected columns by name.

Dialect: comma-delimited, LF or CRLF line endings, empty lines skipped. A field that starts with a
double quote may contain commas, line breaks and doubled quotes. An unterminated quoted field
extends to the end of the file.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    transform_values,
    trim,
    when,
)

from histolake.functions.columns import evaluate_once, literal_array, quote
from histolake.functions.numbers import all_finite, finite, parse_decimal, parse_integer
from histolake.operators.frames import repartition_if_small

# All quantifiers are possessive, so matching is linear and long fields can't overflow the stack.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]++(?=\r?\n)'
_RECORD_PATTERN = (
    rf"{_UNQUOTED_LINE_PATTERN}|(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?+(.*)'

CORRUPT_RECORD_COLUMNS = (
    "path",
    "record_no",
    "expected_fields",
    "found_fields",
    "corrupt_text",
)
FINDING_TYPES = ("missing", "extra", "not_numeric")


def is_corrupt() -> Column:
    """Return whether a record's field count differs from its file's header."""
    return col("found_fields") != col("expected_fields")


def is_valid_record() -> Column:
    """Return whether a record is a data row with the same field count as the header."""
    return (col("record_no") > 0) & ~is_corrupt()


def split_records(files_df: DataFrame, **per_file_columns: Column) -> DataFrame:
    """Split files into one row per record, with ``fields`` as strings. The header is record 0.

    The result also has path, arrived_at, record_no, expected_fields and found_fields. When the
    field counts differ, ``corrupt_text`` holds the raw record. ``per_file_columns`` adds columns
    that are computed once from each file's ``header``.
    """
    per_file_columns["expected_fields"] = size("header")
    raw_records = posexplode(regexp_extract_all("content", lit(_RECORD_PATTERN), 0))
    records_df = (
        _with_headers(repartition_if_small(files_df))
        .withColumns(per_file_columns)
        .select(
            "path",
            "arrived_at",
            *per_file_columns,
            raw_records.alias("record_no", "record"),
        )
    )
    # A single file can skew a small scan, so repartition the records before the expensive field
    # parsing. One file can't dominate a large scan, because a value is limited to 2 GB.
    return (
        repartition_if_small(records_df, files_df)
        .withColumn("fields", evaluate_once(_parse_csv_fields(col("record"))))
        .withColumns(
            {
                "record_no": col("record_no").cast("bigint"),
                "found_fields": size("fields"),
            }
        )
        .withColumn("corrupt_text", when(is_corrupt(), col("record")))
        .drop("record")
    )


def parse_typed_records(
    files_df: DataFrame, expected_types: Mapping[str, str]
) -> DataFrame:
    """Parse the fields from ``split_records`` into the expected bigint, double and string columns.

    Missing columns, empty cells and unparsable cells become null. ``extra_columns`` maps
    unexpected columns to their values. For duplicate column names, the first occurrence is used.
    For ``extract_schema_findings``, header rows list the ``missing`` and ``extra`` columns, and
    valid records list double columns with invalid values in ``not_numeric``.
    """
    double_cols = [
        name for name, data_type in expected_types.items() if data_type == "double"
    ]
    other_cols = [name for name in expected_types if name not in double_cols]
    extra_cols = array_except("header", literal_array(expected_types, "string"))
    records_df = split_records(
        files_df,
        decimals_at=_get_header_positions(literal_array(double_cols, "string")),
        others_at=_get_header_positions(literal_array(other_cols, "string")),
        extras_at=map_from_arrays(extra_cols, _get_header_positions(extra_cols)),
    )

    def get_field(position: Column) -> Column:
        return get("fields", position)

    def get_non_empty_field(position: Column) -> Column:
        return when(get_field(position) != "", get_field(position))

    def parse_column(name: str) -> Column:
        if name in double_cols:
            return expr(f"numbers[{double_cols.index(name)}] AS {quote(name)}")
        position = col("others_at")[other_cols.index(name)]
        value = (
            parse_integer(get_field(position))
            if expected_types[name] == "bigint"
            else get_non_empty_field(position)
        )
        return value.alias(name)

    def is_non_numeric(_: Column, index: Column) -> Column:
        return col("numbers")[index].isNull() & (
            trim(get_field(col("decimals_at")[index])) != ""
        )

    def is_missing(_: Column, index: Column) -> Column:
        return concat("decimals_at", "others_at")[index] < 0

    is_header = col("record_no") == 0
    has_null_numbers = is_valid_record() & ~all_finite("numbers")
    findings = {
        "missing": when(
            is_header,
            F.filter(literal_array(double_cols + other_cols, "string"), is_missing),
        ),
        "extra": when(is_header, map_keys("extras_at")),
        "not_numeric": when(
            has_null_numbers,
            F.filter(literal_array(double_cols, "string"), is_non_numeric),
        ),
    }
    numbers = transform(
        transform("decimals_at", lambda pos: parse_decimal(get_field(pos))), finite
    )
    return records_df.withColumn("numbers", evaluate_once(numbers)).select(
        "arrived_at",
        *CORRUPT_RECORD_COLUMNS,
        *map(parse_column, expected_types),
        transform_values("extras_at", lambda _, pos: get_non_empty_field(pos)).alias(
            "extra_columns"
        ),
        *(names.alias(finding) for finding, names in findings.items()),
    )


def extract_schema_findings(records_df: DataFrame) -> DataFrame:
    """Aggregate ``parse_typed_records`` findings into (path, column_name, finding, bad_cells)."""
    return (
        records_df.unpivot("path", FINDING_TYPES, "finding", "names")
        .select("path", explode("names").alias("column_name"), "finding")
        .groupBy("path", "column_name", "finding")
        .agg(count_if(col("finding") == "not_numeric").alias("bad_cells"))
    )


def _with_headers(files_df: DataFrame) -> DataFrame:
    """Add a ``header`` array of column names, with spaces replaced by underscores."""
    first_record_df = files_df.withColumn(
        "first", evaluate_once(regexp_extract("content", _RECORD_PATTERN, 0))
    )
    names = _parse_csv_fields(replace("first", lit(" "), lit("_")))
    return first_record_df.withColumn("header", evaluate_once(names))


def _get_header_positions(names: Column) -> Column:
    return transform(names, lambda name: array_position("header", name).cast("int") - 1)


def _parse_csv_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
        )
        unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )
