"""CSV extracts for BI tools: a folder of part files, each with a header."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from histolake.functions.columns import quote
from histolake.operators.frames import with_expressions
from histolake.sources.tables import create_overwrite_writer

# Escape quotes by doubling them and preserve whitespace, so that any string round-trips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_extract(df: DataFrame, path: str) -> int:
    """Overwrite an extract, then read it back and return its record count.

    Nested values are serialised as JSON and binary values as Base64.
    """
    nested_exprs = {
        name: f"to_json({quote(name)})" for name, dtype in df.dtypes if "<" in dtype
    }
    binary_exprs = {
        name: f"base64({quote(name)})" for name, dtype in df.dtypes if dtype == "binary"
    }
    flat_df = (
        with_expressions(df, nested_exprs | binary_exprs)
        if nested_exprs or binary_exprs
        else df
    )
    create_overwrite_writer(flat_df).options(**_CSV_OPTIONS).csv(path)
    return _create_csv_reader(df.sparkSession).schema(flat_df.schema).csv(path).count()


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract with all columns as strings."""
    return _create_csv_reader(spark).csv(path)


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, multiLine=True)
