"""Read and write Parquet tables.

Every write finishes by saving a schema file. It serves as a completion marker and lets readers
restore the column order and partition column types, even for an empty table.
"""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    octet_length,
    sha2,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from histolake.functions.columns import quote
from histolake.operators.schema import deduplicate_column_names
from histolake.sources import storage

# Loads a job's input. Called inside the job, so that load failures appear in its run summary.
Source = Callable[[], DataFrame]

SCHEMA_FILE = "_schema.json"

# Marks a partition column that was URL-encoded to keep folder names ASCII-only.
_URL_ENCODED_METADATA = {"url_encoded": True}
# Folder names are limited to 255 bytes, and escaping can triple a value's length.
_MAX_PARTITION_VALUE_LENGTH = 64
# Holds the original text when a partition value is replaced by its hash.
_PARTITION_TEXT_COLUMN = "_partition_text"


class MissingInput(FileNotFoundError):
    """Raised when a job's input is missing or contains no usable data."""


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``, which may be a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a folder of input tables."""
    return read_table(spark, get_input_path(data_dir, name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet file or folder, without requiring a schema file."""
    if not storage.exists(spark, path):
        raise MissingInput(f"{path} does not exist")
    return spark.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_table`` finished writing the table."""
    return storage.exists(spark, f"{path}/{SCHEMA_FILE}")


def read_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Read the saved schema of a fully written table."""
    return StructType.fromJson(
        json.loads(storage.read_text(spark, f"{path}/{SCHEMA_FILE}"))
    )


def read_complete_table(
    spark: SparkSession, path: str, partition_values: Collection[str] | None = None
) -> DataFrame:
    """Read a table written by this module. A partially written table is treated as missing.

    For tables from ``write_partitioned_by_text``, pass the original text values as
    ``partition_values`` to read only those partitions.
    """
    if not is_complete(spark, path):
        raise MissingInput(f"{path} has not been written")
    schema = read_stored_schema(spark, path)
    df = spark.read.schema(schema).parquet(path)
    for field in schema:
        if field.metadata == _URL_ENCODED_METADATA:
            df = df.withColumn(field.name, url_decode(field.name))
    if df.columns != schema.names:
        df = df.selectExpr(*map(quote, schema.names))
    if partition_col := schema[-1].metadata.get("text_of"):
        if partition_values is not None:
            df = df.filter(
                col(partition_col).isin(
                    [_to_partition_value(lit(value)) for value in partition_values]
                )
            )
        text_col = schema[-1].name
        df = df.withColumn(partition_col, coalesce(text_col, partition_col)).drop(
            text_col
        )
    return df


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer, coalescing driver-local DataFrames to a single file."""
    return (df.coalesce(1) if df.isLocal() else df).write.mode("overwrite")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a table, overwriting any existing data.

    Each task writes its own files for every partition. Repartitioning by the partition columns
    first would cause skew by sending the most frequent class to a single task.
    """
    for name in partition_by:
        if (name, "string") in df.dtypes and not storage.takes_unicode_names(
            df.sparkSession, path
        ):
            df = df.withColumn(name, url_encode(name)).withMetadata(
                name, _URL_ENCODED_METADATA
            )
    writer = create_overwrite_writer(df).option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by))
    storage.write_text(df.sparkSession, f"{path}/{SCHEMA_FILE}", df.schema.json())


def write_partitioned_by_text(df: DataFrame, path: str, partition_col: str) -> None:
    """Write a table with ``write_table``, partitioned by a free-text column of any length.

    Values that can't be used in a folder name are hashed, and the original text is stored in a
    separate column.
    """
    partition_value = _to_partition_value(col(partition_col))
    text_col = deduplicate_column_names([_PARTITION_TEXT_COLUMN], df.columns)[
        _PARTITION_TEXT_COLUMN
    ]
    original_text = nullif(partition_col, partition_value).alias(
        text_col, metadata={"text_of": partition_col}
    )
    write_table(
        df.select("*", original_text).withColumn(partition_col, partition_value),
        path,
        [partition_col],
    )


def _to_partition_value(text: Column) -> Column:
    # Spark reads __HIVE_DEFAULT_PARTITION__ back as null.
    needs_hashing = (
        ~octet_length(text).between(1, _MAX_PARTITION_VALUE_LENGTH)
        | text.contains("\0")
        | (text == "__HIVE_DEFAULT_PARTITION__")
    )
    # A hashed value is longer than any unhashed value, so the two can't collide.
    return when(needs_hashing, concat(lit("sha256-"), sha2(text, 256))).otherwise(text)
