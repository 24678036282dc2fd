"""Read Parquet fragments as one table, handling schema drift and corrupt files.

Spark's ``mergeSchema`` fails when a column's type differs between files, and
``ignoreCorruptFiles`` neither reports skipped files nor discards rows read before the corruption.
Tasks therefore open each fragment with Arrow: the first pass validates the fragments and collects
their schemas, and the second conforms their rows to the merged schema.

A fragment's bytes are usually inline in ``content``. A large fragment has a ``location`` instead,
and its row groups are split across several tasks.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    every,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimeType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from histolake.functions.numbers import total
from histolake.functions.paths import file_name
from histolake.operators.frames import repartition_if_small
from histolake.operators.schema import common_type, deduplicate_column_names
from histolake.sources import storage
from histolake.sources.conversion import (
    cast_to_finite_double,
    cast_to_string,
    cast_to_type,
)

IGNORED = "ignored"
EMPTY = "empty"
CORRUPT = "corrupt"
OK = "ok"
# Arrival time and path of each merged row's source file.
LINEAGE_COLUMNS = ("_arrived_at", "_path")
# JSON object of a row's source values that can't be cast to their target types; usually null.
INVALID_VALUES_COLUMN = "_unfit_values"

# Stored types that are reported by name; all others are reported as 'other'.
_NAMED_TYPES = ("string", "boolean", "int", "bigint", "double")
_COLUMN_METADATA_TYPE = pa.struct(
    {"name": pa.string(), "stored_type": pa.string(), "type_json": pa.string()}
)
_FRAGMENT_METADATA_TYPE = pa.struct(
    {"row_count": pa.int64(), "columns": pa.list_(_COLUMN_METADATA_TYPE)}
)
_ROWS_PER_BATCH = 10_000


class _Fragment(NamedTuple):
    schema: pa.Schema
    rows: int
    pieces: Iterable[pa.Table]


def is_fragment() -> Column:
    """Return whether a file name ends in .parquet and doesn't start with an underscore."""
    return col("path").endswith(".parquet") & ~file_name("path").startswith("_")


def inspect_fragments(files_df: DataFrame) -> DataFrame:
    """Return each file's path, arrived_at, status and size_bytes, plus metadata for valid files.

    The status is 'ignored', 'empty', 'corrupt' or 'ok'. The metadata is ``row_count`` and
    ``columns``, an array of (name, stored_type, type_json).
    """

    @arrow_udf(from_arrow_type(_FRAGMENT_METADATA_TYPE))
    def read_metadata(sources: pa.Array) -> pa.Array:
        type_cache = {}
        return pa.array(
            [
                _get_fragment_metadata(_open_fragment(source), type_cache)
                for source in sources
            ],
            _FRAGMENT_METADATA_TYPE,
        )

    inline_df, splits_df = _plan_file_splits(files_df)
    inspected_df = inline_df.select(
        "path",
        "arrived_at",
        "size_bytes",
        read_metadata(when(is_fragment(), col("source"))),
    )
    if splits_df is not None:
        file_metadata = struct(F.sum("own.row_count"), first("own.columns"))
        inspected_df = inspected_df.union(
            splits_df.withColumn("own", read_metadata("source"))
            .groupBy("path", "arrived_at", "size_bytes")
            .agg(
                when(
                    every(isnotnull("own.row_count")),
                    file_metadata.cast(read_metadata.returnType),
                )
            )
        )
    status = (
        when(~is_fragment(), IGNORED)
        .when(col("size_bytes") == 0, EMPTY)
        .when(isnull("layout.row_count"), CORRUPT)
        .otherwise(OK)
    )
    return inspected_df.toDF("path", "arrived_at", "size_bytes", "layout").select(
        "path", "arrived_at", status.alias("status"), "size_bytes", "layout.*"
    )


def merge_column_types(inspected_df: DataFrame) -> dict[str, DataType]:
    """Return each column's ``common_type`` across the valid fragments, sorted by column name."""
    column_types_df = (
        inspected_df.select(inline("columns")).select("name", "type_json").distinct()
    )
    types_by_column: dict[str, list[DataType]] = {}
    for name, type_json in sorted(column_types_df.collect()):
        field = StructField.fromJson({"name": name, "type": json.loads(type_json)})
        types_by_column.setdefault(name, []).append(field.dataType)
    return {name: common_type(types) for name, types in types_by_column.items()}


def read_fragments(
    files_df: DataFrame,
    inspected_df: DataFrame,
    column_types: Mapping[str, DataType],
    as_numbers: Collection[str],
) -> DataFrame:
    """Read all valid fragments into the given columns, plus ``INVALID_VALUES_COLUMN`` and lineage.

    Columns missing from a fragment are null. Columns in ``as_numbers`` are cast to finite doubles
    or null, regardless of their stored type. In other columns, values that can't be cast
    losslessly become null and are preserved as strings in ``INVALID_VALUES_COLUMN``.
    """
    output_names = deduplicate_column_names(
        column_types, [INVALID_VALUES_COLUMN, *LINEAGE_COLUMNS]
    )
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(
            output_names[name], DoubleType() if name in as_numbers else data_type
        )
    schema.add(INVALID_VALUES_COLUMN, StringType())
    schema.add(LINEAGE_COLUMNS[0], TimestampNTZType()).add(
        LINEAGE_COLUMNS[1], StringType()
    )
    schema = schema.toNullable()
    arrow_schema, as_numbers = to_arrow_schema(schema), set(as_numbers)
    target_types = dict(zip(column_types, arrow_schema.types))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_batch, file_indices in _batch_by_schema(batch["source"]):
                columns = _conform_to_schema(source_batch, target_types, as_numbers)
                lineage = (
                    batch.select(["arrived_at", "path"]).take(file_indices).columns
                )
                yield from pa.table(
                    [*columns, *lineage], schema=arrow_schema
                ).to_batches()

    inline_df, splits_df = _plan_file_splits(
        files_df.where(is_fragment()), inspected_df
    )
    merged_df = inline_df.mapInArrow(read_partition, schema)
    return (
        merged_df
        if splits_df is None
        else merged_df.union(splits_df.mapInArrow(read_partition, schema))
    )


def _plan_file_splits(
    files_df: DataFrame, inspected_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the inline files and the splits of large files (or None), each with a ``source``.

    A split can't detect corruption in other splits of the same file, so ``inspected_df`` is used
    to keep only the valid large files.
    """
    is_large = isnotnull("location") if "location" in files_df.columns else lit(False)
    size = length("content").cast("bigint")
    content = col("content").alias("source")
    inline_df = repartition_if_small(files_df.where(~is_large))
    inline_df = inline_df.select(
        "path", "arrived_at", size.alias("size_bytes"), content
    )
    large_df = files_df.where(is_large).drop("content")
    if "location" not in files_df.columns or not (
        num_splits := large_df.agg(total("shares")).first()[0]
    ):
        return inline_df, None
    if inspected_df is not None:
        large_df = large_df.join(
            inspected_df.where(col("status") == OK), "path", "semi"
        )
    split_index = explode(sequence(lit(0), col("shares") - 1)).alias("share")
    source = struct("location", "share", "shares").alias("source")
    splits_df = large_df.select("*", split_index).repartition(num_splits)
    return inline_df, splits_df.select("path", "arrived_at", "size_bytes", source)


def _open_fragment(source: pa.BinaryScalar | pa.StructScalar) -> _Fragment | None:
    """Open a fragment or split, returning None if it is null or corrupt.

    Validation reads every row, in batches to limit memory use.
    """
    if not source.is_valid:
        return None
    # An unreachable file isn't corrupt: the task must fail and be retried.
    stream, split_index, num_splits = _open_source(source)
    try:
        file = pq.ParquetFile(stream)
        row_groups = range(split_index, file.num_row_groups, num_splits)
        if num_splits == 1 and file.metadata.num_rows <= _ROWS_PER_BATCH:
            table = file.read(use_threads=False)
            return _Fragment(table.schema, len(table), [table])
        row_count = sum(map(len, _iter_row_group_chunks(file, row_groups)))
        return _Fragment(
            file.schema_arrow, row_count, _iter_row_group_chunks(file, row_groups)
        )
    except MemoryError:
        # Running out of memory doesn't indicate corruption either.
        raise
    except (pa.ArrowException, OSError, ValueError):
        return None


def _open_source(
    source: pa.BinaryScalar | pa.StructScalar,
) -> tuple[pa.NativeFile, int, int]:
    if isinstance(source, pa.BinaryScalar):
        return pa.BufferReader(source.as_buffer()), 0, 1
    location, split_index, num_splits = source.as_py().values()
    file_system, path = storage.resolve_arrow_path(location)
    return file_system.open_input_file(path), split_index, num_splits


def _iter_row_group_chunks(
    file: pq.ParquetFile, row_groups: range
) -> Iterator[pa.Table]:
    for row_group in row_groups:
        for batch in file.iter_batches(_ROWS_PER_BATCH, [row_group], use_threads=False):
            yield pa.Table.from_batches([batch])


def _read_valid_chunks(source: pa.BinaryScalar | pa.StructScalar) -> Iterable[pa.Table]:
    if isinstance(source, pa.StructScalar):
        stream, split_index, num_splits = _open_source(source)
        file = pq.ParquetFile(stream)
        return _iter_row_group_chunks(
            file, range(split_index, file.num_row_groups, num_splits)
        )
    fragment = _open_fragment(source)
    return fragment.pieces if fragment and fragment.rows else ()


def _get_fragment_metadata(
    fragment: _Fragment | None, type_cache: dict[pa.DataType, tuple[str, str]]
) -> tuple:
    if fragment is None:
        return None, None
    names = fragment.schema.names
    arrow_types = fragment.schema.types
    type_cache.update(
        {dtype: _describe_type(dtype) for dtype in set(arrow_types) - type_cache.keys()}
    )
    return fragment.rows, [
        (name, *type_cache[dtype]) for name, dtype in zip(names, arrow_types)
    ]


def _describe_type(arrow_type: pa.DataType) -> tuple[str, str]:
    try:
        data_type = from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
    except PySparkException:
        fits_bigint = pa.types.is_integer(arrow_type) and arrow_type.bit_width < 64
        return "other", (LongType() if fits_bigint else StringType()).json()
    if isinstance(data_type, TimeType):
        return "other", StringType().json()
    type_name = data_type.simpleString()
    return type_name if type_name in _NAMED_TYPES else "other", data_type.json()


def _batch_by_schema(sources: pa.Array) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batch rows from valid fragments by schema, yielding each batch with its rows' file indices.

    Spark and Arrow both have per-batch overhead, and most fragments have only a few rows.
    """

    def concat_chunks(
        chunks: list[tuple[int, pa.Table]],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        file_indices, tables = zip(*chunks)
        (batch,) = pa.concat_tables(tables).combine_chunks().to_batches()
        return batch, np.repeat(file_indices, list(map(len, tables)))

    buffers, row_counts = defaultdict(list), Counter()
    for file_index, source in enumerate(sources):
        for chunk in _read_valid_chunks(source):
            schema_key = chunk.schema.remove_metadata().serialize().to_pybytes()
            buffers[schema_key].append((file_index, chunk))
            row_counts[schema_key] += len(chunk)
            if row_counts[schema_key] >= _ROWS_PER_BATCH:
                del row_counts[schema_key]
                yield concat_chunks(buffers.pop(schema_key))
    yield from map(concat_chunks, buffers.values())


def _conform_to_schema(
    batch: pa.RecordBatch,
    target_types: Mapping[str, pa.DataType],
    as_numbers: Collection[str],
) -> Iterator[pa.Array]:
    """Yield each column cast to its target type, followed by a JSON column of invalid values."""
    invalid_values = {}
    for name, target_type in target_types.items():
        positions = batch.schema.get_all_field_indices(name)
        original = (
            batch[positions[0]] if positions else pa.nulls(len(batch), target_type)
        )
        converted = (
            cast_to_finite_double(original)
            if name in as_numbers
            else cast_to_type(original, target_type)
        )
        if name not in as_numbers and converted.null_count > original.null_count:
            invalid_values[name] = pc.if_else(
                converted.is_null(), cast_to_string(original), None
            ).to_pylist()
        yield converted
    json_values = [None] * len(batch)
    for row_index, cells in enumerate(zip(*invalid_values.values())):
        if invalid_cells := {
            name: cell for name, cell in zip(invalid_values, cells) if cell is not None
        }:
            json_values[row_index] = json.dumps(
                invalid_cells, ensure_ascii=False, sort_keys=True
            )
    yield pa.array(json_values, pa.string())
