"""Helpers to materialise intermediate DataFrames and move small tables to and from the driver."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import broadcast, count, equal_null, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from histolake.session import new_scratch_path, ensure_shared_dir

# Maximum number of rows in a table that is collected to the driver or broadcast.
SMALL_TABLE_ROWS = 200_000


class TableTooLarge(ValueError):
    """Raised when a table that must be small, such as a list of column names, exceeds its limit."""


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of column name to SQL expression."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Compute named aggregates while the rows are being written, avoiding a separate pass.

    Don't shuffle afterwards: only the final stage of a job counts a retried task exactly once.
    """
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return df.observe(observation, *metrics), observation


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so it survives executor loss."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialise_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a DataFrame and return it with its row count, observed during the write."""
    observed_df, observation = observe_metrics(df, rows=count("*"))
    return materialise(observed_df), observation.get["rows"]


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet, so downstream reads benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a DataFrame as Parquet and return it with the row count from the file footers."""
    stored_df = stored(df)
    return stored_df, stored_df.count()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors until the context exits. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def repartition_if_small(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before CPU-heavy work.

    An input with more partitions than cores is left unchanged. Partitions are counted in
    ``source_df``, the scan that ``df`` derives from, if given, and otherwise in ``df``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if (source_df or df).rdd.getNumPartitions() > cores
        else df.repartition(cores)
    )


def has_rows(df: DataFrame) -> bool:
    """Return whether ``df`` has any rows. Unlike ``isEmpty``, this doesn't launch a task per partition."""
    return bool(df.select(lit(1)).take(1))


def collect_small(df: DataFrame, most_rows: int = SMALL_TABLE_ROWS) -> list[Row]:
    """Collect all rows, or raise ``TableTooLarge`` above ``most_rows``. Never truncates the result."""
    rows = df.take(most_rows + 1)
    if len(rows) > most_rows:
        raise TableTooLarge(
            f"expected at most {most_rows} rows of ({', '.join(df.columns)})"
        )
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local DataFrame from tuples and a DDL schema. Reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def broadcast_join_params(
    df: DataFrame, on: Sequence[str], rows: Iterable[Sequence], params_schema: str
) -> DataFrame:
    """Inner-join driver-side parameters to ``df``, broadcasting them to avoid a shuffle.

    Each of ``rows`` holds values for the null-safe join keys ``on``, then for ``params_schema``,
    a DDL column list. Assumes that ``collect_small`` has already checked the row count.
    """
    dtypes = dict(df.dtypes)
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(on)}
    schema = ", ".join(
        [
            *(f"{alias} {dtypes[name]}" for name, alias in key_aliases.items()),
            params_schema,
        ]
    )
    params_df = broadcast(create_local_df(df.sparkSession, rows, schema))
    join_conditions = [equal_null(name, alias) for name, alias in key_aliases.items()]
    return df.join(params_df, join_conditions).drop(*key_aliases.values())
