"""Aggregation-based deduplication.

Partial aggregation reduces each task's duplicates to one row before the shuffle, so even a skewed
key with a third of all rows sends its reducer only one row per upstream task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    isnull,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from histolake.functions.columns import literal, quote

COPY_COUNT_COLUMN = "_copies"
# Target number of wide rows that a task sorts during deduplication.
ROWS_PER_TASK = 100_000


def copies() -> Column:
    """Return the ``_copies`` aggregate: the number of input rows per deduplicated row."""
    return count("*").alias(COPY_COUNT_COLUMN)


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep the first row per key and append any ``aggregates`` over all of that key's rows.

    Null keys don't match each other, so those rows are kept. The ``order_by`` columns must
    identify a row: rows with equal values in them are treated as duplicates.
    """
    sort_key = struct(*order_by)
    grouped = df.groupBy(
        col(key).alias("_key"), when(isnull(key), sort_key).alias("_own")
    )
    deduplicated_df = grouped.agg(
        min_by(struct("*"), sort_key).alias("_row"), *aggregates
    )
    return deduplicated_df.select("_row.*", "*").drop("_key", "_own", "_row")


def distinct_rows(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Drop exact duplicates and add each row's occurrence count as ``_copies``.

    If rows with the same ``key`` are known to be duplicates, pass it to compare only those columns.
    """
    if not key:
        return df.groupBy(*(expr(quote(name)) for name in df.columns)).agg(copies())
    # Aggregating one struct is far cheaper than the per-column aggregates that dropDuplicates plans.
    deduplicated_df = df.groupBy(*key).agg(first(struct("*")).alias("_row"), copies())
    return deduplicated_df.select("_row.*", COPY_COUNT_COLUMN)


def repartition_for_dedup(
    df: DataFrame, key: Sequence[str], source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition wide rows before deduplication, which sorts all rows in each task.

    Hash-partitions by key, or uses round-robin if a key has too many rows for one task. Keys are
    counted in ``source_df``, the scan that ``df`` derives from, if given, and otherwise in ``df``.
    """
    keys_df = (source_df or df).select(*key)
    num_tasks = math.ceil(keys_df.count() / ROWS_PER_TASK)
    if num_tasks <= 1:
        return df
    num_tasks = max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)
    (max_copies,) = (
        keys_df.groupBy(*key).agg(copies()).select(F.max(COPY_COUNT_COLUMN)).first()
    )
    return (
        df.repartition(num_tasks, *key)
        if max_copies <= ROWS_PER_TASK
        else df.repartition(num_tasks)
    )


def row_digest(dtypes: Mapping[str, str]) -> Column:
    """Return a SHA-256 digest of the columns in ``dtypes``, a mapping of name to type.

    The digest ignores null columns, column order and numeric type width, so it is stable under
    schema evolution.
    """

    def to_canonical_sql(name: str) -> str:
        column = quote(name)
        if dtypes[name] == "binary":
            return f"hex({column})"
        if dtypes[name] in ("float", "double"):
            is_integer = f"abs({column}) < 1E18D AND rint({column}) = {column}"
            return (
                f"if({is_integer}, string(bigint({column})), string(double({column})))"
            )
        return column if "<" in dtypes[name] else f"string({column})"

    struct_fields = ", ".join(
        f"{literal(name)}, {to_canonical_sql(name)}" for name in sorted(dtypes)
    )
    row_json = to_json(
        expr(f"named_struct({struct_fields})"), {"ignoreNullFields": "true"}
    )
    return unhex(sha2(row_json, 256))
