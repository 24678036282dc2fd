"""Joins between large tables whose join keys may be skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from histolake.functions.columns import ColumnOrName
from histolake.operators.frames import create_local_df

# A key with more rows than this is split into salt buckets of about this size. The bucket count
# is capped at a number that saturates a large cluster.
ROWS_PER_SHARE = 20_000
MAX_SALT_BUCKETS = 10_000
# Maximum number of keys to salt. Any further key has under 0.01% of the rows and is not salted.
MAX_HOT_KEYS = 10_000
# Maximum number of rows to broadcast, assuming a few short columns per row.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if a narrow table has few enough rows, or else a sort-merge join."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df.hint("merge")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: Sequence[ColumnOrName],
    key_counts: DataFrame,
    rows_per_bucket: int = ROWS_PER_SHARE,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``df`` to a lookup table with few rows per key, salting hot keys.

    A hot key's rows are assigned to salt buckets by a hash of ``spread_by``, and its lookup rows
    are replicated to each bucket. Adaptive query execution can't handle this skew when the join
    follows an aggregation on the same key. ``key_counts`` has the columns (key, row count); it may
    be approximate, because the choice of hot keys never changes the result.
    """
    counts_df = key_counts.toDF(join_key, "rows").filter(
        isnotnull(join_key) & (col("rows") > rows_per_bucket)
    )
    hot_keys = counts_df.sort(desc("rows")).take(MAX_HOT_KEYS)
    # The lookup table grows with the data, so never broadcast it based on a size estimate alone.
    if not hot_keys:
        return df.join(lookup_df.hint("merge"), join_key, how)

    buckets_per_key = [
        (key, min(math.ceil(count / rows_per_bucket), MAX_SALT_BUCKETS))
        for key, count in hot_keys
    ]
    schema = f"{join_key} {dict(df.dtypes)[join_key]}, _shares int"
    hot_keys_df = broadcast(create_local_df(df.sparkSession, buckets_per_key, schema))
    num_buckets = coalesce("_shares", lit(1))
    salted_df = df.join(hot_keys_df, join_key, "left").withColumn(
        "_share", pmod(F.hash(*spread_by), num_buckets)
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        "_share", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [join_key, "_share"], how).drop(
        "_share", "_shares"
    )


def join_key_counts(
    df: DataFrame,
    counts_df: DataFrame,
    num_keys: int,
    join_key: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner-join ``df`` to its own (key, count) table, which has ``num_keys`` rows."""
    if num_keys <= BROADCAST_ROWS:
        return df.join(broadcast(counts_df), join_key)
    return salted_join(df, counts_df, join_key, spread_by, counts_df)
