"""Unpivot numeric columns to long form: one row per cell, with a finite or null ``value``.

Statistics in long form need only one aggregate, regardless of the number of columns. Source
columns are identified by position, which is twice as fast to group by as a name. Use
``map_positions_to_names`` to restore the column names in the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, isnotnull, posexplode_outer

from histolake.functions.columns import literal_array, vector
from histolake.functions.numbers import finite


def to_long(
    df: DataFrame,
    columns: Sequence[str],
    position_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into rows of (``id_cols``..., ``position_col``, value)."""
    return explode_features(
        df.select(*id_cols, vector(columns).alias("features")), position_col, id_cols
    )


def explode_features(
    df: DataFrame, position_col: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like ``to_long``, for columns already packed into a ``features`` array.

    Exploding an array generates far less code than ``DataFrame.unpivot`` does for a wide table.
    Using ``posexplode_outer`` stops Catalyst from building the array again to check its size.
    """
    long_df = df.select(
        *id_cols, posexplode_outer("features").alias(position_col, "value")
    )
    return long_df.filter(isnotnull(position_col)).withColumn("value", finite("value"))


def map_positions_to_names(
    df: DataFrame, position_col: str, columns: Sequence[str]
) -> DataFrame:
    """Replace the positions in ``position_col`` with the corresponding column names."""
    return df.withColumn(
        position_col, get(literal_array(columns, "string"), position_col)
    )


def pad_positions(
    df: DataFrame, position_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add a row of nulls per position, so grouping by ``position_col`` includes every column."""
    positions_df = df.sparkSession.range(len(columns), numPartitions=1)
    placeholders_df = positions_df.select(col("id").cast("int").alias(position_col))
    return df.unionByName(placeholders_df, allowMissingColumns=True)
