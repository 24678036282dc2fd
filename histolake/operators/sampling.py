"""Deterministic sampling and train/test splits based on a hash of each row's key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from histolake.functions.numbers import deterministic_uniform
from histolake.operators.frames import materialise_with_count

TRAIN, TEST = "train", "test"

_OVERSAMPLING = 4


def assign_split(key_columns: Sequence[str], test_fraction: float, seed: int) -> Column:
    """Assign approximately ``test_fraction`` of the rows to 'test' and the rest to 'train'."""
    return when(
        deterministic_uniform(*key_columns, seed=seed) < test_fraction, TEST
    ).otherwise(TRAIN)


def sample_uniformly(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly ``sample_size`` rows, deduplicated by ``key``, or all if there are fewer.

    Selects the rows with the smallest hash-based random values. An oversampling pre-filter avoids
    shuffling the full table; its fraction increases if deduplication leaves too few candidates.
    """
    random_value = deterministic_uniform(key, seed=seed)
    fraction = _OVERSAMPLING * sample_size / max(df.count(), 1)
    while True:
        candidates_df, row_count = materialise_with_count(
            df.filter(random_value < fraction).dropDuplicates([key])
        )
        if row_count >= sample_size or fraction >= 1:
            return candidates_df.sort(random_value, key).limit(sample_size)
        fraction *= _OVERSAMPLING * sample_size / max(row_count, 1)
