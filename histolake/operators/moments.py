"""Means, covariances and correlations of many columns in one pass.

One SQL aggregate per column pair would require thousands of aggregates. Instead, each task
reduces its Arrow batches with a few matrix products, and the fixed-size partial results are
tree-aggregated with the update formula of Chan, Golub and LeVeque.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from histolake.operators.blocks import lists_to_matrix, fill_non_finite

# Partial results are merged into at most this many buckets before being collected to the driver.
MERGE_BUCKETS = 64
# If the absolute correlation of two columns exceeds this, one of them is redundant.
REDUNDANCY_THRESHOLD = 0.9
# A ratio of centred to raw sum of squares below this indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-6


class Moments(NamedTuple):
    """Pairwise moment matrices. Entry (i, j) covers rows where columns i and j are both finite."""

    rows: np.ndarray
    """The number of rows where both columns are finite."""
    means: np.ndarray
    """The mean of column i."""
    squares: np.ndarray
    """The sum of squared deviations of column i; exactly 0 if it is constant."""
    products: np.ndarray
    """The sum of the products of both columns' deviations."""


def column_moments(vectors: DataFrame, width: int, zero_fill: bool = False) -> Moments:
    """Compute the pairwise moments of a ``features`` array column.

    Missing values are excluded pairwise, or treated as 0 if ``zero_fill`` is set.
    """

    def deserialise(state: bytes) -> Moments:
        return Moments(*np.frombuffer(state).reshape(4, width, width))

    def merge_all(partials: Iterable[Moments]) -> Moments:
        return reduce(_merge_moments, partials, Moments(*np.zeros((4, width, width))))

    def merge_and_serialise(partials: Iterable[Moments]) -> Iterator[pa.RecordBatch]:
        merged = merge_all(partials)
        if merged.rows.any():
            yield pa.record_batch({"state": [np.stack(merged).tobytes()]})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            lists_to_matrix(batch["features"], width) for batch in batches if len(batch)
        )
        return merge_and_serialise(
            _compute_block_moments(fill_non_finite(x) if zero_fill else x)
            for x in blocks
        )

    def merge_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialise(
            deserialise(state.as_py()) for batch in batches for state in batch["state"]
        )

    states_df = (
        vectors.select("features")
        .mapInArrow(aggregate_partition, "state binary")
        .withColumn("task", spark_partition_id())
        .repartition(col("task") % MERGE_BUCKETS)
        .sortWithinPartitions("task")
        .mapInArrow(merge_states, "state binary")
    )
    return merge_all(deserialise(row.state) for row in states_df.collect())


def correlations(vectors: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of the named ``features``.

    Returns (column_a, column_b, n, correlation, is_redundant). Each pair uses the rows where both
    values are finite; its correlation is null if either column is constant over those rows. A
    highly correlated pair is flagged as redundant only in the row where column_a is the later
    column.
    """
    moments = column_moments(vectors, len(feature_names))
    a, b = np.indices(moments.rows.shape).reshape(2, -1)
    scales = np.sqrt(moments.squares[a, b]) * np.sqrt(moments.squares[b, a])
    is_defined = scales > 0
    products = moments.products[np.minimum(a, b), np.maximum(a, b)]
    pearson = np.where(
        a == b, 1.0, products / np.where(is_defined, scales, np.inf)
    ).clip(-1, 1)
    columns = pa.array(feature_names, pa.string())
    pairs = {
        "column_a": columns.take(a),
        "column_b": columns.take(b),
        "n": moments.rows[a, b].astype(np.int64),
        "correlation": pa.array(pearson, mask=~is_defined),
        "is_redundant": (a > b) & (np.abs(pearson) > REDUNDANCY_THRESHOLD),
    }
    return vectors.sparkSession.createDataFrame(pa.table(pairs))


def _compute_block_moments(block: np.ndarray) -> Moments:
    width = block.shape[1]
    is_finite = np.isfinite(block)
    # Shift each column by one of its own values to keep its sums small, and 0 if it is constant.
    shifts = fill_non_finite(block[is_finite.argmax(axis=0), np.arange(width)])
    shifted = np.where(is_finite, block - shifts, 0.0)
    weights = np.ones((len(block), 1)) if is_finite.all() else is_finite.astype(float)

    def sum_pairwise(values: np.ndarray) -> np.ndarray:
        return np.broadcast_to(values.T @ weights, (width, width))

    counts = sum_pairwise(weights)
    sums = sum_pairwise(shifted)
    raw_squares = sum_pairwise(shifted * shifted)
    shifted_means = sums / np.maximum(counts, 1)
    moments = Moments(
        counts,
        shifts[:, None] + shifted_means,
        raw_squares - sums * shifted_means,
        shifted.T @ shifted - sums * shifted_means.T,
    )
    if not is_finite.all():
        # A shift far from the values in a pair's shared rows loses precision, so recompute such
        # pairs with their own shifts.
        for i, j in np.argwhere(
            moments.squares < _CANCELLATION_THRESHOLD * raw_squares
        ):
            pair = _compute_block_moments(
                block[np.ix_(is_finite[:, i] & is_finite[:, j], [i, j])]
            )
            moments.means[i, j], moments.squares[i, j] = (
                pair.means[0, 1],
                pair.squares[0, 1],
            )
            moments.products[i, j] = moments.products[j, i] = pair.products[0, 1]
    return moments


def _merge_moments(first: Moments, second: Moments) -> Moments:
    counts = first.rows + second.rows
    second_weight = second.rows / np.maximum(counts, 1)
    delta = second.means - first.means
    weighted_delta = first.rows * second_weight * delta
    return Moments(
        counts,
        first.means + second_weight * delta,
        first.squares + second.squares + weighted_delta * delta,
        first.products + second.products + weighted_delta * delta.T,
    )
