"""Moving from Arrow batches to numpy matrices inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """One row per list of ``width`` doubles, with NaN for null elements."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def columns_to_matrix(
    batch: pa.RecordBatch | pa.Table, columns: Sequence[str]
) -> np.ndarray:
    """The named numeric columns side by side."""
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns]
    )


def fill_non_finite(block: np.ndarray) -> np.ndarray:
    """The block with 0 in place of NaN and the infinities."""
    return np.where(np.isfinite(block), block, 0.0)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The squared Euclidean distances, with a row per point and a column per other."""
    total = np.zeros((len(points), len(others)))
    for own, other in zip(points.T, np.ascontiguousarray(others.T)):
        gaps = np.subtract.outer(own, other)
        total += np.square(gaps, out=gaps)
    return total
