"""Isolation forest (Liu, Ting and Zhou, 2008), which MLlib does not provide.

Random splits isolate an outlier in fewer steps than a typical point. By design each tree is
trained on a small random sample, so the trees are built in parallel from groups of a few hundred
rows, the model has a fixed size, and scoring is a map over all rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence, when

from histolake.functions.columns import vector
from histolake.functions.numbers import deterministic_uniform
from histolake.operators.blocks import columns_to_matrix, lists_to_matrix
from histolake.operators.components import Points
from histolake.operators.frames import materialise
from histolake.operators.quantiles import compute_percentile

NUM_TREES = 100
ROWS_PER_TREE = 256

_TREE_FIELD_TYPES = {"split_axes": "bigint", "cuts": "double", "path_lengths": "double"}


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest of complete binary trees, stored in heap order with one row per tree.

    A node that terminates early routes all points left, so every traversal has the same depth.
    """

    axes: Sequence[str]
    rows_per_tree: int
    split_axes: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Add an ``isolation_score`` between 0 and 1, where higher means more anomalous."""
        trees = list(zip(self.split_axes, self.cuts, self.path_lengths))
        num_features = len(self.axes)
        height = _tree_height(self.rows_per_tree)
        expected_path_length = average_path_length(self.rows_per_tree)
        if not expected_path_length:
            return df.withColumn("isolation_score", lit(0.5))

        @arrow_udf("double")
        def isolation_score(vectors: pa.Array) -> pa.Array:
            values = lists_to_matrix(vectors, num_features).ravel()
            row_offsets = np.arange(len(vectors)) * num_features
            total_path_length = np.zeros(len(vectors))
            for split_axes, thresholds, path_lengths in trees:
                nodes = np.ones(len(vectors), dtype=np.intp)
                for _ in range(height):
                    nodes = 2 * nodes + (
                        values[row_offsets + split_axes[nodes]] > thresholds[nodes]
                    )
                total_path_length += path_lengths[nodes - 2**height]
            return pa.array(
                np.exp2(-total_path_length / len(trees) / expected_path_length)
            )

        return df.withColumn("isolation_score", isolation_score(vector(self.axes)))


def fit_isolation_forest(
    points: Points, seed: int, num_trees: int = NUM_TREES
) -> IsolationForest:
    """Fit each tree on its own random sample of ``ROWS_PER_TREE`` points, or on all if fewer."""
    axes, row_count = points.axes, max(points.rows, 1)
    sample_size = min(ROWS_PER_TREE, row_count)
    # Downsample a large table to a shared pool with one random draw per row, then oversample
    # the pool so that each tree gets about twice as many candidate rows as it needs.
    pool_size = min(num_trees * sample_size, row_count)
    candidates_df = (
        points.table.filter(
            deterministic_uniform(points.key, seed=seed) < pool_size / row_count
        )
        .select(
            points.key, *axes, explode(sequence(lit(1), lit(num_trees))).alias("tree")
        )
        .select(
            "tree",
            deterministic_uniform(points.key, "tree", seed=seed).alias("draw"),
            *axes,
        )
        .filter(col("draw") < 2 * sample_size / pool_size)
    )

    def fit_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["tree"][0].as_py()
        sample = columns_to_matrix(candidates.sort_by("draw"), axes)[:sample_size]
        fields = _grow_tree(
            sample, _tree_height(sample_size), np.random.default_rng([seed, tree_id])
        )
        return pa.table(
            [[tree_id], *([field] for field in fields)], ["tree", *_TREE_FIELD_TYPES]
        )

    fields_ddl = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _TREE_FIELD_TYPES.items()
    )
    num_partitions = min(
        num_trees, candidates_df.sparkSession.sparkContext.defaultParallelism
    )
    grouped = candidates_df.repartition(num_partitions, "tree").groupBy("tree")
    trees = sorted(
        grouped.applyInArrow(fit_tree, f"tree bigint, {fields_ddl}").collect()
    )
    arrays = {
        name: np.array([tree[name] for tree in trees]) for name in _TREE_FIELD_TYPES
    }
    return IsolationForest(axes, sample_size, **arrays)


def isolation_scores(points: Points, seed: int) -> DataFrame:
    """Fit a forest to the points and materialise them with their ``isolation_score``."""
    return materialise(fit_isolation_forest(points, seed).score(points.table))


def flag_anomalies(points: Points, percentile: int, seed: int) -> DataFrame:
    """Return the points with isolation_score, decision_score and anomaly_label columns.

    The decision score is the exact percentile of all scores minus the row's score. Rows with a
    negative decision score are labelled -1, and all others 1.
    """
    scored_df = isolation_scores(points, seed)
    threshold = lit(compute_percentile(scored_df, "isolation_score", percentile))
    decision = threshold - col("isolation_score")
    return scored_df.withColumns(
        {
            "decision_score": decision,
            "anomaly_label": when(decision < 0, -1).otherwise(1),
        }
    )


def average_path_length(sample_size: int) -> float:
    """Return the mean depth of an unsuccessful search in a binary search tree of this size."""
    if sample_size <= 2:
        return float(sample_size == 2)
    return (
        2 * (math.log(sample_size - 1) + np.euler_gamma)
        - 2 * (sample_size - 1) / sample_size
    )


def _tree_height(sample_size: int) -> int:
    return math.ceil(math.log2(max(sample_size, 2)))


def _grow_tree(
    sample: np.ndarray, height: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    num_leaves = 2**height
    split_axes = np.zeros(num_leaves, dtype=np.int64)
    thresholds = np.full(num_leaves, np.inf)
    path_lengths = np.zeros(num_leaves)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, node_rows = stack.pop()
        can_split = depth < height and len(node_rows) > 1
        varying_axes = (
            np.flatnonzero((node_rows != node_rows[0]).any(axis=0)) if can_split else ()
        )
        if not len(varying_axes):
            leftmost_leaf = (node << (height - depth)) - num_leaves
            path_lengths[leftmost_leaf] = depth + average_path_length(len(node_rows))
            continue
        split_axes[node] = varying_axes[rng.integers(len(varying_axes))]
        values = node_rows[:, split_axes[node]]
        thresholds[node] = rng.uniform(values.min(), values.max())
        stack.append((2 * node, depth + 1, node_rows[values <= thresholds[node]]))
        stack.append((2 * node + 1, depth + 1, node_rows[values > thresholds[node]]))
    return split_axes, thresholds, path_lengths
