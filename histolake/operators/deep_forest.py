"""Deep random forests, stored in a DataFrame because tree size grows with the row count.

Each tree is trained on a bootstrap sample of all rows. Its large nodes form the top tree and are
split using class histograms aggregated across tasks, in one pass per level for all trees. The rows
of each smaller node are then shuffled to one task, which grows the whole subtree (PLANET; Panda et
al., 2009). Scoring routes rows the same way, so the driver only ever holds the top trees.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from histolake.functions.numbers import deterministic_uniform
from histolake.operators.blocks import lists_to_matrix
from histolake.operators.frames import collect_small, materialise, store_with_count
from histolake.operators.trees import (
    NUM_BINS,
    NODE_DTYPE,
    build_class_histograms,
    sample_features,
    compute_feature_gains,
    grow_subtree,
    is_impure_leaf,
    predict_leaves,
    group_rows_by_leaf,
    split_leaves,
)

# Maximum number of rows in a node whose subtree is grown by a single task.
SUBTREE_ROWS = 100_000
# Binned rows are stored and processed in blocks of about this size.
BLOCK_ROWS = 200_000
# Rows shuffled per task and per wave (a batch of trees), counting each row once per tree.
ROWS_PER_TASK = 2_000_000
WAVE_ROWS = 50_000_000
MIN_TREES_PER_WAVE = 10
# As in MLlib, bin boundaries are the quantiles of a sample.
BOUNDS_SAMPLE_SIZE = 10_000
# Votes are fixed-point integers up to this value, so their sum is order-independent.
_VOTE_SCALE = 2**31


@dataclass(frozen=True)
class TopTree:
    """The top ``nodes`` of a tree and the indices of the leaves that are subtree roots (``buds``)."""

    nodes: np.ndarray
    buds: np.ndarray


@dataclass(frozen=True)
class DeepForest:
    """A trained forest: per-feature bin boundaries, top trees (``trunks``) and a subtree table."""

    bounds: Sequence[np.ndarray]
    trunks: Sequence[TopTree]
    subtrees: DataFrame

    def importances(self) -> np.ndarray:
        """Return each feature's normalised decrease in Gini impurity, averaged over the trees."""
        gains = np.array(
            [
                compute_feature_gains(top_tree.nodes, len(self.bounds))
                for top_tree in self.trunks
            ]
        )
        gains_df = self.subtrees.select(
            "tree", posexplode("gains").alias("feature", "gain")
        )
        totals_df = gains_df.groupBy("tree", "feature").agg(
            F.sum(col("gain").cast("decimal(28, 15)"))
        )
        for tree, feature, gain in collect_small(totals_df, gains.size):
            gains[tree, feature] += float(gain)
        scores = sum(
            (row / row.sum() for row in gains if row.any()), np.zeros(len(self.bounds))
        )
        return scores / (scores.sum() or 1.0)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1, averaged over the leaves that each row reaches."""
        indexed_df, rows = store_with_count(
            df.withColumn("_row", monotonically_increasing_id())
        )
        blocks_df = _store_blocks(indexed_df, rows, self.bounds, col("_row"), lit(0))
        top_trees = self.trunks

        def aggregate_votes(block_table: pa.Table, votes_table: pa.Table) -> pa.Table:
            ((_, keys, bins, _),) = _decode_blocks(block_table.to_batches())
            all_indices = np.arange(len(keys))
            vote_sums, vote_counts = np.zeros((2, len(keys)), np.int64)
            for top_tree in top_trees:
                terminal_leaves = np.setdiff1d(
                    np.flatnonzero(top_tree.nodes["left"] == 0), top_tree.buds
                )
                votes = _compute_votes(top_tree.nodes)
                for node, indices in group_rows_by_leaf(
                    top_tree.nodes, terminal_leaves, bins, all_indices
                ):
                    vote_sums[indices] += votes[node]
                    vote_counts[indices] += 1
            for record in _batches_to_records(votes_table.to_batches()):
                indices = _decompress_array(record["steps"], np.int32).cumsum()
                vote_sums[indices] += _decompress_array(record["votes"], np.uint32)
                vote_counts[indices] += 1
            probabilities = vote_sums / np.maximum(vote_counts * _VOTE_SCALE, 1)
            return pa.table({"_row": keys, "probability": probabilities})

        votes_df = _run_in_waves(
            len(top_trees), rows, lambda wave: self._ballots(blocks_df, rows, wave)
        )
        num_tasks = _num_tasks(blocks_df, rows / BLOCK_ROWS)
        block_groups, vote_groups = (
            frame.repartition(num_tasks, "block").groupBy("block")
            for frame in (blocks_df, votes_df)
        )
        scores_df = block_groups.cogroup(vote_groups).applyInArrow(
            aggregate_votes, "_row bigint, probability double"
        )
        return indexed_df.join(scores_df, "_row").drop("_row")

    def _ballots(self, blocks_df: DataFrame, rows: int, wave: range) -> DataFrame:
        """Return a wave's subtree ``votes`` per block, with delta-encoded row indices in ``steps``."""
        top_trees = {tree: self.trunks[tree] for tree in wave}

        def route_to_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, keys, bins, _ in _decode_blocks(batches):
                all_indices = np.arange(len(keys))
                for tree, top_tree in top_trees.items():
                    yield from _records_to_batches(
                        {
                            "tree": tree,
                            "node": node,
                            "block": block_id,
                            "steps": _compress_array(
                                np.diff(indices, prepend=0).astype(np.int32)
                            ),
                            "bins": _compress_array(bins.take(indices, axis=1)),
                        }
                        for node, indices in group_rows_by_leaf(
                            top_tree.nodes, top_tree.buds, bins, all_indices
                        )
                    )

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, records in groupby(
                _batches_to_records(batches),
                lambda record: (record["tree"], record["node"]),
            ):
                # The subtree record sorts first. A tree that sampled no rows has none and is skipped.
                if subtree := next(records)["nodes"]:
                    yield from _predict_subtree(
                        _decompress_array(subtree, NODE_DTYPE), records
                    )

        schema = "tree bigint, node bigint, block bigint, steps binary, bins binary"
        subtrees_df = self.subtrees.filter(col("tree").between(wave[0], wave[-1])).drop(
            "gains"
        )
        return (
            blocks_df.mapInArrow(route_to_subtrees, schema)
            .unionByName(subtrees_df, allowMissingColumns=True)
            .repartition(
                _num_tasks(blocks_df, rows * len(wave) / ROWS_PER_TASK), "tree", "node"
            )
            .sortWithinPartitions("tree", "node", isnull("nodes"))
            .mapInArrow(predict_partition, "block bigint, steps binary, votes binary")
        )


def train_deep_forest(
    examples: DataFrame,
    rows: int,
    width: int,
    key: Sequence[str],
    trees: int,
    seed: int,
    max_depth: int,
) -> DeepForest:
    """Fit a forest to ``rows`` examples with a ``label`` and ``width`` finite ``features``.

    Sampling depends only on each row's ``key`` and features, and all sums are over integers, so
    the same rows produce the same forest regardless of partitioning or order.
    """
    is_sampled = (
        deterministic_uniform("features", *key, seed=seed) < BOUNDS_SAMPLE_SIZE / rows
    )
    sample = examples.filter(is_sampled).groupBy("features").count().toArrow()
    values = lists_to_matrix(sample["features"].combine_chunks(), width)
    bounds = [
        _compute_bin_bounds(column, sample["count"].to_numpy()) for column in values.T
    ]
    row_hash = xxhash64(lit(seed), *key, "features")
    blocks_df = _store_blocks(examples, rows, bounds, row_hash, col("label"))
    seeds = np.random.default_rng(seed % 2**64).integers(2**63, size=trees).tolist()
    top_trees = _grow_top_trees(blocks_df, rows, width, seeds, max_depth)
    subtrees_df = _run_in_waves(
        trees,
        rows,
        lambda wave: _grow_subtrees(blocks_df, rows, top_trees, seeds, max_depth, wave),
    )
    return DeepForest(bounds, top_trees, subtrees_df)


def _grow_top_trees(
    blocks_df: DataFrame, rows: int, width: int, seeds: Sequence[int], max_depth: int
) -> list[TopTree]:
    def is_large(nodes: np.ndarray) -> np.ndarray:
        return nodes["classes"].sum(axis=1) > SUBTREE_ROWS

    # Assume the root contains both classes until its class counts are computed.
    root = np.zeros(1, NODE_DTYPE)
    root["classes"] = rows / 2
    nodes_by_tree = dict.fromkeys(range(len(seeds)), root)
    for depth in range(max_depth):
        level = {}
        for tree, nodes in nodes_by_tree.items():
            should_split = (
                is_impure_leaf(nodes) & is_large(nodes) & (nodes["depth"] == depth)
            )
            if should_split.any():
                candidate_features = sample_features(
                    should_split.sum(), width, [seeds[tree], 0, depth]
                )
                level[tree] = nodes, np.flatnonzero(should_split), candidate_features
        if not level:
            break
        nodes_by_tree |= _split_level(blocks_df, seeds, level)
    return [
        TopTree(
            top,
            np.flatnonzero(
                is_impure_leaf(top) & ~is_large(top) & (top["depth"] < max_depth)
            ),
        )
        for top in nodes_by_tree.values()
    ]


def _split_level(
    blocks_df: DataFrame, seeds: Sequence[int], level: dict[int, tuple]
) -> dict[int, np.ndarray]:
    """Grow trees by one level in one pass, given each as (nodes, leaves to split, candidate features)."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, keys, bins, labels in _decode_blocks(batches):
            for tree, (nodes, leaves, candidate_features) in level.items():
                weights = _bootstrap_weights(keys, seeds[tree])
                records = []
                for node, indices in group_rows_by_leaf(
                    nodes, leaves, bins, np.flatnonzero(weights > 0)
                ):
                    slot = int(leaves.searchsorted(node))
                    counts = build_class_histograms(
                        bins, labels, weights, indices, 0, candidate_features[[slot]]
                    )
                    records.append(
                        {"tree": tree, "slot": slot, "counts": _compress_array(counts)}
                    )
                yield from _records_to_batches(records)

    def merge_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, records in groupby(
            _batches_to_records(batches), lambda record: record["tree"]
        ):
            nodes, leaves, candidate_features = level[tree]
            counts = np.zeros((candidate_features.shape[1], 2, len(leaves), NUM_BINS))
            for record in records:
                counts[:, :, record["slot"]] += _decompress_array(
                    record["counts"], float
                ).reshape(-1, 2, NUM_BINS)
            nodes = split_leaves(nodes, leaves, candidate_features, counts)
            yield from _records_to_batches(
                [{"tree": tree, "nodes": _compress_array(nodes)}]
            )

    updated_trees_df = (
        blocks_df.mapInArrow(
            compute_histograms, "tree bigint, slot bigint, counts binary"
        )
        .repartition("tree")
        .sortWithinPartitions("tree")
        .mapInArrow(merge_and_split, "tree bigint, nodes binary")
    )
    return {
        tree: _decompress_array(nodes, NODE_DTYPE)
        for tree, nodes in updated_trees_df.collect()
    }


def _grow_subtrees(
    blocks_df: DataFrame,
    rows: int,
    top_trees: Sequence[TopTree],
    seeds: Sequence[int],
    max_depth: int,
    wave: range,
) -> DataFrame:
    """Train a wave's subtrees, returning one row each with its ``nodes`` and per-feature ``gains``."""

    def route_to_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, keys, bins, labels in _decode_blocks(batches):
            matrix = np.vstack([bins, labels, np.empty_like(labels)])
            for tree in wave:
                matrix[-1] = _bootstrap_weights(keys, seeds[tree])
                top_tree, sampled_indices = top_trees[tree], np.flatnonzero(
                    matrix[-1] > 0
                )
                yield from _records_to_batches(
                    {
                        "tree": tree,
                        "node": node,
                        "size": len(indices),
                        "cells": _compress_array(matrix.take(indices, axis=1)),
                    }
                    for node, indices in group_rows_by_leaf(
                        top_tree.nodes, top_tree.buds, bins, sampled_indices
                    )
                )

    def train_subtree(key: tuple, group: pa.Table) -> pa.Table:
        tree, node = (scalar.as_py() for scalar in key)
        records = _batches_to_records(group.to_batches())
        matrix = np.hstack(
            [
                _decompress_array(record["cells"]).reshape(-1, record["size"])
                for record in records
            ]
        )
        bins, (labels, weights) = matrix[:-2], matrix[-2:]
        remaining_depth = max_depth - int(top_trees[tree].nodes["depth"][node])
        nodes = grow_subtree(
            bins, labels, weights, remaining_depth, [seeds[tree], node + 1]
        )
        gains = compute_feature_gains(nodes, len(bins))
        return pa.table(
            {
                "tree": [tree],
                "node": [node],
                "nodes": [_compress_array(nodes)],
                "gains": [gains],
            }
        )

    return (
        blocks_df.mapInArrow(
            route_to_subtrees, "tree bigint, node bigint, size bigint, cells binary"
        )
        .repartition(
            _num_tasks(blocks_df, rows * len(wave) / ROWS_PER_TASK), "tree", "node"
        )
        .groupBy("tree", "node")
        .applyInArrow(
            train_subtree, "tree bigint, node bigint, nodes binary, gains array<double>"
        )
    )


def _predict_subtree(
    nodes: np.ndarray, records: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    """Yield a subtree's votes for the rows routed to it, scoring about ``BLOCK_ROWS`` at a time."""
    votes = _compute_votes(nodes)
    while True:
        chunk, bins, offsets = [], [], [0]
        for record in records:
            size = len(_decompress_array(record["steps"], np.int32))
            chunk.append(record)
            bins.append(_decompress_array(record["bins"]).reshape(-1, size))
            offsets.append(offsets[-1] + size)
            if offsets[-1] >= BLOCK_ROWS:
                break
        if not chunk:
            return
        votes_by_record = np.split(
            votes.take(predict_leaves(nodes, np.hstack(bins))), offsets[1:-1]
        )
        yield from _records_to_batches(
            {
                "block": record["block"],
                "steps": record["steps"],
                "votes": _compress_array(record_votes),
            }
            for record, record_votes in zip(chunk, votes_by_record)
        )


def _run_in_waves(
    trees: int, rows: int, process_wave: Callable[[range], DataFrame]
) -> DataFrame:
    """Process trees in batches, so the shuffle files for all trees are never on disk at once."""
    wave_size = max(WAVE_ROWS // max(rows, 1), MIN_TREES_PER_WAVE)
    results = []
    for start in range(0, trees, wave_size):
        wave_df = process_wave(range(trees)[start : start + wave_size])
        results.append(materialise(wave_df))
        wave_df.rdd.cleanShuffleDependencies()
    return reduce(DataFrame.union, results)


def _store_blocks(
    df: DataFrame, rows: int, bounds: Sequence[np.ndarray], key: Column, label: Column
) -> DataFrame:
    """Materialise the keys, binned features and labels as one block per partition."""

    def encode_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            values = lists_to_matrix(batch["features"], len(bounds)).T
            bins = np.array(list(map(np.searchsorted, bounds, values)), np.uint8)
            chunks.append(
                (np.array(batch["key"]), bins, np.array(batch["label"], np.uint8))
            )
        if chunks:
            keys, bins, labels = (
                _compress_array(np.hstack(arrays)) for arrays in zip(*chunks)
            )
            yield from _records_to_batches(
                [{"keys": keys, "bins": bins, "labels": labels}]
            )

    return materialise(
        df.select(key.alias("key"), label.alias("label"), "features")
        .repartition(_num_tasks(df, rows / BLOCK_ROWS))
        .mapInArrow(encode_block, "keys binary, bins binary, labels binary")
        .withColumn("block", spark_partition_id().cast("bigint"))
    )


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the ID, keys, bins and labels of each block."""
    for block in _batches_to_records(batches):
        keys = _decompress_array(block["keys"], np.int64)
        bins = _decompress_array(block["bins"])
        yield block["block"], keys, bins.reshape(-1, len(keys)), _decompress_array(
            block["labels"]
        )


def _compute_bin_bounds(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return midpoints that split the values into at most ``NUM_BINS`` bins of similar frequency."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < NUM_BINS:
        return midpoints
    cumulative = np.bincount(inverse, counts).cumsum()
    return midpoints[
        np.unique(
            cumulative[:-2].searchsorted(
                np.arange(1, NUM_BINS) * cumulative[-1] / NUM_BINS
            )
        )
    ]


def _bootstrap_weights(keys: np.ndarray, seed: int) -> np.ndarray:
    """Return a tree's Poisson(1) bootstrap weight for each row hash."""
    cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
    frequencies = np.diff(np.rint(cdf * 2**16).astype(int), prepend=0)
    lookup_table = np.arange(len(frequencies), dtype=np.uint8).repeat(frequencies)
    return lookup_table.take((keys * (seed | 1) >> 48) + 2**15)


def _compute_votes(nodes: np.ndarray) -> np.ndarray:
    probabilities = nodes["classes"][:, 1] / np.maximum(nodes["classes"].sum(axis=1), 1)
    return np.rint(probabilities * _VOTE_SCALE).astype(np.uint32)


def _num_tasks(df: DataFrame, min_tasks: float) -> int:
    """Round ``min_tasks`` up to a positive multiple of the core count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(min_tasks / cores), 1)


def _batches_to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        names = batch.schema.names
        for row in zip(*batch.columns):
            yield {name: scalar.as_py() for name, scalar in zip(names, row)}


def _records_to_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    if record_list := list(records):
        yield pa.RecordBatch.from_pylist(record_list)


def _compress_array(array: np.ndarray) -> bytes:
    # Bins use few distinct byte values, which zstd exploits and Spark's default codec doesn't.
    return array.nbytes.to_bytes(8) + pa.compress(array.tobytes(), "zstd", asbytes=True)


def _decompress_array(packed: bytes, dtype: np.dtype | type = np.uint8) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"), dtype
    )
