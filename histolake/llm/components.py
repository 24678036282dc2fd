"""Distributed connected components over an edge list. No component has to fit in a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from histolake.llm.tasks import Batches
from histolake.operators.frames import stored, store_with_count
from histolake.operators.joins import salted_join

EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for each non-root node. The component id is its root (minimum) node.

    ``input_edges`` has two integer id columns. Edges may be in any order and may be duplicated;
    those with a null endpoint are ignored. Each iteration contracts every partition's edges to
    stars, reattaches each node's edges to its smallest neighbour (hooking), and moves every edge
    one step towards its root (pointer jumping). The number of iterations needed to converge is
    logarithmic in the length of the longest path.
    """
    valid_edges = input_edges.toDF("a", "b").filter(col("a") != col("b"))
    edges, num_edges = store_with_count(
        valid_edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("component")
        )
    )
    while True:
        num_partitions = max(math.ceil(num_edges / links_per_task), 1)
        stars = stored(
            edges.select("node", "component")
            .coalesce(num_partitions)
            .mapInArrow(
                lambda batches: _contract_to_stars(batches, links_per_task),
                "node bigint, component bigint",
            )
        )
        if num_partitions == 1:
            return stars
        edges, num_edges = store_with_count(_hook_and_jump(stars))
        if edges.filter("has_moved").isEmpty():
            return edges.select("node", "component")


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with their component's smallest node, within one task."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_to_stars(batches: Batches, edges_per_chunk: int) -> Batches:
    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.concat_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints.astype(np.int64), return_inverse=True)
        roots = nodes[
            local_connected_components(len(nodes), *np.split(node_indices, 2))
        ]
        return pa.record_batch({"node": nodes, "component": roots}).filter(
            nodes != roots
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_per_chunk:
            yield contract_chunk(buffer)
            buffer = []
    if buffer:
        yield contract_chunk(buffer)


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("least"))
    is_reattached = col("component") != col("least")
    hooked_edges = stored(
        edges.join(min_neighbours.hint("merge"), "node").select(
            when(is_reattached, col("component")).otherwise(col("node")).alias("node"),
            col("least").alias("component"),
            is_reattached.alias("has_moved"),
        )
    )
    component_sizes = hooked_edges.groupBy("component").count()
    parents = min_neighbours.toDF("component", "above")
    return (
        salted_join(
            hooked_edges, parents, "component", ["node"], component_sizes, how="left"
        )
        .groupBy("node", coalesce("above", "component").alias("component"))
        .agg(bool_or(col("has_moved") | isnotnull("above")).alias("has_moved"))
    )
