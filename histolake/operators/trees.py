"""Splitting and walking a decision tree for two classes inside a task.

A tree is an array of ``NODE`` with its root first. ``bins`` has a row per feature and a column per
example. Examples up to a node's ``cut`` go to its ``left`` child, and the others to the node after
that one. A leaf's ``left`` is 0.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

NUM_BINS = 32
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("cut", "u1"),
        ("left", "i4"),
        ("depth", "i2"),
        ("classes", "f8", 2),
        ("gain", "f4"),
    ]
)


def is_impure_leaf(nodes: np.ndarray) -> np.ndarray:
    """Which nodes are leaves that hold both classes."""
    return (nodes["left"] == 0) & nodes["classes"].all(axis=1)


def sample_features(count: int, width: int, seed: Sequence[int]) -> np.ndarray:
    """The features that each of ``count`` nodes may split on: as many as the root of ``width``."""
    order = np.random.default_rng(seed).random((count, width)).argsort(axis=1)
    return order[:, : math.ceil(math.sqrt(width))]


def build_class_histograms(
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray | int,
    tried: np.ndarray,
) -> np.ndarray:
    """The weight of ``rows`` by tried feature, class, node and bin. ``slots`` are their nodes."""
    shape = (2, len(tried), NUM_BINS)
    cells = (labels.take(rows).astype(int) * len(tried) + slots) * NUM_BINS
    amounts = weights.take(rows).astype(float)
    counts = [
        np.bincount(
            cells + bins.take(starts.take(slots) + rows), amounts, math.prod(shape)
        )
        for starts in tried.T * bins.shape[1]
    ]
    return np.reshape(counts, (-1, *shape))


def split_leaves(
    nodes: np.ndarray, leaves: np.ndarray, tried: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """The tree with each of these leaves cut where Gini impurity falls most, if it falls at all."""
    below = counts.cumsum(axis=3).transpose(1, 2, 0, 3).reshape(2, len(leaves), -1)
    whole = below[:, :, -1:]
    size, lower = whole.sum(axis=0), below.sum(axis=0)
    contrast = below[1] * whole[0] - below[0] * whole[1]
    gains = contrast * contrast / np.maximum(lower * (size - lower), 1)
    slots = np.flatnonzero(gains.any(axis=1))
    best = gains.argmax(axis=1)[slots]
    parents = leaves[slots]

    left = len(nodes) + 2 * np.arange(len(slots))
    grown = np.concatenate([nodes, np.zeros(2 * len(slots), NODE_DTYPE)])
    grown["feature"][parents], grown["cut"][parents] = (
        tried[slots, best // NUM_BINS],
        best % NUM_BINS,
    )
    grown["left"][parents], grown["gain"][parents] = (
        left,
        2 * gains[slots, best] / size[slots, 0],
    )
    grown["depth"][len(nodes) :] = nodes["depth"][parents].repeat(2) + 1
    classes = grown["classes"]
    classes[leaves], classes[left] = whole[:, :, 0].T, below[:, slots, best].T
    classes[left + 1] = classes[parents] - classes[left]
    return grown


def grow_subtree(
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    levels: int,
    seed: Sequence[int],
) -> np.ndarray:
    """Split the examples of one node level by level. Their order doesn't matter."""
    nodes = np.zeros(1, NODE_DTYPE)
    leaves = np.zeros(1, int)
    rows = np.arange(len(labels))
    slots = np.zeros(len(labels), int)
    for level in range(levels):
        tried = sample_features(len(leaves), len(bins), [*seed, level])
        first = len(nodes)
        counts = build_class_histograms(bins, labels, weights, rows, slots, tried)
        nodes = split_leaves(nodes, leaves, tried, counts)
        is_open = is_impure_leaf(nodes) & (np.arange(len(nodes)) >= first)
        if not is_open.any():
            break
        at = _route_to_children(nodes[leaves], slots, bins, rows)
        moving = np.flatnonzero(is_open.take(at))
        rows = rows.take(moving)
        slots = (is_open.cumsum() - 1).take(at.take(moving))
        leaves = np.flatnonzero(is_open)
    return nodes


def predict_leaves(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The leaf that each example reaches."""
    at = np.zeros(bins.shape[1], int)
    is_split = nodes["left"] > 0
    rows = np.flatnonzero(is_split.take(at))
    while len(rows):
        at[rows] = reached = _route_to_children(nodes, at.take(rows), bins, rows)
        rows = rows.compress(is_split.take(reached))
    return at


def group_rows_by_leaf(
    nodes: np.ndarray, leaves: np.ndarray, bins: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Those of ``rows`` that reach each of these leaves. Other branches aren't followed."""
    feature, cut, left = (nodes[name].tolist() for name in ("feature", "cut", "left"))
    on_the_way = set(leaves.tolist())
    for at in reversed(range(len(nodes))):
        if left[at] and on_the_way & {left[at], left[at] + 1}:
            on_the_way.add(at)
    pending = [(0, rows)] if on_the_way and len(rows) else []
    while pending:
        at, own = pending.pop()
        if not left[at]:
            yield at, own
            continue
        is_low = bins[feature[at]].take(own) <= cut[at]
        for child, side in ((left[at], is_low), (left[at] + 1, ~is_low)):
            if child in on_the_way and side.any():
                pending.append((child, own.compress(side)))


def compute_feature_gains(nodes: np.ndarray, width: int) -> np.ndarray:
    """The decrease in impurity, weighted by examples, that is due to each feature."""
    return np.bincount(nodes["feature"], nodes["gain"], width)


def _route_to_children(
    nodes: np.ndarray, at: np.ndarray, bins: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """The next node of rows that are ``at`` some nodes; 0 for those in a leaf."""
    starts = nodes["feature"].astype(int) * bins.shape[1]
    cuts = np.where(nodes["left"], nodes["cut"], NUM_BINS)
    return nodes["left"].astype(int).take(at) + (
        bins.take(starts.take(at) + rows) > cuts.take(at)
    )
