"""k-means for several values of k and many restarts, in a few shared passes over the data.

Initialisation uses k-means|| (Bahmani et al., 2012): a few passes sample distant points from all
rows, one more weights each sampled point by the number of rows nearest to it, and the initial
centres are computed from this weighted sample. All restarts are then refined and compared using
Lloyd's algorithm on all rows, with each pass updating every restart for every k at once. MLlib
would need a separate run for each restart and each k.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, array_min, array_position, get, lit

from histolake.functions.columns import literal_array
from histolake.functions.numbers import deterministic_uniform
from histolake.operators.blocks import columns_to_matrix, squared_distances
from histolake.operators.components import Points, squared_distance

log = logging.getLogger(__name__)

# Number of k-means|| sampling passes, and number of points sampled per pass.
INIT_PASSES = 2
OVERSAMPLING = 256
NUM_RESTARTS = 16
# A restart has converged when updating its centres would reduce inertia by less than this fraction.
# Values of k used only for comparison, and restarts other than the best, need less precision.
TOLERANCE = 2e-5
COMPARISON_TOLERANCE = 1e-3
MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, with exact cluster sizes and inertia computed over all points."""

    axes: Sequence[str]
    centres: np.ndarray
    sizes: np.ndarray
    inertia: float
    converged: bool = True
    """False if the iteration limit was reached before the centres converged."""

    def cluster_id(self) -> Column:
        """Return the index of a row's nearest centre, breaking ties by the lowest index."""
        if not len(self.centres):
            return lit(None).cast("int")
        distances = array(
            *(squared_distance(self.axes, centre) for centre in self.centres)
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def centre_of(self, cluster_id_col: str) -> list[Column]:
        """Return the coordinates of a cluster's centre as ``centre_<axis>`` columns."""
        return [
            get(literal_array(coordinates, "double"), cluster_id_col).alias(
                f"centre_{axis}"
            )
            for axis, coordinates in zip(self.axes, self.centres.T)
        ]

    def clusters(self) -> list[tuple]:
        """Return one (cluster_id, centre coordinates..., size) tuple per cluster."""
        centres_and_sizes = zip(self.centres.tolist(), self.sizes.tolist())
        return [
            (index, *centre, size)
            for index, (centre, size) in enumerate(centres_and_sizes)
        ]


def fit_kmeans(
    points: Points,
    k: int,
    seed: int,
    compared_with: Iterable[int] = (),
    max_passes: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Return the best clustering found for ``k`` and for each k in ``compared_with``.

    If the input is empty, the clusterings have no centres.
    """
    tolerances = dict.fromkeys(compared_with, COMPARISON_TOLERANCE) | {k: TOLERANCE}
    if not points.rows:
        empty = Clustering(
            points.axes, np.zeros((0, len(points.axes))), np.zeros(0, int), 0.0
        )
        return dict.fromkeys(sorted(tolerances), empty)

    def get_best_clustering(num_clusters: int) -> Clustering:
        candidates = (
            clustering
            for clustering, _ in results
            if len(clustering.centres) == num_clusters
        )
        return min(candidates, key=lambda clustering: clustering.inertia)

    def mark_convergence(
        clustering: Clustering, means: np.ndarray
    ) -> tuple[Clustering, np.ndarray]:
        is_best = clustering is get_best_clustering(len(means))
        tolerance = tolerances[len(means)] if is_best else COMPARISON_TOLERANCE
        reduction = _min_inertia_reduction(clustering.sizes, clustering.centres, means)
        return (
            replace(clustering, converged=reduction <= tolerance * clustering.inertia),
            means,
        )

    active_centres, results = _starts(points, list(tolerances), seed), []
    for _ in range(max_passes):
        results = [
            result for result in results if result[0].converged
        ] + _run_lloyd_iteration(points, active_centres)
        results = [mark_convergence(*result) for result in results]
        active_centres = [
            means for clustering, means in results if not clustering.converged
        ]
        if not active_centres:
            break
    best_by_k = {
        num_clusters: get_best_clustering(num_clusters)
        for num_clusters in sorted(tolerances)
    }
    if unconverged := [
        num_clusters
        for num_clusters, clustering in best_by_k.items()
        if not clustering.converged
    ]:
        log.warning(
            "k-means had not converged after %d passes for k in %s",
            max_passes,
            unconverged,
        )
    return best_by_k


def _starts(points: Points, k_values: Sequence[int], seed: int) -> list[np.ndarray]:
    """Return the deduplicated sets of initial centres for each k."""
    sampled = np.zeros((1, len(points.axes)))
    for pass_index in range(INIT_PASSES):
        sampled = np.vstack(
            [sampled, _sample_by_distance(points, sampled, seed + pass_index)]
        )
    ((clustering, means),) = _run_lloyd_iteration(points, [sampled])
    candidates = means[clustering.sizes > 0]
    weights = clustering.sizes[clustering.sizes > 0]
    initial_centres = {}
    for k in k_values:
        rng = np.random.default_rng([seed, k])
        for _ in range(NUM_RESTARTS):
            centres = _run_local_kmeans(
                candidates, weights, _init_centres(candidates, weights, k, rng)
            )
            # Sort centres along the first axis to keep cluster IDs stable across runs.
            centres = centres[np.lexsort(centres.T[::-1])]
            initial_centres.setdefault(centres.astype(np.float32).tobytes(), centres)
    return list(initial_centres.values())


def _sample_by_distance(points: Points, centres: np.ndarray, seed: int) -> np.ndarray:
    """Sample from all points, weighted by squared distance to the nearest of ``centres``.

    Taking the points with the shortest exponential waiting times gives a weighted sample without
    computing the total weight.
    """
    axes = points.axes

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = squared_distances(centres, columns_to_matrix(batch, axes)).min(
                axis=0
            )
            eligible = batch.filter(weights > 0)
            wait_times = -np.log1p(-eligible["draw"].to_numpy()) / weights[weights > 0]
            candidates = eligible.select(axes).append_column("wait", wait_times)
            yield candidates.take(np.argsort(wait_times)[:OVERSAMPLING])

    df = points.table.select(
        *axes, deterministic_uniform(points.key, seed=seed).alias("draw")
    )
    candidates_df = df.mapInArrow(
        sample_batches, ", ".join(f"{name} double" for name in (*axes, "wait"))
    )
    sampled_rows = (
        candidates_df.sort("wait", *axes).limit(OVERSAMPLING).select(*axes).collect()
    )
    return np.reshape(sampled_rows, (-1, len(axes)))


def _init_centres(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose centres with k-means++, weighting by squared distance to the nearest chosen one."""
    centres = []
    min_distances = np.full(len(sample), np.inf)
    sampling_weights = weights
    for _ in range(k):
        centres.append(
            sample[rng.choice(len(sample), p=sampling_weights / sampling_weights.sum())]
        )
        min_distances = np.minimum(
            min_distances, squared_distances(centres[-1][None], sample)[0]
        )
        sampling_weights = weights * min_distances if min_distances.any() else weights
    return np.array(centres)


def _run_local_kmeans(
    sample: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(MAX_ITERATIONS):
        totals = _compute_cluster_totals(sample, weights, centres)
        previous = centres
        centres = _compute_cluster_means(centres, totals)
        if (
            _min_inertia_reduction(totals[:, 0], previous, centres)
            <= TOLERANCE * totals[:, 1].sum()
        ):
            break
    return centres


def _compute_cluster_totals(
    block: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return per-centre weighted totals: point count, squared distance and offset per axis."""
    distances = squared_distances(centres, block)
    labels = distances.argmin(axis=0)
    terms = [1.0, distances.min(axis=0), *(block - centres[labels]).T]
    return np.column_stack(
        [np.bincount(labels, weights * term, len(centres)) for term in terms]
    )


def _compute_cluster_means(centres: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return centres + totals[:, 2:] / np.maximum(totals[:, :1], 1)


def _min_inertia_reduction(
    sizes: np.ndarray, centres: np.ndarray, means: np.ndarray
) -> float:
    """Return a lower bound on the inertia reduction from moving centres to their cluster means."""
    return float(sizes @ np.square(means - centres).sum(axis=1))


def _run_lloyd_iteration(
    points: Points, candidates: Sequence[np.ndarray]
) -> list[tuple[Clustering, np.ndarray]]:
    """Evaluate each candidate set of centres on all points and compute its cluster means."""
    axes = points.axes
    total_cols = ["size", "inertia", *axes]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((sum(map(len, candidates)), len(total_cols)))
        for batch in batches:
            block, weights = columns_to_matrix(batch, axes), np.ones(len(batch))
            totals += np.vstack(
                [
                    _compute_cluster_totals(block, weights, centres)
                    for centres in candidates
                ]
            )
        yield pa.record_batch(
            [np.arange(len(totals)), *totals.T], ["centre", *total_cols]
        )

    schema = ", ".join(["centre bigint", *(f"{name} double" for name in total_cols)])
    partial_totals_df = points.table.select(*axes).mapInArrow(
        aggregate_partition, schema
    )
    totals = np.array(
        sorted(partial_totals_df.groupBy("centre").sum(*total_cols).collect())
    )[:, 1:]
    per_candidate = np.split(
        totals, np.cumsum([len(centres) for centres in candidates[:-1]], dtype=int)
    )
    return [
        (
            Clustering(
                axes,
                centres,
                cluster_totals[:, 0].astype(int),
                float(cluster_totals[:, 1].sum()),
            ),
            _compute_cluster_means(centres, cluster_totals),
        )
        for centres, cluster_totals in zip(candidates, per_candidate)
    ]
