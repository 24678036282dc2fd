"""Quality classifier using kernel ridge regression on text statistics with isotonic calibration.

Random Fourier features approximate the Gaussian kernel with a linear model. Each task aggregates
the normal equations of its labelled rows by fold, which is sufficient both to select the penalty
by cross-validation and to fit the model. Calibration is fitted on a histogram of out-of-fold
scores. Every labelled row is therefore used without being collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from histolake.functions.columns import ColumnOrName, as_column
from histolake.llm.tasks import Batches
from histolake.llm.text_statistics import STATISTICS
from histolake.operators.blocks import lists_to_matrix
from histolake.operators.frames import stored
from histolake.operators.moments import MERGE_BUCKETS, column_moments

FOURIER_FEATURES = 256
NUM_FOLDS = 5
RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0)
# Calibration bins around the regression targets 0 and 1. Out-of-range scores go to the end bins.
SCORE_BINS = np.linspace(-0.5, 1.5, 1_001)


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    means: np.ndarray
    frequencies: np.ndarray

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Return cosine and sine features for each frequency, plus an intercept column."""
        angles = (statistics - self.means) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: ColumnOrName) -> Column:
        """Predict the probability of label 1 from a ``text_statistics`` column.

        Null and empty texts have statistics too, so every row gets a score between 0 and 1.
        """

        def predict(rows: pa.Array) -> pa.Array:
            features = self.features.of(lists_to_matrix(rows, len(STATISTICS)))
            return pa.array(
                np.interp(features @ self.weights, self.knots, self.probabilities)
            )

        return arrow_udf(predict, "double")(as_column(statistics))


def fit_quality_model(
    examples: DataFrame,
    statistics: ColumnOrName = "statistics",
    label: ColumnOrName = "quality",
    fourier_features: int = FOURIER_FEATURES,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all rows labelled 0 or 1, ignoring null and other labels.

    Duplicate rows each count, and rows with identical statistics share a fold to prevent leakage.
    With a single class, every score equals that class; with no examples, every score is 0.5. Other
    columns are ignored.
    """
    train_df = stored(
        examples.select(
            as_column(statistics).alias("features"), as_column(label).alias("label")
        )
        .withColumn("label", col("label").cast("double"))
        .filter(col("label").isin(0, 1) & isnotnull("features"))
        .withColumn("fold", pmod(xxhash64(lit(seed), "features"), lit(NUM_FOLDS)))
    )
    features = _sample_fourier_features(train_df, fourier_features, seed)
    num_weights = 2 * features.frequencies.shape[1] + 1

    def build_normal_equations(
        points: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        augmented = np.column_stack([features.of(points), labels])
        return np.stack(
            [
                rows.T @ rows
                for rows in (augmented[folds == fold] for fold in range(NUM_FOLDS))
            ]
        )

    fold_grams = _tree_sum(
        train_df, build_normal_equations, (NUM_FOLDS, num_weights + 1, num_weights + 1)
    )
    total_gram = fold_grams.sum(axis=0)
    penalty = min(
        RIDGE_PENALTIES, key=lambda alpha: _cross_validation_error(fold_grams, alpha)
    )
    fold_weights = np.array(
        [_solve_ridge(total_gram - gram, penalty) for gram in fold_grams]
    )

    def build_histogram(
        points: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        scores = (features.of(points) * fold_weights[folds]).sum(axis=1)
        bins = np.searchsorted(SCORE_BINS[:-1], scores)
        return np.stack(
            [np.bincount(bins, weights, len(SCORE_BINS)) for weights in (None, labels)]
        )

    counts, positives = _tree_sum(train_df, build_histogram, (2, len(SCORE_BINS)))
    return QualityModel(
        features,
        _solve_ridge(total_gram, penalty),
        *fit_isotonic(SCORE_BINS, counts, positives),
    )


def fit_isotonic(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return scores and non-decreasing rates for non-empty bins, using pool adjacent violators."""
    non_empty = np.flatnonzero(counts)
    if not len(non_empty):
        return np.zeros(1), np.full(1, 0.5)
    pools = []
    for index in non_empty:
        pool = np.array([positives[index], counts[index], 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_positives, pool_counts, bins_per_pool = np.transpose(pools)
    return scores[non_empty], np.repeat(
        pool_positives / pool_counts, bins_per_pool.astype(int)
    )


def _sample_fourier_features(
    df: DataFrame, num_features: int, seed: int
) -> FourierFeatures:
    """Sample random Fourier features.

    The kernel bandwidth is the typical distance of the standardised statistics from their mean.
    """
    moments = column_moments(df, len(STATISTICS))
    stddevs = np.sqrt(
        moments.squares.diagonal() / np.maximum(moments.rows.diagonal(), 1)
    )
    bandwidths = np.where(stddevs > 0, stddevs, 1.0) * np.sqrt(len(STATISTICS))
    frequencies = np.random.default_rng(seed).normal(
        size=(len(STATISTICS), max(num_features // 2, 1))
    )
    return FourierFeatures(moments.means.diagonal(), frequencies / bandwidths[:, None])


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the normal equations; the last row and column of ``gram`` hold the label products."""
    return np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _cross_validation_error(fold_grams: np.ndarray, penalty: float) -> float:
    residual_weights = (
        np.append(_solve_ridge(fold_grams.sum(axis=0) - gram, penalty), -1)
        for gram in fold_grams
    )
    return sum(
        weights @ gram @ weights for weights, gram in zip(residual_weights, fold_grams)
    )


def _tree_sum(df: DataFrame, summarise: Callable, shape: tuple[int, ...]) -> np.ndarray:
    """Sum per-batch arrays within each partition, then tree-aggregate the partial sums."""

    def sum_arrays(arrays) -> np.ndarray:
        return sum((np.reshape(array, shape) for array in arrays), np.zeros(shape))

    def sum_partition(batches: Batches) -> Batches:
        sums = sum_arrays(
            summarise(
                lists_to_matrix(batch["features"], len(STATISTICS)),
                batch["label"].to_numpy(),
                batch["fold"].to_numpy(),
            )
            for batch in batches
        )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    def merge_partial_sums(batches: Batches) -> Batches:
        sums = sum_arrays(
            np.frombuffer(value.as_py()) for batch in batches for value in batch["sums"]
        )
        if sums.any():
            yield pa.record_batch({"sums": [sums.tobytes()]})

    merged = (
        df.mapInArrow(sum_partition, "sums binary")
        .withColumn("task", spark_partition_id())
        .repartition(col("task") % MERGE_BUCKETS)
        .sortWithinPartitions("task")
        .mapInArrow(merge_partial_sums, "sums binary")
    )
    return sum_arrays(np.frombuffer(row.sums) for row in merged.collect())
