import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, when

from histolake.llm.projection_forest import (
    ProjectionForest,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import table, find_vector_groups
from tests.support.compare import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_vectors_at_cosines(
    unit_vectors: np.ndarray, cosines: np.ndarray | float, seed: int
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarities to ``unit_vectors``."""
    orthogonal = np.random.default_rng(seed).normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines * unit_vectors + np.sqrt(1 - np.square(cosines)) * orthogonal


def generate_unit_vectors(count: int, seed: int) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, 24))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("rows", [10**3, 10**6, 10**9])
def test_recall_at_threshold_meets_target_across_table_sizes(rows):
    forest = ProjectionForest(miss_rate=0.05)
    base_vectors = generate_unit_vectors(1_000, 0)
    leaves = []
    for vectors in (
        base_vectors,
        make_vectors_at_cosines(base_vectors, forest.least_cosine, 1),
    ):
        offsets, hashes = forest.leaves(vectors, group=-7, rows=rows)
        leaves.append(map(set, np.split(hashes, offsets[1:-1])))
    assert np.mean([bool(left & right) for left, right in zip(*leaves)]) > 0.93


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_most_unrelated_pairs():
    forest = ProjectionForest()
    vectors = generate_unit_vectors(5_000, 0)

    def compute_pass_rate(candidates: np.ndarray) -> float:
        hamming_distances = np.bitwise_count(
            forest.sketches(vectors) ^ forest.sketches(candidates)
        ).sum(axis=1)
        return np.mean(hamming_distances <= forest.most_differing_bits())

    assert (
        compute_pass_rate(make_vectors_at_cosines(vectors, forest.least_cosine, 1)) == 1
    )
    assert compute_pass_rate(generate_unit_vectors(5_000, 2)) < 0.001


@pytest.mark.parametrize(
    "forest, joins",
    [
        (ProjectionForest(), "broadcast"),
        (ProjectionForest(leaf_size=8, tile_rows=40), "shuffled"),
    ],
    indirect=["joins"],
)
def test_link_counts_and_components_match_brute_force(spark, forest, joins):
    base_vectors = generate_unit_vectors(200, 0)
    cosines = np.random.default_rng(1).uniform(0.9, 1, (400, 1))
    cluster = make_vectors_at_cosines(
        base_vectors[:1].repeat(200, axis=0), cosines[200:] ** 0.4, 2
    )
    parts = [
        base_vectors,
        make_vectors_at_cosines(base_vectors, cosines[:200], 3),
        cluster,
        cluster[:20],
        base_vectors[:20],
    ]
    vectors = np.concatenate(parts).astype(np.float32) * 3
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    df = table(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    result_df = find_near_duplicate_vectors(df, forest, label_column="label")
    assert_same_rows(result_df, find_vector_groups(vectors, labels))


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [(8, [1.0, 0.0], None), (9, [1.0, 0.0], None), (10, [1.0, 0.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (None, 0, None, True)
    ]
    rows += [(1, [1e30, 0.0], 1), *[(2, [1e-30, 1e-31], 1)] * 2, (None, [1.0, 0.0], 1)]
    result_df = find_near_duplicate_vectors(
        table(spark, rows, SCHEMA), label_column="label"
    )
    assert_same_rows(
        result_df, [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), *singletons]
    )


def test_distinct_vectors_with_same_id_have_separate_link_counts(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [0.0, 1.0], 1),
        (2, [1.0, 0.1], 1),
        (3, [-1.0, 0.0], 1),
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, rows, SCHEMA), label_column="label"
    )
    assert_same_rows(
        result_df, [(1, 1, 1, True), (1, 0, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_counts_links_in_large_duplicate_clusters_without_materializing_pairs(spark):
    perturbation = when(col("id") % 2 == 0, 0.0).otherwise(col("id") / 1e7)
    df = spark.range(60_000).select("id", array(lit(1.0), perturbation).alias("point"))
    result_df = find_near_duplicate_vectors(df, id_column="id", vector_column="point")
    assert_same_rows(
        result_df.groupBy("n_links", "component_id").count(), [(59_999, 0, 60_000)]
    )


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(
            table(spark, [], SCHEMA), label_column="label"
        ).collect()
        == []
    )
