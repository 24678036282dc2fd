import numpy as np
import pytest

from histolake.llm.search import Ball, search_tree, top_inner_products
from tests.llm.corpus import table
from tests.support.compare import assert_same_rows

SCHEMA = "vec_id bigint, vector array<bigint>"
NO_MIN_SCORE = np.iinfo(np.int64).min


@pytest.mark.parametrize(
    "k, largest, growth",
    [(5, 2, 32), (70, 100, 32), (3, 10**9, 32), (5, 2, 2), (70, 1_000, 3)],
)
def test_sharded_search_matches_brute_force(spark, k, largest, growth):
    matrix = np.random.default_rng(k).integers(-largest, largest + 1, (300, 4))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), -20))
    expected = []
    for query_id, query in rows[::7]:
        hits = [
            (-int(np.dot(query, vec)), vec_id)
            for vec_id, vec in rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(hits)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    queries = table(spark, rows[::7], SCHEMA)
    vectors = table(spark, rows, SCHEMA)
    actual = top_inner_products(
        queries, vectors, k, shard_rows=50, leaf_rows=4, wave_growth=growth
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("component", [-129, -128, 128])
def test_query_values_at_int8_boundaries_do_not_overflow(spark, component):
    queries = table(spark, [(1, [component])], SCHEMA)
    vectors = table(spark, [(2, [127])], SCHEMA)
    assert_same_rows(
        top_inner_products(queries, vectors, 1), [(1, 1, 2, 127 * component)]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [9, None]),
        (None, [9, 9]),
    ]
    vectors = table(spark, [*rows, (6, [-1, -1, 50])], SCHEMA)
    actual = top_inner_products(vectors.filter("vec_id IN (1, 2, 4, 5)"), vectors, 5)
    first_query_hits = [(1, 1, 2, 3), (1, 2, 3, 0), (1, 3, 6, -3)]
    assert_same_rows(
        actual,
        [*first_query_hits, (2, 1, 1, 3), (2, 2, 1, 3), (2, 3, 3, 0), (2, 4, 6, -3)],
    )
    with_self_match = top_inner_products(
        vectors.filter("vec_id = 2"), vectors, 1, exclude_own=False
    )
    assert_same_rows(with_self_match, [(2, 1, 2, 9)])


def test_empty_tables(spark):
    non_empty_df = table(spark, [(1, [1])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert top_inner_products(non_empty_df, empty_df, 3).collect() == []
    assert top_inner_products(empty_df, non_empty_df, 3).collect() == []


def test_bounds_and_min_score_prune_most_of_a_clustered_shard():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-500, 500, (32, 16)).repeat(64, 0) + rng.integers(
        -9, 9, (2_048, 16)
    )
    root = Ball(np.arange(len(vectors)), vectors, 16)
    queries = vectors[::64]
    _, scores, baseline_comparisons = search_tree(
        root, queries, np.full(len(queries), NO_MIN_SCORE), 5
    )
    _, bounded_scores, bounded_comparisons = search_tree(
        root, queries, scores[:, -1], 5
    )
    assert np.array_equal(scores, -np.sort(-queries @ vectors.T)[:, :5])
    assert np.array_equal(bounded_scores, scores)
    assert bounded_comparisons < baseline_comparisons < len(queries) * len(vectors) / 2


def test_int64_score_overflow_raises():
    large_vectors = np.full((1, 4), 2**31)
    with pytest.raises(OverflowError):
        search_tree(
            Ball(np.arange(1), large_vectors, 4),
            large_vectors,
            np.full(1, NO_MIN_SCORE),
            1,
        )
