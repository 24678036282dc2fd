import random

import numpy as np
import pytest

from histolake.llm.components import connected_components
from histolake.llm.lsh_forest import (
    LshForest,
    adaptive_depths,
    drop_near_duplicates,
    find_near_duplicates,
    prefix_neighbours,
)
from histolake.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    find_duplicate_groups,
    replace_random_words,
    generate_prose,
)
from tests.support.compare import assert_same_rows


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_connected_components_across_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(-50, 150), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[70], dst) for dst in nodes[70:150]),
    ]
    edges_df = create_local_df(
        spark, [*edges, *edges[:5], (None, 3)], "a bigint, b bigint"
    ).repartition(4)
    expected = [
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    ]
    assert_same_rows(connected_components(edges_df, links_per_task=20), expected)


def test_depth_increases_only_for_oversized_buckets():
    prefix_lengths = np.array([9, 5, 7, 0, 4, 1])
    depths = adaptive_depths(prefix_lengths, least_depth=4, leaf_size=3)
    assert depths.tolist() == [6, 6, 6, 6, 4, 4, 4]
    assert list(zip(*prefix_neighbours(prefix_lengths, depths, 4))) == [
        (0, 1),
        (1, 2),
        (2, 3),
        (4, 5),
    ]
    unsplit_depths = adaptive_depths(prefix_lengths, least_depth=4, leaf_size=4)
    assert (
        unsplit_depths.tolist() == [4] * 7
        and len(prefix_neighbours(prefix_lengths, unsplit_depths, 4)[0]) == 6 + 1
    )


def test_similarity_threshold_transitive_matches_and_short_texts(spark):
    rows = [
        (1, make_numbered_words("a", 0, 44)),
        (2, make_numbered_words("a", 0, 34)),
        (3, make_numbered_words("b", 0, 44)),
        (4, make_numbered_words("b", 0, 33)),
        *(
            (10 - step, make_numbered_words("c", 5 * step, 5 * step + 44))
            for step in range(4)
        ),
        (11, "Two  WORDS"),
        (12, "two\nwords"),
        (13, "words two"),
        (14, "É"),
        (15, "é"),
        (16, ""),
        (17, None),
        (None, "two words"),
    ]
    expected = [
        (1, 40, 1),
        (2, 30, 1),
        (3, 40, 3),
        (4, 29, 4),
        *((n, 40, 7) for n in range(7, 11)),
    ]
    expected += [(11, 1, 11), (12, 1, 11), (13, 1, 13), (14, 1, 14), (15, 1, 15)]
    expected += [(16, 0, 16), (17, 0, 17), (None, 1, None)]
    result_df = find_near_duplicates(documents(spark, rows))
    assert_same_rows(result_df, [(*row, row[0] == row[2]) for row in expected])


@pytest.mark.parametrize(
    "forest, joins",
    [(LshForest(), "broadcast"), (LshForest(leaf_size=1, slice_rows=1), "shuffled")],
    indirect=["joins"],
)
def test_large_duplicate_clusters_match_brute_force(spark, forest, joins):
    original = generate_prose(0, 150)
    passage = generate_prose(1, 80)
    long_text = generate_prose(2, 30_000)
    variants = [
        replace_random_words(original, 1 + seed % 9, seed) for seed in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 200, 0),
        *[original] * 40,
        *variants,
    ]
    texts += [
        replace_random_words(text, 2 + seed % 4, 1_000 + seed)
        for seed, text in enumerate(variants[::2])
    ]
    texts += [
        " ".join(original.split()[start : start + 100]) for start in range(0, 50, 7)
    ]
    texts += [f"{passage} {generate_prose(100 + seed, 8 + seed)}" for seed in range(60)]
    rows = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), forest),
        find_duplicate_groups(rows),
    )


def test_finds_all_pairs_exactly_at_similarity_threshold(spark):
    rows = [
        (n, make_numbered_words(f"pair{n // 2}word", 0, 44 - 10 * (n % 2)))
        for n in range(4_000)
    ]
    expected = [(n, 40 - 10 * (n % 2), n - n % 2, n % 2 == 0) for n in range(4_000)]
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_dedup_preserves_schema_and_keeps_one_copy_of_identical_rows(spark):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (2, "Same text"),
        (3, None),
        (None, "same text"),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
