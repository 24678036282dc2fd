"""Deep forest tests, with limits lowered so small inputs need trunks, subtrees and several batches."""

import numpy as np
import pytest

from histolake.operators import deep_forest, trees
from histolake.operators.forest import train_forest
from histolake.operators.frames import create_local_df

FEATURE_NAMES = ["a", "b", "c"]
SCHEMA = "id int, label int, features array<double>"


@pytest.fixture(scope="module")
def examples(spark):
    """Return synthetic rows labelled by the second feature plus noise only deep trees can fit."""
    samples = np.random.default_rng(0).normal(size=(1_500, 4)).tolist()
    rows = [(i, int(row[1] + row[3] / 2 > 0), row[:3]) for i, row in enumerate(samples)]
    return create_local_df(spark, rows, SCHEMA)


def test_small_nodes_do_not_need_a_spark_job_per_level(spark, examples):
    sc = spark.sparkContext

    def count_jobs(depth):
        sc.setLocalProperty("spark.jobGroup.id", f"depth {depth}")
        try:
            train_forest(
                examples, FEATURE_NAMES, ["id"], trees=5, seed=1, max_depth=depth
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"depth {depth}"))

    assert 0 < count_jobs(30) <= 12


def test_trunks_and_subtrees_fit_all_rows_regardless_of_partitioning(
    examples, monkeypatch
):
    monkeypatch.setattr(deep_forest, "SUBTREE_ROWS", 700)

    def fit_and_predict(df):
        forest = train_forest(
            df.filter("id < 1200"),
            FEATURE_NAMES,
            ["id"],
            trees=20,
            seed=1,
            max_depth=30,
        )
        assert all(
            len(trunk.nodes) > 1 and len(trunk.buds) for trunk in forest.model.trunks
        )
        scored_df = forest.predict(df).select("id", "label", "probability")
        return sorted(scored_df.collect()), forest.importances()

    rows, importances = fit_and_predict(examples)
    ids, labels, probabilities = np.array(rows).T
    losses = np.square(probabilities - labels)
    assert ids.tolist() == list(range(1_500))
    assert losses[:1_200].mean() < 0.03 and losses[1_200:].mean() < 0.15
    assert importances[0][0] == "b" and sum(
        value for _, value in importances
    ) == pytest.approx(1)
    monkeypatch.setattr(deep_forest, "BLOCK_ROWS", 400)
    monkeypatch.setattr(deep_forest, "WAVE_ROWS", 1)
    assert fit_and_predict(examples.repartition(5)) == (rows, importances)


@pytest.mark.parametrize("rows", [1, 50])
def test_single_class_has_probability_one_with_empty_trees_or_no_subtrees(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(deep_forest, "SUBTREE_ROWS", 10)
    df = create_local_df(
        spark, [(i, 1, [i / 2, 0.0, 0.0]) for i in range(rows)], SCHEMA
    )
    forest = train_forest(df, FEATURE_NAMES, ["id"], trees=10, seed=1, max_depth=30)
    assert forest.predict(df).select("probability").collect() == [(1,)] * rows


def test_subtree_selects_best_split_and_respects_max_depth():
    rng = np.random.default_rng(0)
    bins = rng.integers(trees.NUM_BINS, size=(2, 500), dtype=np.uint8)
    labels = rng.random(500) < bins[1] / trees.NUM_BINS
    weights = rng.integers(1, 4, 500)

    def compute_impurity(mask):
        total = weights[mask].sum()
        positives = weights[mask & labels].sum()
        return 2 * positives * (total - positives) / max(total, 1)

    nodes = trees.grow_subtree(bins, labels, weights, 4, [1])
    min_impurity, feature, threshold = min(
        (
            compute_impurity(row <= threshold) + compute_impurity(row > threshold),
            feature,
            threshold,
        )
        for feature, row in enumerate(bins)
        for threshold in range(trees.NUM_BINS)
    )
    assert (nodes["feature"][0], nodes["cut"][0], nodes["depth"].max()) == (
        feature,
        threshold,
        4,
    )
    assert nodes["gain"][0] == pytest.approx(
        compute_impurity(weights > 0) - min_impurity
    )
    leaf_weights = np.bincount(trees.predict_leaves(nodes, bins), weights, len(nodes))
    assert np.array_equal(
        leaf_weights, nodes["classes"].sum(axis=1) * (nodes["left"] == 0)
    )
