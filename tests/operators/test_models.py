import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, var_samp

from histolake.operators.components import Components, Points, Scaling, fit_components
from histolake.operators.evaluation import area_under_curve, roc_points
from histolake.operators.forest import train_forest
from histolake.operators.frames import materialise, create_local_df
from histolake.operators.isolation import flag_anomalies
from histolake.operators.kmeans import fit_kmeans
from histolake.operators.moments import correlations
from histolake.operators.silhouette import Grouping, estimate_mean_silhouettes
from histolake.operators.statistics import summarise
from histolake.operators.survival import compute_survival_curves
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows


def vectors(spark, matrix, num_partitions=3):
    return create_local_df(
        spark, zip(matrix.tolist()), "features array<double>"
    ).repartition(num_partitions)


def as_points(spark, coords, num_partitions=3):
    table = pa.table({"id": range(len(coords)), "x": coords[:, 0], "y": coords[:, 1]})
    df = materialise(spark.createDataFrame(table).repartition(num_partitions))
    return Points(df, "id", ["x", "y"], coords.var(axis=0), len(coords))


@pytest.fixture(scope="module")
def plane():
    """Return two large 2D clusters and a few outliers distant enough to need a third centroid."""
    rng = np.random.default_rng(0)
    sizes = {0: 9_000, 5: 6_000, 300: 5}
    points = np.vstack(
        [rng.normal(centre, 1, (size, 2)) for centre, size in sizes.items()]
    )
    return points - points.mean(axis=0)


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(77, numPartitions=7).selectExpr("0 AS g", "0.1D AS value")
    assert df.select(var_samp("value")).first()[0] > 0
    assert summarise(df, ["g"]).select("mean", "variance").first() == (0.1, 0)


def test_correlations_are_numerically_stable_and_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 4))
    matrix[:, 1] += matrix[:, 0] + 1e9
    matrix[::3, 0] = np.nan
    # In rows where column 0 is not NaN, column 2 is constant and column 3 is small.
    matrix[:, 2] = np.where(np.isnan(matrix[:, 0]), matrix[:, 2], 0.1)
    matrix[::3, 3] = 1e12

    for row in correlations(vectors(spark, matrix), ["0", "1", "2", "3"]).collect():
        pair = matrix[:, [int(row.column_a), int(row.column_b)]]
        pair = pair[np.isfinite(pair).all(axis=1)]
        expected = np.corrcoef(pair.T)[0, 1] if np.ptp(pair, axis=0).all() else None
        assert (row.n, row.correlation) == (
            len(pair),
            pytest.approx(expected, abs=1e-6),
        )


def test_pca_components_beyond_non_constant_features_are_zero(spark):
    matrix = np.array([[1.0, 0.1], [3.0, 0.1], [np.inf, 0.1], [4.0, 0.1]])
    fitted = fit_components(vectors(spark, matrix), 2, 2, Scaling.NONE)
    restored = Components.from_document(fitted.to_document())
    df = vectors(spark, matrix).withColumn("pc1", lit("delivered"))
    points = restored.project(df).select("pc1", "pc2").collect()
    assert np.array(sorted(points)) == pytest.approx(
        np.array([[-2, 0], [-1, 0], [1, 0], [2, 0]])
    )
    assert fitted.explained.tolist() == [1, 0]


def test_kmeans_finds_outlier_cluster_regardless_of_partitioning(spark, plane):
    model_a, model_b = (
        fit_kmeans(as_points(spark, plane, n), 3, seed=1)[3] for n in (1, 4)
    )
    assert (
        model_a.sizes[2] == 5
        and model_a.inertia <= 1.001 * brute.fit_best_kmeans(plane, 3)[0]
    )
    assert model_a.centres == pytest.approx(model_b.centres)


def test_kmeans_reports_non_convergence_at_max_passes(spark, caplog):
    points = as_points(spark, np.random.default_rng(0).normal(size=(5_000, 2)))
    assert fit_kmeans(points, 6, seed=1)[6].converged and not caplog.messages
    assert not fit_kmeans(points, 6, seed=1, max_passes=1)[6].converged
    assert "had not converged" in caplog.text


def test_survival_curve_matches_hand_computed_values(spark):
    rows = [
        (1.0, True),
        (1.0, False),
        (2.0, False),
        (3.0, True),
        (4.0, True),
        (0.0, None),
    ]
    df = create_local_df(spark, rows, "months double, event boolean")
    curve = [(0.0, 5, 0, 1.0), (1.0, 5, 1, 0.8), (2.0, 3, 0, 0.8), (3.0, 2, 1, 0.4)]
    assert_same_rows(
        compute_survival_curves(df, [], "months", "event"), [*curve, (4.0, 1, 1, 0.0)]
    )


def test_models_handle_identical_points(spark):
    points = as_points(spark, np.zeros((4, 2)))
    assert fit_kmeans(points, 3, seed=1)[3].sizes.tolist() == [4, 0, 0]
    scored_df = flag_anomalies(points, 99, seed=1).select(
        "isolation_score", "anomaly_label"
    )
    assert scored_df.collect() == [(pytest.approx(0.5), 1)] * 4


def test_isolation_forest_flags_injected_outliers_deterministically(spark, plane):
    def find_anomalies(num_partitions):
        scored_df = flag_anomalies(as_points(spark, plane, num_partitions), 99, seed=1)
        return dict(
            scored_df.filter("anomaly_label = -1")
            .select("id", "isolation_score")
            .collect()
        )

    anomalies = find_anomalies(1)
    assert len(anomalies) == len(plane) // 100
    assert set(range(len(plane) - 5, len(plane))) <= set(anomalies)
    assert anomalies == find_anomalies(4)


def test_sampled_silhouettes_are_accurate_for_small_groups(spark, plane):
    subset = plane[5_000:9_200]
    labels = (np.arange(len(subset)) >= 4_000).astype(int)
    grouping = Grouping(
        (col("id") >= 4_000).cast("int"), {0: 4_000, 1: 200}, sample_size=600
    )
    (estimate,) = estimate_mean_silhouettes(
        as_points(spark, subset), [grouping], seed=1
    )
    exact = brute.compute_silhouette_scores(subset, labels)
    assert estimate.overall == pytest.approx(exact.mean(), abs=0.02)
    assert estimate.by_group[1] == pytest.approx(exact[labels == 1].mean(), abs=0.01)


def test_forest_is_independent_of_partitioning_and_handles_single_class(spark):
    matrix = np.random.default_rng(0).normal(size=(200, 3))
    rows = [(i, int(row[1] > 0), row) for i, row in enumerate(matrix.tolist())]
    train_df = create_local_df(spark, rows, "id int, label int, features array<double>")

    def fit(df):
        return train_forest(df, ["a", "b", "c"], ["id"], trees=5, seed=1)

    importances = fit(train_df).importances()
    assert (
        importances[0][0] == "b"
        and importances == fit(train_df.repartition(5)).importances()
    )
    predictions_df = fit(train_df.filter("label = 0")).predict(train_df)
    assert predictions_df.select("probability", "prediction").distinct().collect() == [
        (0, 0)
    ]


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rows = [
        ("tied", 1, 1.0),
        ("tied", 0, 1.0),
        ("tied", 0, 0.0),
        ("one", 1, 2.0),
        ("one", 0, None),
    ]
    scored_df = create_local_df(spark, rows, "name string, label int, score double")
    auc_df = area_under_curve(roc_points(scored_df, "score", ["name"]), ["name"])
    assert sorted(auc_df.collect()) == [("one", 1, 0, None), ("tied", 1, 2, 0.75)]
