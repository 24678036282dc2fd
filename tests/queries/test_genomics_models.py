import math
from collections import Counter

import numpy as np
import pytest

from histolake.datasets import CATEGORY_COLUMNS, DURATION_COLUMNS
from histolake.plans.genomics import (
    anomalies,
    cleanse,
    clusters,
    expression,
    presentation,
    quality,
    reports,
)
from histolake.streaming.genomics import stream_genomics_anomalies
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expectations import alerts
from tests.support.queries import parametrize_queries


def get_sample_attributes(sample):
    categories = (
        brute.category(sample[name]) for name in ("country", "molecular_subtype")
    )
    return sample["sample_id"], *categories


def is_anomaly(space):
    return space.lengths >= brute.nearest_rank_percentile(space.lengths, 99)


@parametrize_queries(cleanse.genomics_cleanse)
def test_cleansing_changes_only_categories_and_durations(result, tables):
    imputed = brute.impute_median(brute.to_matrix(tables.samples, DURATION_COLUMNS))
    expected = [
        row
        | {name: brute.category(row[name]) for name in CATEGORY_COLUMNS}
        | dict(zip(DURATION_COLUMNS, durations))
        for row, durations in zip(tables.samples, imputed)
    ]
    assert result.column_names == [
        name for name in expected[0] if name != "legacy_code"
    ]
    assert_same_rows(result, [map(row.get, result.column_names) for row in expected])


@parametrize_queries(quality.genomics_quantile_estimates)
def test_approx_quantiles_are_within_rank_error(result, tables):
    raw = tables.table("genomics_raw")
    rows_by_column = brute.group_rows(sorted(collect_rows(result)), lambda row: row[0])
    assert set(rows_by_column) == {*tables.features, *DURATION_COLUMNS}
    for name, rows in rows_by_column.items():
        values = raw[name].to_numpy()
        values = values[np.isfinite(values)]
        assert [row[1:3] for row in rows] == [
            (p, len(values)) for p in (1, 25, 50, 75, 99)
        ]
        for _, percent, n, estimate in rows:
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            tolerance = n / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= percent * n / 100 <= max_rank + tolerance
            )


@parametrize_queries(expression.genomics_standardised_features)
def test_complete_samples_are_standardised(result, tables):
    ids, features = zip(*sorted(collect_rows(result)))
    assert list(ids) == tables.complete_space.ids
    np.testing.assert_allclose(features, tables.complete_space.scaled, atol=1e-9)


@parametrize_queries(expression.genomics_uniform_sample)
def test_samples_uniformly_from_distinct_rows(result, tables):
    sampled = set(collect_rows(result))
    all_rows = [get_sample_attributes(row) for row in tables.samples]
    assert len(result) == len(sampled) == min(1_000, len(all_rows))
    assert sampled <= set(all_rows)
    indices = (i for i, row in enumerate(all_rows) if row in sampled)
    decile_counts = Counter(10 * i // len(all_rows) for i in indices)
    assert all(
        abs(decile_counts[i] - len(sampled) / 10) <= 1.5 * math.sqrt(len(sampled))
        for i in range(10)
    )


@parametrize_queries(expression.genomics_pca_loadings)
def test_pca_loadings_match_singular_vectors(result, tables):
    space = tables.filled_space
    expected = [
        (component + 1, tables.features[feature], loading, space.explained[component])
        for (component, feature), loading in np.ndenumerate(space.loadings)
        if space.scaled[:, feature].any()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(clusters.genomics_curate_clusters)
def test_curated_clusters_match_reference_kmeans_quality(result, tables):
    space = tables.complete_space
    actual = sorted(collect_rows(result))
    expected = [
        (*get_sample_attributes(row), *point)
        for row, point in zip(space.rows, space.plane)
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    brute.assert_good_clustering(space.plane, [row[-1] for row in actual])


@parametrize_queries(clusters.genomics_elbow)
def test_elbow_has_exact_cluster_sizes_and_low_inertia_for_every_k(result, tables):
    points = tables.filled_space.plane
    by_k = brute.group_rows(sorted(collect_rows(result)), lambda r: r[0])
    assert list(by_k) == list(range(2, 8))
    for k, rows in by_k.items():
        distances = brute.compute_pairwise_distances(
            points, np.array([row[2:4] for row in rows])
        )
        sizes = np.bincount(distances.argmin(axis=1))
        inertia = np.square(distances.min(axis=1)).sum()
        assert_same_rows(
            [(row[1], *row[4:]) for row in rows], zip(range(k), sizes, [inertia] * k)
        )
        assert sizes.all() and inertia <= 1.05 * brute.fit_best_kmeans(points, k)[0]
    assert (np.diff([rows[0][-1] for rows in by_k.values()]) < 0).all()


@parametrize_queries(clusters.genomics_cluster_profiles)
def test_cluster_profiles_summarise_assigned_samples(result, tables):
    space = tables.filled_space
    actual = sorted(collect_rows(result))
    labels = brute.compute_pairwise_distances(
        space.plane, np.array([row[1:3] for row in actual])
    ).argmin(axis=1)
    brute.assert_good_clustering(space.plane, labels)
    scores = brute.compute_silhouette_scores(space.plane, labels)
    values = brute.to_matrix(space.rows, tables.features[:5])
    for cluster, _, _, sample_count, silhouette, *means in actual:
        assert sample_count == (labels == cluster).sum()
        assert silhouette == pytest.approx(scores[labels == cluster].mean(), abs=0.02)
        assert means == pytest.approx(np.nanmean(values[labels == cluster], axis=0))


@parametrize_queries(clusters.genomics_sample_silhouettes)
def test_squared_euclidean_silhouettes_match_pairwise_reference(result, tables):
    space = tables.filled_space
    labels = np.array([row[3] for row in sorted(collect_rows(result))])
    brute.assert_good_clustering(space.plane, labels)
    scores = brute.compute_silhouette_scores(space.plane, labels, power=2)
    assert_same_rows(result, zip(space.ids, *space.plane.T, labels, scores))


@parametrize_queries(clusters.genomics_subtype_silhouette)
def test_computes_silhouettes_for_common_subtypes(result, tables):
    labels = np.array(
        [brute.category(row["molecular_subtype"]) for row in tables.samples]
    )
    common_subtypes = {
        label for label, n in Counter(labels).items() if 100 * n >= len(labels)
    } - {"UNKNOWN"}
    is_common = np.isin(labels, list(common_subtypes))
    scores = brute.compute_silhouette_scores(
        tables.filled_space.plane[is_common], labels[is_common]
    )
    assert set(result["molecular_subtype"].to_pylist()) == {*common_subtypes, "*"}
    for subtype, sample_count, silhouette in collect_rows(result):
        subtype_scores = (
            scores if subtype == "*" else scores[labels[is_common] == subtype]
        )
        assert (sample_count, silhouette) == (
            len(subtype_scores),
            pytest.approx(subtype_scores.mean(), abs=0.05),
        )


@parametrize_queries(presentation.genomics_figure_data)
def test_counts_samples_for_every_cluster_country_pair(result, tables):
    centroids = np.array(
        [row[1:] for row in sorted({(r[0], *r[3:]) for r in collect_rows(result)})]
    )
    labels = brute.compute_pairwise_distances(
        tables.filled_space.plane, centroids
    ).argmin(axis=1)
    brute.assert_good_clustering(tables.filled_space.plane, labels)
    countries = [brute.category(row["country"]) for row in tables.samples]
    counts = Counter(zip(labels, countries))
    pairs = [(cluster, country) for cluster in range(3) for country in set(countries)]
    assert_same_rows(
        result, [(*pair, counts[pair], *centroids[pair[0]]) for pair in pairs]
    )


@parametrize_queries(reports.genomics_metrics_report)
def test_report_totals_reconcile_and_metrics_match_reference_kmeans(result, tables):
    sections = brute.group_rows(collect_rows(result), lambda row: (row[0], row[2]))
    report = {
        key: {item: value for _, item, _, value in rows}
        for key, rows in sections.items()
    }
    points = tables.filled_space.plane
    sample_count = len(tables.samples)
    anomaly_count = report["total", "anomalies"]["all"]
    assert report["total", "samples"] == {"all": sample_count}
    assert abs(anomaly_count - sample_count / 100) <= sample_count / 1000 + 1
    assert report["country", "samples"] == Counter(
        get_sample_attributes(row)[1] for row in tables.samples
    )
    assert sum(report["country", "anomalies"].values()) == anomaly_count
    assert sum(report["cluster", "anomalies"].values()) == anomaly_count

    best_fits = {str(k): brute.fit_best_kmeans(points, k) for k in range(2, 7)}
    assert (
        set(report["k", "inertia"]) == set(report["k", "silhouette"]) == set(best_fits)
    )
    assert all(
        report["k", "inertia"][k] <= 1.05 * inertia
        for k, (inertia, _) in best_fits.items()
    )
    _, labels = best_fits["3"]
    silhouette = brute.compute_silhouette_scores(points, labels).mean()
    assert report["k", "silhouette"]["3"] == pytest.approx(silhouette, abs=0.03)
    sizes = sorted(report["cluster", "samples"].values())
    assert sizes == pytest.approx(sorted(np.bincount(labels)), abs=sample_count / 100)


@parametrize_queries(anomalies.genomics_curate_anomalies)
def test_curated_anomalies_are_top_one_percent_by_distance(result, tables):
    space = tables.complete_space
    scored = zip(space.rows, space.lengths, is_anomaly(space))
    assert_same_rows(
        result,
        [
            (*get_sample_attributes(row), score)
            for row, score, flagged in scored
            if flagged
        ],
    )


@parametrize_queries(anomalies.genomics_anomalies_by_group)
def test_anomalies_are_counted_per_group(result, tables):
    space = tables.complete_space
    groups = {("*", "*"): list(is_anomaly(space))}
    for row, flagged in zip(space.rows, is_anomaly(space)):
        for dimension in ("country", "molecular_subtype", "batch"):
            groups.setdefault((dimension, brute.category(row[dimension])), []).append(
                flagged
            )
    expected = [
        (*group, len(flags), sum(flags), 100 * np.mean(flags))
        for group, flags in groups.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(anomalies.genomics_anomaly_histogram)
def test_histogram_bins_all_scores(result, tables):
    scores = tables.complete_space.lengths
    counts, edges = np.histogram(scores, 50)
    anomaly_counts, _ = np.histogram(scores[is_anomaly(tables.complete_space)], edges)
    thresholds = [brute.nearest_rank_percentile(scores, 99)] * 50
    assert_same_rows(
        result, zip(range(50), edges, edges[1:], counts, anomaly_counts, thresholds)
    )


@parametrize_queries(anomalies.genomics_anomaly_heatmap)
def test_heatmap_includes_all_features_for_ranked_anomalies(result, tables):
    space = tables.complete_space
    ids, scores = space.ids, space.lengths
    ranked_indices = sorted(
        np.flatnonzero(is_anomaly(space)), key=lambda i: (-scores[i], ids[i])
    )
    expected = [
        (ids[i], feature, z_score, scores[i], rank)
        for rank, i in enumerate(ranked_indices, start=1)
        for feature, z_score in zip(tables.features, space.scaled[i])
    ]
    assert_same_rows(result, expected)


@parametrize_queries(anomalies.genomics_isolation_forest)
def test_isolation_scores_correlate_with_mahalanobis_distance(result, tables):
    space = tables.filled_space
    ids, scores, decisions, labels = map(np.array, zip(*sorted(collect_rows(result))))
    assert ids.tolist() == space.ids
    assert 0 < scores.min() and scores.max() < 1
    assert decisions == pytest.approx(
        brute.nearest_rank_percentile(scores, 99) - scores
    )
    assert (labels == np.where(decisions < 0, -1, 1)).all()
    distance = np.linalg.norm(space.points / space.points.std(axis=0), axis=1)
    assert (
        np.corrcoef(scores.argsort().argsort(), distance.argsort().argsort())[0, 1]
        >= 0.8
    )
    assert (
        distance[labels == -1] >= brute.nearest_rank_percentile(distance, 90)
    ).mean() >= 0.8


@parametrize_queries(anomalies.genomics_isolation_histogram)
def test_isolation_histogram_flags_top_one_percent(result, tables):
    bin_ids, low, high, counts, anomaly_counts, threshold = map(
        np.array, zip(*sorted(collect_rows(result)))
    )
    assert bin_ids.tolist() == list(range(50)) and low[1:] == pytest.approx(high[:-1])
    assert counts.sum() == len(tables.samples) and counts[0] and counts[-1]
    assert anomaly_counts.sum() == len(tables.samples) // 100
    assert (
        not anomaly_counts[high <= threshold].any()
        and (anomaly_counts == counts)[low > threshold].all()
    )


@parametrize_queries(stream_genomics_anomalies)
def test_streaming_alerts_use_model_fitted_on_historical_samples(result, tables):
    assert_same_rows(result, alerts(tables))
