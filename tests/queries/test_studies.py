"""Test model, group and outcome comparison queries against NumPy reference implementations."""

from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from histolake.datasets import DURATION_COLUMNS, MEASUREMENT_COLUMNS, RANGE_RULES
from histolake.plans.clinical.diagnosis import clinical_forest_depths
from histolake.plans.clinical.presentation import dashboard_clinical_tab
from histolake.plans.clinical.scoring import clinical_logistic_scoring
from histolake.plans.genomics.clusters import genomics_feature_exclusion
from histolake.plans.genomics.geography import genomics_bias_screen
from histolake.plans.genomics.ingest import genomics_bulk_load
from histolake.plans.genomics.outcomes import genomics_cluster_survival
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.queries import parametrize_queries

# Below this sample size, model quality metrics are too noisy to assert on.
MIN_CASES = 1_000


@parametrize_queries(dashboard_clinical_tab)
def test_scatter_matrix_includes_all_cases_for_each_pair_of_top_five_features(
    result, tables
):
    cases, rows = tables.cases, collect_rows(result)
    feature_by_rank = {row[1]: row[4] for row in rows} | {
        row[2]: row[5] for row in rows
    }
    expected = [
        (
            case["row_no"],
            x,
            y,
            case["diagnosis"],
            feature_by_rank[x],
            feature_by_rank[y],
        )
        + tuple(
            values[MEASUREMENT_COLUMNS.index(feature_by_rank[rank])] for rank in (x, y)
        )
        for case, values in zip(cases.rows, cases.values.tolist())
        for x, y in combinations(range(1, 6), 2)
    ]
    assert_same_rows(result, expected)
    assert (
        len(set(feature_by_rank.values()) & set(dict(cases.fisher_ranking()[:10]))) >= 3
    )


@parametrize_queries(clinical_forest_depths)
def test_deeper_forests_reduce_training_loss_on_same_split(result, tables):
    cases = tables.cases
    train_losses = {}
    test_masks = set()
    for depth, rows in brute.group_rows(
        sorted(collect_rows(result)), lambda row: row[0]
    ).items():
        _, row_nos, splits, labels, probabilities = map(np.array, zip(*rows))
        assert row_nos.tolist() == [case["row_no"] for case in cases.rows]
        assert np.array_equal(labels, cases.is_malignant)
        is_test = splits == "test"
        test_masks.add(is_test.tobytes())
        train_losses[depth] = np.square(probabilities - labels)[~is_test].mean()
        if len(rows) >= MIN_CASES:
            auc = brute.auc(probabilities[is_test], cases.is_malignant[is_test])
            assert auc >= cases.best_single_auc(is_test) - 0.02
    assert list(train_losses) == [5, 10, 30] and len(test_masks) == 1
    assert len(cases.rows) < MIN_CASES or train_losses[5] >= max(
        train_losses[10], 2 * train_losses[30]
    )


@parametrize_queries(clinical_logistic_scoring)
def test_scores_match_reference_l2_logistic_regression(result, tables):
    cases = tables.cases
    train = np.nan_to_num(cases.values)

    def build_design_matrix(values):
        return np.column_stack(
            [brute.standardised(values, train, 0), np.ones(len(values))]
        )

    x = build_design_matrix(train)
    weights = np.zeros(31)
    penalty = np.diag([1.0] * 30 + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - cases.is_malignant) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x + penalty, gradient)

    ingested = [case for case in tables.ingested_cases if case["id"] is not None]
    values = brute.to_matrix(ingested, MEASUREMENT_COLUMNS)
    imputed = brute.impute_median(
        brute.to_matrix(tables.first_cases, MEASUREMENT_COLUMNS)
    )
    for column, reference in zip(values.T, imputed.T):
        q1, median, q3 = (
            brute.nearest_rank_percentile(reference, percent)
            for percent in (25, 50, 75)
        )
        column[np.isnan(column)] = median
        if q1 < q3:
            column[:] = column.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    expected = 1 / (1 + np.exp(-build_design_matrix(np.nan_to_num(values)) @ weights))
    actual_by_id = {row[0]: row[1:] for row in collect_rows(result)}
    assert len(result) == len(ingested)
    for case, expected_probability in zip(ingested, expected):
        path, diagnosis, probability, predicted = actual_by_id[case["id"]]
        label = brute.category(case["diagnosis"])
        assert (path, diagnosis) == (
            case["path"],
            label if label in ("M", "B") else None,
        )
        assert probability == pytest.approx(expected_probability, abs=0.002)
        assert predicted == ("M" if probability > 0.5 else "B")


@parametrize_queries(genomics_feature_exclusion)
def test_feature_exclusion_clusters_both_projections_and_minimises_reassignments(
    result, tables
):
    ids, pc1, pc2, gene_labels, full_labels, reassigned = map(
        np.array, zip(*sorted(collect_rows(result)))
    )
    genes = [name for name in tables.features if name not in brute.CLINICAL_FEATURES]
    space = brute.fit_pca_space(tables.samples, genes, ddof=0)
    assert ids.tolist() == space.ids and np.allclose(
        np.column_stack([pc1, pc2]), space.plane
    )
    brute.assert_good_clustering(space.plane, gene_labels)
    brute.assert_good_clustering(tables.filled_space.plane, full_labels)
    assert np.array_equal(reassigned, gene_labels != full_labels)
    assert reassigned.sum() == min(
        (np.take(perm, gene_labels) != full_labels).sum()
        for perm in permutations(range(3))
    )


@parametrize_queries(genomics_bias_screen)
def test_bias_screen_matches_one_way_anova(result, tables):
    expected = []
    columns = brute.to_matrix(tables.samples, tables.features).T
    for factor in ("country", "population", "batch", "molecular_subtype"):
        labels = np.array([brute.category(row[factor]) for row in tables.samples])
        for feature, values in zip(tables.features, columns):
            is_valid = (labels != "UNKNOWN") & np.isfinite(values)
            groups = [
                values[is_valid & (labels == name)]
                for name in np.unique(labels[is_valid])
            ]
            ss_between = sum(
                len(group) * (group.mean() - values[is_valid].mean()) ** 2
                for group in groups
            )
            ss_within = sum(len(group) * group.var() for group in groups)
            n = is_valid.sum()
            k = len(groups)
            eta_squared = (
                ss_between / (ss_between + ss_within)
                if k > 1 and np.ptp(values[is_valid])
                else None
            )
            is_f_defined = k > 1 and any(map(np.ptp, groups))
            f_statistic = (
                ss_between / (k - 1) / (ss_within / (n - k)) if is_f_defined else None
            )
            expected.append((factor, feature, n, k, eta_squared, f_statistic))
    assert_same_rows(result, expected)


@parametrize_queries(genomics_cluster_survival)
def test_cluster_survival_matches_kaplan_meier_estimate(result, tables):
    centroids = np.array(sorted({(row[0], *row[3:5]) for row in collect_rows(result)}))[
        :, 1:
    ]
    clusters = brute.compute_pairwise_distances(
        tables.filled_space.plane, centroids
    ).argmin(axis=1)
    brute.assert_good_clustering(tables.filled_space.plane, clusters)
    endpoints = {
        "death": ("survival_months", "vital_status", ["ALIVE", "DECEASED"]),
        "recurrence": ("recurrence_free_months", "recurrence_event", ["NO", "YES"]),
    }
    expected = []
    for endpoint, (duration_column, status_column, valid_statuses) in endpoints.items():
        (months,) = brute.to_matrix(tables.samples, [duration_column]).T
        statuses = np.array(
            [brute.category(row[status_column]) for row in tables.samples]
        )
        for cluster, centroid in enumerate(centroids.tolist()):
            in_cohort = (
                (clusters == cluster)
                & np.isin(statuses, valid_statuses)
                & (abs(months - 300) <= 300)
            )
            events = Counter(
                months[in_cohort & (statuses == valid_statuses[1])].tolist()
            )
            survival = 1.0
            for time in sorted({0.0, *events}):
                at_risk = int((months[in_cohort] >= time).sum())
                survival *= 1 - events[time] / max(at_risk, 1)
                expected.append(
                    (
                        cluster,
                        endpoint,
                        time,
                        *centroid,
                        at_risk,
                        events[time],
                        survival,
                    )
                )
    assert_same_rows(result, expected)


@parametrize_queries(genomics_bulk_load)
def test_bulk_load_attributes_distinct_rows_to_first_source_file(result, tables):
    raw_rows = [
        row | {name: brute.to_number(row[name]) for name in DURATION_COLUMNS}
        for row in tables.rows("genomics_raw")
    ]
    fragments = sorted(
        tables.fragments, key=lambda file: (file["arrived_at"], file["path"])
    )
    rows_by_path = {"genomics_raw": raw_rows} | {
        file["path"]: file["rows"] for file in fragments
    }
    first_seen_ids = set(
        map(
            id,
            brute.distinct(
                [row for rows in rows_by_path.values() for row in rows][::-1]
            ),
        )
    )

    def is_out_of_range(row):
        return any(
            not low <= (row[name] or 0) <= high for name, low, high in RANGE_RULES
        )

    expected = []
    for path, rows in rows_by_path.items():
        new_rows = [row for row in rows if id(row) in first_seen_ids]
        non_null_count = sum(
            cell is not None for row in new_rows for cell in row.values()
        )
        expected.append(
            (
                path,
                len(rows),
                len(new_rows),
                non_null_count,
                sum(map(is_out_of_range, new_rows)),
            )
        )
    assert_same_rows(result, expected)
