import math
from collections import Counter

import numpy as np
import pytest

from histolake.datasets import CASE_COLUMNS, MEASUREMENT_COLUMNS
from histolake.plans.clinical import (
    diagnosis,
    ingest,
    presentation,
    reports,
    separability,
)
from histolake.streaming.clinical import stream_clinical_deliveries
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expectations import daily_ledger
from tests.support.queries import parametrize_queries

# Below this sample size, model quality metrics are too noisy to assert on.
MIN_CASES = 1_000


def assert_split_ratio(test_size, cases):
    assert abs(test_size - 0.2 * len(cases.rows)) <= 1.6 * math.sqrt(len(cases.rows))


@parametrize_queries(ingest.clinical_ingest)
def test_ingest_keeps_first_record_per_patient(result, tables):
    assert_same_rows(result, [row.values() for row in tables.ingested_cases])


@parametrize_queries(ingest.clinical_csv_quarantine)
def test_quarantine_lists_records_with_wrong_field_count(result, tables):
    expected = [
        (file["path"], record_no, len(file["header"]), len(fields), raw_record[:200])
        for file in tables.csv_files
        for record_no, (fields, raw_record) in enumerate(file["records"], start=1)
        if len(fields) != len(file["header"])
    ]
    assert_same_rows(result, expected)


@parametrize_queries(ingest.clinical_csv_schema_audit)
def test_schema_audit_finds_missing_extra_and_non_numeric_columns(result, tables):
    expected = []
    for file in tables.csv_files:
        if not (header := set(file["header"])):
            continue
        cells = (
            (name, row[name])
            for row in file["good"]
            for name in header & set(MEASUREMENT_COLUMNS)
        )
        non_blank = ((name, cell) for name, cell in cells if cell.strip(" "))
        non_numeric = Counter(
            name for name, cell in non_blank if brute.to_number(cell) is None
        )
        expected += [
            (file["path"], name, "missing", 0) for name in set(CASE_COLUMNS) - header
        ]
        expected += [
            (file["path"], name, "extra", 0) for name in header - set(CASE_COLUMNS)
        ]
        expected += [
            (file["path"], name, "not_numeric", count)
            for name, count in non_numeric.items()
        ]
    assert_same_rows(result, expected)


@parametrize_queries(stream_clinical_deliveries)
def test_streamed_deliveries_are_counted_by_day(result, tables):
    assert_same_rows(result, daily_ledger(tables))


@parametrize_queries(separability.clinical_files_to_separability)
def test_computes_fisher_ranking_from_raw_files(result, tables):
    is_missing = np.isnan(brute.to_matrix(tables.ingested_cases, MEASUREMENT_COLUMNS))
    imputed_counts = dict(
        zip(MEASUREMENT_COLUMNS, is_missing.sum(axis=0) * ~is_missing.all(axis=0))
    )
    ranking = enumerate(brute.cleanse(tables.ingested_cases).fisher_ranking(), start=1)
    expected = [
        (name, imputed_counts[name], ratio, rank) for rank, (name, ratio) in ranking
    ]
    assert_same_rows(result, expected)


@parametrize_queries(separability.clinical_violin_density)
def test_violin_density_approximates_exact_kde(result, tables):
    curves = brute.group_rows(sorted(collect_rows(result)), lambda row: row[:2])
    groups = {
        (label, name): tables.cases.of(label, name)
        for label in "MB"
        for name in MEASUREMENT_COLUMNS
    }
    assert set(curves) == {
        group for group, values in groups.items() if len(set(values)) > 1
    }
    for group, rows in curves.items():
        values = groups[group]
        stddev = values.std(ddof=1)
        iqr = np.ptp(np.percentile(values, [25, 75]))
        bandwidth = 1.059 * (min(stddev, iqr / 1.349) or stddev) * len(values) ** -0.2
        xs = np.linspace(values.min(), values.max(), 50)
        kernels = np.exp(-0.5 * (np.subtract.outer(xs, values) / bandwidth) ** 2)
        exact = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        assert_same_rows(
            [row[2:5] for row in rows], zip(range(50), xs, [bandwidth] * 50)
        )
        assert [row[5] for row in rows] == pytest.approx(exact, abs=0.002 * exact.max())


@parametrize_queries(presentation.clinical_pca_projection)
def test_pca_projection_uses_unscaled_features(result, tables):
    space = brute.fit_pca_space(
        [dict(zip(MEASUREMENT_COLUMNS, values)) for values in tables.cases.values],
        MEASUREMENT_COLUMNS,
        ddof=None,
    )
    keys = [(row["row_no"], row["id"], row["diagnosis"]) for row in tables.cases.rows]
    assert_same_rows(
        result, [(*key, *point[:3]) for key, point in zip(keys, space.points)]
    )


@parametrize_queries(presentation.clinical_figure_data)
def test_box_plots_show_top_six_features(result, tables):
    expected = []
    for rank, (feature, _) in enumerate(tables.cases.fisher_ranking()[:6], start=1):
        for label in "MB":
            values = tables.cases.of(label, feature)
            q1, median, q3 = np.percentile(values, [25, 50, 75])
            low = q1 - 1.5 * (q3 - q1)
            high = q3 + 1.5 * (q3 - q1)
            inliers = values[
                (values >= low - 1e-9 * abs(low)) & (values <= high + 1e-9 * abs(high))
            ]
            box_stats = (
                q1,
                median,
                q3,
                inliers.min(),
                inliers.max(),
                len(values) - len(inliers),
            )
            expected.append((feature, label, rank, len(values), *box_stats))
    assert_same_rows(result, expected)


@parametrize_queries(reports.clinical_metrics_report)
def test_report_summarises_cleansed_cases(result, tables):
    cases = tables.cases
    expected = [
        ("fisher", name, "ratio", ratio) for name, ratio in cases.fisher_ranking()
    ]
    for label in "MB":
        for name in MEASUREMENT_COLUMNS:
            values = cases.of(label, name)
            stat_values = [None] * 7
            if len(values):
                quartiles = np.percentile(values, [0, 25, 50, 75, 100])
                stat_values = values.mean(), values.std(ddof=1), *quartiles
            statistics = zip(
                ("mean", "std", "min", "p25", "p50", "p75", "max"), stat_values
            )
            expected += [
                (f"describe_{label}", name, *statistic) for statistic in statistics
            ]
    non_constant = np.flatnonzero(np.ptp(cases.values, axis=0) > 0)
    for (i, j), value in np.ndenumerate(np.corrcoef(cases.values[:, non_constant].T)):
        if i > j and abs(value) > 0.9:
            names = (
                MEASUREMENT_COLUMNS[non_constant[i]],
                MEASUREMENT_COLUMNS[non_constant[j]],
            )
            expected.append(("correlation", *names, value))
    actual = [
        row for row in collect_rows(result) if row[0] not in ("model", "importance")
    ]
    assert_same_rows(actual, expected)


@parametrize_queries(reports.clinical_metrics_report)
def test_report_evaluates_forest_on_test_split(result, tables):
    metrics = {
        name: value
        for section, _, name, value in collect_rows(result)
        if section == "model"
    }
    tp, fp, fn, tn = (metrics[name] for name in ("tp", "fp", "fn", "tn"))
    assert_split_ratio(tp + fp + fn + tn, tables.cases)
    assert [
        metrics[name] for name in ("accuracy", "precision", "recall", "f1")
    ] == pytest.approx(
        [
            (tp + tn) / (tp + fp + fn + tn),
            tp / (tp + fp),
            tp / (tp + fn),
            tp / (tp + (fp + fn) / 2),
        ]
    )
    assert metrics["auc"] >= tables.cases.best_single_auc() - 0.02
    importances = [
        value
        for section, _, _, value in collect_rows(result)
        if section == "importance"
    ]
    assert len(importances) == 10 and min(importances) >= 0 and sum(importances) <= 1


@parametrize_queries(diagnosis.clinical_curate_classification)
def test_scaler_is_fitted_on_train_split(result, tables):
    cases = tables.cases
    actual = sorted(collect_rows(result))
    keys = [(row["row_no"], row["id"], row["diagnosis"]) for row in cases.rows]
    assert [row[:4] for row in actual] == [(*key, float(key[2] == "M")) for key in keys]
    is_train = np.array([row[4] == "train" for row in actual])
    assert_split_ratio((~is_train).sum(), cases)
    values = np.nan_to_num(cases.values)
    has_variance = np.ptp(values[is_train], axis=0) > 0
    stddevs = np.where(has_variance, values[is_train].std(axis=0, ddof=1), np.inf)
    np.testing.assert_allclose([row[5] for row in actual], values / stddevs, rtol=1e-8)


@parametrize_queries(diagnosis.clinical_forest_predictions)
def test_forest_meets_baselines_on_test_split(result, tables):
    row_no, label, probability, prediction = map(
        np.array, zip(*sorted(collect_rows(result)))
    )
    is_test = np.isin([row["row_no"] for row in tables.cases.rows], row_no)
    assert_split_ratio(len(row_no), tables.cases)
    assert (label == tables.cases.is_malignant[is_test]).all()
    assert (prediction == (probability > 0.5)).all()
    assert (prediction == label).mean() > max(label.mean(), 1 - label.mean())
    assert (
        brute.auc(probability, label == 1)
        >= tables.cases.best_single_auc(is_test) - 0.01
    )


@parametrize_queries(diagnosis.clinical_forest_roc)
def test_roc_curve_is_monotonic_and_matches_auc(result, tables):
    _, tp, fp, tpr, fpr, auc = map(
        np.array, zip(*sorted(collect_rows(result), reverse=True))
    )
    assert_split_ratio(tp[-1] + fp[-1], tables.cases)
    assert (
        (np.diff(tp) >= 0).all()
        and (np.diff(fp) >= 0).all()
        and (np.diff(tp + fp) > 0).all()
    )
    assert tpr == pytest.approx(tp / tp[-1]) and fpr == pytest.approx(fp / fp[-1])
    assert auc == pytest.approx(np.trapezoid([0, *tpr], [0, *fpr]))
    assert auc[0] >= tables.cases.best_single_auc() - 0.02


@parametrize_queries(diagnosis.clinical_forest_confusion)
def test_confusion_matrix_has_all_cells_and_high_accuracy(result, tables):
    cells = {row[:2]: row[2:] for row in collect_rows(result)}
    assert set(cells) == {(0, 0), (0, 1), (1, 0), (1, 1)}
    assert_split_ratio(sum(count for count, _ in cells.values()), tables.cases)
    assert sum(fraction for _, fraction in cells.values()) == pytest.approx(1)
    assert cells[0, 0][1] + cells[1, 1][1] > 0.85


@parametrize_queries(diagnosis.clinical_feature_importance)
def test_feature_importance_is_consistent_with_fisher_ranking(result, tables):
    ranked = sorted(collect_rows(result), key=lambda row: (-row[1], row[0]))
    assert [rank for _, _, rank in ranked] == list(range(1, 31))
    assert sum(importance for _, importance, _ in ranked) == pytest.approx(1)
    top_fisher_features = {name for name, _ in tables.cases.fisher_ranking()[:10]}
    assert len(top_fisher_features & {name for name, _, _ in ranked[:5]}) >= 3
    value_ranges = dict(
        zip(MEASUREMENT_COLUMNS, np.ptp(np.nan_to_num(tables.cases.values), axis=0))
    )
    assert all(
        importance == 0 for name, importance, _ in ranked if not value_ranges[name]
    )


@parametrize_queries(diagnosis.clinical_score_undiagnosed)
def test_undiagnosed_predictions_mostly_match_nearest_centroid(result, tables):
    labels = np.array([brute.category(row["diagnosis"]) for row in tables.first_cases])
    values = np.nan_to_num(
        brute.impute_median(brute.to_matrix(tables.first_cases, MEASUREMENT_COLUMNS))
    )
    is_labelled = np.isin(labels, ["M", "B"])
    scaled = brute.standardised(values, values[is_labelled], ddof=0)
    centroids = brute.compute_centroids(scaled[is_labelled], labels[is_labelled])
    nearest = np.array(["B", "M"])[
        brute.compute_pairwise_distances(scaled[~is_labelled], centroids).argmin(axis=1)
    ]

    actual = sorted(collect_rows(result))
    unlabelled = [
        row for row, has_label in zip(tables.first_cases, is_labelled) if not has_label
    ]
    assert [row[:2] for row in actual] == [
        (row["row_no"], row["id"]) for row in unlabelled
    ]
    assert all(
        predicted == "BM"[probability > 0.5] for _, _, probability, predicted in actual
    )
    if is_labelled.sum() >= MIN_CASES:
        assert (nearest == [row[3] for row in actual]).mean() >= 0.8
