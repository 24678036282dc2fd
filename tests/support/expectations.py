"""Expected output rows for each job, whether it runs uninterrupted or is stopped and resumed."""

from datetime import datetime

import numpy as np

from histolake.datasets import NON_FEATURE_COLUMNS
from tests.support import brute_force as brute


def daily_ledger(tables: brute.ReferenceTables) -> list[tuple]:
    return [
        (
            day,
            len(files),
            sum(not file["content"] for file in files),
            sum(len(file["good"]) for file in files),
            sum(len(file["records"]) - len(file["good"]) for file in files),
        )
        for day, files in brute.group_rows(
            tables.csv_files, lambda f: f["arrived_at"].date()
        ).items()
    ]


def monthly_loads(tables: brute.ReferenceTables) -> list[tuple]:
    files_by_month = brute.group_rows(
        tables.fragments, lambda file: file["arrived_at"].date().replace(day=1)
    )
    loads, target_rows = [], []
    for month, files in sorted(files_by_month.items()):
        batch_rows = [row for file in files for row in file["rows"]]
        previous_count = len(target_rows)
        target_rows = brute.distinct(target_rows + batch_rows)
        loads.append(
            (
                month,
                len(files),
                len(batch_rows),
                len(target_rows) - previous_count,
                len(target_rows),
            )
        )
    return loads


def alerts(tables: brute.ReferenceTables) -> list[tuple]:
    dated_samples = [row for row in tables.complete_samples if row["assayed_at"]]
    periods = brute.group_rows(
        dated_samples, lambda row: row["assayed_at"] >= datetime(2025, 7, 1)
    )
    baseline_pca = brute.fit_pca_space(periods[False], tables.features, ddof=1)
    new_values, baseline_values = (
        brute.to_matrix(periods[is_new], tables.features) for is_new in (True, False)
    )
    scores = np.linalg.norm(
        brute.standardised(new_values, baseline_values, ddof=1)
        @ baseline_pca.loadings.T,
        axis=1,
    )
    threshold = brute.nearest_rank_percentile(baseline_pca.lengths, 99)
    return [
        (row["sample_id"], row["assayed_at"], score, threshold)
        for row, score in zip(periods[True], scores)
        if score >= threshold
    ]


def catalogue(tables: brute.ReferenceTables) -> list[tuple]:
    hash_groups = brute.group_rows(
        tables.valid_images, lambda image: image["file_hash"]
    ).values()
    columns = ("file_hash", "path", "category", "width", "height")
    return [(*map(copies[0].get, columns), len(copies)) for copies in hash_groups]


def layer_sizes(tables: brute.ReferenceTables) -> list[tuple]:
    labelled_count = len(brute.cleanse(tables.ingested_cases).rows)
    samples = brute.distinct(tables.fragment_rows)
    numeric_columns = {
        name
        for row in samples
        for name, value in row.items()
        if type(value) in (int, float)
    }
    features = numeric_columns - set(NON_FEATURE_COLUMNS)
    values = brute.to_matrix(
        [dict.fromkeys(features) | row for row in samples], features
    )
    return [
        ("clinical", "raw", len(tables.ingested_cases)),
        ("clinical", "cleanse", labelled_count),
        ("clinical", "curated", labelled_count),
        ("genomics", "raw", len(tables.fragment_rows)),
        ("genomics", "cleanse", len(samples)),
        ("genomics", "curated", np.isfinite(values).all(axis=1).sum()),
        ("images", "raw", len(tables.valid_images)),
        ("images", "cleanse", len(tables.usable_images)),
    ]
