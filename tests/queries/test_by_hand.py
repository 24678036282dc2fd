"""Cross-check every query that has reference SQL against hand-computed expected rows."""

from datetime import date
from math import sqrt

import duckdb
import pytest

from histolake.plans.catalogue import discover_queries
from histolake.plans.sql_statements import sql_statement
from tests.support.by_hand import JANUARY, write_tables
from tests.support.compare import assert_same_rows
from tests.support.queries import parametrize_queries

# Four kinds of measure: varying, partially missing, constant and entirely missing.
RADIUS = "radius_mean"
TEXTURE = "texture_mean"
CONSTANT = "perimeter_mean"
ABSENT = "area_mean"
SELECT_ALL = "FROM result"


def among(column: str, *values: str) -> str:
    return f"FROM result WHERE {column} IN ({', '.join(map(repr, values))})"


# Query name -> (total row count, SQL selecting the subset to check, *expected rows of that subset).
CASES = {
    "clinical_auc_by_measure": (
        30,
        among("measure", RADIUS, TEXTURE, CONSTANT, ABSENT),
        (RADIUS, 2, 3, 5.5 / 6),
        (TEXTURE, 1, 3, 0.0),
        (CONSTANT, 2, 3, 0.5),
        (ABSENT, 0, 0, None),
    ),
    "clinical_cleanse": (
        4,
        f"SELECT row_no, id, diagnosis, {RADIUS}, {TEXTURE}, {ABSENT} FROM result",
        (1, 10, "M", 4.0, 1.0, None),
        (2, 11, "M", 6.0, 2.0, None),
        (3, 12, "B", 2.0, 3.0, None),
        (4, None, "B", 4.0, 2.0, None),
    ),
    "clinical_cleanse_summary": (
        1,
        "SELECT * REPLACE (empty_columns[:2] AS empty_columns) FROM result",
        (7, ["area_mean", "area_se"], 1, 1, 1, 4, 2, 2, 1),
    ),
    "clinical_correlation_matrix": (
        900,
        among("measure_a", RADIUS, TEXTURE) + " AND n > 0",
        (RADIUS, RADIUS, 6, 1.0, False),
        (RADIUS, TEXTURE, 4, -7 / sqrt(55), False),
        (RADIUS, CONSTANT, 6, None, False),
        (TEXTURE, RADIUS, 4, -7 / sqrt(55), True),
        (TEXTURE, TEXTURE, 4, 1.0, False),
        (TEXTURE, CONSTANT, 4, None, False),
    ),
    "clinical_describe_by_class": (
        60,
        among("measure", RADIUS, TEXTURE),
        ("M", RADIUS, 2, 5.0, sqrt(2), 4.0, 4.5, 5.0, 5.5, 6.0),
        ("B", RADIUS, 3, 2.0, 2.0, 0.0, 1.0, 2.0, 3.0, 4.0),
        ("M", TEXTURE, 1, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("B", TEXTURE, 3, 3.0, 1.0, 2.0, 2.5, 3.0, 3.5, 4.0),
    ),
    "clinical_duplicate_ids": (1, SELECT_ALL, (10, 2, 1, 1, 2, True)),
    "clinical_fisher_ranking": (
        30,
        among("measure", RADIUS, TEXTURE, CONSTANT, ABSENT),
        (RADIUS, 5.0, 2.0, 2.0, 4.0, 1.5, 1),
        (CONSTANT, 5.0, 5.0, 0.0, 0.0, 0.0, 2),
        (ABSENT, None, None, None, None, None, 3),
        (TEXTURE, 1.0, 3.0, None, 1.0, None, 28),
    ),
    "clinical_label_audit": (
        6,
        SELECT_ALL,
        ("M", "M", "valid", 1),
        ("B", "B", "valid", 2),
        (" m ", "M", "repaired", 1),
        ("b", "B", "repaired", 1),
        ("M\t", None, "invalid", 1),
        (None, None, "missing", 1),
    ),
    "clinical_median_imputation": (
        30,
        among("measure", RADIUS, TEXTURE, ABSENT),
        (RADIUS, 5, 1, 4.0, 23.2, 20.0),
        (TEXTURE, 3, 3, 2.0, 2.0, 2.0),
        (ABSENT, 0, 0, None, None, None),
    ),
    "clinical_null_profile": (
        33,
        among("column_name", "id", "diagnosis", TEXTURE, CONSTANT, "*"),
        ("id", 7, 2, 28.57),
        ("diagnosis", 7, 1, 14.29),
        (TEXTURE, 7, 3, 42.86),
        (CONSTANT, 7, 0, 0.0),
        ("*", 224, 196, 87.5),
    ),
    "clinical_outlier_bounds": (
        30,
        among("measure", RADIUS, TEXTURE, ABSENT),
        (RADIUS, 4.0, 6.0, 1.0, 9.0, 0, 1, 29 / 6),
        (TEXTURE, 2.0, 2.0, None, None, 0, 0, 2.0),
        (ABSENT, None, None, None, None, 0, 0, None),
    ),
    "clinical_radar_means": (
        60,
        among("measure", RADIUS, CONSTANT),
        ("M", RADIUS, 2, 1.8 / sqrt(4.16)),
        ("B", RADIUS, 3, -1.2 / sqrt(4.16)),
        ("M", CONSTANT, 2, 0.0),
        ("B", CONSTANT, 3, 0.0),
    ),
    "clinical_roc_curve": (
        9,
        among("measure", RADIUS, CONSTANT),
        (RADIUS, 6.0, 1, 0, 0.5, 0.0),
        (RADIUS, 4.0, 2, 1, 1.0, 1 / 3),
        (RADIUS, 2.0, 2, 2, 1.0, 2 / 3),
        (RADIUS, 0.0, 2, 3, 1.0, 1.0),
        (CONSTANT, 5.0, 2, 3, 1.0, 1.0),
    ),
    "clinical_scatter_grid": (
        5,
        SELECT_ALL,
        *((RADIUS, CONSTANT, "M", x_bin, 0, 1) for x_bin in (33, 49)),
        *((RADIUS, CONSTANT, "B", x_bin, 0, 1) for x_bin in (0, 16, 33)),
    ),
    "clinical_screening_scores": (
        3,
        SELECT_ALL,
        (RADIUS, 3.5, 2, 1, 0, 2, 0.8, 2 / 3, 1.0, 0.8),
        (TEXTURE, 2.0, 1, 0, 0, 3, 1.0, 1.0, 1.0, 1.0),
        (CONSTANT, 5.0, 0, 0, 2, 3, 0.6, 0.0, 0.0, 0.0),
    ),
    "genomics_batch_quality": (
        2,
        SELECT_ALL,
        ("B1", 4, 3, 1, 2, 1, 1),
        ("UNKNOWN", 2, 2, 0, 2, 1, 0),
    ),
    "genomics_category_counts": (
        11,
        among("column_name", "country"),
        ("country", "NEW_LAND", 2, 2, 1),
        ("country", "NEW LAND", 1, 1, 1),
        ("country", "UNKNOWN", 2, 1, 2),
    ),
    "genomics_coexpression_pairs": (1, SELECT_ALL, ("akt1_expr", "esr1_expr", 4, -1.0)),
    "genomics_column_profile": (
        29,
        among(
            "column_name", "country", "survival_months", "brca2_germline", "esr1_expr"
        ),
        ("country", 4, 1, 0, 20.0, False, False),
        ("survival_months", 8, 0, 1, 0.0, False, False),
        ("brca2_germline", 18, 5, 0, 100.0, True, False),
        ("esr1_expr", 19, 0, 1, 0.0, False, True),
    ),
    "genomics_country_counts": (
        2,
        SELECT_ALL,
        ("NEW LAND", 3, 60.0),
        ("UNKNOWN", 2, 40.0),
    ),
    "genomics_country_profile": (
        36,
        among("feature", "esr1_expr"),
        ("NEW_LAND", "esr1_expr", 2, 2, 3.0, sqrt(8)),
        ("NEW LAND", "esr1_expr", 1, 1, 3.0, None),
        ("UNKNOWN", "esr1_expr", 2, 1, 9.0, None),
    ),
    "genomics_range_validation": (
        3,
        SELECT_ALL,
        ("age_at_diagnosis", 0.0, 120.0, 0, 6, 0, 1, 1),
        ("survival_months", 0.0, 600.0, 1, 5, 0, 0, 0),
        ("recurrence_free_months", 0.0, 600.0, 0, 6, 1, 0, 1),
    ),
    "genomics_subtype_by_country": (
        9,
        among("country", "UNKNOWN"),
        ("UNKNOWN", "A", 0, 0.0, 0.0),
        ("UNKNOWN", "B", 1, 50.0, 50.0),
        ("UNKNOWN", "UNKNOWN", 1, 50.0, 100.0),
    ),
    "genomics_subtype_markers": (
        16,
        among("molecular_subtype", "A") + " AND marker_rank <= 4",
        ("A", 1, "akt1_expr", -4.0, -14.0, 2.5),
        ("A", 2, "esr1_expr", 2.0, 7.0, 2.5),
        ("A", 3, "brca1_expr", 0.0, 0.0, 0.0),
        ("A", 4, "brca2_expr", 0.0, 0.0, 0.0),
    ),
    "image_aspect_outliers": (
        2,
        "SELECT path, aspect_ratio, shape FROM result",
        ("c", 2.02, "wide"),
        ("e", 0.48, "tall"),
    ),
    "image_brightness_box": (
        2,
        SELECT_ALL,
        ("benign", 2, 12.5, 15.0, 17.5, 10.0, 20.0, 0),
        ("Normal", 1, 30.0, 30.0, 30.0, 30.0, 30.0, 0),
    ),
    "image_class_balance": (2, SELECT_ALL, ("benign", 3, 75.0), ("Normal", 1, 25.0)),
    "image_cleanse": (4, "SELECT path FROM result", ("a",), ("c",), ("d",), ("e",)),
    "image_dimension_stats": (
        1,
        SELECT_ALL,
        (7, 24, 101, 75.0, 50, 50, 50.0, 4, ["L"], ["PNG"], [1]),
    ),
    "image_duplicate_report": (2, SELECT_ALL, ("h1", "b", "a", 2), ("h3", "g", "f", 2)),
    "image_figure_data": (
        3,
        SELECT_ALL,
        ("benign", 100, 50, 2, 3, 75.0),
        ("benign", 101, 50, 1, 3, 75.0),
        ("Normal", 24, 50, 1, 1, 25.0),
    ),
    "image_label_conflicts": (1, SELECT_ALL, ("h1", 0, 1, 1, "a", "benign")),
    "image_metrics_report": (
        29,
        among("section", "brightness", "aspect_ratio")
        + " AND statistic NOT IN ('min', 'max')",
        ("brightness", "benign", "mean", 15.0),
        ("brightness", "benign", "std", sqrt(50)),
        ("brightness", "Normal", "mean", 30.0),
        ("brightness", "Normal", "std", None),
        ("aspect_ratio", "*", "mean", 1.625),
        ("aspect_ratio", "*", "std", sqrt(1.7483 / 3)),
        ("aspect_ratio", "*", "extreme", 2.0),
    ),
    "image_removal_funnel": (
        4,
        SELECT_ALL,
        (1, "exact_duplicate", 9, 1, 8),
        (2, "hash_duplicate", 8, 2, 6),
        (3, "invalid_dimensions", 6, 1, 5),
        (4, "unknown_category", 5, 1, 4),
    ),
    "run_log_summary": (
        3,
        SELECT_ALL,
        ("image_cleanse", 1, 1, 0, 0, 0, 7, JANUARY),
        ("image_ingest", 3, 1, 1, 1, 0, 9, JANUARY),
        ("*unreadable*", 1, 0, 0, 0, 1, 0, None),
    ),
    "run_restart_plan": (
        2,
        SELECT_ALL,
        ("x", "image", "SUCCESS", "SUCCESS", "cleanse"),
        ("y", "image", "FAILED", None, "ingest"),
    ),
    "schema_drift": (
        4,
        SELECT_ALL,
        (4, "age", "x", 2, "retyped", "double", "long"),
        (1, "age", "x", 4, "removed", "long", None),
        (1, "Age", "x", 4, "added", None, "long"),
        (1, "bmi", "x", 4, "nullability", "double", "double"),
    ),
    "clinical_genomics_integration": (
        4,
        SELECT_ALL,
        (1, 10, 1, "M", "NEW_LAND", "A", 4.0, None, 1.0),
        (2, 10, 1, "M", "NEW LAND", "A", 4.0, None, 3.0),
        (3, 11, 2, "M", "NEW_LAND", "B", 6.0, None, 5.0),
        (5, 12, 3, "B", "UNKNOWN", "UNKNOWN", 2.0, None, None),
    ),
    "stream_clinical_separability": (
        60,
        among("measure", RADIUS),
        (date(2025, 1, 1), RADIUS, 2, 2, 5.0, 3.0, 1.0),
        (date(2025, 2, 1), RADIUS, 0, 1, None, 0.0, None),
    ),
    "stream_clinical_upsert": (
        4,
        f"SELECT id, row_no, versions, diagnosis, {RADIUS}, {TEXTURE} FROM result",
        (10, 5, 2, "B", 0.0, 4.0),
        (11, 2, 1, "M", 6.0, None),
        (12, 3, 1, "B", 2.0, 3.0),
        (13, 7, 1, None, None, None),
    ),
    "stream_genomics_quality": (
        3,
        SELECT_ALL,
        (date(2025, 1, 6), 3, 1, 0, 1),
        (date(2025, 1, 13), 1, 0, 1, 0),
        (None, 1, 0, 0, 1),
    ),
    "stream_image_class_balance": (
        4,
        SELECT_ALL,
        (date(2025, 1, 1), "benign", 2, 200 / 3),
        (date(2025, 1, 1), "malignant", 1, 100 / 3),
        (date(2025, 2, 1), "benign", 1, 100 / 3),
        (date(2025, 2, 1), "normal", 2, 200 / 3),
    ),
}


@pytest.fixture(scope="module")
def small_results(run_selected, tmp_path_factory):
    return run_selected("small_query", write_tables(tmp_path_factory.mktemp("by_hand")))


@pytest.fixture
def small_query(request):
    return request.param


@parametrize_queries(
    *filter(sql_statement, discover_queries().values()), fixture="small_query"
)
def test_query_matches_hand_computed_rows(small_query, small_results):
    row_count, subset_sql, *expected = CASES[small_query.__name__]
    result = small_results[small_query].result()
    assert len(result) == row_count
    assert_same_rows(
        duckdb.from_arrow(result).query("result", subset_sql).fetchall(), expected
    )
