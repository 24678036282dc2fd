"""Tests for physical plan properties that queries need to scale to large inputs."""

import pytest

from histolake.plans.clinical.ingest import clinical_csv_schema_audit
from histolake.plans.clinical.quality import clinical_null_profile
from histolake.plans.clinical.separability import clinical_fisher_ranking
from histolake.plans.genomics.quality import (
    genomics_batch_quality,
    genomics_category_counts,
)
from histolake.plans.images.cleanse import image_aspect_outliers, image_removal_funnel
from histolake.plans.images.ingest import image_scan_summary
from histolake.plans.images.quality import image_dimension_stats
from histolake.plans.operations.runs import run_log_summary, run_restart_plan


@pytest.fixture
def plan_of(spark, made_up, capsys):
    def explain(query):
        query(spark, made_up.path).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        clinical_null_profile,
        clinical_fisher_ranking,
        genomics_batch_quality,
        image_removal_funnel,
    ],
)
def test_multi_column_reports_use_single_scan_without_python_udfs_or_joins(
    plan_of, query
):
    plan = plan_of(query)
    assert plan.count("ReadSchema") == 1 and "Python" not in plan and "Join" not in plan


def test_csv_files_are_parsed_in_the_jvm(plan_of):
    assert "Python" not in plan_of(clinical_csv_schema_audit)


def test_sample_deduplication_allows_column_pruning(plan_of):
    assert "_expr" not in plan_of(genomics_category_counts)


def test_size_filter_is_pushed_down(plan_of):
    assert "GreaterThan(width,0)" in plan_of(image_dimension_stats)


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of(image_aspect_outliers)
    assert "partial_min_by" in plan and "Window" not in plan


def test_expensive_expressions_are_evaluated_once_per_row(plan_of):
    assert plan_of(run_log_summary).count("from_json(") == 1
    assert plan_of(run_restart_plan).count("from_json(") == 1
    scan_plan = plan_of(image_scan_summary)
    assert scan_plan.count("other_header(") == 1 and "md5" not in scan_plan
