"""End-to-end tests against a shared lake built through the CLI from a folder landing zone."""

import json
import os
import shutil
from collections import Counter
from datetime import UTC
from pathlib import Path

import numpy as np
import pytest

from histolake.cli import main
from histolake.datasets import CASE_COLUMNS
from histolake.lake import Lake
from histolake.plans.genomics.samples import read_cleansed_samples
from histolake.plans.pipeline import JOBS, JobsFailed, count_rows_by_layer, run_lake
from histolake.sources.extracts import read_extract
from histolake.sources.landing import PACKED_TABLES, FolderLanding
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows
from tests.support.expectations import layer_sizes


@pytest.fixture(scope="module")
def landing(made_up, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    for dataset, table in PACKED_TABLES.items():
        for name, modified_at, content in (row.values() for row in made_up.rows(table)):
            path = root / dataset / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
            os.utime(path, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    return root


@pytest.fixture(scope="module")
def built(spark, landing, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    assert main(["run", "--lake", root, "--landing", str(landing)]) == 0
    return Lake(spark, root)


@pytest.fixture
def copy(built, lake):
    shutil.copytree(built.root, lake.root)
    return lake


def read_latest_summaries(lake):
    summaries = (
        json.loads(path.read_text())
        for path in sorted(Path(lake.root).glob("logs/*.json"))
    )
    return {summary["job"]: summary for summary in summaries}


def list_part_files(lake, table):
    return set(Path(lake.path(table)).rglob("part-*"))


def test_all_jobs_succeed_with_expected_layer_row_counts(built, made_up):
    statuses = {
        job: summary["status"] for job, summary in read_latest_summaries(built).items()
    }
    assert statuses == {job.name: "SUCCESS" for job in JOBS}
    assert_same_rows(count_rows_by_layer(built), layer_sizes(made_up))


def test_clinical_ingest_preserves_extra_columns_and_reports_quality_metrics(built):
    extra_columns = ["ID_2", "a.b", "my_notes"]
    assert built.read("raw/clinical").columns[:-3] == [*CASE_COLUMNS, *extra_columns]
    summary = read_latest_summaries(built)["clinical_ingest"]
    assert (
        summary["corrupt_records"] == built.read("raw/clinical_quarantine").count() == 4
    )
    assert summary["duplicates_removed"] == 6 and summary["null_counts"]["id"] == 7
    assert (
        "id" in summary["missing_columns"]
        and "smoothness_mean" in summary["retyped_columns"]
    )
    diagnoses = dict(
        built.spark.read.parquet(summary["diagnosis_values"]["table"]).collect()
    )
    assert {"M", "B", " m", None} < set(diagnoses)
    assert summary["diagnosis_values"]["distinct"] == len(diagnoses)


def test_cleanse_partitions_tables_adds_audit_columns_and_drops_empty_columns(built):
    partition_columns = {
        "clinical": "diagnosis",
        "genomics": "molecular_subtype",
        "images": "category",
    }
    for dataset, column in partition_columns.items():
        assert built.read(f"cleanse/{dataset}").columns[-2:] == [
            "_clean_ts",
            "_clean_job",
        ]
        folders = {
            file.parent.name for file in list_part_files(built, f"cleanse/{dataset}")
        }
        assert {folder.partition("=")[0] for folder in folders} == {column}
    assert "my_notes" not in built.read("cleanse/clinical").columns


def test_cleanse_summary_row_counts_reconcile(built):
    summaries = read_latest_summaries(built)
    clinical_summary = summaries["clinical_cleanse"]
    image_summary = summaries["image_cleanse"]
    outcomes = ("duplicates_removed", "null_labels", "invalid_labels", "final_rows")
    assert clinical_summary["initial_rows"] == sum(
        clinical_summary[outcome] for outcome in outcomes
    )
    assert (
        clinical_summary["remaining_nulls"]["radius_mean"] == 0
        and clinical_summary["clamped"]["texture_mean"] >= 1
    )
    assert list(image_summary["removed"].values()) == [0, 3, 0, 2]
    assert (
        image_summary["initial_rows"]
        == summaries["image_ingest"]["images_processed"]
        == 16
    )
    assert summaries["image_ingest"]["duplicates"]["surplus_files"] == 3


def test_subtype_filter_prunes_other_partitions(copy):
    # Corrupt this partition so that the read fails unless it is pruned.
    for file in list_part_files(copy, "cleanse/genomics/molecular_subtype=TYPE_A"):
        file.write_bytes(b"unreadable")
    filtered_df = read_cleansed_samples(copy, ["HR+/X=1%"])
    assert {row.molecular_subtype for row in filtered_df.collect()} == {"HR+/X=1%"}


@pytest.mark.parametrize(
    ("table", "rows"),
    {
        "figures/clinical_box_plots": 12,
        "figures/clinical_confusion": 4,
        "figures/clinical_correlations": 900,
        "figures/clinical_importances": 15,
        "figures/genomics_elbow": 27,
        "figures/genomics_isolation_scores": 50,
        "figures/genomics_variance": 5,
        "figures/image_classes": 4,
        "dashboard/clinical_importances": 10,
        "dashboard/clinical_radar_means": 10,
        "dashboard/genomics_cluster_countries": 18,
        "dashboard/genomics_countries": 5,
        "dashboard/image_sizes": 11,
    }.items(),
)
def test_chart_tables_have_expected_row_counts(built, table, rows):
    assert built.read(table).count() == rows


def test_clinical_charts_match_cleansed_data(built, made_up):
    cases = brute.cleanse(made_up.ingested_cases)
    for table in ("figures/clinical_box_plots", "dashboard/clinical_boxes"):
        for box in built.read(table).collect():
            quartiles = np.percentile(
                cases.of(box.diagnosis, box.measure), [25, 50, 75]
            )
            assert (box.q1, box.median, box.q3) == pytest.approx(tuple(quartiles))
    maxima_df = (
        built.read("dashboard/clinical_violins")
        .groupBy("diagnosis", "measure")
        .max("x")
    )
    assert_same_rows(
        maxima_df, [(*row[:2], cases.of(*row[:2]).max()) for row in maxima_df.collect()]
    )
    correlations_df = built.read("figures/clinical_correlations").filter(
        "measure_a = 'radius_mean'"
    )
    actual = sorted(row.correlation for row in correlations_df.collect())
    assert actual == pytest.approx(sorted(np.corrcoef(cases.values.T)[0]))


def test_dashboard_and_extracts_use_same_top_measures(built):
    ranked_df = built.read("dashboard/clinical_importances").select(
        "importance_rank", "measure"
    )
    top_measures = sorted(ranked_df.collect())[:5]
    scatter_df = built.read("dashboard/clinical_scatter_matrix")
    axes_df = scatter_df.select("x_rank", "x_measure").union(
        scatter_df.select("y_rank", "y_measure")
    )
    assert_same_rows(axes_df.distinct(), top_measures)
    exported_df = read_extract(built.spark, built.path("exports/clinical_radar_means"))
    for radar_df in (built.read("dashboard/clinical_radar_means"), exported_df):
        assert {row.measure for row in radar_df.collect()} == {
            measure for _, measure in top_measures
        }


def test_genomics_and_image_charts_match_cleansed_data(built, made_up):
    points = built.read("figures/genomics_points").collect()
    samples = brute.distinct(made_up.fragment_rows)
    countries = (brute.category(row.get("country")) for row in samples)
    assert Counter(row.country for row in points) == Counter(countries)
    cluster_country_counts = Counter((row.cluster_id, row.country) for row in points)
    for row in built.read("figures/genomics_cluster_countries").collect():
        assert row.samples == cluster_country_counts[row.cluster_id, row.country]
    pca_coords = np.array([(row.pc1, row.pc2) for row in points])
    elbow_rows = built.read("figures/genomics_elbow").collect()
    for rows in brute.group_rows(elbow_rows, lambda row: row.k).values():
        min_distances = brute.compute_pairwise_distances(
            pca_coords, np.array([row[2:4] for row in rows])
        ).min(axis=1)
        assert rows[0].inertia == pytest.approx(np.square(min_distances).sum())
    size_counts = Counter(
        (image["category"], image["width"], image["height"])
        for image in made_up.usable_images
    )
    sizes_df = built.read("figures/image_sizes").select(
        "category", "width", "height", "images"
    )
    assert_same_rows(sizes_df, [(*size, count) for size, count in size_counts.items()])


def test_exclude_and_max_depth_options_are_passed_to_jobs(built, copy):
    options = ["--only", "curate", "--exclude", "bmi", "absent", "--max-depth", "0"]
    assert main(["run", "--lake", copy.root, *options]) == 0
    for table in ("curated/genomics_clustering", "curated/genomics_anomalies"):
        assert set(copy.read(table).columns) - set(built.read(table).columns) == {"bmi"}
    assert not any(
        copy.read_document("curated/clinical_feature_importance.json").values()
    )


def test_reports_and_extracts_are_complete(built):
    assert len(built.read_document("curated/clinical_feature_importance.json")) == 5
    assert "brightness" not in built.read_document("reports/images.json")
    genomics_report = built.read_document("reports/genomics.json")
    assert {"mean_bmi", "std_esr1_expr"} < set(
        genomics_report["country_profile"]["UNKNOWN"]
    )
    assert {"mean_bmi", "mean_silhouette"} < set(
        genomics_report["cluster_profile"]["2"]
    )

    samples_df = read_extract(built.spark, built.path("exports/genomics_data_full"))
    added_columns = ["pc1", "pc2", "pc3", "cluster"]
    assert samples_df.columns == built.read("cleanse/genomics").columns + added_columns
    importances = read_extract(
        built.spark, built.path("exports/clinical_feature_importance")
    ).collect()
    assert [int(row.importance_rank) for row in importances] == list(range(1, 31))


def test_restart_skips_completed_raw_tables_and_overwrites_others(
    copy, landing, made_up
):
    original_files = {
        table: list_part_files(copy, table)
        for table in ("raw/clinical", "cleanse/images")
    }
    Path(copy.path("raw/images/_schema.json")).unlink()

    summaries = run_lake(
        copy, FolderLanding(copy.spark, str(landing)), ["ingest", "image_cleanse"]
    )
    assert [summary["status"] for summary in summaries.values()] == ["SKIPPED"] * 2 + [
        "SUCCESS"
    ] * 2
    assert list_part_files(copy, "raw/clinical") == original_files["raw/clinical"]
    assert (
        not list_part_files(copy, "cleanse/images") & original_files["cleanse/images"]
    )
    assert_same_rows(count_rows_by_layer(copy), layer_sizes(made_up))


def test_forced_ingest_reports_schema_drift_and_marks_cleanse_pending(
    copy, landing, tmp_path, capsys
):
    shutil.copytree(landing / "genomics" / "b", tmp_path / "landing" / "genomics")
    path_args = ["--lake", copy.root, "--landing", str(tmp_path / "landing")]
    assert main(["run", *path_args, "--only", "genomics_ingest", "--force"]) == 0
    assert (
        main(["drift", "--lake", copy.root])
        == main(["status", "--lake", copy.root])
        == 0
    )

    lines = [line.replace(" ", "") for line in capsys.readouterr().out.splitlines()]
    assert any(
        "|tumor_grade|" in line and "|retyped|long|integer|" in line for line in lines
    )
    assert {
        "|genomics|SUCCESS|SUCCESS|cleanse|",
        "|clinical|SUCCESS|SUCCESS|none|",
    } < set(lines)


def test_dataset_failure_is_logged_and_does_not_block_other_datasets(
    lake, landing, tmp_path
):
    shutil.copytree(landing / "images", tmp_path / "landing" / "images")
    with pytest.raises(JobsFailed, match="clinical_ingest.*genomics_ingest"):
        run_lake(
            lake,
            FolderLanding(lake.spark, str(tmp_path / "landing")),
            ["ingest", "cleanse"],
        )
    summaries = read_latest_summaries(lake)
    assert (
        summaries["image_cleanse"]["status"] == "SUCCESS"
        and "clinical_cleanse" not in summaries
    )
    assert summaries["clinical_ingest"]["status"] == "FAILED"
    assert "does not exist" in summaries["clinical_ingest"]["error_message"]


def test_cli_prints_inventory_and_writes_query_results(lake, landing, made_up, capsys):
    assert main(["inventory", "--lake", lake.root, "--landing", str(landing)]) == 0
    assert "|clinical|csv|true|8|1|" in capsys.readouterr().out.replace(" ", "")
    path_args = ["--lake", lake.root, "--tables", made_up.path]
    assert main(["query", "image_removal_funnel", *path_args]) == 0
    assert lake.read("reports/image_removal_funnel").count() == 4


def test_cli_returns_nonzero_exit_code_on_failure(lake):
    assert main(["run", "--lake", lake.root, "--only", "clinical_cleanse"]) == 1
    assert main(["run", "--lake", lake.root, "--only", "no_such_job"]) == 1
    assert (
        main(["run", "--lake", lake.root, "--only", "image_report", "image_figures"])
        == 0
    )
