import shutil
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from histolake.cli import main
from histolake.lake import Lake
from histolake.operators.frames import create_local_df
from histolake.operators.joins import ROWS_PER_SHARE
from histolake.plans.clinical.cases import raw_cases
from histolake.plans.genomics.incremental import (
    LOADS_PATH,
    load_ledger,
    load_new_fragments,
    read_loaded_samples,
)
from histolake.plans.genomics.ingest import SCHEMA_HISTORY_PATH
from histolake.plans.genomics.quality import genomics_range_validation
from histolake.plans.images.cleanse import cleanse_images, cleanse_input_images
from histolake.plans.images.presentation import chart_images, image_brightness_box
from histolake.plans.images.reports import report_images
from histolake.plans.integration import LINKED_TABLE, join_samples_to_cases
from histolake.plans.publishing import bi_export
from histolake.sources.landing import PackedLanding
from tests.support.compare import assert_same_rows
from tests.support.expectations import monthly_loads


def test_incremental_load_is_append_only_resumable_and_idempotent(lake, made_up):
    landing = PackedLanding(lake.spark, made_up.path)
    loads_dir = Path(lake.path(LOADS_PATH))
    load_new_fragments(lake, landing, through=date(2025, 1, 1))
    initial_mtimes = {file: file.stat().st_mtime_ns for file in loads_dir.rglob("*")}
    assert "g007_expr" not in read_loaded_samples(lake).columns

    # Simulate a run that failed before writing its ledger. Readers must ignore its rows.
    shutil.copytree(
        loads_dir / "run-000000" / "rows", loads_dir / "run-000001" / "rows"
    )
    assert_same_rows(load_ledger(lake), monthly_loads(made_up)[:1])

    assert load_new_fragments(lake, landing)["status"] == "SUCCESS"
    assert load_new_fragments(lake, landing)["status"] == "SKIPPED"
    assert_same_rows(load_ledger(lake), monthly_loads(made_up))
    assert read_loaded_samples(lake).count() == monthly_loads(made_up)[-1][-1]
    assert {"g007_expr", "drawn on.day"} < set(read_loaded_samples(lake).columns)
    assert {file: file.stat().st_mtime_ns for file in initial_mtimes} == initial_mtimes


def test_load_with_cleanse_flag_writes_cleanse_table(lake, made_up):
    path_args = ["--lake", lake.root, "--landing", made_up.path]
    assert main(["load", *path_args, "--packed", "--cleanse"]) == 0
    assert lake.read("cleanse/genomics").count() == monthly_loads(made_up)[-1][-1]


def test_join_on_skewed_patient_key_preserves_all_samples(spark, lake, made_up):
    samples_df = spark.range(3 * ROWS_PER_SHARE).selectExpr(
        "id AS sample_id",
        "0L AS patient_id",
        "' a' AS country",
        "string(NULL) AS molecular_subtype",
        "double(id) AS esr1_expr",
    )
    cases_df = raw_cases(spark, made_up.path).withColumn("diagnosis", lit("m"))
    assert (
        join_samples_to_cases(lake, cases_df, samples_df)["final_rows"]
        == 3 * ROWS_PER_SHARE
    )
    linked_df = lake.read(LINKED_TABLE).filter("esr1_expr = sample_id")
    counts_df = linked_df.groupBy("diagnosis", "country", "molecular_subtype").count()
    assert counts_df.collect() == [("M", "A", "UNKNOWN", 3 * ROWS_PER_SHARE)]


def test_query_writes_to_specified_lake_and_overwrites_extracts(lake, made_up):
    part_files = []
    for _ in range(2):
        assert (
            main(["query", "bi_export", "--lake", lake.root, "--tables", made_up.path])
            == 0
        )
        part_files.append(set(Path(lake.path("exports")).glob("*/part-*.csv")))
        assert len({file.parent for file in part_files[-1]}) == 5
    assert not part_files[0] & part_files[1]
    assert Lake.for_query(lake.spark).root != lake.root


def test_schema_drift_report_is_stored_without_truncation(lake):
    for names in ([], [f"gene{i}" for i in range(300)]):
        fields = [{"name": name, "type": "double", "nullable": True} for name in names]
        lake.append_document(SCHEMA_HISTORY_PATH, "schema", {"fields": fields})
    assert main(["drift", "--lake", lake.root]) == 0
    assert (
        lake.read("reports/schema_changes").filter("change_kind = 'added'").count()
        == 300
    )


def test_recleansing_images_drops_no_rows(lake, made_up, tmp_path):
    cleansed_count = cleanse_input_images(lake, made_up.path)["final_rows"]
    shutil.copytree(lake.path("cleanse/images"), tmp_path / "once")
    rerun_metrics = cleanse_images(
        lake, lambda: lake.spark.read.parquet(str(tmp_path / "once"))
    )
    assert (
        rerun_metrics["initial_rows"] == rerun_metrics["final_rows"] == cleansed_count
    )


def test_accepts_alternative_class_and_brightness_column_names(spark, lake):
    schema = "label string, width int, height int, Pixel_Intensity double"
    images_df = create_local_df(
        spark, [("benign", 4, 2, 10.0), ("benign", 6, 2, 20.0)], schema
    )
    lake.write(images_df, "cleanse/images")
    report_images(lake)
    chart_images(lake)
    assert (
        lake.read_document("reports/images.json")["brightness"]["benign"]["mean"] == 15
    )
    box_stats = lake.read("figures/image_brightness").first()
    assert (box_stats.category, box_stats.median) == ("benign", 15)


def test_box_plot_is_empty_without_brightness_column(spark, made_up, tmp_path):
    images = made_up.table("images_meta").drop_columns(["mean_brightness"])
    pq.write_table(images, tmp_path / "images_meta.parquet")
    assert image_brightness_box(spark, str(tmp_path)).isEmpty()


def test_dataset_failures_do_not_affect_other_extracts(
    spark, made_up, tmp_path, caplog
):
    shutil.copy(f"{made_up.path}/images_meta.parquet", tmp_path)
    pq.write_table(pa.table({"unrelated": [1]}), tmp_path / "clinical_raw.parquet")
    row_counts = dict(bi_export(spark, str(tmp_path)).collect())
    assert row_counts.pop("images_data_full") > 0 and set(row_counts.values()) == {None}
    assert {"clinical_cleanse failed", "genomics_cleanse failed"} <= set(
        caplog.messages
    )


def test_logs_warning_for_each_violated_range_rule(spark, made_up, caplog):
    genomics_range_validation(spark, made_up.path)
    assert sum("lie outside" in message for message in caplog.messages) == 3
