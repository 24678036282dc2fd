"""Edge case tests for wide, heterogeneous and late-arriving inputs. All data is synthetic."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    count_distinct,
    expr,
    input_file_name,
    lit,
)

from histolake.plans.clinical.ingest import ingest_cases
from histolake.plans.genomics.cleanse import cleanse_samples
from histolake.plans.genomics.incremental import load_new_fragments, read_loaded_samples
from histolake.plans.genomics.ingest import ingest_samples
from histolake.plans.genomics.reports import REPORT_TABLE, report_samples
from histolake.plans.genomics.samples import feature_names, read_cleansed_samples
from histolake.plans.images.ingest import ingest_images
from histolake.sources.landing import PACKED_TABLES, FolderLanding, PackedLanding
from tests.support.compare import assert_same_rows
from tests.support.image_files import png
from tests.support.made_up import make_file_table, to_parquet_bytes


@pytest.fixture
def deliver(spark, tmp_path):
    def make_landing_zone(dataset: str, files: dict) -> PackedLanding:
        table = make_file_table(
            files, "modified_at" if dataset == "images" else "arrived_at"
        )
        pq.write_table(table, tmp_path / f"{PACKED_TABLES[dataset]}.parquet")
        return PackedLanding(spark, str(tmp_path))

    return make_landing_zone


def test_preserves_and_reports_hundreds_of_extra_columns_and_diagnoses(
    spark, lake, deliver
):
    extra_columns = [f"extra{i}" for i in range(400)]
    records = (",".join([str(i), f"finding {i}", *extra_columns]) for i in range(150))
    csv_text = "\n".join([",".join(["id", "diagnosis", *extra_columns]), *records])
    summary = ingest_cases(lake, deliver("clinical", {"wide.csv": csv_text}))
    raw_df = lake.read("raw/clinical")
    assert raw_df.columns[32:-3] == summary["extra_columns"] == sorted(extra_columns)
    assert list(raw_df.first()[32:-3]) == sorted(extra_columns)
    diagnoses = summary["diagnosis_values"]
    assert (
        diagnoses["distinct"] == spark.read.parquet(diagnoses["table"]).count() == 150
    )
    assert summary["null_pct_total"] == 100 * 30 / 32


def test_reports_all_image_categories(spark, lake, deliver):
    files = {f"class {i}/scan.png": png(3, 4) for i in range(150)}
    categories = ingest_images(lake, deliver("images", files))["categories"]
    assert (
        categories["distinct"] == spark.read.parquet(categories["table"]).count() == 150
    )


def test_fragment_type_mismatch_preserves_values_and_features(lake, deliver):
    large_int = 2**53
    valid_table = pa.table(
        {
            "sample_id": [large_int, large_int + 1],
            "bmi": [20.0] * 2,
            "reads": [large_int + 1, 7],
        }
    )
    mistyped_table = pa.table(
        {"sample_id": [5.0, 6.5], "bmi": [" 21.5 ", "n/a"], "reads": [0.5, None]}
    )
    files = {
        "a.parquet": to_parquet_bytes(valid_table),
        "b.parquet": to_parquet_bytes(mistyped_table),
    }
    summary = ingest_samples(lake, deliver("genomics", files))
    assert (summary["distinct_rows"], summary["rows_with_unfit_values"]) == (4, 2)
    assert summary["retyped_columns"] == ["sample_id", "bmi"]
    assert_same_rows(
        lake.read("raw/genomics").select("sample_id", "bmi", "reads", "_unfit_values"),
        [
            (large_int, 20.0, None, '{"reads": "9007199254740993"}'),
            (large_int + 1, 20.0, 7.0, None),
            (5, 21.5, 0.5, None),
            (None, None, None, '{"bmi": "n/a", "sample_id": "6.5"}'),
        ],
    )
    cleanse_samples(lake)
    assert feature_names(read_cleansed_samples(lake)) == ["bmi", "reads"]


def test_arbitrary_subtypes_round_trip_and_support_partition_pruning(spark, lake):
    subtypes = [
        "É" * 300,
        "É" * 299,
        "/" * 64,
        "A\0B",
        "__HIVE_DEFAULT_PARTITION__",
        "OTHER",
    ]
    samples = pa.table(
        {"sample_id": range(len(subtypes)), "molecular_subtype": subtypes}
    )
    cleanse_samples(lake, lambda: spark.createDataFrame(samples))
    assert_same_rows(read_cleansed_samples(lake).select(*samples.column_names), samples)
    # Corrupt this partition so that the read fails unless it is pruned.
    (file,) = Path(lake.path("cleanse/genomics/molecular_subtype=OTHER")).glob("part-*")
    file.write_bytes(b"unreadable")
    assert_same_rows(
        read_cleansed_samples(lake, subtypes[:1]).select(*samples.column_names),
        samples[:1],
    )


def test_report_includes_all_countries_at_high_cardinality(spark, lake):
    feature_exprs = (f"hash(id, {i}) / 1e9 AS g{i}_expr" for i in range(5))
    country = concat(lit('LAND "'), "id").alias("country")
    samples_df = spark.range(41_000).select("id", country, *map(expr, feature_exprs))
    lake.write(samples_df.withColumnRenamed("id", "sample_id"), "cleanse/genomics")
    report_samples(lake)
    counts_df = lake.read(REPORT_TABLE).filter(
        "section = 'country' AND statistic = 'samples'"
    )
    assert counts_df.groupBy("value").count().collect() == [(1, 41_000)]
    report = json.loads(Path(lake.path(f"{REPORT_TABLE}.json")).read_text())
    assert len(report["country_profile"]) == 41_000
    assert report["country"]['LAND "7']["samples"] == 1
    assert report["total_profile"]["all"]["anomalies_percentage"] == pytest.approx(
        1, abs=0.1
    )


def test_partial_upload_is_loaded_exactly_once_after_completion(spark, lake, tmp_path):
    folder = tmp_path / "landing" / "genomics"
    folder.mkdir(parents=True)
    full_content = to_parquet_bytes(pa.table({"sample_id": [2, 3, 4, 5]}))
    (folder / "quick.parquet").write_bytes(
        to_parquet_bytes(pa.table({"sample_id": [1, 2]}))
    )
    landing = FolderLanding(spark, str(folder.parent))
    statuses = []
    for content in (full_content[:50], full_content[:50], full_content, full_content):
        (folder / "slow.parquet").write_bytes(content)
        os.utime(folder / "slow.parquet", (86_400, 86_400))
        statuses.append(load_new_fragments(lake, landing)["status"])
    assert statuses == ["SUCCESS", "SKIPPED", "SUCCESS", "SKIPPED"]
    assert_same_rows(read_loaded_samples(lake).select("sample_id"), zip(range(1, 6)))


def test_large_file_is_split_across_tasks_and_ingested_atomically(
    spark, lake, tmp_path
):
    folder = tmp_path / "landing" / "genomics"
    folder.mkdir(parents=True)
    samples = pa.table({"sample_id": range(40_000)})
    pq.write_table(samples, folder / "large.parquet", row_group_size=5_000)
    pq.write_table(samples[:3], folder / "small.parquet")
    valid_bytes = (folder / "large.parquet").read_bytes()
    offset = (
        pq.read_metadata(folder / "large.parquet")
        .row_group(6)
        .column(0)
        .data_page_offset
    )
    (folder / "damaged.parquet").write_bytes(
        valid_bytes[:offset] + bytes(50) + valid_bytes[offset + 50 :]
    )

    summary = ingest_samples(
        lake, FolderLanding(spark, str(folder.parent), bytes_per_task=60_000)
    )
    assert (summary["fragments_read"], summary["fragments_skipped"]) == (2, 1)
    by_file = (
        lake.read("raw/genomics").withColumn("part", input_file_name()).groupBy("_path")
    )
    assert_same_rows(
        by_file.agg(count("*"), F.sum("sample_id"), count_distinct("part") > 2),
        [
            ("large.parquet", 40_000, sum(range(40_000)), True),
            ("small.parquet", 3, 3, False),
        ],
    )
