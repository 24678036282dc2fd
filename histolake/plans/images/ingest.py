"""Ingest a directory tree of images into the raw metadata table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from histolake.datasets import IMAGE_CLASSES
from histolake.functions.numbers import total
from histolake.lake import Lake, RunSummary
from histolake.operators.frames import materialise, observe_metrics, create_local_df
from histolake.plans.images.metadata import RAW_TABLE
from histolake.plans.images.quality import compute_dimension_stats
from histolake.plans.reporting import write_value_counts
from histolake.session import run_concurrently
from histolake.sources.images import (
    METADATA_COLUMNS,
    STATUSES,
    VALID,
    check_png_files,
    scan_images,
)
from histolake.sources.landing import Landing, PackedLanding

CATEGORY_TABLE = "raw/images_categories"
DUPLICATE_TABLE = "raw/images_duplicates"
REJECTED_TABLE = "raw/images_rejected"
REJECTED_COLUMNS = ("path", "modified_at", "status", "size_bytes")

MAX_REPORTED_DUPLICATES = 10


def ingest_images(lake: Lake, landing: Landing, force: bool = False) -> RunSummary:
    """Read every image header and write the metadata of the valid images, if any.

    Invalid files are recorded in the rejected table. The run is skipped if the raw table already
    exists, unless ``force`` is set.
    """
    with lake.run("image_ingest") as summary:
        if lake.has(RAW_TABLE) and not force:
            return summary.skip("output exists")
        observed_df, observation = observe_metrics(
            scan_images(landing.files("images")), **_status_counts()
        )
        scanned_df = materialise(observed_df)
        summary.update(observation.get, images_processed=observation.get["valid_files"])

        is_valid = col("status") == VALID
        valid_df = scanned_df.filter(is_valid).drop("status")
        _, summary["categories"], summary["sizes"], summary["duplicates"] = (
            run_concurrently(
                lake.spark,
                lambda: lake.write(
                    scanned_df.filter(~is_valid).select(*REJECTED_COLUMNS),
                    REJECTED_TABLE,
                ),
                lambda: write_value_counts(lake, valid_df, "category", CATEGORY_TABLE),
                lambda: compute_dimension_stats(valid_df).first().asDict(),
                lambda: _write_duplicate_report(lake, valid_df),
            )
        )
        if summary["images_processed"]:
            lake.write(valid_df, RAW_TABLE)
        return summary


def image_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata for every image with a readable header, using its folder as the class."""
    lake = Lake.for_query(spark)
    ingest_images(lake, PackedLanding(spark, data_dir))
    if lake.has(RAW_TABLE):
        return lake.read(RAW_TABLE).select(*METADATA_COLUMNS)
    return create_local_df(
        spark, [], ", ".join(map(" ".join, METADATA_COLUMNS.items()))
    )


def image_scan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files by scan status for each class folder and flag whether the class is known."""
    scanned_df = scan_images(PackedLanding(spark, data_dir).files("images"))
    is_known = col("category").isin(*IMAGE_CLASSES).alias("is_known")
    counts = (count.alias(name) for name, count in _status_counts().items())
    return scanned_df.groupBy("category").agg(is_known, *counts)


def image_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each PNG file as intact, truncated or corrupt by verifying all chunk checksums."""
    return check_png_files(PackedLanding(spark, data_dir).files("images"))


def _status_counts() -> dict[str, Column]:
    return {f"{status}_files": count_if(col("status") == status) for status in STATUSES}


def _write_duplicate_report(lake: Lake, images_df: DataFrame) -> dict:
    """Write the duplicated file hashes and return summary counts and the most frequent examples."""
    hash_counts_df = images_df.groupBy("file_hash").agg(
        F.min("path").alias("original_path"),
        F.max("path").alias("last_path"),
        F.count("*").alias("copies"),
    )
    duplicates_df, observation = observe_metrics(
        hash_counts_df.filter(col("copies") > 1),
        contents=F.count("*"),
        surplus_files=total(col("copies") - 1),
    )
    lake.write(duplicates_df, DUPLICATE_TABLE)
    sorted_df = lake.read(DUPLICATE_TABLE).sort(desc("copies"), "file_hash")
    return observation.get | {
        "examples": [row.asDict() for row in sorted_df.take(MAX_REPORTED_DUPLICATES)]
    }
