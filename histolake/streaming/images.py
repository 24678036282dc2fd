"""Image streaming jobs: a catalogue deduplicated by file hash, and monthly class balance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, struct

from histolake.functions.numbers import percent
from histolake.functions.periods import truncate_to_month
from histolake.lake import Lake, RunSummary
from histolake.operators.frames import cached
from histolake.plans.images.ingest import REJECTED_COLUMNS
from histolake.plans.images.metadata import (
    FILE_VERSION_KEY,
    INPUT_TABLE,
    has_known_class,
    has_valid_size,
)
from histolake.session import run_concurrently
from histolake.sources.images import VALID, scan_images
from histolake.sources.landing import PACKED_TABLES
from histolake.sources.tables import get_input_path
from histolake.streaming.feeds import Batch, Feed
from histolake.streaming.tables import StreamTable, make_sum_merge

_ENTRY_COLUMNS = ("path", "category", "width", "height")


def _deduplicate_by_file_hash(entries: DataFrame) -> DataFrame:
    deduplicated_df = entries.groupBy("file_hash").agg(
        F.min(struct(*_ENTRY_COLUMNS)).alias("first"), F.sum("copies").alias("copies")
    )
    return deduplicated_df.select("file_hash", "first.*", "copies")


CATALOGUE = StreamTable("raw/image_catalogue", _deduplicate_by_file_hash)
REJECTED_FILES = StreamTable("raw/image_catalogue_rejected")
MONTHLY_CLASS_COUNTS = StreamTable(
    "reports/image_monthly_classes", make_sum_merge("scan_month", "category")
)


def follow_images(lake: Lake, feed: Feed) -> RunSummary:
    """Catalogue each file hash under its lexicographically first path and record invalid files."""

    def write_batch(batch: Batch) -> None:
        is_valid = col("status") == VALID
        with cached(scan_images(batch.rows)) as scanned_df:
            valid_df = scanned_df.filter(is_valid).select(
                "file_hash", *_ENTRY_COLUMNS, lit(1).alias("copies")
            )
            rejected_df = scanned_df.filter(~is_valid).select(*REJECTED_COLUMNS)
            run_concurrently(
                batch.lake.spark,
                lambda: CATALOGUE.write(batch, valid_df),
                lambda: REJECTED_FILES.write(batch, rejected_df),
            )

    return feed.run(
        lake, "image_catalogue", feed.rows(lake.spark), write_batch, CATALOGUE.publish
    )


def follow_class_balance(lake: Lake, feed: Feed) -> RunSummary:
    """Count valid images per month and class, ignoring duplicate rows."""
    valid_df = feed.rows(lake.spark).filter(has_valid_size() & has_known_class())
    images_df = valid_df.select(*FILE_VERSION_KEY, lower("category").alias("category"))

    def write_batch(batch: Batch) -> None:
        month = truncate_to_month("modified_at").alias("scan_month")
        MONTHLY_CLASS_COUNTS.write(
            batch, batch.rows.select(month, "category", lit(1).alias("images"))
        )

    job_name = "image_class_balance"
    return feed.run(
        lake,
        job_name,
        images_df,
        write_batch,
        MONTHLY_CLASS_COUNTS.publish,
        once_per=images_df.columns,
    )


def monthly_class_balance(lake: Lake) -> DataFrame:
    """Return the counts from ``follow_class_balance`` with their percentage of the month's total."""
    # Each window partition has only one row per class.
    month_total = F.sum("images").over(Window.partitionBy("scan_month"))
    return MONTHLY_CLASS_COUNTS.read(lake).withColumn(
        "image_pct", percent("images", month_total)
    )


def stream_image_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all image files and return one catalogue entry per file hash."""
    lake = Lake.for_query(spark)
    follow_images(lake, Feed(get_input_path(data_dir, PACKED_TABLES["images"])))
    return CATALOGUE.read(lake)


def stream_image_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all image metadata and return the monthly class balance."""
    lake = Lake.for_query(spark)
    follow_class_balance(lake, Feed(get_input_path(data_dir, INPUT_TABLE)))
    return monthly_class_balance(lake)
