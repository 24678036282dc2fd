"""Build the curated image table, with brightness and contrast computed from pixel data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnull, stddev_samp

from histolake.functions.brightness import brightness_and_contrast
from histolake.lake import Lake, RunSummary
from histolake.operators.dedup import deduplicate_by_key
from histolake.operators.frames import observe_metrics, stored
from histolake.operators.statistics import compute_box_plot_stats
from histolake.plans.images.metadata import has_known_class
from histolake.sources.images import METADATA_COLUMNS, VALID, scan_images
from histolake.sources.landing import Landing, PackedLanding
from histolake.sources.pixels import measure_pixels

FEATURE_TABLE = "curated/images"
BRIGHTNESS_TABLE = "reports/image_pixel_brightness"
UNMEASURED_TABLE = "reports/images_unmeasured"
BOX_TABLE = "figures/image_pixel_brightness"


def curate_features(lake: Lake, landing: Landing) -> RunSummary:
    """Write the metadata, brightness and contrast of each distinct image with a known class.

    Among files with the same hash, the path that sorts first determines the class. Images that
    can't be decoded are kept with null pixel statistics and listed in a report. Brightness means,
    standard deviations and box plot statistics are written per class.
    """
    with lake.run("image_features") as summary:
        valid_df = scan_images(landing.files("images"), "content").filter(
            col("status") == VALID
        )
        deduplicated_df = stored(
            deduplicate_by_key(valid_df, "file_hash", ["path"]).filter(
                has_known_class()
            )
        )
        pixel_stats_df = measure_pixels(
            deduplicated_df, brightness_and_contrast().alias("figures")
        )
        features_df, observation = observe_metrics(
            deduplicated_df.join(
                pixel_stats_df.hint("merge"), "file_hash", "left"
            ).select(*METADATA_COLUMNS, "modified_at", "figures.*"),
            final_rows=count("*"),
            unmeasured_files=count_if(isnull("mean_brightness")),
        )
        lake.write(features_df, FEATURE_TABLE)
        summary.update(observation.get, unmeasured_table=lake.path(UNMEASURED_TABLE))
        _write_reports(lake, lake.read(FEATURE_TABLE))
        return summary


def image_curate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brightness and contrast for each distinct landing zone image with a known class."""
    lake = Lake.for_query(spark)
    curate_features(lake, PackedLanding(spark, data_dir))
    return lake.read(FEATURE_TABLE).select(
        "path", "category", "mean_brightness", "contrast"
    )


def _write_reports(lake: Lake, features_df: DataFrame) -> None:
    brightness_df = features_df.select(
        "category", col("mean_brightness").alias("value")
    )
    class_stats_df = brightness_df.groupBy("category").agg(
        count("*").alias("images"),
        count("value").alias("measured"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
    )
    unmeasured_df = features_df.filter(isnull("mean_brightness")).select(
        *METADATA_COLUMNS
    )
    lake.write_all(
        {
            BRIGHTNESS_TABLE: lambda: class_stats_df,
            BOX_TABLE: lambda: compute_box_plot_stats(brightness_df, ["category"]),
            UNMEASURED_TABLE: lambda: unmeasured_df,
        }
    )
