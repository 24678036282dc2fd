"""Image metrics report and class balance of the landing zone files."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp, struct

from histolake.functions.numbers import finite
from histolake.lake import Lake, RunSummary
from histolake.operators.frames import collect_small, create_local_df
from histolake.operators.tabulation import with_percent
from histolake.plans.images.cleanse import cleanse_images, build_cleansed_lake
from histolake.plans.images.ingest import ingest_images
from histolake.plans.images.metadata import (
    CLEANSE_TABLE,
    RAW_TABLE,
    aspect_ratio,
    find_brightness_column,
    has_extreme_aspect_ratio,
    read_cleansed_images,
)
from histolake.plans.reporting import Metric, read_report, write_report
from histolake.sources.landing import PackedLanding

REPORT_DOCUMENT = "reports/images.json"

_AGG_FUNCTIONS = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}


def report_images(lake: Lake) -> RunSummary:
    """Write a report of class balance, per-class size and brightness, and aspect ratios."""
    with lake.run("image_report") as summary:
        if not lake.has(CLEANSE_TABLE):
            return summary.skip("no cleanse table")
        images = read_cleansed_images(lake)
        metric_groups = _compute_class_metrics(images), _compute_aspect_ratio_metrics(
            images
        )
        summary["figures"] = write_report(lake, REPORT_DOCUMENT, *metric_groups)
        return summary


def image_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image report with one row per section, category and statistic."""
    lake = build_cleansed_lake(spark, data_dir)
    report_images(lake)
    return read_report(lake, REPORT_DOCUMENT, item_column="category")


def image_files_to_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and cleanse images; return each class's share, mean size and extreme ratio count."""
    lake = Lake.for_query(spark)
    ingest_images(lake, PackedLanding(spark, data_dir))
    if lake.has(RAW_TABLE):
        cleanse_images(lake)
        images = read_cleansed_images(lake)
    else:
        images = create_local_df(spark, [], "category string, width int, height int")
    class_stats = images.groupBy("category").agg(
        count("*").alias("images"),
        avg("width").alias("mean_width"),
        avg("height").alias("mean_height"),
        count_if(has_extreme_aspect_ratio()).alias("extreme_ratios"),
    )
    return with_percent(class_stats, "images", "image_pct").select(
        "category", "images", "image_pct", "mean_width", "mean_height", "extreme_ratios"
    )


def _build_aggregations(column: Column, *agg_names: str) -> list[Column]:
    return [
        _AGG_FUNCTIONS[name](column).alias(name) for name in agg_names or _AGG_FUNCTIONS
    ]


def _compute_class_metrics(images: DataFrame) -> Iterator[Metric]:
    sections = {
        dimension: _build_aggregations(col(dimension))
        for dimension in ("width", "height")
    }
    if brightness := find_brightness_column(images):
        sections["brightness"] = _build_aggregations(finite(brightness), "mean", "std")
    aggs = (struct(*statistics).alias(name) for name, statistics in sections.items())
    class_stats = collect_small(
        images.groupBy("category").agg(count("*").alias("images"), *aggs)
    )
    total_images = sum(row.images for row in class_stats)
    for row in sorted(class_stats, key=lambda row: str(row.category)):
        yield "balance", row.category, "count", row.images
        yield "balance", row.category, "percent", 100 * row.images / total_images
        for section in sections:
            for statistic, value in row[section].asDict().items():
                yield section, row.category, statistic, value


def _compute_aspect_ratio_metrics(images: DataFrame) -> Iterator[Metric]:
    extreme_count = count_if(has_extreme_aspect_ratio()).alias("extreme")
    ratio_stats = images.select(
        *_build_aggregations(aspect_ratio()), extreme_count
    ).first()
    if ratio_stats.mean is not None:
        for statistic, value in ratio_stats.asDict().items():
            yield "aspect_ratio", "*", statistic, value
