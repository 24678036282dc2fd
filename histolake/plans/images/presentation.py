"""Build the image tables for figures, the dashboard and the BI extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from histolake.functions.numbers import finite
from histolake.lake import Lake, RunSummary
from histolake.operators.frames import (
    broadcast_join_params,
    collect_small,
    has_rows,
    materialise,
    create_local_df,
)
from histolake.operators.statistics import compute_box_plot_stats
from histolake.plans.images.cleanse import build_cleansed_images, build_cleansed_lake
from histolake.plans.images.metadata import (
    CLEANSE_TABLE,
    find_brightness_column,
    raw_images,
    read_cleansed_images,
)
from histolake.session import run_concurrently

EXTRACTS = ("images_data_full",)


def chart_images(lake: Lake) -> RunSummary:
    """Write the class balance and size scatter tables, plus brightness box plots if available."""
    with lake.run("image_figures") as summary:
        if not lake.has(CLEANSE_TABLE):
            return summary.skip("no cleanse table")
        images_df = read_cleansed_images(lake)
        write_tasks = [lambda: _write_classes_and_sizes(lake, images_df, "figures")]
        if find_brightness_column(images_df):
            brightness_df = _select_brightness_values(images_df)
            write_tasks.append(
                lambda: lake.write(
                    compute_box_plot_stats(brightness_df, ["category"]),
                    "figures/image_brightness",
                )
            )
        run_concurrently(lake.spark, *write_tasks)
        return summary


def build_image_tab(lake: Lake) -> RunSummary:
    """Write the dashboard's class count and image size tables."""
    with lake.run("image_dashboard") as summary:
        if not lake.has(CLEANSE_TABLE):
            return summary.skip("no cleanse table")
        _write_classes_and_sizes(lake, read_cleansed_images(lake), "dashboard")
        return summary


def export_images(lake: Lake) -> RunSummary:
    """Export all columns of every cleansed image as CSV."""
    with lake.run("image_export") as summary:
        if not lake.has(CLEANSE_TABLE) or not has_rows(
            images_df := lake.read(CLEANSE_TABLE)
        ):
            return summary.skip("no rows")
        summary["extracts"] = lake.export(images_df, *EXTRACTS)
        return summary


def compute_class_balance(images_df: DataFrame) -> DataFrame:
    """Compute the count and percentage of cleansed images per category.

    The counts are safe to collect because cleansing leaves only case variants of three class names.
    """
    counts = collect_small(images_df.groupBy("category").count())
    total_images = sum(count for _, count in counts)
    rows = [(category, count, 100 * count / total_images) for category, count in counts]
    schema = f"category {dict(images_df.dtypes)['category']}, images bigint, image_pct double"
    return create_local_df(images_df.sparkSession, rows, schema)


def image_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of cleansed images, to assess the need for class weights."""
    return compute_class_balance(build_cleansed_images(raw_images(spark, data_dir)))


def image_figure_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the image figure tables and return image counts by class and size."""
    lake = build_cleansed_lake(spark, data_dir)
    chart_images(lake)
    if lake.has("figures/image_sizes"):
        return lake.read("figures/image_sizes")
    empty_df = create_local_df(spark, [], "category string, width int, height int")
    return _build_size_scatter(empty_df, compute_class_balance(empty_df))


def image_brightness_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the cleansed images' mean brightness per class.

    The result is empty if brightness isn't recorded.
    """
    raw_df = raw_images(spark, data_dir)
    brightness_column = find_brightness_column(raw_df)
    images_df = (
        build_cleansed_images(raw_df, brightness_column)
        if brightness_column
        else raw_df.limit(0)
    )
    return compute_box_plot_stats(
        materialise(_select_brightness_values(images_df)), ["category"]
    )


def _select_brightness_values(images_df: DataFrame) -> DataFrame:
    brightness = finite(find_brightness_column(images_df) or lit(None))
    return images_df.select("category", brightness.alias("value"))


def _build_size_scatter(images_df: DataFrame, balance_df: DataFrame) -> DataFrame:
    size_counts_df = images_df.groupBy("category", "width", "height").agg(
        F.count("*").alias("images")
    )
    balance_schema = "category_images bigint, category_pct double"
    return broadcast_join_params(
        size_counts_df, ["category"], collect_small(balance_df), balance_schema
    )


def _write_classes_and_sizes(lake: Lake, images_df: DataFrame, layer: str) -> None:
    balance_df = compute_class_balance(images_df)
    lake.write_all(
        {
            f"{layer}/image_classes": lambda: balance_df,
            f"{layer}/image_sizes": lambda: _build_size_scatter(images_df, balance_df),
        }
    )
