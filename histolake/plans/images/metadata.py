"""Image metadata table readers and validation rules shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, try_divide

from histolake.datasets import (
    BRIGHTNESS_NAME_PARTS,
    CLASS_COLUMN_NAMES,
    IMAGE_CLASSES,
    TALLEST_RATIO,
    WIDEST_RATIO,
)
from histolake.lake import Lake
from histolake.operators.schema import find_column_by_substring, find_column_by_name
from histolake.sources.images import UNCATEGORIZED
from histolake.sources.tables import read_input_table

INPUT_TABLE = "images_meta"
RAW_TABLE = "raw/images"
CLEANSE_TABLE = "cleanse/images"

# Identifies one version of a file. Rows with the same key are exact duplicates.
FILE_VERSION_KEY = ("path", "modified_at")


def raw_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input table of image metadata from earlier scans."""
    return read_input_table(spark, data_dir, INPUT_TABLE)


def read_cleansed_images(lake: Lake) -> DataFrame:
    """Read the cleanse table, renaming its class column to ``category`` or adding a default one."""
    images_df = lake.read(CLEANSE_TABLE)
    if class_column := find_column_by_name(images_df, CLASS_COLUMN_NAMES):
        return images_df.withColumnRenamed(class_column, "category")
    return images_df.withColumn("category", lit(UNCATEGORIZED))


def find_brightness_column(images_df: DataFrame) -> str | None:
    """Return the mean brightness column name, if any. Header-only scans don't produce one."""
    return find_column_by_substring(images_df, BRIGHTNESS_NAME_PARTS)


def has_valid_size() -> Column:
    """Check whether width and height are both positive."""
    return (col("width") > 0) & (col("height") > 0)


def has_known_class() -> Column:
    """Check whether the category is a known image class (case-insensitive)."""
    return lower("category").isin(*IMAGE_CLASSES)


def aspect_ratio() -> Column:
    """Return width divided by height."""
    return try_divide("width", "height")


def has_extreme_aspect_ratio() -> Column:
    """Check whether an image is too wide or too tall to resize to a square without distortion."""
    return ~aspect_ratio().between(TALLEST_RATIO, WIDEST_RATIO)
