"""Data quality reports for the image archive: dimension statistics, duplicates and label conflicts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    shiftleft,
    signum,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from histolake.datasets import IMAGE_CLASSES
from histolake.functions.numbers import rounded_ratio, total
from histolake.operators.frames import materialise, create_local_df
from histolake.operators.joins import salted_join
from histolake.plans.images.metadata import (
    FILE_VERSION_KEY,
    has_known_class,
    has_valid_size,
    raw_images,
)
from histolake.sources.images import UNCATEGORIZED

# A theta sketch with 2^14 entries is exact up to that many distinct values, and has a standard
# error of 0.8% at higher cardinalities.
SKETCH_BITS = 14

_SHAPE_COLUMNS = ("width", "height", "mode", "format", "channels")


def compute_dimension_stats(images: DataFrame) -> DataFrame:
    """Aggregate images into one row: count, size statistics, modes, formats and channel counts."""
    count = col("count")

    def build_dimension_aggs(dimension: str) -> list[Column]:
        mean = rounded_ratio(
            F.sum(count.cast("decimal(18, 0)") * col(dimension)), F.sum(count), 1
        )
        aggs = {"min": F.min(dimension), "max": F.max(dimension), "mean": mean}
        return [agg.alias(f"{dimension}_{name}") for name, agg in aggs.items()]

    # Flag one row per size: a distinct aggregation would need collect_set buffers for every size.
    row_number = F.row_number().over(
        Window.partitionBy("width", "height").orderBy("count")
    )
    shapes = (
        images.groupBy(*_SHAPE_COLUMNS)
        .count()
        .withColumn("is_new_size", row_number == 1)
    )
    return shapes.select(
        total(count).alias("images"),
        *build_dimension_aggs("width"),
        *build_dimension_aggs("height"),
        count_if("is_new_size").alias("unique_sizes"),
        sort_array(collect_set("mode")).alias("modes"),
        sort_array(collect_set("format")).alias("formats"),
        sort_array(collect_set("channels")).alias("channel_counts"),
    )


def image_dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, mode and format statistics for distinct file versions with a valid size."""
    images = raw_images(spark, data_dir).filter(has_valid_size())
    return compute_dimension_stats(
        images.select(*FILE_VERSION_KEY, *_SHAPE_COLUMNS).distinct()
    )


def image_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate path with its original, the first path in sort order with that hash."""
    files = materialise(
        raw_images(spark, data_dir).select("file_hash", "path").dropna().distinct()
    )
    hash_groups = files.groupBy("file_hash").agg(
        F.min("path").alias("original_path"), F.count("*").alias("copies")
    )
    originals = materialise(hash_groups.filter(col("copies") > 1))
    counts = originals.select("file_hash", "copies")
    joined = salted_join(
        files, originals, "file_hash", spread_by=["path"], key_counts=counts
    )
    return joined.filter(col("path") != col("original_path"))


def image_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file hashes labelled with multiple classes, along with the class of their first path."""
    files = (
        raw_images(spark, data_dir)
        .filter(isnotnull("file_hash") & has_known_class())
        .groupBy("file_hash", "path", lower("category").alias("class"))
        .agg(F.min("modified_at").alias("modified_at"))
    )
    counts = [
        count_if(col("class") == name).alias(f"{name}_paths") for name in IMAGE_CLASSES
    ]
    first_file = F.min(struct(*FILE_VERSION_KEY, "class"))
    hash_groups = files.groupBy("file_hash").agg(
        *counts,
        first_file["path"].alias("first_path"),
        first_file["class"].alias("first_class"),
    )
    return hash_groups.filter(
        sum(signum(f"{name}_paths") for name in IMAGE_CLASSES) > 1
    )


def image_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and approximate distinct hashes and sizes, per class and overall ('*')."""
    category = coalesce(lower("category"), lit(UNCATEGORIZED))
    packed_size = shiftleft(col("width").cast("bigint"), 32) + col("height")
    images = raw_images(spark, data_dir).select(
        explode(array_distinct(array(category, lit("*")))).alias("category"),
        lit(1).alias("rows"),
        "file_hash",
        when(has_valid_size(), packed_size).alias("size"),
    )

    def estimate_distinct(column: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(column, SKETCH_BITS))

    overall = create_local_df(spark, [("*", 0)], "category string, rows int")
    return (
        images.unionByName(overall, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            F.sum("rows").alias("row_count"),
            estimate_distinct("file_hash").alias("distinct_hashes"),
            estimate_distinct("size").alias("distinct_sizes"),
        )
    )
