"""Inventory the landing zone files before any job runs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from histolake.datasets import SUPPORTED_EXTENSIONS
from histolake.functions.paths import extension
from histolake.operators.frames import collect_small, materialise
from histolake.session import run_concurrently
from histolake.sources.landing import (
    Landing,
    NoUsableFileError,
    PackedLanding,
    get_file_size,
    is_supported,
)


def build_file_inventory(landing: Landing) -> DataFrame:
    """Aggregate file counts and sizes by source and extension. Raise if a source has no usable file."""

    def list_file_sizes(source: str) -> DataFrame:
        files = landing.files(source)
        return files.select(
            lit(source).alias("source"),
            extension("path").alias("extension"),
            is_supported(source).alias("supported"),
            get_file_size(files).alias("bytes"),
        )

    source_dfs = run_concurrently(
        landing.spark,
        *(partial(list_file_sizes, name) for name in SUPPORTED_EXTENSIONS)
    )
    inventory = materialise(
        reduce(DataFrame.union, source_dfs)
        .groupBy("source", "extension", "supported")
        .agg(
            count("*").alias("files"),
            count_if(col("bytes") == 0).alias("empty_files"),
            F.sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("largest_bytes"),
        )
    )
    usable_rows = collect_small(
        inventory.filter(col("supported") & (col("total_bytes") > 0))
    )
    for source in SUPPORTED_EXTENSIONS:
        if all(row.source != source for row in usable_rows):
            raise NoUsableFileError(source)
    return inventory


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing zone file counts, sizes and empty file counts by source and extension."""
    return build_file_inventory(PackedLanding(spark, data_dir))
