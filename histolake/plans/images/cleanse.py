"""Build the cleanse table from raw image metadata.

Rules remove, in order: exact duplicates, content hash duplicates, invalid dimensions and unknown
classes. If the file kept for a hash fails a later rule, none of its duplicates replaces it.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, struct, when

from histolake.datasets import WIDEST_RATIO
from histolake.functions.numbers import total
from histolake.lake import Lake, RunSummary
from histolake.operators.dedup import (
    COPY_COUNT_COLUMN,
    copies,
    distinct_rows,
    deduplicate_by_key,
)
from histolake.operators.frames import has_rows, observe_metrics
from histolake.operators.schema import conform_to_schema
from histolake.plans.images.metadata import (
    CLEANSE_TABLE,
    FILE_VERSION_KEY,
    RAW_TABLE,
    aspect_ratio,
    has_extreme_aspect_ratio,
    has_known_class,
    has_valid_size,
    raw_images,
)
from histolake.session import run_concurrently
from histolake.sources.images import METADATA_COLUMNS
from histolake.sources.tables import Source

RULES = ("exact_duplicate", "hash_duplicate", "invalid_dimensions", "unknown_category")

_RULE_COLUMNS = (*FILE_VERSION_KEY, "file_hash", "category", "width", "height")


def cleanse_images(lake: Lake, source: Source | None = None) -> RunSummary:
    """Overwrite the cleanse table from ``source``, which defaults to the lake's raw metadata.

    Nothing is written if the input is empty.
    """
    with lake.run("image_cleanse") as summary:
        source_df = source() if source else lake.read(RAW_TABLE)
        raw_df = conform_to_schema(
            source_df,
            METADATA_COLUMNS | {"modified_at": "timestamp_ntz"},
            keep_others=True,
        )
        if not has_rows(raw_df):
            summary.update(
                initial_rows=0, removed=dict.fromkeys(RULES, 0), final_rows=0
            )
            return summary

        # Exact duplicates share a hash, so a single full-row shuffle applies the first two rules.
        # Distinct file versions are only needed to report a separate count for each rule.
        deduplicated_df, observation = observe_metrics(
            deduplicate_by_key(raw_df, "file_hash", FILE_VERSION_KEY, copies()),
            initial_rows=total(COPY_COUNT_COLUMN),
            **_remaining_row_counts(),
        )
        cleansed_df = (
            deduplicated_df.filter(_is_usable())
            .drop(COPY_COUNT_COLUMN)
            .withColumns(summary.audit_columns())
        )
        _, version_count = run_concurrently(
            lake.spark,
            lambda: lake.write(cleansed_df, CLEANSE_TABLE, partition_by=["category"]),
            lambda: raw_df.select(*FILE_VERSION_KEY).distinct().count(),
        )
        initial_count, *remaining_counts = observation.get.values()
        removed_counts = [
            before - after
            for before, after in pairwise(
                [initial_count, version_count, *remaining_counts]
            )
        ]
        summary.update(
            initial_rows=initial_count,
            removed=dict(zip(RULES, removed_counts)),
            final_rows=remaining_counts[-1],
        )
        return summary


def build_cleansed_images(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the cleansed rows with the columns used by the rules, plus ``columns``."""
    deduplicated_df = deduplicate_by_key(
        raw_df.select(*_RULE_COLUMNS, *columns), "file_hash", FILE_VERSION_KEY
    )
    return deduplicated_df.filter(_is_usable())


def cleanse_input_images(lake: Lake, data_dir: str) -> RunSummary:
    """Build the cleanse table from the image metadata input table."""
    return cleanse_images(lake, lambda: raw_images(lake.spark, data_dir))


def build_cleansed_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Return the query's lake, building its cleanse table unless the input table is empty."""
    lake = Lake.for_query(spark)
    cleanse_input_images(lake, data_dir)
    return lake


def image_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleanse table: one row per file hash, with valid dimensions and a known class."""
    lake = build_cleansed_lake(spark, data_dir)
    images_df = (
        lake.read(CLEANSE_TABLE)
        if lake.has(CLEANSE_TABLE)
        else raw_images(spark, data_dir)
    )
    extra_column_types = {"mean_brightness": "double", "modified_at": "timestamp_ntz"}
    return conform_to_schema(images_df, METADATA_COLUMNS | extra_column_types)


def image_removal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, removed and output row counts for each cleansing rule."""
    versions_df = distinct_rows(raw_images(spark, data_dir).select(*_RULE_COLUMNS))
    count_exprs = F.sum(COPY_COUNT_COLUMN).alias("rows"), count("*").alias("versions")
    deduplicated_df = deduplicate_by_key(
        versions_df, "file_hash", FILE_VERSION_KEY, *count_exprs
    )
    row_counts = [total("rows"), total("versions"), *_remaining_row_counts().values()]
    steps = [
        struct(
            lit(step_no).alias("step_no"),
            lit(rule).alias("rule_name"),
            before.alias("rows_in"),
            (before - after).alias("removed"),
            after.alias("rows_out"),
        )
        for step_no, (rule, (before, after)) in enumerate(
            zip(RULES, pairwise(row_counts)), start=1
        )
    ]
    return deduplicated_df.select(array(*steps).alias("steps")).select(inline("steps"))


def image_aspect_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed images with an aspect ratio above 2:1 or below 1:2."""
    images_df = build_cleansed_images(raw_images(spark, data_dir)).drop("file_hash")
    shape = when(aspect_ratio() > WIDEST_RATIO, "wide").otherwise("tall")
    return images_df.filter(has_extreme_aspect_ratio()).withColumns(
        {"aspect_ratio": aspect_ratio(), "shape": shape}
    )


def _is_usable() -> Column:
    return has_valid_size() & has_known_class()


def _remaining_row_counts() -> dict[str, Column]:
    """Build aggregates that count hash-deduplicated rows left by each of the last three rules."""
    return {
        "contents": count("*"),
        "valid_sizes": count_if(has_valid_size()),
        "usable": count_if(_is_usable()),
    }
