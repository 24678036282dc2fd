"""Data quality checks on raw genomics data: missing values, ranges, categories and batches."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from histolake.datasets import (
    CATEGORY_COLUMNS,
    CRITICAL_COLUMNS,
    DURATION_COLUMNS,
    RANGE_RULES,
)
from histolake.functions.columns import literal_array, vector
from histolake.functions.numbers import all_finite, percent, total
from histolake.functions.text import clean_category
from histolake.operators.dedup import COPY_COUNT_COLUMN, distinct_rows
from histolake.operators.frames import (
    collect_small,
    create_local_df,
    repartition_if_small,
)
from histolake.operators.long_form import (
    explode_features,
    pad_positions,
    map_positions_to_names,
)
from histolake.operators.profiling import (
    violates_any_rule,
    profile_missing_values,
    count_missing_per_row,
    build_range_report,
    missing_value_ordinals,
)
from histolake.operators.quantiles import estimate_percentiles
from histolake.plans.genomics.samples import (
    deduplicate_samples,
    feature_names,
    raw_samples,
)

log = logging.getLogger(__name__)

ESTIMATED_PERCENTILES = (1, 25, 50, 75, 99)


def genomics_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per column after deduplication, flagging empty and feature columns."""
    raw_df = raw_samples(spark, data_dir)
    profile_df = profile_missing_values(
        deduplicate_samples(raw_df, missing_value_ordinals(raw_df).alias("gaps")),
        raw_df.columns,
    )
    is_empty = (col("row_count") > 0) & (col("null_count") == col("row_count"))
    is_numeric = array_contains(
        literal_array(feature_names(raw_df), "string"), col("column_name")
    )
    return profile_df.withColumns(
        {
            "null_pct": coalesce(percent("null_count", "row_count"), lit(0.0)),
            "is_empty": is_empty,
            "is_feature": is_numeric & ~is_empty,
        }
    ).drop("row_count")


def genomics_range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range ages and follow-up times, and log a warning for each violated rule."""
    report_df = build_range_report(raw_samples(spark, data_dir), RANGE_RULES)
    rule_results = collect_small(report_df)
    for result in rule_results:
        if result.out_of_range:
            message = "%(out_of_range)d values of %(column_name)s lie outside [%(low)g, %(high)g]"
            log.warning(message, result.asDict())
    return create_local_df(
        spark, rule_results, ", ".join(map(" ".join, report_df.dtypes))
    )


def genomics_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples, raw spellings and changed values for each normalised category value."""
    samples_df = deduplicate_samples(raw_samples(spark, data_dir), *CATEGORY_COLUMNS)
    unpivoted_df = samples_df.unpivot([], CATEGORY_COLUMNS, "column_name", "stored")
    is_changed = ~col("stored").eqNullSafe(col("clean_value"))
    return (
        unpivoted_df.groupBy("column_name", "stored")
        .count()
        .withColumn("clean_value", clean_category("stored"))
        .groupBy("column_name", "clean_value")
        .agg(
            F.sum("count").alias("samples"),
            count("stored").alias("spellings"),
            total(when(is_changed, col("count"))).alias("changed"),
        )
    )


def genomics_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing values and range violations per lab batch to find ones to rerun."""
    raw_df = raw_samples(spark, data_dir)
    checks_df = raw_df.select(
        "sample_id",
        clean_category("batch").alias("batch"),
        count_missing_per_row(raw_df, CRITICAL_COLUMNS).alias("missing_critical"),
        violates_any_rule(RANGE_RULES).alias("is_out_of_range"),
        all_finite(vector(feature_names(raw_df))).alias("is_complete"),
    )
    return (
        distinct_rows(checks_df)
        .groupBy("batch")
        .agg(
            F.sum(COPY_COUNT_COLUMN).alias("delivered"),
            count("*").alias("samples"),
            F.sum(col(COPY_COUNT_COLUMN) - 1).alias("duplicates"),
            F.sum("missing_critical").alias("missing_critical"),
            count_if("is_out_of_range").alias("out_of_range"),
            count_if(~col("is_complete")).alias("incomplete"),
        )
    )


def genomics_quantile_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles, p1 and p99 of numeric non-ID columns, within 0.1% rank error."""
    raw_df = raw_samples(spark, data_dir)
    columns = [*feature_names(raw_df), *DURATION_COLUMNS]
    vectors_df = repartition_if_small(raw_df.select(vector(columns).alias("features")))
    values_df = pad_positions(
        explode_features(vectors_df, "column_name"), "column_name", columns
    )
    estimates_df = estimate_percentiles(
        values_df, ["column_name"], ESTIMATED_PERCENTILES
    )
    return map_positions_to_names(estimates_df, "column_name", columns)
