"""Data quality checks on the raw clinical snapshot: nulls, invalid labels and duplicate ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    lit,
    map_concat,
    map_values,
    when,
)

from histolake.datasets import CASE_COLUMNS
from histolake.functions.numbers import rounded_ratio
from histolake.operators.profiling import count_missing_per_column
from histolake.plans.clinical.cases import clean_diagnosis, raw_cases


def clinical_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per expected column, with the overall total in the '*' row."""
    raw = raw_cases(spark, data_dir)
    counts = raw.select(
        count("*").alias("rows"),
        count_missing_per_column(raw, CASE_COLUMNS).alias("gaps"),
    )
    total_missing = aggregate(
        map_values("gaps"), lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    missing_by_column = explode(map_concat("gaps", create_map(lit("*"), total_missing)))
    cell_count = col("rows") * when(
        col("column_name") == "*", len(CASE_COLUMNS)
    ).otherwise(1)
    missing_pct = coalesce(
        rounded_ratio(100 * col("missing"), cell_count, decimals=2), lit(0.0)
    )
    return counts.select(
        "rows", missing_by_column.alias("column_name", "missing")
    ).select(
        "column_name",
        cell_count.alias("cells"),
        "missing",
        missing_pct.alias("missing_pct"),
    )


def clinical_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw diagnosis value with its normalised label, status and row count."""
    raw_value = col("diagnosis")
    label = clean_diagnosis()
    status = (
        when(raw_value.isNull(), "missing")
        .when(label.isNull(), "invalid")
        .when(label == raw_value, "valid")
        .otherwise("repaired")
    )
    value_counts = (
        raw_cases(spark, data_dir).groupBy(raw_value).agg(count("*").alias("row_count"))
    )
    return value_counts.select(
        raw_value.alias("raw_value"),
        label.alias("label"),
        status.alias("status"),
        "row_count",
    )


def clinical_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate patient ids, the record kept for each and whether the duplicates conflict.

    Grouping by id and content first mitigates skew: a placeholder id with many records is
    distributed across all tasks.
    """
    versions = (
        raw_cases(spark, data_dir)
        .filter(isnotnull("id"))
        .groupBy(*CASE_COLUMNS)
        .agg(count("*").alias("records"), F.min("row_no").alias("row_no"))
    )
    has_label_conflict = (
        F.min(clean_diagnosis()) != F.max(clean_diagnosis())
    ).eqNullSafe(True)
    patients = versions.groupBy("id").agg(
        F.sum("records").alias("row_count"),
        (F.sum("records") - 1).alias("removed"),
        F.min("row_no").alias("kept_row_no"),
        count("*").alias("versions"),
        has_label_conflict.alias("label_conflict"),
    )
    return patients.filter(col("row_count") > 1)
