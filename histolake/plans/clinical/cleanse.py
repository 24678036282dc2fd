"""Build the cleanse table from the raw clinical snapshot.

Step order matters: deduplicate, impute missing values and clamp outliers, then drop cases without
a valid diagnosis, so that their measurements still contribute to the medians and quartiles.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull

from histolake.datasets import BENIGN, CASE_COLUMNS, MALIGNANT, MEASUREMENT_COLUMNS
from histolake.functions.columns import literal_array
from histolake.functions.numbers import total
from histolake.lake import Lake, RunSummary
from histolake.operators.dedup import COPY_COUNT_COLUMN, copies, deduplicate_by_key
from histolake.operators.frames import materialise, observe_metrics
from histolake.operators.profiling import count_missing_per_column
from histolake.operators.repair import (
    count_clamped_values,
    impute_and_clamp,
    fit_repairs,
    summarise_repairs,
)
from histolake.operators.schema import conform_to_schema, empty_columns
from histolake.plans.clinical.cases import (
    CLEANSE_TABLE,
    RAW_TABLE,
    clean_diagnosis,
    first_cases,
    filter_labelled_cases,
    raw_cases,
    record_key,
)
from histolake.session import run_concurrently
from histolake.sources.tables import Source


def cleanse_cases(lake: Lake, source: Source | None = None) -> RunSummary:
    """Cleanse the lake's raw snapshot, or ``source`` if given, and overwrite the cleanse table."""
    with lake.run("clinical_cleanse") as summary:
        source_df = source() if source else lake.read(RAW_TABLE)
        raw_df = conform_to_schema(source_df, CASE_COLUMNS, keep_others=True)
        cases_df, all_null_columns = run_concurrently(
            lake.spark,
            lambda: materialise(
                deduplicate_by_key(raw_df, "id", record_key(raw_df), copies())
            ),
            lambda: empty_columns(raw_df),
        )
        repairs = fit_repairs(cases_df, MEASUREMENT_COLUMNS)
        dropped_columns = {
            *all_null_columns,
            *(repair.column for repair in repairs if not repair.present),
        } - {"diagnosis"}
        summary.update(
            dropped_columns=sorted(dropped_columns),
            imputed={repair.column: repair.imputed for repair in repairs},
            medians={repair.column: repair.median for repair in repairs},
            clamp_bounds={repair.column: repair.bounds for repair in repairs},
        )

        cases_df, cleanse_metrics = observe_metrics(
            cases_df, **_reconciliation_counts(), clamped=count_clamped_values(repairs)
        )
        cleansed_df = impute_and_clamp(filter_labelled_cases(cases_df), repairs).drop(
            COPY_COUNT_COLUMN, *dropped_columns
        )
        retained_columns = [
            name for name in CASE_COLUMNS if name not in dropped_columns
        ]
        cleansed_df, null_metrics = observe_metrics(
            cleansed_df,
            remaining_nulls=count_missing_per_column(cleansed_df, retained_columns),
        )
        lake.write(
            cleansed_df.withColumns(summary.audit_columns()),
            CLEANSE_TABLE,
            ["diagnosis"],
        )
        summary.update(cleanse_metrics.get | null_metrics.get)
        return summary


def build_cleansed_cases(raw_df: DataFrame) -> DataFrame:
    """Return the cleansed cases with the expected columns, without writing the cleanse table."""
    cases_df = first_cases(raw_df)
    return impute_and_clamp(
        filter_labelled_cases(cases_df), fit_repairs(cases_df, MEASUREMENT_COLUMNS)
    )


def cleanse_input_cases(lake: Lake, data_dir: str) -> RunSummary:
    """Build the cleanse table from the raw snapshot in ``data_dir``."""
    return cleanse_cases(lake, lambda: raw_cases(lake.spark, data_dir))


def build_cleansed_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Return the query's temporary lake, with the cleanse table built from the input tables."""
    lake = Lake.for_query(spark)
    cleanse_input_cases(lake, data_dir)
    return lake


def clinical_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleanse table: one row per patient with a valid diagnosis, imputed and clamped."""
    cleansed_df = build_cleansed_lake(spark, data_dir).read(CLEANSE_TABLE)
    return conform_to_schema(cleansed_df, {"row_no": "bigint", **CASE_COLUMNS})


def clinical_cleanse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row reconciling the raw row count with duplicate, unlabelled and retained rows."""
    raw_df = raw_cases(spark, data_dir)
    cases_df = deduplicate_by_key(
        raw_df.select("row_no", "id", "diagnosis"), "id", ["row_no"], copies()
    )
    initial_count, *outcome_counts = (
        count.alias(name) for name, count in _reconciliation_counts().items()
    )
    all_null_columns = literal_array(empty_columns(raw_df), "string").alias(
        "empty_columns"
    )
    return cases_df.select(initial_count, all_null_columns, *outcome_counts)


def clinical_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's exact median, imputed count, and mean before and after imputation."""
    return _summarise_measure_repairs(raw_cases(spark, data_dir)).select(
        "measure",
        "present",
        "imputed",
        "median",
        col("mean_present").alias("mean_before"),
        col("mean_filled").alias("mean_after"),
    )


def clinical_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's exact quartiles, IQR bounds and clamped value counts."""
    return _summarise_measure_repairs(raw_cases(spark, data_dir)).select(
        "measure",
        "q1",
        "q3",
        "lower_bound",
        "upper_bound",
        "clamped_low",
        "clamped_high",
        col("mean_clamped").alias("mean_after"),
    )


def _reconciliation_counts() -> dict[str, Column]:
    """Return aggregates over the deduplicated cases that reconcile raw and final row counts."""
    diagnosis = clean_diagnosis()
    return {
        "initial_rows": total(COPY_COUNT_COLUMN),
        "duplicates_removed": total(col(COPY_COUNT_COLUMN) - 1),
        "null_labels": count_if(isnull("diagnosis")),
        "invalid_labels": F.count("diagnosis") - F.count(diagnosis),
        "final_rows": F.count(diagnosis),
        "malignant_rows": count_if(diagnosis == MALIGNANT),
        "benign_rows": count_if(diagnosis == BENIGN),
        "null_ids": count_if(diagnosis.isNotNull() & isnull("id")),
    }


def _summarise_measure_repairs(raw_df: DataFrame) -> DataFrame:
    cases_df = first_cases(raw_df)
    summary_df = summarise_repairs(cases_df, fit_repairs(cases_df, MEASUREMENT_COLUMNS))
    return summary_df.withColumnRenamed("column_name", "measure")
