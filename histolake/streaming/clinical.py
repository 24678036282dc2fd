"""Clinical streaming jobs: CSV ingestion, case upserts and monthly class separability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    struct,
)

from histolake.datasets import CASE_COLUMNS, DIAGNOSES, MEASUREMENT_COLUMNS
from histolake.functions.periods import truncate_to_day, truncate_to_month
from histolake.lake import Lake, RunSummary
from histolake.operators.frames import cached
from histolake.operators.repair import non_finite_to_null
from histolake.operators.statistics import compute_fisher_ratios, summarise
from histolake.plans.clinical.cases import (
    CLASS_MEASURE_KEYS,
    INPUT_TABLE,
    clean_diagnosis,
    filter_labelled_cases,
    unpivot_measures,
    with_measure_names,
)
from histolake.plans.clinical.ingest import csv_files
from histolake.session import run_concurrently
from histolake.sources.csv_deliveries import (
    CORRUPT_RECORD_COLUMNS,
    FINDING_TYPES,
    is_corrupt,
    is_valid_record,
    parse_typed_records,
)
from histolake.sources.landing import PACKED_TABLES
from histolake.sources.tables import get_input_path
from histolake.streaming.feeds import Batch, Feed
from histolake.streaming.tables import StreamTable, make_sum_merge

_MONTH_AND_CLASS_KEYS = ("exam_month", *CLASS_MEASURE_KEYS)


def _get_latest_per_patient(records: DataFrame) -> DataFrame:
    latest = max_by(struct("*"), struct("received_at", "row_no"))
    patients_df = records.groupBy("id").agg(
        latest.alias("latest"), F.sum("versions").alias("all")
    )
    return (
        patients_df.select("latest.*", "all")
        .withColumn("versions", col("all"))
        .drop("all")
    )


def _get_latest_summaries(summaries: DataFrame) -> DataFrame:
    # A group's cell count increases monotonically, so the highest count marks the latest summary.
    latest = max_by(struct("*"), "cells").alias("latest")
    return summaries.groupBy(*_MONTH_AND_CLASS_KEYS).agg(latest).select("latest.*")


DELIVERED_RECORDS = StreamTable("raw/clinical_deliveries")
CORRUPT_RECORDS = StreamTable("raw/clinical_deliveries_quarantine")
DELIVERY_LEDGER = StreamTable(
    "reports/clinical_deliveries", make_sum_merge("arrival_day")
)
CURRENT_CASES = StreamTable("cleanse/clinical_current", _get_latest_per_patient)
UNIDENTIFIED_RECORDS = StreamTable("raw/clinical_unidentified")
MONTHLY_SUMMARIES = StreamTable(
    "reports/clinical_monthly_summaries", _get_latest_summaries
)


def follow_deliveries(lake: Lake, feed: Feed) -> RunSummary:
    """Append valid records from new CSV files, quarantine corrupt ones, and count both by day."""

    def write_batch(batch: Batch) -> None:
        with cached(
            parse_typed_records(batch.rows, CASE_COLUMNS).drop(*FINDING_TYPES)
        ) as records_df:
            lineage_cols = ("path", "record_no", "arrived_at")
            valid_df = records_df.filter(is_valid_record()).selectExpr(
                *lineage_cols, *CASE_COLUMNS, "extra_columns"
            )
            corrupt_df = records_df.filter(is_corrupt()).select(
                *CORRUPT_RECORD_COLUMNS, "arrived_at"
            )
            run_concurrently(
                batch.lake.spark,
                lambda: DELIVERED_RECORDS.write(batch, valid_df),
                lambda: CORRUPT_RECORDS.write(batch, corrupt_df),
                lambda: DELIVERY_LEDGER.write(
                    batch, _build_ledger_entries(batch.rows, records_df)
                ),
            )

    files_df = csv_files(feed.rows(lake.spark))
    return feed.run(
        lake, "clinical_deliveries", files_df, write_batch, DELIVERY_LEDGER.publish
    )


def follow_cases(lake: Lake, feed: Feed) -> RunSummary:
    """Upsert each patient's most recently received record and quarantine records with a null id.

    The target table is the only state. Its merge keeps the newer record when an older one arrives
    out of order.
    """

    def write_batch(batch: Batch) -> None:
        identified_df = batch.rows.filter(isnotnull("id")).selectExpr(
            "id",
            "row_no",
            "received_at",
            "1L AS versions",
            "diagnosis",
            *MEASUREMENT_COLUMNS
        )
        cleaned_df = non_finite_to_null(identified_df).withColumn(
            "diagnosis", clean_diagnosis()
        )
        run_concurrently(
            batch.lake.spark,
            lambda: CURRENT_CASES.write(batch, cleaned_df),
            lambda: UNIDENTIFIED_RECORDS.write(batch, batch.rows.filter(isnull("id"))),
        )

    records_df = feed.rows(lake.spark)
    return feed.run(
        lake, "clinical_upsert", records_df, write_batch, CURRENT_CASES.publish
    )


def follow_separability(lake: Lake, feed: Feed) -> RunSummary:
    """Maintain each measure's running moments per month and diagnosis.

    The streaming state grows only with the number of months.
    """
    cases_df = filter_labelled_cases(
        feed.rows(lake.spark).filter(isnotnull("examined_at"))
    )
    with_month_df = cases_df.withColumn("exam_month", truncate_to_month("examined_at"))
    summaries_df = summarise(
        unpivot_measures(with_month_df, ["exam_month", "diagnosis"]),
        _MONTH_AND_CLASS_KEYS,
    )

    def write_batch(batch: Batch) -> None:
        MONTHLY_SUMMARIES.write(batch, batch.rows)

    job_name = "clinical_monthly_separability"
    named_summaries_df = with_measure_names(summaries_df)
    return feed.run(
        lake, job_name, named_summaries_df, write_batch, MONTHLY_SUMMARIES.publish
    )


def monthly_separability(lake: Lake) -> DataFrame:
    """Compute class sizes, class means and Fisher ratios from ``follow_separability`` output."""
    group_keys = ["exam_month", "measure"]
    ratios_df = compute_fisher_ratios(
        MONTHLY_SUMMARIES.read(lake), group_keys, "diagnosis", DIAGNOSES
    )
    return ratios_df.select(
        *group_keys, "n_m", "n_b", "mean_m", "mean_b", "fisher_ratio"
    )


def stream_clinical_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all CSV deliveries and return daily file and record counts."""
    lake = Lake.for_query(spark)
    follow_deliveries(lake, Feed(get_input_path(data_dir, PACKED_TABLES["clinical"])))
    return DELIVERY_LEDGER.read(lake)


def stream_clinical_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw records and return each patient's latest record and version count."""
    lake = Lake.for_query(spark)
    follow_cases(lake, Feed(get_input_path(data_dir, INPUT_TABLE)))
    return CURRENT_CASES.read(lake)


def stream_clinical_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw records and return each measure's Fisher ratio per examination month."""
    lake = Lake.for_query(spark)
    follow_separability(lake, Feed(get_input_path(data_dir, INPUT_TABLE)))
    return monthly_separability(lake)


def _build_ledger_entries(files: DataFrame, records: DataFrame) -> DataFrame:
    arrival_day = truncate_to_day("arrived_at").alias("arrival_day")
    is_empty = (octet_length("content") == 0).cast("int")
    file_entries_df = files.select(
        arrival_day, lit(1).alias("files"), is_empty.alias("empty_files")
    )
    record_entries_df = records.select(
        arrival_day,
        is_valid_record().cast("int").alias("good_records"),
        is_corrupt().cast("int").alias("corrupt_records"),
    )
    return file_entries_df.unionByName(
        record_entries_df, allowMissingColumns=True
    ).fillna(0)
