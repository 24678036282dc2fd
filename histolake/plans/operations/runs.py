"""Run log analysis: outcomes per job, and the next step to run at each site.

A run log table has the columns run_id, site, written_at and summary (a JSON document).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    substring_index,
    when,
)

from histolake.functions.columns import evaluate_once
from histolake.functions.documents import variant_to_long, parse_json_object, text_of
from histolake.functions.numbers import total
from histolake.lake import FAILED, RUN_LOGS, SKIPPED, SUCCESS, Lake
from histolake.sources.tables import read_input_table

INPUT_TABLE = "run_logs"
UNREADABLE = "*unreadable*"
# Summary keys that hold a job's output row count, in order of precedence.
ROW_COUNTERS = ("final_rows", "records_ingested", "images_processed")
# Jobs that build a dataset's tables are named <prefix>_ingest or <prefix>_cleanse.
JOB_PREFIXES = ("clinical", "genomics", "image")


def read_run_logs(lake: Lake) -> DataFrame:
    """Read the lake's job summaries as run logs, using the lake root as the site."""
    logs = lake.history(RUN_LOGS).toDF("run_id", "written_at", "summary")
    return logs.withColumn("site", lit(lake.root))


def job_outcomes(logs: DataFrame) -> DataFrame:
    """Return each job's run counts by status, rows from successful runs and last success time."""
    status = col("status")
    finished_count = count_if(status.isin(SUCCESS, FAILED, SKIPPED))
    return (
        _parse_run_logs(logs, ROW_COUNTERS)
        .groupBy("job")
        .agg(
            count("*").alias("runs"),
            count_if(status == SUCCESS).alias("succeeded"),
            count_if(status == FAILED).alias("failed"),
            count_if(status == SKIPPED).alias("skipped"),
            (count("*") - finished_count).alias("unfinished"),
            total(when(status == SUCCESS, coalesce(*ROW_COUNTERS))).alias(
                "rows_produced"
            ),
            F.max(when(status == SUCCESS, col("written_at"))).alias("last_success_at"),
        )
    )


def next_steps(logs: DataFrame) -> DataFrame:
    """Return the latest ingest and cleanse status and the next step for each site and dataset."""
    job_names = [
        f"{prefix}_{stage}"
        for prefix in JOB_PREFIXES
        for stage in ("ingest", "cleanse")
    ]
    is_ingest = col("job").endswith("_ingest")

    def get_latest_run(condition: Column) -> Column:
        return F.max(when(condition, struct("written_at", "run_id", "status")))

    ingest_status = col("ingest.status")
    cleanse_status = col("cleanse.status")
    is_up_to_date = (cleanse_status == SUCCESS) & ~(
        col("refresh") > col("cleanse")
    ).eqNullSafe(True)
    step_after_ingest = when(is_up_to_date, "none").otherwise("cleanse")
    next_step = when(ingest_status.isin(SUCCESS, SKIPPED), step_after_ingest).otherwise(
        "ingest"
    )
    return (
        _parse_run_logs(logs)
        .filter(col("job").isin(job_names))
        .groupBy("site", substring_index("job", "_", 1).alias("dataset"))
        .agg(
            get_latest_run(is_ingest).alias("ingest"),
            get_latest_run(~is_ingest).alias("cleanse"),
            get_latest_run(is_ingest & (col("status") == SUCCESS)).alias("refresh"),
        )
        .select(
            "site",
            "dataset",
            ingest_status.alias("ingest_status"),
            cleanse_status.alias("cleanse_status"),
            next_step.alias("next_step"),
        )
    )


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcomes of each job over all sites. Broken summaries count under '*unreadable*'."""
    return job_outcomes(read_input_table(spark, data_dir, INPUT_TABLE))


def run_restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which datasets each site must ingest or cleanse after a failure or newer raw data."""
    return next_steps(read_input_table(spark, data_dir, INPUT_TABLE))


def _parse_run_logs(logs: DataFrame, counters: tuple[str, ...] = ()) -> DataFrame:
    """Add job, status and integer counter columns, parsing each JSON summary only once."""
    fields = ", ".join(f"{key}: variant" for key in ("job", "status", *counters))
    parsed = logs.withColumn(
        "parsed", evaluate_once(parse_json_object("summary", fields))
    )
    job = text_of(col("parsed.job"))
    return parsed.withColumns(
        {
            "job": coalesce(job, lit(UNREADABLE)),
            "status": when(job.isNotNull(), text_of(col("parsed.status"))),
            **{key: variant_to_long(col(f"parsed.{key}")) for key in counters},
        }
    )
