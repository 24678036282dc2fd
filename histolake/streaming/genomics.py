"""Genomics streaming jobs: weekly data quality metrics and anomaly alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trim

from histolake.datasets import RANGE_RULES
from histolake.functions.numbers import finite
from histolake.functions.periods import truncate_to_week
from histolake.lake import SKIPPED, Lake, RunSummary
from histolake.operators.components import Components
from histolake.operators.frames import create_local_df
from histolake.operators.profiling import violates_any_rule
from histolake.plans.genomics.anomalies import (
    NUM_COMPONENTS,
    DistanceModel,
    fit_distance_model,
)
from histolake.plans.genomics.samples import INPUT_TABLE, Cohort
from histolake.sources.tables import get_input_path, read_table
from histolake.streaming.feeds import Batch, Feed
from histolake.streaming.tables import StreamTable, make_sum_merge

WEEKLY_QUALITY = StreamTable(
    "reports/genomics_weekly_quality", make_sum_merge("week_start")
)
ALERTS = StreamTable("curated/genomics_alerts")
ALERT_MODEL_PATH = "curated/genomics_alert_model.json"

# The alert model is trained on samples assayed before this date.
HISTORY_END = date(2025, 7, 1)


def follow_quality(lake: Lake, feed: Feed) -> RunSummary:
    """Count samples, missing values and range violations per week, deduplicated by sample ID."""
    quality_checks = {
        "missing_subtype": coalesce(trim("molecular_subtype"), lit("")) == "",
        "missing_survival": finite("survival_months").isNull(),
        "out_of_range": violates_any_rule(RANGE_RULES),
    }
    flags_df = feed.rows(lake.spark).select(
        "sample_id",
        truncate_to_week("assayed_at").alias("week_start"),
        *(
            condition.cast("int").alias(name)
            for name, condition in quality_checks.items()
        ),
    )

    def write_batch(batch: Batch) -> None:
        counts_df = batch.rows.select(
            "week_start", lit(1).alias("samples"), *quality_checks
        )
        WEEKLY_QUALITY.write(batch, counts_df)

    job_name = "genomics_quality"
    return feed.run(
        lake,
        job_name,
        flags_df,
        write_batch,
        WEEKLY_QUALITY.publish,
        once_per=["sample_id"],
    )


def fit_alert_model(
    lake: Lake, feed: Feed, history_end: date = HISTORY_END
) -> RunSummary:
    """Fit the alert model on samples assayed before ``history_end`` and save it.

    Skipped if a model already exists or there are no more training samples than components.
    """
    with lake.run("genomics_alert_model") as summary:
        if lake.read_document(ALERT_MODEL_PATH):
            return summary.skip("model exists")
        history_df = read_table(lake.spark, feed.path).filter(
            col("assayed_at") < history_end
        )
        training_cohort = Cohort.of_raw(history_df).complete()
        model, _ = fit_distance_model(training_cohort)
        summary["history_samples"] = model.components.rows
        if model.components.rows <= NUM_COMPONENTS:
            return summary.skip("too little history")
        document = {
            "history_end": history_end.isoformat(),
            "threshold": model.threshold,
            "features": training_cohort.features,
            "components": model.components.to_document(),
        }
        lake.write_document(ALERT_MODEL_PATH, document)
        return summary


def follow_anomalies(
    lake: Lake, feed: Feed, history_end: date = HISTORY_END
) -> RunSummary:
    """Append one alert per anomalous sample assayed on or after the saved model's cutoff date."""
    fit_summary = fit_alert_model(lake, feed, history_end)
    document = lake.read_document(ALERT_MODEL_PATH)
    if document is None:
        return fit_summary
    model = DistanceModel(
        Components.from_document(document["components"]), document["threshold"]
    )
    is_in_scoring_period = col("assayed_at") >= date.fromisoformat(
        document["history_end"]
    )
    scoring_df = feed.rows(lake.spark).filter(is_in_scoring_period)
    anomalies_df = model.anomalies(
        Cohort.of_raw(scoring_df, document["features"]).complete()
    ).rows
    alerts_df = anomalies_df.select("sample_id", "assayed_at", "anomaly_score")

    def write_batch(batch: Batch) -> None:
        ALERTS.write(batch, batch.rows.withColumn("threshold", lit(model.threshold)))

    return feed.run(
        lake, "genomics_alerts", alerts_df, write_batch, once_per=["sample_id"]
    )


def stream_genomics_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw records and return distinct sample and quality issue counts per assay week."""
    lake = Lake.for_query(spark)
    follow_quality(lake, Feed(get_input_path(data_dir, INPUT_TABLE)))
    return WEEKLY_QUALITY.read(lake)


def stream_genomics_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on samples assayed before ``HISTORY_END``, stream the rest and return their alerts."""
    lake = Lake.for_query(spark)
    if (
        follow_anomalies(lake, Feed(get_input_path(data_dir, INPUT_TABLE)))["status"]
        != SKIPPED
    ):
        return ALERTS.read(lake)
    schema = "sample_id bigint, assayed_at timestamp_ntz, anomaly_score double, threshold double"
    return create_local_df(spark, [], schema)
