"""Survival analysis of patients by gene expression cluster."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from histolake.datasets import RANGE_RULES
from histolake.lake import Lake, RunSummary
from histolake.operators.components import Scaling
from histolake.operators.frames import collect_small, create_local_df
from histolake.operators.survival import compute_survival_curves
from histolake.plans.genomics.clusters import NUM_CLUSTER_COMPONENTS, fit_clusters
from histolake.plans.genomics.samples import Cohort, feature_names, raw_samples

SURVIVAL_TABLE = "reports/genomics_survival"

# Endpoint -> (duration column in months, status column, event status, censored status).
ENDPOINTS = {
    "death": ("survival_months", "vital_status", "DECEASED", "ALIVE"),
    "recurrence": ("recurrence_free_months", "recurrence_event", "YES", "NO"),
}

_CURVE_KEYS = ["cluster_id", "endpoint"]


def report_survival(
    lake: Lake, raw_df: DataFrame, excluded: Collection[str] = ()
) -> RunSummary:
    """Write the survival curves for each cluster, with a point at month 0 and at every event.

    Uses raw samples because durations imputed during cleansing are not observed follow-up. A
    sample is included for an endpoint only if its status is known and its duration is in range.
    """
    with lake.run("genomics_survival") as summary:
        cohort = Cohort.of_raw(
            raw_df, [name for name in feature_names(raw_df) if name not in excluded]
        )
        follow_ups = array(*map(_build_follow_up_struct, ENDPOINTS)).alias("follow_ups")
        _, points = cohort.embed(NUM_CLUSTER_COMPONENTS, Scaling.POPULATION, follow_ups)
        clustering = fit_clusters(points)
        follow_up_df = points.table.select(
            clustering.cluster_id().alias("cluster_id"), inline("follow_ups")
        )
        time_zero_df = create_local_df(
            lake.spark,
            [
                (cluster_id, endpoint, 0.0, None)
                for cluster_id in range(len(clustering.sizes))
                for endpoint in ENDPOINTS
            ],
            "cluster_id int, endpoint string, months double, event boolean",
        )
        observations_df = follow_up_df.dropna(subset="event").union(time_zero_df)
        curves_df = compute_survival_curves(
            observations_df, _CURVE_KEYS, "months", "event"
        )
        metric_columns = [
            *clustering.centre_of("cluster_id"),
            "at_risk",
            "events",
            "survival",
        ]
        report_df = curves_df.filter((col("events") > 0) | (col("months") == 0))
        lake.write(
            report_df.select(*_CURVE_KEYS, "months", *metric_columns), SURVIVAL_TABLE
        )

        counts_df = follow_up_df.groupBy(*_CURVE_KEYS).agg(
            count("event").alias("used"),
            count_if(isnull("event")).alias("left_out"),
            count_if("event").alias("events"),
        )
        summary["curves"] = [row.asDict() for row in sorted(collect_small(counts_df))]
        return summary


def genomics_cluster_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Kaplan-Meier curves of overall and recurrence-free survival for each cluster."""
    lake = Lake.for_query(spark)
    report_survival(lake, raw_samples(spark, data_dir))
    return lake.read(SURVIVAL_TABLE)


def _build_follow_up_struct(endpoint: str) -> Column:
    months_column, status_column, event_status, censored_status = ENDPOINTS[endpoint]
    rule = next(rule for rule in RANGE_RULES if rule.column == months_column)
    is_valid = col(months_column).between(rule.low, rule.high) & col(
        status_column
    ).isin(event_status, censored_status)
    return struct(
        lit(endpoint).alias("endpoint"),
        col(months_column).alias("months"),
        when(is_valid, col(status_column) == event_status).alias("event"),
    )
