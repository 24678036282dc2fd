"""Build the genomics metrics report."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from histolake.datasets import SEED
from histolake.functions.numbers import percent
from histolake.lake import Lake, RunSummary
from histolake.operators.components import Points, Scaling
from histolake.operators.frames import create_local_df
from histolake.operators.isolation import flag_anomalies
from histolake.operators.kmeans import Clustering, fit_kmeans
from histolake.operators.silhouette import estimate_mean_silhouettes
from histolake.plans.genomics.anomalies import NUM_COMPONENTS, THRESHOLD_PERCENTILE
from histolake.plans.genomics.cleanse import build_cleansed_lake
from histolake.plans.genomics.clusters import (
    NUM_CLUSTERS,
    NUM_CLUSTER_COMPONENTS,
    to_grouping,
    slice_profile_features,
)
from histolake.plans.genomics.geography import profile_features
from histolake.plans.genomics.samples import read_cleansed_cohort
from histolake.plans.reporting import Metric, build_metric_table, write_large_report
from histolake.session import run_concurrently

REPORT_TABLE = "reports/genomics"

COMPARED_KS = range(2, 7)
# Comparing values of k needs fewer sampled rows than estimating per-cluster silhouette scores.
COMPARISON_SAMPLE_SIZE = 1_000


def report_samples(lake: Lake, excluded: Collection[str] = ()) -> RunSummary:
    """Report geographic distribution, clustering quality per k and anomaly distribution.

    Country is free text and may have high cardinality, so the report is written as a table as well
    as a document.
    """
    with lake.run("genomics_report") as summary:
        cohort = read_cleansed_cohort(lake, excluded)
        profile_column = slice_profile_features().alias("profile")
        _, points = cohort.embed(
            NUM_COMPONENTS, Scaling.POPULATION, "country", profile_column
        )
        cluster_points = points.leading(NUM_CLUSTER_COMPONENTS)
        clusterings, flagged_df = run_concurrently(
            lake.spark,
            lambda: fit_kmeans(
                cluster_points, NUM_CLUSTERS, SEED, compared_with=COMPARED_KS
            ),
            lambda: flag_anomalies(points, THRESHOLD_PERCENTILE, SEED),
        )
        samples_df = flagged_df.select(
            "country",
            clusterings[NUM_CLUSTERS].cluster_id().alias("cluster"),
            (col("anomaly_label") == -1).alias("is_anomaly"),
            col("profile").alias("features"),
        )
        metric_dfs = (
            _compute_count_metrics(samples_df),
            build_metric_table(
                lake.spark,
                _compute_cluster_quality_metrics(cluster_points, clusterings),
            ),
            _compute_profile_metrics(samples_df, "country", cohort.features),
            _compute_profile_metrics(samples_df, "cluster", cohort.features),
        )
        report_df = reduce(DataFrame.union, metric_dfs)
        summary["figures"] = write_large_report(lake, REPORT_TABLE, report_df)
        return summary


def genomics_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's count and cluster quality metrics by section, item and statistic."""
    lake = build_cleansed_lake(spark, data_dir)
    report_samples(lake)
    return lake.read(REPORT_TABLE).filter(
        col("section").isin("total", "country", "k", "cluster")
    )


def _compute_count_metrics(samples_df: DataFrame) -> DataFrame:
    # Placeholder rows ensure the total and any empty clusters appear, without affecting the counts.
    placeholders_df = create_local_df(
        samples_df.sparkSession, zip(range(NUM_CLUSTERS)), "cluster int"
    )
    group_keys = expr(
        "explode(map('total', 'all', 'country', country, 'cluster', string(cluster)))"
    )
    counts_df = (
        samples_df.unionByName(placeholders_df, allowMissingColumns=True)
        .select("is_anomaly", group_keys.alias("section", "item"))
        .dropna(subset="item")
        .groupBy("section", "item")
        .agg(
            count("is_anomaly").alias("samples"),
            count_if("is_anomaly").alias("anomalies"),
        )
    )
    metrics = [
        _build_metric_struct(col("section"), lit(name), name)
        for name in ("samples", "anomalies")
    ]
    profile_section = concat("section", lit("_profile"))
    metrics.append(
        _build_metric_struct(profile_section, lit("anomalies_percentage"), "percentage")
    )
    return _explode_metrics(
        counts_df.withColumn("percentage", percent("anomalies", "samples")), metrics
    )


def _compute_cluster_quality_metrics(
    points: Points, clusterings: Mapping[int, Clustering]
) -> Iterator[Metric]:
    comparison_groupings = [
        to_grouping(clustering, COMPARISON_SAMPLE_SIZE)
        for clustering in clusterings.values()
    ]
    *silhouettes_by_k, selected_silhouettes = estimate_mean_silhouettes(
        points, [*comparison_groupings, to_grouping(clusterings[NUM_CLUSTERS])], SEED
    )
    for (k, clustering), silhouettes in zip(clusterings.items(), silhouettes_by_k):
        yield "k", k, "inertia", clustering.inertia
        yield "k", k, "silhouette", silhouettes.overall
    for cluster_id, silhouette in selected_silhouettes.by_group.items():
        yield "cluster_profile", cluster_id, "mean_silhouette", silhouette


def _compute_profile_metrics(
    samples_df: DataFrame, group_column: str, features: Sequence[str]
) -> DataFrame:
    profile_df = profile_features(samples_df, group_column, features)
    metrics = [
        _build_metric_struct(
            lit(f"{group_column}_profile"), concat(lit(f"{name}_"), "feature"), name
        )
        for name in ("mean", "std")
    ]
    return _explode_metrics(
        profile_df.withColumn("item", col(group_column).cast("string")), metrics
    )


def _build_metric_struct(
    section: Column, statistic: Column, value_column: str
) -> Column:
    value = col(value_column).cast("double")
    return struct(
        section.alias("section"), statistic.alias("statistic"), value.alias("value")
    )


def _explode_metrics(df: DataFrame, metrics: Sequence[Column]) -> DataFrame:
    exploded_df = df.select("item", inline(array(*metrics)))
    return exploded_df.select("section", "item", "statistic", "value")
