"""Build the genomics tables for figures, the dashboard and the BI extract."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, posexplode

from histolake.datasets import SEED
from histolake.functions.columns import vector
from histolake.functions.text import cluster_name
from histolake.lake import Lake, RunSummary
from histolake.operators.components import Components, Points, Scaling
from histolake.operators.frames import create_local_df
from histolake.operators.kmeans import Clustering, fit_kmeans
from histolake.plans.genomics.anomalies import NUM_COMPONENTS, build_isolation_histogram
from histolake.plans.genomics.cleanse import build_cleansed_lake
from histolake.plans.genomics.clusters import (
    NUM_CLUSTERS,
    ELBOW_KS,
    NUM_CLUSTER_COMPONENTS,
    build_elbow_table,
    fit_clusters,
)
from histolake.plans.genomics.geography import count_by_country
from histolake.plans.genomics.samples import (
    CLEANSE_TABLE,
    read_cleansed_cohort,
    read_cleansed_samples,
)
from histolake.session import run_concurrently

COMPOSITION_TABLE = "figures/genomics_cluster_countries"
DASHBOARD_POINTS = "dashboard/genomics_points"
EXTRACTS = ("genomics_data_full",)

# The dashboard and the extract show samples in three dimensions.
VIEW_COMPONENTS = 3


def chart_samples(lake: Lake, excluded: Collection[str] = ()) -> RunSummary:
    """Write the elbow, cluster scatter, country, isolation score and variance figure tables."""
    with lake.run("genomics_figures") as summary:
        spark = lake.spark
        cohort = read_cleansed_cohort(lake, excluded)
        components, points = cohort.embed(NUM_COMPONENTS, Scaling.POPULATION, "country")

        def write_cluster_tables() -> None:
            clusterings = fit_kmeans(
                points.leading(NUM_CLUSTER_COMPONENTS),
                NUM_CLUSTERS,
                SEED,
                compared_with=ELBOW_KS,
            )
            clustering = clusterings[NUM_CLUSTERS]
            scatter_df = points.table.select(
                "sample_id",
                "country",
                *clustering.axes,
                clustering.cluster_id().alias("cluster_id")
            )
            lake.write_all(
                {
                    "figures/genomics_elbow": lambda: build_elbow_table(
                        spark, clusterings
                    ),
                    "figures/genomics_points": lambda: scatter_df,
                    COMPOSITION_TABLE: lambda: _count_by_cluster_and_country(
                        scatter_df, clustering
                    ),
                }
            )

        run_concurrently(
            spark,
            write_cluster_tables,
            lambda: lake.write(
                build_isolation_histogram(points), "figures/genomics_isolation_scores"
            ),
            lambda: lake.write(
                _build_explained_variance_table(spark, components),
                "figures/genomics_variance",
            ),
        )
        return summary


def build_genomics_tab(lake: Lake, excluded: Collection[str] = ()) -> RunSummary:
    """Write the dashboard tables: clustered points, clusters by country and counts for the map."""
    with lake.run("genomics_dashboard") as summary:
        samples_df = read_cleansed_samples(lake)

        def write_cluster_tables() -> None:
            _, points, clustering = lake.fitted(
                CLEANSE_TABLE, _fit_pca_and_clusters, frozenset(excluded)
            )
            clustered_df = points.table.drop(points.key).withColumn(
                "cluster_id", clustering.cluster_id()
            )
            country_counts_df = _count_by_cluster_and_country(clustered_df, clustering)
            lake.write_all(
                {
                    DASHBOARD_POINTS: lambda: _with_cluster_names(clustered_df),
                    "dashboard/genomics_cluster_countries": lambda: _with_cluster_names(
                        country_counts_df
                    ),
                }
            )

        run_concurrently(
            lake.spark,
            write_cluster_tables,
            lambda: lake.write(
                count_by_country(samples_df), "dashboard/genomics_countries"
            ),
        )
        return summary


def export_samples(lake: Lake, excluded: Collection[str] = ()) -> RunSummary:
    """Export every sample as CSV with all columns, its unscaled PCA scores and its cluster."""
    with lake.run("genomics_export") as summary:
        samples_df = read_cleansed_samples(lake)
        components, points, clustering = lake.fitted(
            CLEANSE_TABLE, _fit_pca_and_clusters, frozenset(excluded)
        )
        if not points.rows:
            return summary.skip("no rows")
        # Recomputing the projection is cheaper than joining the stored points to the wide table.
        projected_df = components.project(
            samples_df, vector(read_cleansed_cohort(lake, excluded).features)
        )
        enriched_df = projected_df.withColumn("cluster", clustering.cluster_id())
        summary["extracts"] = lake.export(enriched_df, *EXTRACTS)
        return summary


def genomics_figure_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genomics figure tables and return sample counts by cluster and country."""
    lake = build_cleansed_lake(spark, data_dir)
    chart_samples(lake)
    return lake.read(COMPOSITION_TABLE)


def _fit_pca_and_clusters(
    lake: Lake, excluded: Collection[str]
) -> tuple[Components, Points, Clustering]:
    """Fit the unscaled PCA and the clustering shared by the dashboard and the extract."""
    cohort = read_cleansed_cohort(lake, excluded)
    components, points = cohort.embed(VIEW_COMPONENTS, Scaling.NONE, "country")
    return components, points, fit_clusters(points)


def _count_by_cluster_and_country(
    clustered_df: DataFrame, clustering: Clustering
) -> DataFrame:
    """Count samples by cluster and country, including zero counts, and add cluster centroids."""
    counts = [
        count_if(col("cluster_id") == cluster_id) for cluster_id in range(NUM_CLUSTERS)
    ]
    return (
        clustered_df.groupBy("country")
        .agg(array(*counts).alias("counts"))
        .select("country", posexplode("counts").alias("cluster_id", "samples"))
        .select("cluster_id", "country", "samples", *clustering.centre_of("cluster_id"))
    )


def _with_cluster_names(df: DataFrame) -> DataFrame:
    return df.withColumn("cluster_name", cluster_name("cluster_id")).drop("cluster_id")


def _build_explained_variance_table(
    spark: SparkSession, components: Components
) -> DataFrame:
    rows = enumerate(components.explained.tolist(), start=1)
    return create_local_df(
        spark, rows, "component int, explained_variance_ratio double"
    )
