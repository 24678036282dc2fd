"""Expression profiles from k-means clustering on the first two principal components."""

from collections.abc import Collection, Mapping
from dataclasses import replace
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, get

from histolake.datasets import SEED
from histolake.functions.columns import ColumnOrName, literal_array, elements_at
from histolake.functions.numbers import finite
from histolake.functions.text import UNKNOWN
from histolake.lake import Lake, RunSummary
from histolake.operators.components import Points, Scaling, fit_components
from histolake.operators.frames import collect_small, observe_metrics, create_local_df
from histolake.operators.kmeans import Clustering, fit_kmeans
from histolake.operators.silhouette import (
    Grouping,
    estimate_mean_silhouettes,
    with_squared_silhouette,
)
from histolake.plans.genomics.cleanse import build_cleansed_lake
from histolake.plans.genomics.samples import Cohort, raw_samples, read_cleansed_cohort
from histolake.session import run_concurrently

CLUSTER_TABLE = "curated/genomics_clustering"
EXCLUSION_TABLE = "reports/genomics_moved_samples"

# Numeric columns that aren't gene expression: clinical variables and fields that sites may add.
NON_EXPRESSION_COLUMNS = (
    "tumor_grade",
    "tumor_size_cm",
    "lymph_nodes_positive",
    "bmi",
    "id",
    "cluster",
)

NUM_CLUSTER_COMPONENTS = 2
NUM_CLUSTERS = 3
ELBOW_KS = range(2, 8)
# Cluster and country profiles include only the first N features.
PROFILE_FEATURES = 5
SILHOUETTE_SAMPLE_SIZE = 5_000
# Subtypes below this percentage of samples are mostly misspellings.
MIN_SUBTYPE_PERCENT = 1

CLUSTER_SCHEMA = "cluster_id int, centre_pc1 double, centre_pc2 double, samples bigint"


def curate_clusters(lake: Lake, excluded: Collection[str] = ()) -> RunSummary:
    """Write each complete sample's metadata, first two principal components and cluster ID."""
    with lake.run("genomics_clusters") as summary:
        cohort = read_cleansed_cohort(lake, excluded).complete()
        _, points = cohort.embed(
            NUM_CLUSTER_COMPONENTS, Scaling.SAMPLE, *cohort.metadata
        )
        clustering = fit_clusters(points)
        clustered = points.table.withColumn("cluster_id", clustering.cluster_id())
        lake.write(clustered.drop(points.key), CLUSTER_TABLE)
        summary.update(
            final_rows=points.rows,
            cluster_sizes=clustering.sizes.tolist(),
            centres=clustering.centres.tolist(),
            inertia=clustering.inertia,
            converged=clustering.converged,
        )
        return summary


def compare_feature_exclusion(lake: Lake, excluded: Collection[str]) -> RunSummary:
    """Cluster all samples with and without the excluded features; write which change cluster."""
    with lake.run("genomics_feature_exclusion") as summary:
        cohort = read_cleansed_cohort(lake)
        subset_indices = [
            i for i, name in enumerate(cohort.features) if name not in excluded
        ]
        full_pca = fit_components(
            cohort.rows,
            len(cohort.features),
            NUM_CLUSTER_COMPONENTS,
            Scaling.POPULATION,
        )
        # Keep both projections in one DataFrame to avoid joining the two clusterings.
        full_axes = {axis: f"full_{axis}" for axis in full_pca.axes}
        projected = full_pca.project(cohort.select("features")).withColumnsRenamed(
            full_axes
        )
        subset_features = elements_at("features", subset_indices)
        summary["features"] = [cohort.features[i] for i in subset_indices]
        subset_cohort = Cohort(
            projected.withColumn("features", subset_features),
            summary["features"],
            False,
        )
        points = _project_to_2d(subset_cohort, *full_axes.values())
        full_points = replace(
            points, axes=list(full_axes.values()), variances=full_pca.variances
        )
        subset_model, full_model = run_concurrently(
            lake.spark, lambda: fit_clusters(points), lambda: fit_clusters(full_points)
        )

        assignments = points.table.withColumns(
            {"own": subset_model.cluster_id(), "full": full_model.cluster_id()}
        )
        aligned_label = get(
            literal_array(_align_cluster_labels(assignments), "int"), "own"
        )
        comparison = assignments.select(
            "sample_id",
            *points.axes,
            aligned_label.alias("cluster_id"),
            col("full").alias("full_cluster_id"),
            (aligned_label != col("full")).alias("moved"),
        )
        comparison, metrics = observe_metrics(
            comparison, final_rows=F.count("*"), moved=count_if("moved")
        )
        lake.write(comparison, EXCLUSION_TABLE)
        summary.update(
            metrics.get, converged=subset_model.converged and full_model.converged
        )
        return summary


def fit_clusters(points: Points) -> Clustering:
    """Fit k-means with three clusters on the first two principal components."""
    return fit_kmeans(points.leading(NUM_CLUSTER_COMPONENTS), NUM_CLUSTERS, SEED)[
        NUM_CLUSTERS
    ]


def to_grouping(
    clustering: Clustering, sample_size: int = SILHOUETTE_SAMPLE_SIZE
) -> Grouping:
    """Convert a clustering to a ``Grouping`` for silhouette estimation."""
    sizes = dict(enumerate(clustering.sizes.tolist()))
    return Grouping(clustering.cluster_id(), sizes, sample_size)


def slice_profile_features() -> Column:
    """Slice the ``features`` array to the features shown in profiles."""
    return F.slice("features", 1, PROFILE_FEATURES)


def build_elbow_table(
    spark: SparkSession, clusterings: Mapping[int, Clustering]
) -> DataFrame:
    """Return one row per k and cluster, with its centroid, its size and the inertia for that k."""
    rows = [
        (k, *cluster, model.inertia)
        for k, model in clusterings.items()
        for cluster in model.clusters()
    ]
    return create_local_df(spark, rows, f"k int, {CLUSTER_SCHEMA}, inertia double")


def genomics_curate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated clustering table: each complete sample's two components and cluster ID."""
    lake = build_cleansed_lake(spark, data_dir)
    curate_clusters(lake)
    return lake.read(CLUSTER_TABLE).select(
        "sample_id", "country", "molecular_subtype", "pc1", "pc2", "cluster_id"
    )


def genomics_feature_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's expression-only cluster and whether adding other features changes it."""
    lake = build_cleansed_lake(spark, data_dir)
    compare_feature_exclusion(lake, NON_EXPRESSION_COLUMNS)
    return lake.read(EXCLUSION_TABLE)


def genomics_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centroids, sizes and inertia for k from 2 to 7, to choose k by the elbow method."""
    points = _project_to_2d(Cohort.of_raw(raw_samples(spark, data_dir)))
    return build_elbow_table(
        spark, fit_kmeans(points, NUM_CLUSTERS, SEED, compared_with=ELBOW_KS)
    )


def genomics_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's centroid, size, mean silhouette and profile feature means."""
    cohort = Cohort.of_raw(raw_samples(spark, data_dir))
    features = cohort.features[:PROFILE_FEATURES]
    points = _project_to_2d(cohort, slice_profile_features().alias("profile"))
    clustering = fit_clusters(points)
    mean_exprs = [avg(finite(col("profile")[i])) for i in range(len(features))]
    (silhouettes,), profiles = run_concurrently(
        spark,
        lambda: estimate_mean_silhouettes(points, [to_grouping(clustering)], SEED),
        lambda: collect_small(
            points.table.groupBy(clustering.cluster_id()).agg(*mean_exprs)
        ),
    )
    means = {row[0]: row[1:] for row in profiles}
    null_means = [None] * len(features)
    rows = [
        (
            cluster_id,
            *stats,
            silhouettes.by_group[cluster_id],
            *means.get(cluster_id, null_means),
        )
        for cluster_id, *stats in clustering.clusters()
    ]
    columns = [
        CLUSTER_SCHEMA,
        *(f"mean_{name} double" for name in ("silhouette", *features)),
    ]
    return create_local_df(spark, rows, ", ".join(columns))


def genomics_sample_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's cluster and exact squared-distance silhouette (low means borderline)."""
    points = _project_to_2d(Cohort.of_raw(raw_samples(spark, data_dir)))
    clustered = points.table.withColumn("cluster_id", fit_clusters(points).cluster_id())
    return with_squared_silhouette(clustered, points.axes, "cluster_id").drop(
        points.key
    )


def genomics_subtype_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette in 2D PCA space per common subtype, plus an overall '*' row."""
    subtype = col("molecular_subtype")
    points = _project_to_2d(Cohort.of_raw(raw_samples(spark, data_dir)), subtype)
    counts = points.table.filter(subtype != UNKNOWN).groupBy(subtype).count()
    common_subtypes = counts.filter(
        100 * col("count") >= MIN_SUBTYPE_PERCENT * points.rows
    )
    sizes = dict(sorted(collect_small(common_subtypes)))
    (silhouettes,) = estimate_mean_silhouettes(
        points, [Grouping(subtype, sizes, SILHOUETTE_SAMPLE_SIZE)], SEED
    )
    rows = [(name, size, silhouettes.by_group[name]) for name, size in sizes.items()]
    return create_local_df(
        spark,
        [*rows, ("*", sum(sizes.values()), silhouettes.overall)],
        "molecular_subtype string, samples bigint, mean_silhouette double",
    )


def _project_to_2d(cohort: Cohort, *columns: ColumnOrName) -> Points:
    _, points = cohort.embed(NUM_CLUSTER_COMPONENTS, Scaling.POPULATION, *columns)
    return points


def _align_cluster_labels(assignments: DataFrame) -> tuple[int, ...]:
    """Return the permutation of ``own`` cluster labels that maximises agreement with ``full``."""
    pair_counts = collect_small(assignments.groupBy("own", "full").count())
    return max(
        permutations(range(NUM_CLUSTERS)),
        key=lambda mapping: sum(
            count
            for subset_id, full_id, count in pair_counts
            if mapping[subset_id] == full_id
        ),
    )
