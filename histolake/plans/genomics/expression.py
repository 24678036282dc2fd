"""Gene expression analysis: standardisation, PCA loadings, co-expression and subtype markers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from histolake.datasets import EXPRESSION_SUFFIX, SEED
from histolake.functions.text import UNKNOWN, clean_category
from histolake.operators.components import Scaling, fit_components
from histolake.operators.frames import create_local_df
from histolake.operators.long_form import explode_features, map_positions_to_names
from histolake.operators.moments import correlations
from histolake.operators.sampling import sample_uniformly
from histolake.operators.statistics import compute_one_vs_rest_ratios, summarise
from histolake.plans.genomics.samples import (
    Cohort,
    feature_names,
    raw_samples,
    with_clean_categories,
)

SAMPLE_SIZE = 1_000
EXPLAINED_COMPONENTS = 5
MARKERS_PER_SUBTYPE = 10


def genomics_standardised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete sample's features as z-scores, in table column order."""
    cohort = Cohort.of_raw(raw_samples(spark, data_dir)).complete()
    vectors = cohort.without_copies().rows
    z_scores = fit_components(
        vectors, len(cohort.features), 0, Scaling.SAMPLE
    ).standardised()
    return vectors.select("sample_id", z_scores.alias("scaled_features"))


def genomics_uniform_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of distinct rows for expensive diagnostics and display."""
    samples = raw_samples(spark, data_dir).select(
        "sample_id", "country", "molecular_subtype"
    )
    return with_clean_categories(
        sample_uniformly(samples, "sample_id", SAMPLE_SIZE, SEED)
    )


def genomics_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top components' explained variance ratios and non-constant feature loadings."""
    cohort = Cohort.of_raw(raw_samples(spark, data_dir))
    vectors = cohort.select("features")
    num_features = len(cohort.features)
    pca = fit_components(
        vectors, num_features, EXPLAINED_COMPONENTS, Scaling.POPULATION
    )
    rows = [
        (i + 1, feature, loading, pca.explained[i])
        for i, loadings in enumerate(pca.loadings)
        if loadings.any()
        for feature, scale_factor, loading in zip(
            cohort.features, pca.factors, loadings
        )
        if scale_factor
    ]
    schema = (
        "component int, feature string, loading double, explained_variance_ratio double"
    )
    return create_local_df(spark, rows, schema)


def genomics_coexpression_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gene pairs whose expression is so highly correlated that one gene is redundant."""
    cohort = _build_gene_cohort(raw_samples(spark, data_dir))
    pairs = correlations(cohort.select("features"), cohort.features).filter(
        "is_redundant"
    )
    return pairs.drop("is_redundant").toDF("gene_a", "gene_b", "n", "correlation")


def genomics_subtype_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top genes for each known subtype, ranked by one-vs-rest Fisher ratio."""
    subtype = "molecular_subtype"
    cohort = _build_gene_cohort(
        raw_samples(spark, data_dir).filter(clean_category(subtype) != UNKNOWN)
    )
    long_df = explode_features(cohort.select(subtype, "features"), "gene", [subtype])
    fisher_ratios = compute_one_vs_rest_ratios(
        summarise(long_df, [subtype, "gene"]), subtype, "gene"
    )
    # Each window partition has only one row per gene.
    rank_window = Window.partitionBy(subtype).orderBy(desc("fisher_ratio"), "gene")
    return (
        map_positions_to_names(fisher_ratios, "gene", cohort.features)
        .withColumn("marker_rank", row_number().over(rank_window))
        .filter(col("marker_rank") <= MARKERS_PER_SUBTYPE)
        .select(subtype, "marker_rank", "gene", "mean_in", "mean_out", "fisher_ratio")
    )


def _build_gene_cohort(raw: DataFrame) -> Cohort:
    gene_columns = [
        name for name in feature_names(raw) if name.endswith(EXPRESSION_SUFFIX)
    ]
    return Cohort.of_raw(raw, gene_columns)
