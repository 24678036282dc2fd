"""Geographic distribution of samples, and differences between countries that could bias a model."""

import math
from collections.abc import Sequence
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, sqrt

from histolake.functions.numbers import percent
from histolake.functions.text import UNKNOWN, display_name
from histolake.operators.frames import create_local_df, stored
from histolake.operators.long_form import explode_features, map_positions_to_names
from histolake.operators.statistics import summarise, compute_anova
from histolake.operators.tabulation import compute_crosstab, frequencies
from histolake.plans.genomics.samples import (
    Cohort,
    deduplicate_samples,
    raw_samples,
    with_clean_categories,
)

# ANOVA factors: the first three indicate bias, and the last is biological signal.
FACTORS = ("country", "population", "batch", "molecular_subtype")
# Each task holds aggregation state for every (group, feature) pair in its partition.
SAMPLES_PER_TASK = 25_000


def count_by_country(samples: DataFrame) -> DataFrame:
    """Return the count and percentage of cleansed samples per country display name."""
    country = display_name("country").alias("country_name")
    return frequencies(samples, country, "samples", "sample_pct")


def profile_features(
    vectors: DataFrame, group: str, features: Sequence[str]
) -> DataFrame:
    """Return the sample count, value count, mean and standard deviation per group and feature."""
    summary = summarise(
        explode_features(vectors, "feature", [group]), [group, "feature"]
    )
    sample_count = col("cells").alias("samples")
    std = sqrt("variance").alias("std")
    profile = summary.select(group, "feature", sample_count, "n", "mean", std)
    return map_positions_to_names(profile, "feature", features)


def genomics_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct samples per country, using the display names of the dashboard map."""
    samples = deduplicate_samples(raw_samples(spark, data_dir), "country")
    return count_by_country(with_clean_categories(samples))


def genomics_country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each feature per country."""
    cohort = Cohort.of_raw(raw_samples(spark, data_dir))
    return profile_features(
        cohort.select("country", "features"), "country", cohort.features
    )


def genomics_subtype_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate samples by country and subtype, with row and column percentages."""
    dimensions = ("country", "molecular_subtype")
    samples = with_clean_categories(
        deduplicate_samples(raw_samples(spark, data_dir), *dimensions)
    )
    return compute_crosstab(samples, *dimensions).select(
        *dimensions,
        col("count").alias("samples"),
        percent("count", "row_total").alias("pct_of_country"),
        percent("count", "column_total").alias("pct_of_subtype"),
    )


def genomics_bias_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's variance explained by country, population, lab batch or subtype."""
    cohort = Cohort.of_raw(raw_samples(spark, data_dir))
    group_keys = ["factor", "feature"]
    exploded_groups = explode(
        create_map(*chain(*((lit(name), name) for name in FACTORS)))
    )
    # The number of lab batches grows with the sample count. Range partitioning limits the batches
    # per task, while still splitting a large batch across tasks.
    num_partitions = math.ceil(cohort.rows.count() / SAMPLES_PER_TASK)
    samples = cohort.select(*FACTORS, "features").repartitionByRange(
        max(num_partitions, spark.sparkContext.defaultParallelism), "batch", "sample_id"
    )
    sample_groups = samples.select("*", exploded_groups.alias("factor", "group"))
    known_groups = sample_groups.filter(col("group") != UNKNOWN)
    long_df = explode_features(known_groups, "feature", ["factor", "group"])
    summary = stored(summarise(long_df.dropna(subset="value"), [*group_keys, "group"]))
    factor_feature_pairs = product(FACTORS, range(len(cohort.features)))
    all_pairs_df = create_local_df(
        spark, factor_feature_pairs, "factor string, feature int"
    )
    anova_df = compute_anova(
        summary.unionByName(all_pairs_df, allowMissingColumns=True), group_keys
    )
    return map_positions_to_names(anova_df, "feature", cohort.features)
