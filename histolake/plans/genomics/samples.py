"""Genomics table readers and the cohort representation shared by all models."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from histolake.datasets import (
    CATEGORY_COLUMNS,
    CRITICAL_COLUMNS,
    FRAGMENT_COLUMNS,
    ID_COLUMNS,
    NON_FEATURE_COLUMNS,
)
from histolake.functions.columns import ColumnOrName, evaluate_once, quote, vector
from histolake.functions.numbers import all_finite
from histolake.functions.text import clean_category
from histolake.lake import Lake
from histolake.operators.components import Components, Points, Scaling, fit_components
from histolake.operators.dedup import repartition_for_dedup
from histolake.operators.frames import materialise, stored
from histolake.operators.schema import conform_to_schema, numeric_columns
from histolake.sources.tables import read_input_table, read_complete_table

# In this input table, rows with the same sample_id are exact duplicates. Delivered fragments don't
# guarantee that, so the lake's raw table is deduplicated on all columns.
INPUT_TABLE = "genomics_raw"
RAW_TABLE = "raw/genomics"
CLEANSE_TABLE = "cleanse/genomics"


def raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw gene expression input table."""
    return read_input_table(spark, data_dir, INPUT_TABLE)


def read_cleansed_samples(
    lake: Lake, subtypes: Collection[str] | None = None
) -> DataFrame:
    """Read the cleanse table, pruning partitions to ``subtypes`` if given."""
    return with_core_columns(
        read_complete_table(lake.spark, lake.path(CLEANSE_TABLE), subtypes)
    )


def read_cleansed_cohort(lake: Lake, excluded: Collection[str] = ()) -> "Cohort":
    """Read the cleanse table as a cohort, omitting ``excluded`` columns from its features."""
    samples_df = read_cleansed_samples(lake)
    features = [name for name in feature_names(samples_df) if name not in excluded]
    return Cohort.of_cleansed(samples_df, features)


def with_core_columns(samples_df: DataFrame) -> DataFrame:
    """Move the ID and critical columns to the front, adding any missing ones as nulls."""
    actual_types = dict(samples_df.dtypes)
    id_types = {
        name: actual_types.get(name, FRAGMENT_COLUMNS[name]) for name in ID_COLUMNS
    }
    critical_types = {name: FRAGMENT_COLUMNS[name] for name in CRITICAL_COLUMNS}
    return conform_to_schema(samples_df, id_types | critical_types, keep_others=True)


def with_clean_categories(samples_df: DataFrame) -> DataFrame:
    """Trim and upper-case any category columns, replacing null and empty values with UNKNOWN."""
    present_columns = [name for name in CATEGORY_COLUMNS if name in samples_df.columns]
    return samples_df.withColumns(
        {name: clean_category(name) for name in present_columns}
    )


def deduplicate_samples(raw_df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select sample_id and ``columns``, then deduplicate, so other columns are never shuffled."""
    return raw_df.select("sample_id", *columns).distinct()


def feature_names(samples_df: DataFrame) -> list[str]:
    """Return the numeric tumour feature names, excluding patient and outcome columns."""
    return numeric_columns(samples_df, without=NON_FEATURE_COLUMNS)


@dataclass(frozen=True)
class Cohort:
    """Samples with normalised categories and their features packed into a ``features`` array.

    For raw cohorts, deduplication is deferred until the required columns are known.
    """

    rows: DataFrame
    features: Sequence[str]
    has_copies: bool
    scan: DataFrame | None = None
    """The raw table, used to count IDs without reading any feature columns."""

    @classmethod
    def of_cleansed(
        cls, samples_df: DataFrame, features: Sequence[str] | None = None
    ) -> "Cohort":
        """Build a cohort from cleansed samples, using all features unless ``features`` is given."""
        features = feature_names(samples_df) if features is None else features
        other_columns = [
            quote(name) for name in samples_df.columns if name not in features
        ]
        return cls(
            samples_df.select(*other_columns, vector(features).alias("features")),
            features,
            False,
        )

    @classmethod
    def of_raw(
        cls, raw_df: DataFrame, features: Sequence[str] | None = None
    ) -> "Cohort":
        """Build a cohort from the raw input table."""
        cohort = cls.of_cleansed(raw_df, features)
        return cls(with_clean_categories(cohort.rows), cohort.features, True, raw_df)

    @property
    def metadata(self) -> list[str]:
        """The quoted names of all columns except ``sample_id`` and ``features``."""
        return [
            quote(name)
            for name in self.rows.columns
            if name not in ("sample_id", "features")
        ]

    def complete(self) -> "Cohort":
        """Filter to samples that have a finite value for every feature."""
        samples_df = self.rows.withColumn("features", evaluate_once(col("features")))
        return replace(self, rows=samples_df.filter(all_finite("features")))

    def select(self, *columns: ColumnOrName) -> DataFrame:
        """Return one row per sample with sample_id and the given columns."""
        selected_df = self.rows.select("sample_id", *columns)
        if not self.has_copies:
            return selected_df
        return repartition_for_dedup(
            selected_df, ["sample_id"], self.scan
        ).dropDuplicates(["sample_id"])

    def without_copies(self, *columns: ColumnOrName) -> "Cohort":
        """Return a deduplicated cohort with its features and ``columns``, for multi-pass use.

        A raw cohort is materialised after deduplication. A cleanse table is rescanned on each pass.
        """
        deduplicated_df = self.select(*columns, "features")
        return Cohort(
            materialise(deduplicated_df) if self.has_copies else deduplicated_df,
            self.features,
            False,
        )

    def embed(
        self, num_components: int, scaling: Scaling, *columns: ColumnOrName
    ) -> tuple[Components, Points]:
        """Fit PCA and store each sample's projection together with the given columns."""
        samples_df = self.without_copies(*columns).rows
        components = fit_components(
            samples_df, len(self.features), num_components, scaling
        )
        # Samples from fragments may have duplicate or null IDs, so the key hashes the features too.
        keyed_df = samples_df.withColumn("_key", xxhash64("sample_id", "features"))
        projected_df = stored(components.project(keyed_df).drop("features"))
        return components, Points(
            projected_df, "_key", components.axes, components.variances, components.rows
        )
