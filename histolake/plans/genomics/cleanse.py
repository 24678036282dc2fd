"""Clean raw genomic rows and write the cleanse table, partitioned by molecular subtype."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct

from histolake.datasets import CATEGORY_COLUMNS, DURATION_COLUMNS
from histolake.functions.numbers import total
from histolake.lake import Lake, RunSummary
from histolake.operators.dedup import (
    COPY_COUNT_COLUMN,
    distinct_rows,
    repartition_for_dedup,
)
from histolake.operators.frames import materialise, observe_metrics
from histolake.operators.repair import impute_medians, fit_repairs
from histolake.operators.schema import empty_columns
from histolake.plans.genomics.incremental import LOAD_MONTH_COLUMN, read_loaded_samples
from histolake.plans.genomics.ingest import ingest_samples
from histolake.plans.genomics.samples import (
    CLEANSE_TABLE,
    RAW_TABLE,
    raw_samples,
    read_cleansed_samples,
    with_clean_categories,
    with_core_columns,
)
from histolake.session import run_concurrently
from histolake.sources.fragments import LINEAGE_COLUMNS, INVALID_VALUES_COLUMN
from histolake.sources.landing import PackedLanding
from histolake.sources.tables import Source, write_partitioned_by_text


def cleanse_samples(
    lake: Lake, source: Source | None = None, key: Sequence[str] = ()
) -> RunSummary:
    """Deduplicate, drop empty columns, normalise categories and median-impute ages and months.

    Reads ``source`` if given, otherwise the lake's raw table. If rows with the same ``key`` are
    known to be duplicates, medians are computed from just the key and duration columns.
    """
    with lake.run("genomics_cleanse") as summary:
        source_df = source() if source else lake.read(RAW_TABLE)
        raw = with_core_columns(source_df.drop(*LINEAGE_COLUMNS))
        if key:
            samples = distinct_rows(repartition_for_dedup(raw, key), key)
            durations = raw.select(*key, *DURATION_COLUMNS).distinct()
        else:
            samples = durations = materialise(distinct_rows(raw))
        repairs, empty_column_names = run_concurrently(
            lake.spark,
            lambda: fit_repairs(durations, DURATION_COLUMNS),
            lambda: empty_columns(raw),
        )
        columns_to_drop = [
            name for name in empty_column_names if name not in CATEGORY_COLUMNS
        ]
        summary.update(
            dropped_columns=[
                name for name in columns_to_drop if name != INVALID_VALUES_COLUMN
            ],
            imputed={repair.column: repair.imputed for repair in repairs},
            medians={repair.column: repair.median for repair in repairs},
        )

        # Rebalance so that tasks don't each write a file per subtype. Large subtypes are split.
        rebalanced = with_clean_categories(samples).hint(
            "rebalance", "molecular_subtype"
        )
        samples, metrics = observe_metrics(
            rebalanced,
            initial_rows=total(COPY_COUNT_COLUMN),
            duplicates_removed=total(col(COPY_COUNT_COLUMN) - 1),
            final_rows=count("*"),
        )
        cleansed = impute_medians(samples, repairs).drop(
            COPY_COUNT_COLUMN, *columns_to_drop
        )
        audited = cleansed.withColumns(summary.audit_columns())
        write_partitioned_by_text(
            audited, lake.path(CLEANSE_TABLE), "molecular_subtype"
        )
        summary.update(metrics.get)
        return summary


def cleanse_input_samples(lake: Lake, data_dir: str) -> RunSummary:
    """Build the cleanse table from the raw input table in ``data_dir``."""
    return cleanse_samples(
        lake, lambda: raw_samples(lake.spark, data_dir), key=["sample_id"]
    )


def cleanse_loaded_samples(lake: Lake) -> RunSummary:
    """Build the cleanse table from the monthly loads."""
    return cleanse_samples(
        lake, lambda: read_loaded_samples(lake).drop(LOAD_MONTH_COLUMN)
    )


def build_cleansed_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Return the query's lake after building its cleanse table from the input tables."""
    lake = Lake.for_query(spark)
    cleanse_input_samples(lake, data_dir)
    return lake


def genomics_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated samples with normalised categories and imputed ages and months."""
    return read_cleansed_samples(build_cleansed_lake(spark, data_dir)).drop(
        "_clean_ts", "_clean_job"
    )


def genomics_files_to_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and cleanse the fragments, then read back and summarise each subtype partition."""
    lake = Lake.for_query(spark)
    ingest_samples(lake, PackedLanding(spark, data_dir))
    cleanse_samples(lake)
    return (
        read_cleansed_samples(lake)
        .groupBy("molecular_subtype")
        .agg(
            count("*").alias("samples"),
            count_distinct("country").alias("countries"),
            avg("age_at_diagnosis").alias("mean_age"),
            avg("survival_months").alias("mean_survival"),
        )
    )
