"""Clinical table definitions, readers and case transformations shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from histolake.datasets import CASE_COLUMNS, DIAGNOSES, MALIGNANT, MEASUREMENT_COLUMNS
from histolake.functions.text import clean_label
from histolake.lake import Lake
from histolake.operators.dedup import deduplicate_by_key
from histolake.operators.frames import materialise
from histolake.operators.long_form import to_long, map_positions_to_names
from histolake.operators.schema import conform_to_schema
from histolake.sources.tables import read_input_table

INPUT_TABLE = "clinical_raw"
RAW_TABLE = "raw/clinical"
CLEANSE_TABLE = "cleanse/clinical"

# Columns that identify and order records ingested from files, which have no row_no.
LINEAGE_COLUMNS = ("_arrived_at", "_path", "_record_no")
# Grouping keys for per-class statistics over the output of ``unpivot_measures``.
CLASS_MEASURE_KEYS = ("diagnosis", "measure")


def raw_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw clinical snapshot from the input tables."""
    return read_input_table(spark, data_dir, INPUT_TABLE)


def read_cleansed_cases(lake: Lake) -> DataFrame:
    """Read the cleanse table, restoring as null any expected columns that were dropped as empty."""
    return conform_to_schema(lake.read(CLEANSE_TABLE), CASE_COLUMNS, keep_others=True)


def clean_diagnosis() -> Column:
    """Normalise the diagnosis to M or B, ignoring case and padding; other values become null."""
    return clean_label("diagnosis", DIAGNOSES)


def label() -> Column:
    """Return the target label: 1 for a malignant case, otherwise 0."""
    return col("diagnosis").eqNullSafe(MALIGNANT).cast("int").alias("label")


def record_key(cases_df: DataFrame) -> Sequence[str]:
    """Return the columns that identify a record and define the ingestion order."""
    return (
        LINEAGE_COLUMNS
        if set(LINEAGE_COLUMNS) <= set(cases_df.columns)
        else ("row_no",)
    )


def first_cases(raw_df: DataFrame) -> DataFrame:
    """Deduplicate to each patient's first record, keeping all records with a null id.

    The result is materialised for reuse.
    """
    key_columns = record_key(raw_df)
    return materialise(
        deduplicate_by_key(
            raw_df.selectExpr(*key_columns, *CASE_COLUMNS), "id", key_columns
        )
    )


def filter_labelled_cases(cases_df: DataFrame) -> DataFrame:
    """Return the cases with a valid diagnosis, normalised to M or B."""
    return cases_df.withColumn("diagnosis", clean_diagnosis()).filter(
        isnotnull("diagnosis")
    )


def unpivot_measures(
    cases_df: DataFrame,
    keep: Sequence[str] = ("diagnosis",),
    measures: Sequence[str] = MEASUREMENT_COLUMNS,
) -> DataFrame:
    """Unpivot measures to long format: (``keep``..., measure, value). Missing values are null."""
    return to_long(cases_df, measures, "measure", keep)


def with_measure_names(
    df: DataFrame, measures: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Replace measure positions with names in a result derived from ``unpivot_measures``."""
    return map_positions_to_names(df, "measure", measures)
