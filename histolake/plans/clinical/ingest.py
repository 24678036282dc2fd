"""Ingest CSV files from the landing zone into the raw clinical snapshot."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, substring

from histolake.datasets import CASE_COLUMNS
from histolake.functions.columns import literal
from histolake.functions.numbers import total
from histolake.lake import Lake, RunSummary
from histolake.operators.dedup import COPY_COUNT_COLUMN, copies, deduplicate_by_key
from histolake.operators.frames import materialise, observe_metrics
from histolake.operators.profiling import count_missing_per_column
from histolake.operators.schema import deduplicate_column_names
from histolake.plans.clinical.cases import LINEAGE_COLUMNS, RAW_TABLE
from histolake.plans.reporting import write_value_counts
from histolake.session import run_concurrently
from histolake.sources.csv_deliveries import (
    CORRUPT_RECORD_COLUMNS,
    FINDING_TYPES,
    is_corrupt,
    is_valid_record,
    extract_schema_findings,
    split_records,
    parse_typed_records,
)
from histolake.sources.landing import (
    Landing,
    PackedLanding,
    is_supported,
    require_usable_file,
)

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "raw/clinical_quarantine"
FINDINGS_TABLE = "raw/clinical_findings"
DIAGNOSIS_TABLE = "raw/clinical_diagnoses"

EXCERPT_LENGTH = 200
MAX_LOGGED_EXAMPLES = 5


def ingest_cases(lake: Lake, landing: Landing, force: bool = False) -> RunSummary:
    """Parse all CSV files into typed records and keep the first record per patient.

    Corrupt records go to a quarantine table and schema mismatches to a findings table. The
    snapshot is written last. If it already exists, the run is skipped unless ``force`` is set.
    """
    with lake.run("clinical_ingest") as summary:
        if lake.has(RAW_TABLE) and not force:
            return summary.skip("output exists")
        files = csv_files(landing.files("clinical"))
        require_usable_file(files, "clinical")
        records = materialise(parse_typed_records(files, CASE_COLUMNS))
        valid_records = records.filter(is_valid_record())
        corrupt_count, schema_findings, diagnosis_counts = run_concurrently(
            lake.spark,
            lambda: _quarantine_corrupt_records(lake, records),
            lambda: _write_findings(lake, extract_schema_findings(records)),
            lambda: write_value_counts(
                lake, valid_records, "diagnosis", DIAGNOSIS_TABLE
            ),
        )
        summary.update(
            schema_findings,
            corrupt_records=corrupt_count,
            diagnosis_values=diagnosis_counts,
        )

        cases = _select_snapshot_columns(
            valid_records, schema_findings["extra_columns"]
        )
        snapshot, observation = observe_metrics(
            deduplicate_by_key(cases, "id", LINEAGE_COLUMNS, copies()),
            records_ingested=count("*"),
            duplicates_removed=total(col(COPY_COUNT_COLUMN) - 1),
            null_counts=count_missing_per_column(cases, CASE_COLUMNS),
        )
        lake.write(snapshot.drop(COPY_COUNT_COLUMN), RAW_TABLE)
        summary.update(observation.get)
        total_cells = summary["records_ingested"] * len(CASE_COLUMNS)
        total_nulls = sum(summary["null_counts"].values())
        summary["null_pct_total"] = round(100 * total_nulls / max(total_cells, 1), 2)
        return summary


def csv_files(files: DataFrame) -> DataFrame:
    """Filter to files with a .csv extension (case-insensitive)."""
    return files.filter(is_supported("clinical"))


def clinical_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files and return one typed row per patient, with its source path."""
    lake = Lake.for_query(spark)
    ingest_cases(lake, PackedLanding(spark, data_dir))
    return lake.read(RAW_TABLE).selectExpr("_path AS path", *CASE_COLUMNS)


def clinical_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with too few or too many fields, so they can be fixed at the source."""
    lake = Lake.for_query(spark)
    _quarantine_corrupt_records(
        lake, split_records(csv_files(PackedLanding(spark, data_dir).files("clinical")))
    )
    return lake.read(QUARANTINE_TABLE).select("*", _excerpt()).drop("corrupt_text")


def clinical_csv_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing columns, extra columns and measures with non-numeric values."""
    files = csv_files(PackedLanding(spark, data_dir).files("clinical"))
    return extract_schema_findings(parse_typed_records(files, CASE_COLUMNS))


def _excerpt() -> Column:
    return substring("corrupt_text", 1, EXCERPT_LENGTH).alias("excerpt")


def _quarantine_corrupt_records(lake: Lake, records: DataFrame) -> int:
    """Quarantine the corrupt records in full, log a few examples and return the record count."""
    corrupt_records = records.filter(is_corrupt()).select(*CORRUPT_RECORD_COLUMNS)
    corrupt_records, observation = observe_metrics(corrupt_records, records=count("*"))
    lake.write(corrupt_records, QUARANTINE_TABLE)
    examples = lake.read(QUARANTINE_TABLE).select("path", "record_no", _excerpt())
    for example in examples.take(MAX_LOGGED_EXAMPLES):
        log.warning("corrupt record in %s, number %d: %r", *example)
    return observation.get["records"]


def _write_findings(lake: Lake, findings: DataFrame) -> dict[str, list[str]]:
    """Write per-file findings; return column names by finding type, for the snapshot schema."""
    lake.write(findings, FINDINGS_TABLE)
    distinct_findings = (
        lake.read(FINDINGS_TABLE).select("finding", "column_name").distinct()
    )
    columns_by_finding: dict[str, list[str]] = {
        finding: [] for finding in FINDING_TYPES
    }
    for finding, column_name in sorted(distinct_findings.collect()):
        columns_by_finding[finding].append(column_name)
    return {
        "missing_columns": columns_by_finding["missing"],
        "retyped_columns": columns_by_finding["not_numeric"],
        "extra_columns": columns_by_finding["extra"],
    }


def _select_snapshot_columns(
    valid_records: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Select the expected, extra and lineage columns, in that order."""
    aliases = deduplicate_column_names(
        extra_columns, [*CASE_COLUMNS, *LINEAGE_COLUMNS, COPY_COUNT_COLUMN]
    )
    select_exprs = {name: name for name in CASE_COLUMNS}
    select_exprs |= {
        aliases[name]: f"extra_columns[{literal(name)}]" for name in extra_columns
    }
    select_exprs |= {name: name.removeprefix("_") for name in LINEAGE_COLUMNS}
    return valid_records.selectExpr(*select_exprs.values()).toDF(*select_exprs)
