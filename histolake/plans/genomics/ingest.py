"""Ingest Parquet fragments from the landing zone into the raw genomics table."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from histolake.datasets import (
    CRITICAL_COLUMNS,
    DURATION_COLUMNS,
    FRAGMENT_COLUMNS,
    RANGE_RULES,
)
from histolake.functions.columns import literal_array, quote
from histolake.functions.numbers import finite, parse_decimal, percent, total
from histolake.lake import Lake, RunSummary
from histolake.operators.dedup import COPY_COUNT_COLUMN, distinct_rows
from histolake.operators.frames import observe_metrics, create_local_df, stored
from histolake.operators.profiling import (
    violates_any_rule,
    is_out_of_range,
    count_missing_per_column,
)
from histolake.operators.schema import conform_to_schema, union_tables
from histolake.plans.genomics.samples import INPUT_TABLE, RAW_TABLE, raw_samples
from histolake.sources.fragments import (
    CORRUPT,
    EMPTY,
    LINEAGE_COLUMNS,
    OK,
    INVALID_VALUES_COLUMN,
    inspect_fragments,
    merge_column_types,
    read_fragments,
)
from histolake.sources.landing import Landing, PackedLanding
from histolake.sources.tables import MissingInput, Source, create_overwrite_writer

log = logging.getLogger(__name__)

FRAGMENT_TABLE = "raw/genomics_fragments"
SCHEMA_HISTORY_PATH = "raw/genomics_schemas"
SCHEMA_REPORT = "reports/genomics_schema"
BULK_AUDIT_TABLE = "reports/genomics_bulk_ledger"


def ingest_samples(lake: Lake, landing: Landing, force: bool = False) -> RunSummary:
    """Merge valid fragments into the raw table and count duplicates, nulls and range violations.

    No rows are dropped. The run is skipped if the raw table exists, unless ``force`` is set.
    """
    with lake.run("genomics_ingest") as summary:
        if lake.has(RAW_TABLE) and not force:
            return summary.skip("output exists")
        _merge_fragments(lake, landing.files("genomics"), summary)
        summary.update(
            _compute_quality_metrics(lake.read(RAW_TABLE).drop(*LINEAGE_COLUMNS))
        )
        if invalid_count := summary["rows_with_unfit_values"]:
            log.warning(
                "%d rows have values of the wrong type, see %s",
                invalid_count,
                INVALID_VALUES_COLUMN,
            )
        return summary


def load_bulk(
    lake: Lake, bulk_source: Source, bulk_name: str, landing: Landing
) -> RunSummary:
    """Overwrite the raw table with the deduplicated union of a bulk source and all fragments.

    ``bulk_source`` uses Spark's native reader, so it has no size limit. Deduplication prefers the
    bulk row, then the row from the earliest fragment. An audit table records per-file counts.
    """
    with lake.run("genomics_bulk_load") as summary:
        files, bulk_df = landing.files("genomics"), bulk_source()
        file_statuses, column_types = _validate_files(
            lake, files, summary, bulk_df.columns
        )
        string_columns = [name for name, dtype in bulk_df.dtypes if dtype == "string"]
        durations = {
            name: finite(parse_decimal(col(name)) if name in string_columns else name)
            for name in set(DURATION_COLUMNS) & set(bulk_df.columns)
        }
        bulk_df = bulk_df.withColumns(durations | {"_path": lit(bulk_name)})
        combined = union_tables(
            [bulk_df, fragment_rows(files, file_statuses, column_types)]
        )
        data_columns = [
            quote(name) for name in combined.columns if name not in LINEAGE_COLUMNS
        ]
        # Bulk rows take precedence because their arrival time is null, and nulls sort first.
        earliest_origin = F.min(struct(*LINEAGE_COLUMNS)).alias("_origin")
        deduplicated = (
            combined.groupBy(*data_columns)
            .agg(earliest_origin)
            .select(*data_columns, "_origin.*")
        )
        snapshot = deduplicated.drop(INVALID_VALUES_COLUMN, *LINEAGE_COLUMNS).schema
        lake.append_document(SCHEMA_HISTORY_PATH, "schema", snapshot.jsonValue())
        lake.write(deduplicated, RAW_TABLE)

        read_counts = file_statuses.filter(col("status") == OK).select(
            "path", "row_count"
        )
        read_counts = read_counts.union(bulk_df.select(lit(bulk_name), count("*")))
        audit_df, metrics = observe_metrics(
            _build_bulk_audit(
                read_counts.toDF("path", "rows_read"),
                lake.read(RAW_TABLE),
                snapshot.names,
            ),
            records_ingested=total("rows_read"),
            final_rows=total("rows_kept"),
        )
        lake.write(audit_df, BULK_AUDIT_TABLE)
        summary.update(metrics.get)
        return summary


def fragment_rows(
    files: DataFrame, file_statuses: DataFrame, column_types: Mapping[str, DataType]
) -> DataFrame:
    """Read all valid fragments, given the column types from ``merge_column_types``.

    Declared columns come first and use their declared types regardless of the stored type,
    followed by any extra columns. Critical columns are always present.
    """
    declared = _declared_types(column_types)
    return read_fragments(
        files, file_statuses, declared | dict(column_types) | declared, DURATION_COLUMNS
    )


def genomics_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fragments and return the run's counts as (metric, column_name, value)."""
    summary = ingest_samples(
        Lake.for_query(spark), PackedLanding(spark, data_dir), force=True
    )
    table_metrics = {
        "fragments_read": summary["fragments_read"],
        "fragments_skipped": summary["fragments_skipped"],
        "rows_read": summary["records_ingested"],
        "duplicates_removed": summary["records_ingested"] - summary["distinct_rows"],
        "total_rows": summary["distinct_rows"],
        "total_columns": summary["total_columns"],
    }
    rows = [(metric, "*", value) for metric, value in table_metrics.items()]
    for metric in ("out_of_range", "null_count"):
        rows += [(metric, column, value) for column, value in summary[metric].items()]
    return create_local_df(
        spark, rows, "metric string, column_name string, value bigint"
    )


def genomics_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bulk expression table and the fragments, and return the per-file audit table."""
    lake = Lake.for_query(spark)
    landing = PackedLanding(spark, data_dir)
    load_bulk(lake, lambda: raw_samples(spark, data_dir), INPUT_TABLE, landing)
    return lake.read(BULK_AUDIT_TABLE)


def genomics_fragment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all valid fragments with their source path, regardless of file schema."""
    lake = Lake.for_query(spark)
    with lake.run("genomics_merge") as summary:
        _merge_fragments(
            lake, PackedLanding(spark, data_dir).files("genomics"), summary
        )
    conformed = conform_to_schema(
        lake.read(RAW_TABLE), {"_path": "string", **FRAGMENT_COLUMNS}
    )
    return conformed.withColumnRenamed("_path", "path")


def genomics_fragment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's status, size, row and column counts and missing critical columns."""
    missing = array_except(
        literal_array(sorted(CRITICAL_COLUMNS), "string"), "columns.name"
    )
    return inspect_fragments(PackedLanding(spark, data_dir).files("genomics")).select(
        "path",
        "status",
        "size_bytes",
        "row_count",
        array_size("columns").alias("column_count"),
        array_join(missing, ",").alias("missing_critical"),
    )


def genomics_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fragments per column and stored type, and flag columns with conflicting types."""
    file_statuses = inspect_fragments(PackedLanding(spark, data_dir).files("genomics"))
    file_columns = file_statuses.select(
        posexplode_outer(array_distinct("columns")).alias("at", "column")
    )
    counts = stored(
        file_columns.dropna()
        .groupBy(col("column.name").alias("column_name"), "column.stored_type")
        .agg(count("*").alias("fragments"), count_if(col("at") == 0).alias("leading"))
    )
    # Each valid fragment has exactly one column at position 0, so this counts valid fragments.
    (valid_fragment_count,) = counts.agg(total("leading")).first()
    schema_report = counts.drop("leading").withColumns(
        {
            "fragment_pct": percent("fragments", lit(valid_fragment_count)),
            "is_critical": col("column_name").isin(*CRITICAL_COLUMNS),
            "has_conflict": count("*").over(Window.partitionBy("column_name")) > 1,
        }
    )
    create_overwrite_writer(schema_report).json(
        Lake.for_query(spark).path(SCHEMA_REPORT)
    )
    return schema_report


def _declared_types(source_columns: Collection[str]) -> dict[str, DataType]:
    schema = StructType.fromDDL(", ".join(map(" ".join, FRAGMENT_COLUMNS.items())))
    return {
        field.name: field.dataType
        for field in schema
        if field.name in {*source_columns, *CRITICAL_COLUMNS}
    }


def _validate_files(
    lake: Lake,
    files: DataFrame,
    summary: RunSummary,
    other_columns: Collection[str] = (),
) -> tuple[DataFrame, dict[str, DataType]]:
    """Write and report each file's validation status; return the statuses and column types."""
    file_statuses, metrics = observe_metrics(
        inspect_fragments(files),
        fragments_read=count_if(col("status") == OK),
        fragments_skipped=count_if(col("status").isin(EMPTY, CORRUPT)),
        records_ingested=total("row_count"),
    )
    lake.write(file_statuses, FRAGMENT_TABLE)
    summary.update(metrics.get)
    if skipped_count := summary["fragments_skipped"]:
        log.warning(
            "skipped %d unreadable fragments, see %s",
            skipped_count,
            lake.path(FRAGMENT_TABLE),
        )

    file_statuses = lake.read(FRAGMENT_TABLE)
    column_types = merge_column_types(file_statuses)
    source_columns = {*column_types, *other_columns}
    summary["missing_critical"] = [
        name for name in CRITICAL_COLUMNS if name not in source_columns
    ]
    summary["extra_columns"] = sorted(source_columns - set(FRAGMENT_COLUMNS))
    if summary["missing_critical"]:
        log.warning("no file has the critical columns %s", summary["missing_critical"])
    return file_statuses, column_types


def _merge_fragments(lake: Lake, files: DataFrame, summary: RunSummary) -> None:
    """Write each file's validation status, a merged schema snapshot and then the raw table."""
    file_statuses, column_types = _validate_files(lake, files, summary)
    if not summary["fragments_read"]:
        raise MissingInput("no genomics fragment is readable")
    # The snapshot records the source types so that type changes show up as schema drift.
    declared = _declared_types(column_types)
    snapshot = StructType(
        [StructField(*column) for column in (declared | column_types).items()]
    )
    retyped_columns = (
        name
        for name, dtype in declared.items()
        if column_types.get(name, dtype) != dtype
    )
    summary["retyped_columns"] = list(retyped_columns)
    lake.append_document(SCHEMA_HISTORY_PATH, "schema", snapshot.jsonValue())
    lake.write(fragment_rows(files, file_statuses, column_types), RAW_TABLE)


def _build_bulk_audit(
    read_counts: DataFrame, deduplicated: DataFrame, columns: Collection[str]
) -> DataFrame:
    not_null_sql = ", ".join(f"isnotnull({quote(name)})" for name in columns)
    file_metrics = deduplicated.groupBy(col("_path").alias("path")).agg(
        count("*").alias("rows_kept"),
        F.sum(size(array_remove(expr(f"array({not_null_sql})"), False))).alias(
            "filled_cells"
        ),
        count_if(violates_any_rule(RANGE_RULES)).alias("out_of_range"),
    )
    return read_counts.join(file_metrics.hint("merge"), "path", "left").fillna(0)


def _compute_quality_metrics(df: DataFrame) -> dict:
    """Count range violations over all rows, and rows and nulls after deduplication."""
    violations = (
        total(when(is_out_of_range(rule), col(COPY_COUNT_COLUMN))).alias(rule.column)
        for rule in RANGE_RULES
    )
    metrics = distinct_rows(df).select(
        count("*").alias("distinct_rows"),
        total(when(isnotnull(INVALID_VALUES_COLUMN), col(COPY_COUNT_COLUMN))).alias(
            "rows_with_unfit_values"
        ),
        struct(*violations).alias("out_of_range"),
        count_missing_per_column(df, CRITICAL_COLUMNS).alias("null_count"),
    )
    source_columns = df.drop(INVALID_VALUES_COLUMN).columns
    return {
        "total_columns": len(source_columns),
        **metrics.first().asDict(recursive=True),
    }
