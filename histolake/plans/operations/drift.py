"""Detect schema drift between consecutive snapshots.

A snapshot table has the columns snapshot_id, site, taken_at and schema_json.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    col,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    map_zip_with,
    size,
    struct,
    transform,
    when,
)

from histolake.functions.columns import evaluate_once
from histolake.functions.documents import parse_json_object
from histolake.lake import Lake
from histolake.operators.frames import repartition_if_small
from histolake.operators.ordered import with_lag
from histolake.plans.genomics.ingest import SCHEMA_HISTORY_PATH
from histolake.sources.tables import read_input_table

INPUT_TABLE = "schema_snapshots"
# A parsed snapshot takes several kilobytes.
SNAPSHOTS_PER_SLICE = 5_000

_SCHEMA_FIELDS = "fields: array<struct<name: string, type: string, nullable: boolean>>"


def read_schema_snapshots(lake: Lake) -> DataFrame:
    """Read the schema snapshots saved by genomics ingest runs, using the lake root as the site."""
    snapshots = lake.history(SCHEMA_HISTORY_PATH).toDF(
        "snapshot_id", "taken_at", "schema_json"
    )
    return snapshots.withColumn("site", lit(lake.root))


def schema_changes(
    snapshots: DataFrame, rows_per_slice: int = SNAPSHOTS_PER_SLICE
) -> DataFrame:
    """Diff each parseable snapshot against the site's previous one, with a row per changed field."""
    valid_snapshots = (
        repartition_if_small(snapshots)
        .withColumn(
            "parsed", evaluate_once(parse_json_object("schema_json", _SCHEMA_FIELDS))
        )
        .select("site", "taken_at", "snapshot_id", "parsed.fields")
        .filter(isnotnull("fields"))
    )
    order_by = ["taken_at", "snapshot_id"]
    lag_value = struct("snapshot_id", "fields")
    snapshot_pairs = with_lag(
        valid_snapshots, "site", order_by, lag_value, rows_per_slice
    )

    old, new = col("sides.old"), col("sides.new")
    field_pairs = map_zip_with(
        _index_fields_by_name(col("previous.fields")),
        _index_fields_by_name(col("fields")),
        lambda _, before, after: struct(before.alias("old"), after.alias("new")),
    )
    change_kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old["type"].eqNullSafe(new["type"]), "nullability")
        .otherwise("retyped")
    )
    return (
        snapshot_pairs.filter(col("previous.fields") != col("fields"))
        .select(
            "snapshot_id",
            "site",
            col("previous.snapshot_id").alias("previous_id"),
            explode(field_pairs).alias("field_name", "sides"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "snapshot_id",
            "field_name",
            "site",
            "previous_id",
            change_kind.alias("change_kind"),
            old["type"].alias("old_type"),
            new["type"].alias("new_type"),
        )
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's field additions, removals, type changes and nullability changes."""
    return schema_changes(read_input_table(spark, data_dir, INPUT_TABLE))


def _index_fields_by_name(fields: Column) -> Column:
    """Build a map from field name to the first field with that name."""
    names = fields["name"]
    deduplicated = F.filter(
        fields, lambda field, i: array_position(names, field["name"]) == i + 1
    )
    # Deduplication is quadratic, so only run it on the rare snapshots with duplicate or null names.
    has_valid_names = size(array_compact(array_distinct(names))) == size(fields)
    unique_fields = when(has_valid_names, fields).otherwise(deduplicated)
    return map_from_entries(
        transform(unique_fields, lambda field: struct(field["name"], field))
    )
