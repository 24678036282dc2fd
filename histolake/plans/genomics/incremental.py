"""Incremental monthly loads of genomic fragments into an append-only raw table.

Each run loads the files that no earlier run read successfully into its own directory, partitioned
by arrival month. A run that is several months behind backfills them in a single pass, assigning
each distinct row to the month it first arrived. A run commits by writing its manifest
(``ledger.json``) last; readers ignore an uncommitted run, and the next run overwrites it.
"""

from collections import Counter, defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from histolake.functions.periods import truncate_to_month
from histolake.lake import Lake, RunSummary
from histolake.operators.dedup import deduplicate_by_key, row_digest
from histolake.operators.frames import collect_small, create_local_df, store_with_count
from histolake.operators.joins import broadcast_if_small
from histolake.operators.schema import union_tables
from histolake.plans.genomics.ingest import fragment_rows
from histolake.session import run_concurrently
from histolake.sources.fragments import (
    LINEAGE_COLUMNS,
    OK,
    inspect_fragments,
    is_fragment,
    merge_column_types,
)
from histolake.sources.landing import Landing, PackedLanding
from histolake.sources.tables import MissingInput

LOADS_PATH = "raw/genomics_loads"
LOAD_MONTH_COLUMN = "_load_month"
DIGEST_COLUMN = "_digest"

_FILE_STATUS_SCHEMA = (
    "path string, arrived_at timestamp_ntz, size_bytes bigint, status string"
)


def load_new_fragments(
    lake: Lake, landing: Landing, through: date | None = None
) -> RunSummary:
    """Append new rows from pending fragments, optionally up to and including month ``through``."""
    with lake.run("genomics_load") as summary:
        run_id = len(_read_load_manifests(lake))
        files = landing.files("genomics").filter(is_fragment())
        if through:
            files = files.filter(truncate_to_month("arrived_at") <= through)
        if run_id:
            files = _find_pending_files(
                files,
                _read_load_history(lake, run_id, "fragments", _FILE_STATUS_SCHEMA),
            )
        if files is None:
            return summary.skip("no new fragments")

        lake.write(inspect_fragments(files), _part(run_id, "fragments"))
        file_statuses = lake.read(_part(run_id, "fragments"))
        rows = fragment_rows(files, file_statuses, merge_column_types(file_statuses))
        digest = row_digest(dict(rows.drop(*LINEAGE_COLUMNS).dtypes))
        new_rows = deduplicate_by_key(
            rows.withColumn(DIGEST_COLUMN, digest), DIGEST_COLUMN, LINEAGE_COLUMNS
        )
        if run_id:
            new_rows = _filter_new_rows(
                new_rows,
                _read_load_history(lake, run_id, "rows", f"{DIGEST_COLUMN} binary"),
            )
        output_df = new_rows.withColumn(
            LOAD_MONTH_COLUMN, truncate_to_month("_arrived_at")
        )
        lake.write(output_df, _part(run_id, "rows"), partition_by=[LOAD_MONTH_COLUMN])

        summary["months"] = _count_by_month(
            file_statuses, lake.read(_part(run_id, "rows"))
        )
        lake.write_document(_part(run_id, "ledger.json"), summary["months"])
        return summary


def read_loaded_samples(lake: Lake) -> DataFrame:
    """Read the distinct rows of all committed loads, merging their schemas."""
    run_ids = range(len(_read_load_manifests(lake)))
    if not run_ids:
        raise MissingInput(f"{lake.path(LOADS_PATH)} holds no finished load")
    return union_tables([lake.read(_part(run_id, "rows")) for run_id in run_ids]).drop(
        DIGEST_COLUMN
    )


def load_ledger(lake: Lake) -> DataFrame:
    """Return monthly counts of fragments read, rows read, rows added and cumulative table rows."""
    counts_by_month: dict[str, Counter] = defaultdict(Counter)
    for manifest in _read_load_manifests(lake):
        for month, counts in manifest.items():
            counts_by_month[month].update(counts)
    rows, table_rows = [], 0
    for month, counts in sorted(counts_by_month.items()):
        table_rows += counts["rows_added"]
        metrics = (
            counts["fragments"],
            counts["rows_read"],
            counts["rows_added"],
            table_rows,
        )
        rows.append((date.fromisoformat(month), *metrics))
    return create_local_df(
        lake.spark,
        rows,
        "load_month date, fragments bigint, rows_read bigint, rows_added bigint, table_rows bigint",
    )


def genomics_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all fragments and return the load metrics for each month."""
    lake = Lake.for_query(spark)
    load_new_fragments(lake, PackedLanding(spark, data_dir))
    return load_ledger(lake)


def _part(run_id: int, name: str) -> str:
    return f"{LOADS_PATH}/run-{run_id:06d}/{name}"


def _read_load_manifests(lake: Lake) -> list[dict]:
    manifests = []
    while (
        manifest := lake.read_document(_part(len(manifests), "ledger.json"))
    ) is not None:
        manifests.append(manifest)
    return manifests


def _read_load_history(
    lake: Lake, num_runs: int, table_name: str, schema: str
) -> DataFrame:
    """Read the ``schema`` columns of a table across all committed runs in a single scan."""
    paths = [lake.path(_part(run_id, table_name)) for run_id in range(num_runs)]
    return lake.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _find_pending_files(files: DataFrame, file_statuses: DataFrame) -> DataFrame | None:
    """Return new files and rejected files that have since changed, or None if there are none.

    Changes are detected by timestamp, and by size if the landing zone reports it, so no file
    content is read. Months with no pending files are skipped.
    """
    version_keys = [
        name for name in ("path", "arrived_at", "size_bytes") if name in files.columns
    ]
    loaded_files = file_statuses.filter(col("status") == OK)

    def filter_pending(candidates: DataFrame) -> DataFrame:
        return candidates.join(loaded_files, "path", "anti").join(
            file_statuses, version_keys, "anti"
        )

    (start_month,) = (
        filter_pending(files.select(*version_keys))
        .select(F.min(truncate_to_month("arrived_at")))
        .first()
    )
    return (
        None
        if start_month is None
        else filter_pending(files.filter(col("arrived_at") >= start_month))
    )


def _filter_new_rows(df: DataFrame, history: DataFrame) -> DataFrame:
    """Return rows whose digest is not in ``history``, pruning it by semi-join before a shuffle."""
    df, row_count = store_with_count(df)
    existing_digests = history.join(
        broadcast_if_small(df.select(DIGEST_COLUMN), row_count), DIGEST_COLUMN, "semi"
    )
    return df.join(
        broadcast_if_small(existing_digests, row_count), DIGEST_COLUMN, "anti"
    )


def _count_by_month(
    file_statuses: DataFrame, new_rows: DataFrame
) -> dict[str, dict[str, int]]:
    valid_by_month = file_statuses.filter(col("status") == OK).groupBy(
        truncate_to_month("arrived_at")
    )
    read_counts, added_counts = run_concurrently(
        file_statuses.sparkSession,
        lambda: collect_small(valid_by_month.agg(count("*"), F.sum("row_count"))),
        lambda: dict(collect_small(new_rows.groupBy(LOAD_MONTH_COLUMN).count())),
    )
    return {
        str(month): {
            "fragments": fragment_count,
            "rows_read": row_count,
            "rows_added": added_counts.get(month, 0),
        }
        for month, fragment_count, row_count in sorted(read_counts)
    }
