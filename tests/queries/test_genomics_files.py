from collections import Counter

from histolake.datasets import (
    CRITICAL_COLUMNS,
    DURATION_COLUMNS,
    FRAGMENT_COLUMNS,
    RANGE_RULES,
)
from histolake.plans.genomics import cleanse, incremental, ingest
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows
from tests.support.expectations import monthly_loads
from tests.support.queries import parametrize_queries

TYPE_NAMES = {
    "string": "string",
    "bool": "boolean",
    "int32": "int",
    "int64": "bigint",
    "double": "double",
}


@parametrize_queries(ingest.genomics_ingest)
def test_ingest_counts_fragments_duplicates_violations_and_nulls(result, tables):
    rows = tables.fragment_rows
    distinct_rows = brute.distinct(tables.fragment_rows)
    status_counts = Counter(file["status"] for file in tables.genomics_files)
    column_names = {
        name for file in tables.fragments for name in file["table"].column_names
    }
    expected = [
        ("fragments_read", "*", status_counts["ok"]),
        ("fragments_skipped", "*", status_counts["empty"] + status_counts["corrupt"]),
        ("rows_read", "*", len(rows)),
        ("duplicates_removed", "*", len(rows) - len(distinct_rows)),
        ("total_rows", "*", len(distinct_rows)),
        ("total_columns", "*", len(column_names | set(CRITICAL_COLUMNS))),
    ]
    for name, low, high in RANGE_RULES:
        values = [row[name] for row in rows if row[name] is not None]
        expected.append(
            ("out_of_range", name, sum(not low <= value <= high for value in values))
        )
    for name in CRITICAL_COLUMNS:
        expected.append(
            ("null_count", name, sum(row.get(name) is None for row in distinct_rows))
        )
    assert_same_rows(result, expected)


@parametrize_queries(ingest.genomics_fragment_merge)
def test_merge_keeps_all_rows_from_valid_fragments(result, tables):
    rows = ((file["path"], row) for file in tables.fragments for row in file["rows"])
    assert_same_rows(
        result, [(path, *map(row.get, FRAGMENT_COLUMNS)) for path, row in rows]
    )


@parametrize_queries(ingest.genomics_fragment_audit)
def test_audit_reports_status_for_every_file(result, tables):
    def describe_table(table):
        if table is None:
            return None, None, None
        missing = sorted(set(CRITICAL_COLUMNS) - set(table.column_names))
        return table.num_rows, table.num_columns, ",".join(missing)

    expected = [
        (
            file["path"],
            file["status"],
            len(file["content"]),
            *describe_table(file.get("table")),
        )
        for file in tables.genomics_files
    ]
    assert_same_rows(result, expected)


@parametrize_queries(ingest.genomics_merged_schema)
def test_merged_schema_reports_column_coverage_and_type_conflicts(result, tables):
    fields = (field for file in tables.fragments for field in file["table"].schema)
    counts = Counter(
        (field.name, TYPE_NAMES.get(str(field.type), "other")) for field in fields
    )
    type_counts = Counter(name for name, _ in counts)
    fragment_count = len(tables.fragments)
    expected = [
        (
            name,
            dtype,
            count,
            100 * count / fragment_count,
            name in CRITICAL_COLUMNS,
            type_counts[name] > 1,
        )
        for (name, dtype), count in counts.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(cleanse.genomics_files_to_subtypes)
def test_subtypes_round_trip_as_partition_values(result, tables):
    rows = brute.distinct(tables.fragment_rows)
    imputed = brute.impute_median(brute.to_matrix(rows, DURATION_COLUMNS[:2]))
    subtypes = [brute.category(row["molecular_subtype"]) for row in rows]
    groups = brute.group_rows(range(len(rows)), lambda i: subtypes[i])
    expected = [
        (
            subtype,
            len(indices),
            len({brute.category(rows[i].get("country")) for i in indices}),
            *imputed[indices].mean(axis=0),
        )
        for subtype, indices in groups.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(incremental.genomics_incremental_load)
def test_backfill_matches_monthly_incremental_loads(result, tables):
    assert_same_rows(result, monthly_loads(tables))
