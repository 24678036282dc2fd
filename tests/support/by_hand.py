"""Synthetic input tables small enough to calculate every expected result by hand."""

import json
from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import made_up

JANUARY = datetime(2025, 1, 31, 23, 59)
FEBRUARY = datetime(2025, 2, 1)
MONDAY, SUNDAY, NEXT_MONDAY = (datetime(2025, 1, day, 12) for day in (6, 12, 13))


def _schema(*fields: tuple[str, str, bool]) -> str:
    return json.dumps(
        {"fields": [dict(zip(("name", "type", "nullable"), field)) for field in fields]}
    )


# Maps each table factory to (values shared by all rows, remaining column names, *rows).
_TABLES = {
    made_up.clinical_raw: (
        {"perimeter_mean": 5},
        "row_no id diagnosis radius_mean texture_mean examined_at received_at",
        (1, 10, "M", 4, 1, JANUARY, FEBRUARY),
        (2, 11, " m ", 6, nan, JANUARY, JANUARY),
        (3, 12, "B", 2, 3, JANUARY, JANUARY),
        (4, None, "b", 4, 2, JANUARY, JANUARY),
        (5, 10, "B", 0, 4, FEBRUARY, FEBRUARY),
        (6, None, None, 100, None, JANUARY, JANUARY),
        (7, 13, "M\t", inf, None, None, JANUARY),
    ),
    made_up.genomics_raw: (
        {"population": "east", "vital_status": "ALIVE", "recurrence_event": "NO"}
        | {"distant_metastasis": False, "brca1_germline": False, "tumor_grade": 1}
        | dict.fromkeys(
            ["tumor_size_cm", "lymph_nodes_positive", "bmi", *made_up.GENES], 0
        ),
        "sample_id patient_id country batch molecular_subtype esr1_expr akt1_expr"
        " age_at_diagnosis survival_months recurrence_free_months assayed_at",
        (1, 10, "new_land", "b1", "a", 1, -2, 120, 0, 5, MONDAY),
        (1, 10, "new_land", "b1", "a", 1, -2, 120, 0, 5, MONDAY),
        (2, 10, " NEW LAND", "B1 ", " A", 3, -6, 120.5, 600, 5, SUNDAY),
        (3, 11, "NEW_LAND", None, "b", 5, -10, 50, nan, 5, NEXT_MONDAY),
        (4, 13, "", "", "b", 9, -18, 50, 10, -1, None),
        (5, 12, None, "b1", None, nan, 7, 50, 10, 5, MONDAY),
    ),
    made_up.images_meta: (
        {"height": 50, "channels": 1, "mode": "L", "format": "PNG"},
        "path category width file_hash mean_brightness modified_at",
        ("a", "benign", 100, "h1", 10, JANUARY),
        ("a", "benign", 100, "h1", 10, JANUARY),
        ("b", "malignant", 100, "h1", 99, JANUARY),
        ("c", "benign", 101, None, 20, JANUARY),
        ("d", "benign", 100, None, nan, FEBRUARY),
        ("e", "Normal", 24, "h2", 30, FEBRUARY),
        ("f", "normal", 0, "h3", 1, FEBRUARY),
        ("g", "normal", 50, "h3", 2, FEBRUARY),
        ("h", " benign", 50, "h4", 3, FEBRUARY),
    ),
    made_up.run_logs: (
        {},
        "run_id site written_at summary",
        (
            1,
            "x",
            JANUARY,
            '{"job": "image_cleanse", "status": "SUCCESS", "final_rows": 7}',
        ),
        (
            2,
            "x",
            JANUARY,
            '{"job": "image_ingest", "status": "SUCCESS", "images_processed": 9}',
        ),
        (
            3,
            "y",
            FEBRUARY,
            '{"job": "image_ingest", "status": "FAILED", "final_rows": 1}',
        ),
        (4, "y", JANUARY, '{"job": "image_ingest", "status": "SKIPPED"}'),
        (5, "z", JANUARY, '{"job": "image_ingest", "status": "SUCCESS"},{}] junk'),
    ),
    made_up.schema_snapshots: (
        {"site": "x"},
        "snapshot_id taken_at schema_json",
        (1, FEBRUARY, _schema(("Age", "long", True), ("bmi", "double", False))),
        (2, JANUARY, _schema(("age", "double", True), ("bmi", "double", True))),
        (3, JANUARY, _schema()[:-1]),
        (4, JANUARY, _schema(("bmi", "double", True), ("age", "long", True))),
    ),
}


def write_tables(output_dir: Path) -> str:
    """Write the tables to ``output_dir`` as Parquet. Unspecified columns are null."""
    for table_factory, (shared_values, column_names, *rows) in _TABLES.items():
        records = [
            shared_values | dict(zip(column_names.split(), row, strict=True))
            for row in rows
        ]
        table = pa.Table.from_pylist(records, table_factory().schema)
        pq.write_table(table, output_dir / f"{table_factory.__name__}.parquet")
    return str(output_dir)
