"""Small synthetic input tables that cover edge cases and malformed records.

All patients, samples and files are generated for the tests, and any corruption is intentional.
"""

import io
import json
from datetime import datetime, timedelta
from itertools import cycle
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from histolake.datasets import FRAGMENT_COLUMNS, MEASUREMENT_COLUMNS
from tests.support.image_files import bmp, gif, jpeg, png, tiff, webp

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
GENES = [name for name in FRAGMENT_COLUMNS if name.endswith("_expr")]
CSV_HEADER = ",".join(["id", "diagnosis", *MEASUREMENT_COLUMNS]).replace(
    "concave_", "concave "
)


def write_tables(output_dir: Path, with_rows: bool = True) -> str:
    """Write each input table as a Parquet file with small row groups and return the directory."""
    builders = (
        clinical_files,
        clinical_raw,
        genomics_files,
        genomics_raw,
        image_files,
        images_meta,
        run_logs,
        schema_snapshots,
    )
    for build in builders:
        table = build() if with_rows else build().slice(0, 0)
        pq.write_table(
            table, output_dir / f"{build.__name__}.parquet", row_group_size=50
        )
    return str(output_dir)


def day_to_datetime(day_offset: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=day_offset)


def make_file_table(
    files: dict[str, str | bytes], time: str = "arrived_at"
) -> pa.Table:
    """Build a table with one row per file, timestamped twelve days apart in the given order."""
    timestamps = [day_to_datetime(12 * i) for i in range(len(files))]
    return pa.table(
        {"path": list(files), time: timestamps, "content": list(files.values())}
    )


def to_parquet_bytes(table: pa.Table) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    return buffer.getvalue()


def clinical_raw() -> pa.Table:
    rng, num_rows = np.random.default_rng(1), 150
    labels = [
        "M",
        "B",
        "B",
        " m ",
        "b",
        "B",
        "M",
        "M\t",
        "Ｍ",
        "",
        None,
        "unknown",
        "B",
        "M",
        "B",
    ]
    labels *= num_rows // len(labels)
    shift = np.array([label in ("M", " m ") for label in labels])[
        :, None
    ] * np.linspace(3, 0, 30)
    values = (rng.normal(10, 1, (num_rows, 30)) + shift).round(2).astype(object)
    for edge_value in (None, nan, inf, -inf, 500.0, -500.0, 0.0, -0.0):
        values[rng.random((num_rows, 30)) < 0.008] = edge_value
    measurements = dict(zip(MEASUREMENT_COLUMNS, values.T))
    measurements["texture_se"] = [0.1] * num_rows
    measurements["area_se"] = [None] * num_rows
    measurements["smoothness_se"] = [nan, inf] * (num_rows // 2)
    measurements["symmetry_se"] = [7.0] + [None] * (num_rows - 1)
    measurements["fractal_dimension_se"] = [0.5] * (num_rows - 9) + list(range(9))
    measurements["symmetry_worst"] = 1000 + rng.normal(0, 1e-2, num_rows)
    # Skewed key: about a third of the records share the placeholder id 0.
    ids = [
        None if i % 13 == 0 else 0 if i % 3 == 2 else i % 130 + 1
        for i in range(num_rows)
    ]
    return pa.table(
        {
            "row_no": rng.permutation(num_rows),
            "id": ids,
            "diagnosis": labels,
            **{
                name: pa.array(list(column), pa.float64())
                for name, column in measurements.items()
            },
            "site": ["north", "south"] * (num_rows // 2),
            "examined_at": [
                None if i % 20 == 7 else day_to_datetime(i * 0.7)
                for i in range(num_rows)
            ],
            "received_at": [day_to_datetime(i // 40) for i in range(num_rows)],
            "notes": [None, 'said "no",\r\nthen\rleft\n', " 再検 ", "#1", "\\"]
            * (num_rows // 5),
            "unnamed_32": pa.nulls(num_rows, pa.string()),
        }
    )


def samples(num_rows: int) -> pa.Table:
    """Generate distinct samples in three well-separated clusters, with the full fragment schema."""
    rng = np.random.default_rng(2)
    cluster_ids = np.arange(num_rows) % 3
    genes = (
        rng.normal(0, 4, (3, len(GENES)))[cluster_ids] + rng.normal(5, 1, (num_rows, 8))
    ).round(2)
    genes = genes.astype(object)
    for edge_value in (None, nan, -inf):
        genes[rng.random(genes.shape) < 0.005] = edge_value
    genes[:, -1] = 0.1
    subtypes = ["Type_A", "HR+/X=1%", "type", " type_a", "HR+/X=1%", "TYPE"] * (
        num_rows // 6
    )
    column_values = {
        "patient_id": [0, 0, 0, None, *range(1, 8)],
        "population": ["east", " EAST ", None],
        "country": ["SOUTH_LAND", "south land", " Åland", "", None, "\xa0Åland", "_X"],
        "age_at_diagnosis": [50.0, 61.5, None, -1.0, 120.0, 120.5, nan, 44.0],
        "batch": ["pool", "POOL ", "b1", None, "b2"],
        "survival_months": [0.0, 600.0, 601.0, inf, 12.5, None, 30.0],
        "vital_status": ["alive", "Dead", "  "],
        "recurrence_free_months": [3.0, -0.5, None, 80.0],
        "recurrence_event": ["yes", "no\t", None],
        "distant_metastasis": [True, False, None],
        "tumor_grade": [1, 2, 3] * 9 + [None],
        "tumor_size_cm": rng.gamma(4, 0.6, num_rows).round(1),
        "lymph_nodes_positive": rng.poisson(2, num_rows).tolist(),
        "bmi": rng.normal(25, 2, num_rows).round(1),
        "brca1_germline": [False, True],
        "brca2_germline": [None, False],
        "sample_id": range(100, 100 + num_rows),
        "molecular_subtype": [*subtypes[:-3], None, "\xa0007", "007"],
        **dict(zip(GENES, genes.T)),
    }
    return pa.table(
        {
            name: pa.array(
                cycle(column_values[name]), ARROW_TYPES.get(dtype, dtype), size=num_rows
            )
            for name, dtype in FRAGMENT_COLUMNS.items()
        }
    )


def genomics_raw() -> pa.Table:
    num_rows = 240
    timestamps = [
        None if i % 50 == 9 else day_to_datetime(i * 37 % 360 + 0.99)
        for i in range(num_rows)
    ]
    table = (
        samples(num_rows)
        .append_column("assayed_at", pa.array(timestamps))
        .append_column(
            "lab_comment", pa.array([None, 'cloudy, "redo"\nsoon'] * (num_rows // 2))
        )
        .append_column("legacy_code", pa.nulls(num_rows, pa.string()))
    )
    # Skewed key: a third of the rows are duplicates of one sample.
    return table.take(
        np.random.default_rng(3).permutation([*range(num_rows), 1, 2, 2, *[5] * 120])
    )


def images_meta() -> pa.Table:
    num_rows = 90
    hashes = [
        None if i % 7 == 0 else f"{i % 70}" if i % 3 else "mask"
        for i in range(num_rows)
    ]
    column_values = {
        "path": [
            f"{folder}/{i % 40}.png"
            for i, folder in zip(range(num_rows), cycle("aB😀～"))
        ],
        "name": ['scan, "1".png', None],
        "category": [
            "benign",
            "Benign",
            "malignant",
            "normal",
            " normal",
            None,
            "other",
        ],
        "width": [100, 200, 201, 49, 50, 0, -1, None, 2**31 - 1, 2**31 - 1, 64],
        "height": [100] * 12 + [0],
        "channels": [3, 1, None],
        "mode": ["RGB", "1", None, "rgb"],
        "format": ["PNG", None],
        "size_bytes": [1, 2**40],
        "file_hash": hashes,
        "mean_brightness": [10.0, 12.5, None, nan, 11.0, 250.0, inf, 9.0, 13.0],
        "modified_at": [
            day_to_datetime(3 * i % 200 + i / 100) for i in range(num_rows)
        ],
    }
    type_overrides = dict.fromkeys(("width", "height", "channels"), pa.int32())
    table = pa.table(
        {
            name: pa.array(cycle(values), type_overrides.get(name), size=num_rows)
            for name, values in column_values.items()
        }
    )
    return table.take([*range(num_rows), 0, 0, 1, 7])


def clinical_files() -> pa.Table:
    rng = np.random.default_rng(4)

    def make_csv_row(patient_id: object, label: str, *leading_cells: str) -> str:
        cells = (
            (rng.normal(10, 1, 30) + 3 * (label == "M")).round(2).astype(str).tolist()
        )
        return ",".join(
            [str(patient_id), label, *leading_cells, *cells[len(leading_cells) :]]
        )

    edge_case_numbers = (" 1.5 ", "1e2", "-.5", "+7.")
    invalid_numbers = ('"12,5"', "n/a", "NaN", "1d", "0x1p3", "1e999", "\t2", "", "  ")
    edge_case_ids = ("", " 7 ", "+8", "9.0", "x1", str(2**63), str(-(2**63)), "1\t")
    valid_rows = [
        make_csv_row(patient_id, "MBB"[patient_id % 3]) for patient_id in range(1, 40)
    ]
    malformed_csv_lines = [
        CSV_HEADER,
        make_csv_row(1, "B"),
        "",
        make_csv_row(50, '" m"', *edge_case_numbers, *invalid_numbers),
        make_csv_row(51, "M") + ",extra",
        '52,"two\nlines ""quoted""",1',
        " ",
        *(make_csv_row(patient_id, "B") for patient_id in edge_case_ids),
        make_csv_row(53, ""),
        make_csv_row(54, 'a"b'),
        '55,"never closed,1\n56,M,2',
    ]
    return make_file_table(
        {
            "north/regular.csv": "\n".join([CSV_HEADER, *valid_rows]) + "\n",
            "north/again.CSV": "\r\n".join(
                ["", CSV_HEADER, *valid_rows[:3], make_csv_row(45, "M"), ""]
            ),
            "south/broken.csv": "\n".join(malformed_csv_lines),
            "south/reordered.csv": '"area_mean","a.b","ID","id",my notes\n"5","x,y","q","60",\n',
            "south/no_ids.csv": "diagnosis,radius_mean\nM,14\nM,14\n",
            "south/header_only.csv": CSV_HEADER,
            "south/empty.csv": "",
            "south/blank.csv": "\n\r\n",
            "south/notes.txt": "id,diagnosis\n99,M\n",
            "south.csv/readme": "é",
        }
    )


def genomics_files() -> pa.Table:
    wide_table = samples(120)
    narrow_table = wide_table.drop_columns(
        ["brca1_germline", "brca2_germline", "g007_expr", "g008_expr"]
    )

    def replace_column(table: pa.Table, name: str, values: pa.Array) -> pa.Table:
        return table.drop_columns([name]).append_column(name, values)

    age_strings = pa.array([" 50 ", "n/a", None, "1e999", "130"])
    valid_parquet = to_parquet_bytes(
        wide_table[100:].append_column("never_seen", pa.array(range(20)))
    )
    return make_file_table(
        {
            "a/narrow.parquet": to_parquet_bytes(narrow_table.take([*range(10), 3, 3])),
            "a/text.parquet": to_parquet_bytes(
                replace_column(narrow_table[:5], "age_at_diagnosis", age_strings)
            ),
            "a/no_rows.parquet": to_parquet_bytes(narrow_table[:0]),
            "b/wide.parquet": to_parquet_bytes(wide_table[5:100]),
            "b/reordered.parquet": to_parquet_bytes(
                narrow_table[:12].select(narrow_table.column_names[::-1])
            ),
            "b/lacking.parquet": to_parquet_bytes(
                narrow_table[:4].drop_columns(["batch", "country"])
            ),
            "c/retyped.parquet": to_parquet_bytes(
                replace_column(
                    narrow_table[:2], "tumor_grade", pa.array([1, 2], pa.int64())
                )
            ),
            "c/extra.parquet": to_parquet_bytes(
                narrow_table[:2].append_column(
                    "drawn on.day", pa.array([day_to_datetime(1).date(), None])
                )
            ),
            "c/cut.parquet": valid_parquet[:-20],
            "c/damaged.parquet": valid_parquet[:4] + bytes(300) + valid_parquet[304:],
            "c/empty.parquet": b"",
            "c/_hidden.parquet": valid_parquet,
            "c/upper.PARQUET": valid_parquet,
            "d/again.parquet": to_parquet_bytes(wide_table[5:100]),
        }
    )


def image_files() -> pa.Table:
    scan = png(40, 30)
    return make_file_table(
        {
            "site/benign/z copy.png": scan,
            "site/benign/scan 100% #1.PNG": scan,
            "site/malignant/copy.png": scan,
            "benign/mask.png": png(9, 40, bit_depth=1, colour_type=0),
            "Benign/wide.jpg": jpeg(90, 30, comments=2),
            "normal/really_a.png": gif(20, 10),
            "normal/top_down.bmp": bmp(12, -8),
            "normal/scan.tif": tiff(5, 6, ">", 8, 1, 1),
            "malignant/scan.webp": webp(7, 8, b"VP8L", alpha=True),
            "malignant/cut_in_pixels.png": png(41, 30)[:45],
            "malignant/no_end.png": png(42, 30)[:-12],
            "malignant/damaged.png": png(43, 30)[:43] + b"?" + png(43, 30)[44:],
            "malignant/trailing.png": png(44, 30) + b"rest",
            "malignant/cut_in_header.png": scan[:20],
            "malignant/no_width.png": png(0, 30),
            "aside/first.png": png(45, 30),
            "normal/second.png": png(45, 30),
            "loose.png": png(46, 30, colour_type=6),
            "normal/empty.png": b"",
            "normal/noise.gif": b"BM is not a bitmap, just some text of enough length",
            "normal/notes.txt": scan,
            "normal/png": b"",
        },
        time="modified_at",
    )


def run_logs() -> pa.Table:
    def make_summary_json(job: object, status: object, **counters: object) -> str:
        return json.dumps({"job": job, "status": status, **counters}, indent=1)

    runs = [
        ("done", make_summary_json("clinical_ingest", "SUCCESS", records_ingested=10)),
        (
            "done",
            make_summary_json(
                "clinical_cleanse", "SUCCESS", records_ingested=1, final_rows=2**40
            ),
        ),
        ("done", make_summary_json("clinical_ingest", "SKIPPED")),
        (
            "stale",
            make_summary_json(
                "image_cleanse", "SUCCESS", final_rows="7", images_processed=3
            ),
        ),
        (
            "stale",
            make_summary_json(
                "image_ingest", "SUCCESS", final_rows=1.5, nested={"final_rows": 9}
            ),
        ),
        ("failed", make_summary_json("genomics_ingest", "SUCCESS", final_rows=True)),
        ("failed", make_summary_json("genomics_cleanse", "FAILED", final_rows=5)),
        ("failed", make_summary_json("clinical_cleanse", "SUCCESS")),
        ("failed", make_summary_json("image_ingest", "SUCCESS")),
        ("failed", make_summary_json("image_ingest", None)),
        ("odd", make_summary_json("Image_ingest", "success")),
        ("odd", make_summary_json("", "STARTED")),
        ("odd", make_summary_json(7, "SUCCESS")),
        ("odd", make_summary_json("image_ingest", "SUCCESS")[:-1]),
        ("odd", make_summary_json("image_ingest", "SUCCESS") + " and more"),
        ("odd", f"[{make_summary_json('image_ingest', 'SUCCESS')}]"),
        ("odd", "{'job': 'image_ingest'}"),
        ("odd", "null"),
        ("odd", ""),
    ]
    sites, summaries = zip(*runs)
    timestamps = [day_to_datetime(i // 3) for i in range(len(runs))]
    return pa.table(
        {
            "run_id": range(len(runs)),
            "site": sites,
            "written_at": timestamps,
            "summary": summaries,
        }
    )


def schema_snapshots() -> pa.Table:
    def make_schema_json(*fields: tuple[str, str, bool]) -> str:
        entries = [
            dict(zip(("name", "type", "nullable"), field), metadata={})
            for field in fields
        ]
        return json.dumps({"type": "struct", "fields": entries})

    age = ("age", "double", True)
    bmi = ("bmi", "double", True)
    history = [
        make_schema_json(age, bmi),
        make_schema_json(bmi, age),
        make_schema_json(("age", "string", False), ("bmi", "double", False)),
        make_schema_json(age, bmi)[:-2],
        make_schema_json(("Age", "string", False), bmi, ("bmi", "long", True)),
        '{"fields": {"name": "age"}}',
        "{}",
        make_schema_json(),
        make_schema_json(age),
    ]
    snapshots = [(site, *entry) for site in ("a", "b") for entry in enumerate(history)]
    sites, versions, schemas = zip(*snapshots, ("alone", 0, history[0]))
    timestamps = [
        day_to_datetime(version // 2 if site == "a" else -version)
        for site, version in zip(sites, versions)
    ]
    return pa.table(
        {
            "snapshot_id": range(len(sites)),
            "site": sites,
            "taken_at": timestamps,
            "schema_json": schemas,
        }
    )
