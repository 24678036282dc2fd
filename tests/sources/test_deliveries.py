"""Tests for reading delivered files. All files are synthetic, and some are intentionally corrupted."""

import io
import os
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from histolake.sources.csv_deliveries import split_records
from histolake.sources.fragments import (
    inspect_fragments,
    merge_column_types,
    read_fragments,
)
from histolake.sources.landing import FolderLanding
from histolake.sources.tables import MissingInput
from tests.support.brute_force import parse_csv
from tests.support.compare import assert_same_rows
from tests.support.image_files import bmp, gif, jpeg, png, tiff, webp
from tests.support.made_up import make_file_table, to_parquet_bytes

IMAGE_CASES = {
    png(3, 4, bit_depth=1, colour_type=0): ("PNG", 3, 4, "1", 1),
    png(70_000, 4, bit_depth=16, colour_type=0): ("PNG", 70_000, 4, "L", 1),
    png(3, 4, bit_depth=1, colour_type=3): ("PNG", 3, 4, "P", 1),
    png(3, 4, colour_type=4): ("PNG", 3, 4, "LA", 2),
    png(3, 4, colour_type=6): ("PNG", 3, 4, "RGBA", 4),
    jpeg(300, 400, components=1): ("JPEG", 300, 400, "L", 1),
    jpeg(300, 400, comments=3): ("JPEG", 300, 400, "RGB", 3),
    jpeg(300, 400, components=4): ("JPEG", 300, 400, "CMYK", 4),
    gif(300, 400): ("GIF", 300, 400, "P", 1),
    bmp(300, -400): ("BMP", 300, 400, "RGB", 3),
    bmp(300, 400, bits=8): ("BMP", 300, 400, "P", 1),
    bmp(300, 400, bits=8, greys=range(256)): ("BMP", 300, 400, "L", 1),
    bmp(300, 400, bits=1, greys=[0, 255]): ("BMP", 300, 400, "1", 1),
    bmp(300, 400, bits=1, greys=[0, 99]): ("BMP", 300, 400, "P", 1),
    tiff(300, 400, "<", 1, 0, 1): ("TIFF", 300, 400, "1", 1),
    tiff(300, 400, ">", 8, 2, 4): ("TIFF", 300, 400, "RGBA", 4),
    tiff(300, 400, ">", 8, 5, 4): ("TIFF", 300, 400, "CMYK", 4),
    webp(300, 400, b"VP8 "): ("WEBP", 300, 400, "RGB", 3),
    webp(300, 400, b"VP8L"): ("WEBP", 300, 400, "RGB", 3),
    webp(16_384, 16_384, b"VP8L", alpha=True): ("WEBP", 16_384, 16_384, "RGBA", 4),
    webp(70_000, 400, b"VP8X", alpha=True): ("WEBP", 70_000, 400, "RGBA", 4),
}
CSV_TEXTS = st.lists(
    st.sampled_from(['"', '""', ",", "\n", "\r\n", "a", " ", "é😀"])
).map("".join)


def create_files_df(spark, contents, extension, timestamp_column="arrived_at"):
    files = {
        f"{index:03d}.{extension}": content for index, content in enumerate(contents)
    }
    return spark.createDataFrame(make_file_table(files, timestamp_column))


# Skip shrinking: each example runs a Spark job, so it would be too slow.
@settings(max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate])
@given(texts=st.lists(CSV_TEXTS, min_size=100, max_size=100))
def test_split_records_matches_python_csv_module(spark, texts):
    texts = [*texts, *(f"header\n{text}" for text in texts)]
    expected = [
        (f"{index:03d}.csv", record_no, fields)
        for index, text in enumerate(texts)
        for record_no, (fields, _) in enumerate(parse_csv(text))
    ]
    records_df = split_records(create_files_df(spark, texts, "csv"))
    assert_same_rows(records_df.select("path", "record_no", "fields"), expected)


def test_long_fields_and_records_are_not_truncated(spark):
    text = 'a\n"' + 'say ""x"",\n' * 50_000 + '"\n' + '"",' * 50_000
    _, first, second = (
        split_records(create_files_df(spark, [text], "csv")).sort("record_no").collect()
    )
    assert first.fields == ['say "x",\n' * 50_000]
    assert second.found_fields == 50_001


def test_schema_merge_preserves_values_with_conflicting_types(spark):
    first = {
        "size": pa.array([1], pa.uint8()),
        "flag": [True],
        "site": pa.array(["north"]).dictionary_encode(),
        "age": [Decimal("50.5")],
        "tags": [["a"]],
    }
    second = {
        "size": [0.5],
        "flag": ["maybe"],
        "site": ["south"],
        "age": [" 7 "],
        "Size": [2],
    }
    files_df = create_files_df(
        spark, [to_parquet_bytes(pa.table(data)) for data in (first, second)], "parquet"
    )
    inspected_df = inspect_fragments(files_df)
    result_df = read_fragments(
        files_df, inspected_df, merge_column_types(inspected_df), as_numbers=["age"]
    )
    assert result_df.columns[:-2] == [
        "Size",
        "age",
        "flag",
        "site",
        "size_2",
        "tags",
        "_unfit_values",
    ]
    assert result_df.dropna(subset="_unfit_values").isEmpty()
    assert_same_rows(
        result_df.drop("_path", "_arrived_at", "_unfit_values"),
        [
            (None, 50.5, "true", "north", 1.0, ["a"]),
            (2, 7.0, "maybe", "south", 0.5, None),
        ],
    )


def test_large_fragment_with_corrupt_row_group_is_skipped_entirely(spark):
    buffer = io.BytesIO()
    pq.write_table(pa.table({"number": range(35_000)}), buffer, row_group_size=12_000)
    valid_bytes = buffer.getvalue()
    last_chunk = pq.read_metadata(buffer).row_group(2).column(0)
    offset = last_chunk.data_page_offset
    files_df = create_files_df(
        spark,
        [valid_bytes[:offset] + bytes(50) + valid_bytes[offset + 50 :], valid_bytes],
        "parquet",
    )

    inspected_df = inspect_fragments(files_df)
    assert_same_rows(
        inspected_df.select("status", "row_count"), [("corrupt", None), ("ok", 35_000)]
    )
    result_df = read_fragments(
        files_df, inspected_df, merge_column_types(inspected_df), as_numbers=[]
    )
    assert result_df.groupBy("_path").sum("number").collect() == [
        ("001.parquet", sum(range(35_000)))
    ]


def test_folder_landing_zone_reads_empty_files_and_special_filenames(spark, tmp_path):
    folder = tmp_path / "landing 100%" / "clinical" / "site=1 é"
    folder.mkdir(parents=True)
    (folder / "a #1 %20.csv").write_bytes(b"\xef\xbb\xbfid\n\xff")
    (folder / "empty %41.csv").touch()
    (folder / ".old").mkdir()
    (folder / ".old" / "_hidden.csv").write_text("x")
    for file in folder.rglob("*.csv"):
        os.utime(file, (86_400, 86_400))

    landing_zone = FolderLanding(spark, str(tmp_path / "landing 100%"))
    expected = [
        (
            "site=1 é/a #1 %20.csv",
            datetime(1970, 1, 2),
            "id\n\N{REPLACEMENT CHARACTER}",
            7,
        ),
        ("site=1 é/empty %41.csv", datetime(1970, 1, 2), "", 0),
        ("site=1 é/.old/_hidden.csv", datetime(1970, 1, 2), "x", 1),
    ]
    assert_same_rows(landing_zone.files("clinical"), expected)
    with pytest.raises(MissingInput):
        landing_zone.files("images")
