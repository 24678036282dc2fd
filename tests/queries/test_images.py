import io
import zlib
from collections import Counter

import numpy as np

from histolake.datasets import IMAGE_CLASSES
from histolake.plans.images import ingest, quality, reports
from histolake.streaming.images import stream_image_ingest
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expectations import catalogue
from tests.support.queries import parametrize_queries


@parametrize_queries(ingest.image_scan_summary)
def test_scan_counts_files_by_category_and_status(result, tables):
    expected = []
    for category, files in brute.group_rows(
        tables.scanned_images, lambda row: row["category"]
    ).items():
        counts = Counter(file["status"] for file in files)
        by_status = (
            counts[status] for status in ("valid", "corrupt", "empty", "unsupported")
        )
        expected.append((category, category in IMAGE_CLASSES, *by_status))
    assert_same_rows(result, expected)


@parametrize_queries(ingest.image_integrity_check)
def test_integrity_check_reports_first_error(result, tables):
    def validate_chunks(stream, valid_chunks=0):
        header = stream.read(8)
        data = stream.read(int.from_bytes(header[:4]))
        checksum = stream.read(4)
        if len(checksum) < 4:
            return "truncated", valid_chunks
        if zlib.crc32(header[4:] + data).to_bytes(4) != checksum:
            return "bad_checksum", valid_chunks
        if header[4:] == b"IEND":
            return "intact", valid_chunks + 1
        return validate_chunks(stream, valid_chunks + 1)

    expected = [
        (
            file["path"],
            *validate_chunks(io.BytesIO(file["content"][8:])),
            len(file["content"]),
        )
        for file in tables.rows("image_files")
        if file["content"].startswith(b"\x89PNG\r\n\x1a\n")
    ]
    assert_same_rows(result, expected)


@parametrize_queries(reports.image_files_to_class_balance)
def test_computes_class_balance_from_raw_files(result, tables):
    expected = []
    for name, images in brute.group_rows(
        tables.usable_images, lambda row: row["category"]
    ).items():
        widths, heights = brute.to_matrix(images, ["width", "height"]).T
        outlier_count = np.sum((widths > 2 * heights) | (heights > 2 * widths))
        percentage = 100 * len(images) / len(tables.usable_images)
        expected.append(
            (
                name,
                len(images),
                percentage,
                widths.mean(),
                heights.mean(),
                outlier_count,
            )
        )
    assert_same_rows(result, expected)


@parametrize_queries(quality.image_distinct_estimates)
def test_approx_distinct_counts_are_within_tolerance(result, tables):
    def get_category(row):
        return "uncategorized" if row["category"] is None else row["category"].lower()

    all_rows = tables.rows("images_meta")
    groups = brute.group_rows(all_rows, get_category) | {"*": all_rows}
    assert sorted(result["category"].to_pylist()) == sorted(groups)
    for name, row_count, *estimates in collect_rows(result):
        hashes = {row["file_hash"] for row in groups[name]} - {None}
        sizes = {(row["width"] or 0, row["height"] or 0) for row in groups[name]}
        assert row_count == len(groups[name])
        exact = [len(hashes), sum(min(size) > 0 for size in sizes)]
        np.testing.assert_allclose(estimates, exact, rtol=0.03)


@parametrize_queries(stream_image_ingest)
def test_streamed_catalogue_is_deduplicated_by_content(result, tables):
    assert_same_rows(result, catalogue(tables))
