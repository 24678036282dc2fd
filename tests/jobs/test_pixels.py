"""Tests for the jobs that decode pixels. All images, including corrupt ones, are synthetic."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from histolake.plans.images import features
from histolake.sources.landing import FolderLanding, PackedLanding
from tests.support import image_files
from tests.support.compare import assert_same_rows
from tests.support.pictures import bmp, gif, png, tiff, make_two_tone_jpeg

FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": pa.timestamp("us"), "content": pa.binary()}
)

PALETTE = np.random.default_rng(0).integers(256, size=(128, 3), dtype=np.uint8)
GREYS = np.random.default_rng(1).integers(128, size=(6, 9), dtype=np.uint8)
COLOURS = PALETTE[GREYS]
LUMA = COLOURS @ [0.299, 0.587, 0.114]
IMAGE_CASES = {
    "grey.png": (png(GREYS, gAMA=(20_000).to_bytes(4)), GREYS),
    "grey and alpha.png": (png(np.dstack([GREYS, ~GREYS]), 4), GREYS),
    "one bit.png": (png(GREYS % 2, bit_depth=1), GREYS % 2 * 255),
    "colour 100% #1.jpg": (png(COLOURS, 2), LUMA),
    "_alpha.png": (png(np.dstack([COLOURS, GREYS]), 6), LUMA),
    "palette.png": (png(GREYS, 3, PLTE=PALETTE.tobytes(), tRNS=bytes(64)), LUMA),
    "top down.bmp": (bmp(COLOURS), LUMA),
    "strip.tif": (tiff(COLOURS), LUMA),
    "frame.gif": (gif(GREYS, PALETTE), LUMA),
    "blocks.jpeg": (make_two_tone_jpeg(), np.array([144, 160])),
}


@pytest.fixture
def packed(spark, tmp_path):
    def make_landing_zone(files: dict[str, bytes]) -> PackedLanding:
        columns = [
            list(files),
            [datetime(2025, 1, 1)] * len(files),
            list(files.values()),
        ]
        pq.write_table(
            pa.table(columns, schema=FILE_SCHEMA), tmp_path / "image_files.parquet"
        )
        return PackedLanding(spark, str(tmp_path))

    return make_landing_zone


def figures(lake):
    return lake.read(features.FEATURE_TABLE).select(
        "path", "mean_brightness", "contrast"
    )


def test_computes_brightness_for_all_supported_formats(lake, tmp_path):
    folder = tmp_path / "landing" / "images" / "benign"
    folder.mkdir(parents=True)
    for name, (content, _) in IMAGE_CASES.items():
        (folder / name).write_bytes(content)
    features.curate_features(lake, FolderLanding(lake.spark, str(tmp_path / "landing")))
    expected_rows = [
        (f"benign/{name}", luma.mean(), luma.std())
        for name, (_, luma) in IMAGE_CASES.items()
    ]
    assert_same_rows(figures(lake), expected_rows)
    means = [mean for _, mean, _ in expected_rows]
    expected_class_stats = [("benign", 10, 10, np.mean(means), np.std(means, ddof=1))]
    assert_same_rows(lake.read(features.BRIGHTNESS_TABLE), expected_class_stats)
    assert lake.read(features.BOX_TABLE).first().median == pytest.approx(
        np.median(means)
    )


def test_undecodable_images_are_reported_and_have_null_features(lake, packed):
    files = {
        f"normal/cut {name}": content[:-4] for name, (content, _) in IMAGE_CASES.items()
    }
    files |= {
        "normal/cut frame.gif": gif(GREYS, PALETTE)[:-9],
        "normal/checksum.png": png(GREYS)[:-1] + b"?",
        "normal/too few rows.png": image_files.png(30, 30),
        "normal/enormous.png": image_files.png(60_000, 60_000),
        "normal/deep.png": png(GREYS.astype(int) * 300, bit_depth=16),
        "normal/other.webp": image_files.webp(4, 4, b"VP8L"),
    }
    summary = features.curate_features(lake, packed(files))
    assert_same_rows(figures(lake), [(path, None, None) for path in files])
    assert (
        summary["unmeasured_files"]
        == lake.read(features.UNMEASURED_TABLE).count()
        == len(files)
    )


def test_deduplication_keeps_first_path_before_filtering_by_class(spark, packed):
    dark, light = png([[10, 30]]), png([[200]])
    files = {
        "BENIGN/a.png": dark,
        "normal/a.png": dark,
        "cyst/b.png": light,
        "normal/b.png": light,
    }
    actual_df = features.image_curate_features(
        spark, packed(files | {"A/a.txt": dark}).root
    )
    assert_same_rows(actual_df, [("BENIGN/a.png", "BENIGN", 20.0, 10.0)])
