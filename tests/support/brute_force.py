"""In-memory reference implementations of the jobs in plain Python and NumPy."""

import csv
import hashlib
import io
import math
import re
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from histolake.datasets import (
    DURATION_COLUMNS,
    IMAGE_CLASSES,
    IMAGE_EXTENSIONS,
    MEASUREMENT_COLUMNS,
)

CLINICAL_FEATURES = ["tumor_grade", "tumor_size_cm", "lymph_nodes_positive", "bmi"]


class Cases(NamedTuple):
    """Cleansed cases: the source rows, a measurement matrix and a malignancy mask."""

    rows: list[dict]
    values: np.ndarray
    is_malignant: np.ndarray

    def of(self, diagnosis: str, measurement: str) -> np.ndarray:
        column = self.values[
            self.is_malignant == (diagnosis == "M"),
            MEASUREMENT_COLUMNS.index(measurement),
        ]
        return column[np.isfinite(column)]

    def fisher_ranking(self) -> list[tuple[str, float | None]]:
        def compute_ratio(malignant: np.ndarray, benign: np.ndarray) -> float | None:
            if min(len(malignant), len(benign)) < 2:
                return None
            mean_diff = (
                malignant.mean() - benign.mean()
                if np.ptp([*malignant, *benign])
                else 0.0
            )
            return mean_diff**2 / (malignant.var(ddof=1) + benign.var(ddof=1) + 1e-9)

        ratios = [
            (name, compute_ratio(self.of("M", name), self.of("B", name)))
            for name in MEASUREMENT_COLUMNS
        ]
        return sorted(
            ratios, key=lambda item: (item[1] is None, -(item[1] or 0), item[0])
        )

    def best_single_auc(self, row_selector: np.ndarray | slice = slice(None)) -> float:
        columns = np.nan_to_num(self.values[row_selector]).T
        return max(auc(column, self.is_malignant[row_selector]) for column in columns)


class PcaSpace(NamedTuple):
    """PCA result: the samples, their scaled features and the top five principal components."""

    rows: list[dict]
    scaled: np.ndarray
    loadings: np.ndarray
    explained: np.ndarray
    points: np.ndarray

    @property
    def ids(self) -> list[int]:
        return [row["sample_id"] for row in self.rows]

    @property
    def plane(self) -> np.ndarray:
        return self.points[:, :2]

    @property
    def lengths(self) -> np.ndarray:
        return np.linalg.norm(self.points, axis=1)


class ReferenceTables:
    """Input tables read from a directory, and the expected job results derived from them."""

    def __init__(self, path: str):
        self.path = path

    def table(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.path}/{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    @cached_property
    def csv_files(self) -> list[dict]:
        """The CSV files in arrival order, each with its parsed header and data records."""
        files = [
            row
            for row in self.rows("clinical_files")
            if row["path"].lower().endswith(".csv")
        ]
        for file in files:
            records = list(parse_csv(file["content"]))
            file["header"] = (
                [name.replace(" ", "_") for name in records[0][0]] if records else []
            )
            file["records"] = records[1:]
            valid_records = (
                fields
                for fields, _ in records[1:]
                if len(fields) == len(file["header"])
            )
            file["good"] = [
                dict(zip(file["header"], fields)) for fields in valid_records
            ]
        return sorted(files, key=lambda file: (file["arrived_at"], file["path"]))

    @cached_property
    def ingested_cases(self) -> list[dict]:
        cases = [
            {
                "path": file["path"],
                "id": to_integer(record.get("id", "")),
                "diagnosis": record.get("diagnosis") or None,
                **{name: to_number(record.get(name)) for name in MEASUREMENT_COLUMNS},
            }
            for file in self.csv_files
            for record in file["good"]
        ]
        return deduplicate_keep_first(cases, "id")

    @cached_property
    def first_cases(self) -> list[dict]:
        return deduplicate_keep_first(
            sorted(self.rows("clinical_raw"), key=lambda row: row["row_no"]), "id"
        )

    @cached_property
    def cases(self) -> Cases:
        return cleanse(self.first_cases)

    @cached_property
    def genomics_files(self) -> list[dict]:
        """The genomics files with their status, plus the parsed table and rows for 'ok' files."""
        files = self.rows("genomics_files")
        for file in files:
            if not re.search(r"(\A|/)(?!_)[^/]*\.parquet\Z", file["path"]):
                file["status"] = "ignored"
                continue
            try:
                file.update(
                    table=pq.read_table(io.BytesIO(file["content"])), status="ok"
                )
            except (pa.ArrowException, OSError):
                file["status"] = "corrupt" if file["content"] else "empty"
                continue
            file["rows"] = [
                row | {name: to_number(row.get(name)) for name in DURATION_COLUMNS}
                for row in file["table"].to_pylist()
            ]
        return files

    @cached_property
    def fragments(self) -> list[dict]:
        return [file for file in self.genomics_files if file["status"] == "ok"]

    @cached_property
    def fragment_rows(self) -> list[dict]:
        return [row for file in self.fragments for row in file["rows"]]

    @cached_property
    def samples(self) -> list[dict]:
        return sorted(
            distinct(self.rows("genomics_raw")), key=lambda row: row["sample_id"]
        )

    @cached_property
    def features(self) -> list[str]:
        return CLINICAL_FEATURES + [
            name for name in self.samples[0] if name.endswith("_expr")
        ]

    @cached_property
    def complete_samples(self) -> list[dict]:
        is_complete = np.isfinite(to_matrix(self.samples, self.features)).all(axis=1)
        return [row for row, keep in zip(self.samples, is_complete) if keep]

    @cached_property
    def complete_space(self) -> PcaSpace:
        return fit_pca_space(self.complete_samples, self.features, ddof=1)

    @cached_property
    def filled_space(self) -> PcaSpace:
        return fit_pca_space(self.samples, self.features, ddof=0)

    @cached_property
    def scanned_images(self) -> list[dict]:
        return [
            scan_image(file["path"], file["content"])
            for file in self.rows("image_files")
        ]

    @cached_property
    def valid_images(self) -> list[dict]:
        valid = (image for image in self.scanned_images if image["status"] == "valid")
        return sorted(valid, key=lambda image: image["path"])

    @cached_property
    def usable_images(self) -> list[dict]:
        unique_images = deduplicate_keep_first(self.valid_images, "file_hash")
        return [
            image
            for image in unique_images
            if image["category"].lower() in IMAGE_CLASSES
        ]


def group_rows(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def deduplicate_keep_first(rows: list[dict], key: str) -> list[dict]:
    first_by_key = {row[key]: row for row in reversed(rows)}
    return [row for row in rows if row[key] is None or first_by_key[row[key]] is row]


def distinct(rows: Iterable[dict]) -> list[dict]:
    def get_dedup_key(row: dict) -> frozenset:
        return frozenset(
            (name, repr(value)) for name, value in row.items() if value is not None
        )

    return list({get_dedup_key(row): row for row in rows}.values())


def category(text: str | None) -> str:
    return (text or "").strip(" ").upper() or "UNKNOWN"


def to_integer(text: str) -> int | None:
    is_int64 = re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def to_number(value: object) -> float | None:
    if value is None or not set(str(value).strip(" ")) <= set("0123456789+-.eE"):
        return None
    try:
        return float(value) if math.isfinite(float(value)) else None
    except ValueError:
        return None


def parse_csv(text: str) -> Iterator[tuple[list[str], str]]:
    """Yield the parsed fields and raw text of each CSV record."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    reader, start = csv.reader(lines), 0
    for fields in reader:
        raw_record = "".join(lines[start : reader.line_num])
        start = reader.line_num
        if fields:
            yield fields, re.sub(r"\r?\n\Z", "", raw_record)


def parse_image_header(content: bytes) -> tuple[str, int, int, str] | None:
    """Return the format, width, height and mode of a well-formed image. May raise on corrupt files."""

    def unpack(fmt: str, offset: int) -> tuple:
        return struct.unpack_from(fmt, content, offset)

    if content[:8] == b"\x89PNG\r\n\x1a\n":
        width, height, bit_depth, colour_type = unpack(">IIBB7x", 16)
        modes = {
            0: "1" if bit_depth == 1 else "L",
            2: "RGB",
            3: "P",
            4: "LA",
            6: "RGBA",
        }
        return "PNG", width, height, modes[colour_type]
    if content[:4] == b"GIF8":
        return "GIF", *unpack("<HH", 6), "P"
    if content[:2] == b"BM":
        width, height, bits = unpack("<ii2xH", 18)
        return "BMP", width, abs(height), {24: "RGB"}[bits]
    if content[8:16] == b"WEBPVP8L":
        header_bits = f"{unpack('<I', 21)[0]:032b}"
        mode = "RGBA" if header_bits[3] == "1" else "RGB"
        return "WEBP", int(header_bits[18:], 2) + 1, int(header_bits[4:18], 2) + 1, mode
    if content[:2] == b"\xff\xd8":
        offset = 2
        while content[offset + 1] not in (0xC0, 0xC2):
            offset += (
                1 if content[offset + 1] == 0xFF else 2 + unpack(">H", offset + 2)[0]
            )
        height, width, components = unpack(">HHB", offset + 5)
        return "JPEG", width, height, {1: "L", 3: "RGB", 4: "CMYK"}[components]
    if byte_order := {b"II*\0": "<", b"MM\0*": ">"}.get(content[:4]):
        (ifd_offset,) = unpack(f"{byte_order}I", 4)
        entry_offsets = range(
            ifd_offset + 2,
            ifd_offset + 2 + 12 * unpack(f"{byte_order}H", ifd_offset)[0],
            12,
        )
        value_formats = (
            "H" if unpack(f"{byte_order}2xH", offset) == (3,) else "I"
            for offset in entry_offsets
        )
        tags = dict(
            unpack(f"{byte_order}H6x{fmt}", offset)
            for offset, fmt in zip(entry_offsets, value_formats)
        )
        return "TIFF", tags[256], tags[257], {1: "L", 2: "RGB"}[tags[262]]
    return None


def scan_image(path: str, content: bytes) -> dict:
    try:
        header = parse_image_header(content)
    except (LookupError, struct.error):
        header = None
    *folders, name = path.split("/")
    image = {
        "path": path,
        "name": name,
        "category": folders[-1] if folders else "uncategorized",
    }
    if not path.lower().endswith(
        tuple(f".{extension}" for extension in IMAGE_EXTENSIONS)
    ):
        return image | {"status": "unsupported"}
    if not header or min(header[1:3]) <= 0:
        return image | {"status": "corrupt" if content else "empty"}
    image_format, width, height, mode = header
    image_metadata = {
        "width": width,
        "height": height,
        "channels": len(mode),
        "mode": mode,
        "format": image_format,
    }
    file_metadata = {
        "size_bytes": len(content),
        "file_hash": hashlib.md5(content).hexdigest(),
    }
    return image | image_metadata | file_metadata | {"status": "valid"}


def to_matrix(rows: list[dict], columns: Iterable[str]) -> np.ndarray:
    """Return the columns as a float matrix, with NaN for null and non-finite values."""
    values = np.array([[row[name] for name in columns] for row in rows], dtype=float)
    return np.where(np.isfinite(values), values, np.nan)


def nearest_rank_percentile(values: Iterable[float], percentile: int) -> float:
    sorted_values = sorted(values)
    return sorted_values[-(-percentile * len(sorted_values) // 100) - 1]


def impute_median(values: np.ndarray) -> np.ndarray:
    imputed = values.copy()
    for column in imputed.T:
        if not np.isnan(column).all():
            column[np.isnan(column)] = nearest_rank_percentile(
                column[~np.isnan(column)], 50
            )
    return imputed


def cleanse(rows: list[dict]) -> Cases:
    values = impute_median(to_matrix(rows, MEASUREMENT_COLUMNS))
    for column in values.T:
        q1 = nearest_rank_percentile(column, 25)
        q3 = nearest_rank_percentile(column, 75)
        if q1 < q3:
            column[:] = column.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    labels = np.array([category(row["diagnosis"]) for row in rows])
    valid_mask = np.isin(labels, ["M", "B"])
    valid_rows = [
        row | {"diagnosis": str(label)}
        for row, label, is_valid in zip(rows, labels, valid_mask)
        if is_valid
    ]
    return Cases(valid_rows, values[valid_mask], labels[valid_mask] == "M")


def auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    score_diffs = np.subtract.outer(scores[is_positive], scores[~is_positive])
    return float((np.sign(score_diffs).mean() + 1) / 2)


def standardised(
    values: np.ndarray, reference: np.ndarray, ddof: int | None
) -> np.ndarray:
    """Subtract the reference mean and, unless ``ddof`` is None, divide by the reference standard deviation."""
    has_variance = np.ptp(reference, axis=0) > 0
    stddevs = (
        1
        if ddof is None
        else np.where(has_variance, reference.std(axis=0, ddof=ddof), 1)
    )
    return np.where(has_variance, (values - reference.mean(axis=0)) / stddevs, 0.0)


def fit_pca_space(
    rows: list[dict], columns: Iterable[str], ddof: int | None
) -> PcaSpace:
    values = np.nan_to_num(to_matrix(rows, columns))
    scaled = standardised(values, values, ddof)
    _, singular_values, axes = np.linalg.svd(scaled, full_matrices=False)
    loadings = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:5]]
    )
    return PcaSpace(
        rows,
        scaled,
        loadings,
        singular_values**2 / np.sum(singular_values**2),
        scaled @ loadings.T,
    )


def compute_pairwise_distances(
    points: np.ndarray, other_points: np.ndarray
) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def fit_best_kmeans(points: np.ndarray, k: int) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm ten times and return the inertia and labels of the best run."""
    rng, runs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = compute_pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        previous_labels = None
        labels = compute_pairwise_distances(points, centroids).argmin(axis=1)
        while not np.array_equal(previous_labels, labels):
            centroids = compute_centroids(points, labels)
            previous_labels = labels
            labels = compute_pairwise_distances(points, centroids).argmin(axis=1)
        runs.append((float(np.square(points - centroids[labels]).sum()), labels))
    return min(runs, key=lambda run: run[0])


def compute_silhouette_scores(
    points: np.ndarray, labels: np.ndarray, power: int = 1
) -> np.ndarray:
    clusters = {label: points[labels == label] for label in np.unique(labels)}
    scores = np.zeros(len(points))
    for i, label in enumerate(labels):
        distance_sums = {
            cluster: (compute_pairwise_distances(points[[i]], members) ** power).sum()
            for cluster, members in clusters.items()
        }
        if len(clusters) > 1 and len(clusters[label]) > 1:
            intra_distance = distance_sums.pop(label) / (len(clusters[label]) - 1)
            inter_distance = min(
                total / len(clusters[cluster])
                for cluster, total in distance_sums.items()
            )
            scores[i] = (inter_distance - intra_distance) / max(
                intra_distance, inter_distance
            )
    return scores


def assert_good_clustering(points: np.ndarray, labels: Iterable) -> None:
    """Assert three clusters, at least 99% nearest-centroid assignments, and near-optimal inertia."""
    unique_labels, labels = np.unique(list(labels), return_inverse=True)
    centroids = compute_centroids(points, labels)
    assert len(unique_labels) == 3
    assert (
        compute_pairwise_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert (
        np.square(points - centroids[labels]).sum()
        <= 1.05 * fit_best_kmeans(points, 3)[0]
    )
