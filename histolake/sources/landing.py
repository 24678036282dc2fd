"""Read landing zone files as rows of (path, timestamp, content).

A dataset is 'clinical', 'genomics' or 'images'. Paths are relative to the dataset's folder.
"""

import math
from abc import ABC, abstractmethod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    when,
)

from histolake.datasets import SUPPORTED_EXTENSIONS
from histolake.functions.numbers import total
from histolake.functions.paths import extension
from histolake.operators.frames import has_rows
from histolake.sources import storage
from histolake.sources.listing import list_files
from histolake.sources.tables import MissingInput, read_input_table

PACKED_TABLES = {
    "clinical": "clinical_files",
    "genomics": "genomics_files",
    "images": "image_files",
}

# Target input size per task when reading plain files.
BYTES_PER_TASK = 64 << 20

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


class NoUsableFileError(MissingInput):
    """Raised when a dataset has no non-empty file with a supported extension."""

    def __init__(self, dataset: str):
        extensions = ", ".join(SUPPORTED_EXTENSIONS[dataset])
        super().__init__(
            f"no {dataset} file of a supported kind ({extensions}) has any content"
        )


def is_supported(dataset: str) -> Column:
    """Return whether ``path`` has one of the dataset's extensions (case-insensitive)."""
    return extension("path").isin(*SUPPORTED_EXTENSIONS[dataset])


def get_file_size(files_df: DataFrame) -> Column:
    """Return the file size in bytes, using ``size_bytes`` if present to avoid reading content."""
    size = (
        col("size_bytes")
        if "size_bytes" in files_df.columns
        else octet_length("content")
    )
    return size.cast("bigint")


def require_usable_file(files_df: DataFrame, dataset: str) -> None:
    """Raise unless a supported, non-empty file exists. The scan stops at the first match."""
    if not has_rows(
        files_df.filter(is_supported(dataset) & (get_file_size(files_df) > 0))
    ):
        raise NoUsableFileError(dataset)


class Landing(ABC):
    """Base class for a storage location where the three datasets are delivered."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @abstractmethod
    def files(self, dataset: str) -> DataFrame:
        """Return one row per file with path, content and arrived_at (modified_at for images)."""


class PackedLanding(Landing):
    """Landing zone packed into one Parquet table per dataset, suited to many small files."""

    def files(self, dataset: str) -> DataFrame:
        return read_input_table(self.spark, self.root, PACKED_TABLES[dataset])


class FolderLanding(Landing):
    """Landing zone of plain files, nested at any depth under one folder per dataset.

    Executors list folders and read files through Arrow file systems, loading only the content a
    job needs. Every file has ``size_bytes``. Genomics files larger than ``bytes_per_task`` have a
    ``location`` and a split count (``shares``) instead of content.
    """

    def __init__(
        self, spark: SparkSession, root: str, bytes_per_task: int = BYTES_PER_TASK
    ):
        super().__init__(spark, root)
        self.bytes_per_task = bytes_per_task

    def files(self, dataset: str) -> DataFrame:
        folder = f"{self.root}/{dataset}"
        if not storage.exists(self.spark, folder):
            raise MissingInput(f"{folder} does not exist")
        folder = storage.qualify_path(self.spark, folder)
        listing_df = list_files(self.spark, folder)
        size = col("size_bytes")
        file_count, total_bytes = listing_df.agg(count("*"), total(size)).first()
        # Two partitions per core avoids reshuffling the file contents downstream.
        min_partitions = min(2 * self.spark.sparkContext.defaultParallelism, file_count)
        listing_df = listing_df.repartition(
            max(math.ceil(total_bytes / self.bytes_per_task), min_partitions, 1), "path"
        )

        timestamp = col("modified_at").alias(
            "modified_at" if dataset == "images" else "arrived_at"
        )
        is_large = size > self.bytes_per_task if dataset == "genomics" else lit(False)
        content = _read_file_contents(folder, when(~is_large, col("path")))
        if dataset == "clinical":
            text = make_valid_utf8(content.cast("string"))
            content = regexp_replace(text, _BYTE_ORDER_MARK, "")
        files_df = listing_df.select("path", timestamp, content.alias("content"), size)
        if dataset != "genomics":
            return files_df
        location = when(is_large, concat(lit(f"{folder}/"), "path"))
        num_splits = ceil(size / self.bytes_per_task)
        return files_df.withColumns({"location": location, "shares": num_splits})


def _read_file_contents(folder: str, path: Column) -> Column:
    @arrow_udf("binary")
    def read_files(paths: pa.Array) -> pa.Array:
        file_system, root = storage.resolve_arrow_path(folder)

        def read_file(name: str) -> bytes:
            with file_system.open_input_file(f"{root}/{name}") as file:
                return file.read()

        return pa.array(
            [name and read_file(name) for name in paths.to_pylist()], pa.binary()
        )

    return read_files(path)
