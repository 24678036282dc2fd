"""Access to the tables, JSON documents and job run logs of a layered data lake."""

import json
import logging
import math
import threading
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, to_timestamp_ntz, xxhash64

from histolake.session import run_concurrently, new_scratch_path
from histolake.sources import storage
from histolake.sources.extracts import write_extract
from histolake.sources.tables import (
    SCHEMA_FILE,
    MissingInput,
    is_complete,
    read_complete_table,
    write_table,
)

log = logging.getLogger(__name__)

Fitted = TypeVar("Fitted")

# Spark config key for the root of the lake that queries write to.
QUERY_LAKE_SETTING = "spark.histolake.lake"

RUN_LOGS = "logs"
LAYERS = (
    "raw",
    "cleanse",
    "curated",
    "reports",
    "figures",
    "dashboard",
    "exports",
    RUN_LOGS,
)
STARTED = "STARTED"
SUCCESS = "SUCCESS"
SKIPPED = "SKIPPED"
FAILED = "FAILED"


class RunSummary(dict):
    """Metadata for one job run: job name, start time, status and any metrics the job adds."""

    def skip(self, reason: str) -> "RunSummary":
        """Mark the run as skipped and record the reason."""
        self.update(status=SKIPPED, reason=reason)
        return self

    def audit_columns(self) -> dict[str, Column]:
        """Return the audit columns that link a cleansed row to this run."""
        return {
            "_clean_ts": lit(self["timestamp_utc"]).cast("timestamp_ltz"),
            "_clean_job": lit(self["job"]),
        }


class Lake:
    """Tables and documents are named by their path below the root, such as 'cleanse/clinical'."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fits: dict[tuple, tuple[threading.Lock, dict]] = {}

    @classmethod
    def for_query(cls, spark: SparkSession) -> "Lake":
        """Return the session's configured query lake, or a new one in shared scratch storage."""
        root = spark.conf.get(QUERY_LAKE_SETTING, "") or new_scratch_path(spark, "lake")
        log.info("writing to the lake %s", root)
        return cls(spark, root)

    @contextmanager
    def serving_queries(self) -> Iterator[None]:
        """Temporarily route query outputs (tables, documents and extracts) to this lake."""
        previous_root = self.spark.conf.get(QUERY_LAKE_SETTING, "")
        self.spark.conf.set(QUERY_LAKE_SETTING, self.root)
        try:
            yield
        finally:
            self.spark.conf.set(QUERY_LAKE_SETTING, previous_root)

    def path(self, name: str) -> str:
        """Return the full path of a table or document."""
        return f"{self.root}/{name}"

    def check_writable(self) -> None:
        """Fail fast if the root or any layer is not writable."""
        for folder in (self.root, *map(self.path, LAYERS)):
            storage.check_writable(self.spark, folder)

    def has(self, table: str) -> bool:
        """Return whether the table exists and was fully written."""
        return is_complete(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read a table. A partially written table is treated as missing."""
        return read_complete_table(self.spark, self.path(table))

    def write(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a table, overwriting any existing data."""
        write_table(df, self.path(table), partition_by)

    def write_all(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Compute and write independent tables concurrently."""

        def compute_and_write(table: str) -> None:
            self.write(builders[table](), table)

        run_concurrently(
            self.spark, *(partial(compute_and_write, table) for table in builders)
        )

    def fitted(self, table: str, fit: Callable[..., Fitted], *args: Hashable) -> Fitted:
        """Return ``fit(lake, *args)``, cached across jobs until the table version changes."""
        lock, cache = self._fits.setdefault((fit, args), (threading.Lock(), {}))
        with lock:
            version = storage.modified_at(
                self.spark, self.path(f"{table}/{SCHEMA_FILE}")
            )
            if version not in cache:
                cache.clear()
                cache[version] = fit(self, *args)
            return cache[version]

    def export(self, df: DataFrame, name: str) -> dict[str, int]:
        """Overwrite a CSV extract in 'exports' and return ``{name: record count}``."""
        return {name: write_extract(df, self.path(f"exports/{name}"))}

    def read_document(self, name: str) -> dict | None:
        """Read a JSON document, or return None if it does not exist."""
        if not storage.exists(self.spark, self.path(name)):
            return None
        return json.loads(storage.read_text(self.spark, self.path(name)))

    def write_document(self, name: str, document: dict) -> None:
        """Write a JSON document. NaN and infinity are not valid JSON, so they become null."""
        text = json.dumps(_non_finite_to_none(document), indent=2, ensure_ascii=False)
        storage.write_text(self.spark, self.path(name), text)

    def append_document(self, folder: str, label: str, document: dict) -> None:
        """Append a JSON document to a history folder, naming the file by timestamp and label."""
        self.write_document(
            f"{folder}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}_{label}.json", document
        )

    def history(self, folder: str) -> DataFrame:
        """Read all documents in a history folder as (id, written_at, document) rows."""
        if not storage.exists(self.spark, self.path(folder)):
            raise MissingInput(f"{self.path(folder)} does not exist")
        name = col("_metadata.file_name")
        timestamp_prefix = substring_index(name, "_", 1)
        written_at = to_timestamp_ntz(timestamp_prefix, lit("yyyyMMdd'T'HHmmss.SSSSSS"))
        df = self.spark.read.text(
            self.path(folder), wholetext=True, pathGlobFilter="*.json"
        )
        return df.select(xxhash64(name), written_at, "value").toDF(
            "id", "written_at", "document"
        )

    @contextmanager
    def run(self, job: str) -> Iterator[RunSummary]:
        """Track a job run and write its summary to 'logs', even if the job fails."""
        started_at = datetime.now(UTC)
        summary = RunSummary(
            job=job, timestamp_utc=started_at.isoformat(), status=STARTED
        )
        try:
            yield summary
            if summary["status"] == STARTED:
                summary["status"] = SUCCESS
        except Exception as error:
            summary.update(status=FAILED, error_message=str(error))
            raise
        finally:
            summary["seconds"] = (datetime.now(UTC) - started_at).total_seconds()
            log.info("%s: %s after %.1f s", job, summary["status"], summary["seconds"])
            self.append_document(RUN_LOGS, job, summary)


def _non_finite_to_none(value: object) -> object:
    if isinstance(value, dict):
        return {key: _non_finite_to_none(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_non_finite_to_none(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value
