"""Utilities for passing size-bounded batches and models to numpy code in Spark tasks."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from histolake.functions.columns import ColumnOrName, as_column

Batches = Iterator[pa.RecordBatch]
Shared = TypeVar("Shared")

# Target chunk size in bytes. A chunk may exceed it by at most one text.
CHUNK_BYTES = 4 << 20
# Per-row overhead added to the text size, so chunks of empty texts are also bounded.
ROW_BYTES = 64

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Buffers of this size get reused; the 64 MB default fragments memory in both the JVM and Python.
BATCH_BYTES = 3 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and nulls with an empty string."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def id_and_text(id_column: ColumnOrName, text_column: ColumnOrName) -> list[Column]:
    """Return the doc_id and text columns. Selecting only these avoids column name collisions."""
    doc_id = as_column(id_column).cast("bigint")
    return [doc_id.alias("doc_id"), text_or_empty(text_column).alias("text")]


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``target_size`` by at most one row."""
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_size)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Batches:
    """Rebatch rows so each batch's ``text`` column holds about ``target_bytes`` bytes."""

    def assign_chunk_ids() -> Batches:
        offset = 0
        for batch in batches:
            sizes = _sizes(batch["text"])
            yield batch.append_column(
                "portion", (offset + np.cumsum(sizes) - sizes) // target_bytes
            )
            offset += sizes.sum()

    for _, parts in runs(assign_chunk_ids(), "portion"):
        yield pa.concat_batches(list(parts)).drop_columns("portion")


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[Any, Batches]]:
    """Group consecutive rows by the numeric ``key`` column, yielding (value, batches) pairs."""

    def split_on_key_change() -> Iterator[tuple[Any, pa.RecordBatch]]:
        for batch in filter(len, batches):
            values = batch[key].to_numpy(zero_copy_only=False)
            boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
            for start, stop in itertools.pairwise(
                [0, *boundaries.tolist(), len(batch)]
            ):
                yield values[start], batch[start:stop]

    for value, group in itertools.groupby(split_on_key_change(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int = 4_096
) -> Batches:
    """Rebatch to about ``target_rows`` rows, keeping consecutive rows with equal keys together."""
    buffer, row_count = [], 0
    for _, group in runs(batches, key):
        for part in group:
            buffer.append(part)
            row_count += len(part)
        if row_count >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnOrName
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF, treating nulls as empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_by_size(_sizes(texts), CHUNK_BYTES):
                yield func(texts[chunk].cast(pa.string()))
                release_memory()

    configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)(text_or_empty(text))


def worker_singleton(
    spark: SparkSession, factory: Callable[[], Shared]
) -> Callable[[], Shared]:
    """Broadcast ``factory`` and return a getter that lazily builds one instance per Python worker.

    The instance is reused across tasks, so it may hold caches, but results must not depend on
    them. The caller is responsible for bounding the size of everything ``factory`` captures.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_instance() -> Shared:
        cache = broadcast.value
        if "result" not in cache:
            cache["result"] = cloudpickle.loads(cache["build"])()
        return cache["result"]

    return get_instance


def release_memory() -> None:
    """Release unused memory to the OS, since Arrow and numpy can't reuse what the other frees."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
