"""Micro-batch processing of an append-only Parquet source."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first

from histolake.lake import Lake, RunSummary
from histolake.session import is_local
from histolake.sources import storage
from histolake.sources.tables import read_table

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """A streaming micro-batch and its target lake."""

    lake: Lake
    number: int
    rows: DataFrame


@dataclass(frozen=True)
class Feed:
    """A streaming Parquet source (a directory or a single file) and its trigger settings."""

    path: str
    files_per_batch: int = 10_000
    interval: str | None = None
    """Trigger interval, such as '5 minutes'. If unset, process the available files and stop."""
    publish_every: int = 1
    """Number of batches between refreshes of the published table when ``interval`` is set."""

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the source files as a streaming DataFrame."""
        reader = spark.readStream.schema(read_table(spark, self.path).schema)
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default, Spark ignores files over a week older than the latest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if not storage.is_file(spark, self.path):
            return reader.parquet(self.path)
        # The file source requires a directory or a glob pattern.
        directory, file_name = storage.qualify_path(spark, self.path).rsplit("/", 1)
        return reader.parquet(f"{directory}/{{{file_name}}}")

    def run(
        self,
        lake: Lake,
        job_name: str,
        stream_df: DataFrame,
        write_batch: Callable[[Batch], None],
        publish: Callable[[Lake], None] = lambda lake: None,
        once_per: Sequence[str] = (),
    ) -> RunSummary:
        """Resume from the checkpoint and pass each batch's new or updated rows to ``write_batch``.

        If ``once_per`` is given, deduplicate on those columns and keep the first row, however late
        a duplicate arrives. The deduplication state has one entry per key, so it uses RocksDB.
        ``publish`` is called when the stream stops, and periodically if ``interval`` is set.
        """
        if once_per:
            stream_df = _deduplicate_stream(stream_df, once_per)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(
                Batch(Lake(batch_df.sparkSession, lake.root), batch_id, batch_df)
            )
            if self.interval and (batch_id + 1) % self.publish_every == 0:
                publish(lake)

        with lake.run(job_name) as summary:
            trigger = (
                {"processingTime": self.interval}
                if self.interval
                else {"availableNow": True}
            )
            writer = (
                stream_df.writeStream.outputMode("update")
                .option("checkpointLocation", lake.path(f"checkpoints/{job_name}"))
                .trigger(**trigger)
                .foreachBatch(process_batch)
            )
            with _stream_start_lock, _configure_state_store(
                lake.spark, on_disk=bool(once_per)
            ):
                query = writer.start()
            try:
                query.awaitTermination()
            finally:
                query.stop()
            publish(lake)
            return summary


@contextmanager
def _configure_state_store(spark: SparkSession, on_disk: bool) -> Iterator[None]:
    """Temporarily apply state store settings. A streaming query copies them when it starts."""
    original_conf = spark.conf.getAll
    settings = {}
    if on_disk:
        settings = {
            key: original_conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONFIG.items()
        }
    if is_local(spark):
        # Streaming shuffle partitions are not coalesced, and 200 state stores is excessive locally.
        cores = spark.sparkContext.defaultParallelism
        settings[_SHUFFLE_PARTITIONS_KEY] = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), cores
        )
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in settings:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def _deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    A streaming ``dropDuplicates`` shuffles every duplicate to the partition for its key. Using an
    aggregation instead combines duplicates before the shuffle.
    """
    first_values = [
        first(name).alias(name) for name in df.columns if name not in key_columns
    ]
    # In a streaming query, current_timestamp() is the batch timestamp, which is stable on replay.
    grouped = df.withColumn("_batch_time", current_timestamp()).groupBy(*key_columns)
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        grouped.agg(*first_values, is_new.alias("_is_new"))
        .filter("_is_new")
        .select(*df.columns)
    )
