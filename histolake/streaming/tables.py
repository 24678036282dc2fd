"""Streaming sink tables whose write cost scales with batch size rather than table size."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histolake.lake import Lake
from histolake.sources import storage
from histolake.sources.tables import SCHEMA_FILE, MissingInput, read_stored_schema
from histolake.streaming.feeds import Batch

MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamTable:
    """A table with one Parquet partition per batch. Replaying a batch overwrites its partition.

    Without ``merge``, the table is append-only. With it, rows with the same key are combined, so
    each batch acts as an upsert; ``merge`` must preserve the schema and be associative and
    commutative. Every ``fan_in``-th batch then also compacts earlier partitions into its own.
    Compaction is tiered by powers of ``fan_in``, so readers open few partitions and each row is
    rewritten only a few times.

    Reading unmerged partitions directly would give incorrect results, so they are staged under
    'stream_parts', and ``publish`` writes the merged result to the table's own path.
    """

    name: str
    merge: MergeFunction | None = None
    fan_in: int = 8

    def write(self, batch: Batch, df: DataFrame) -> None:
        """Write ``df`` to the batch's partition, compacting earlier partitions when due."""
        if batch.lake.has(self._part(batch.number + 1)):
            # Only the latest batch is ever replayed. Continuing would double-count later batches.
            raise ValueError(
                f"{self.name} is ahead of its stream, whose checkpoint must be lost"
            )
        if partitions_to_compact := self._parts(
            batch.number + 1 - self._span(batch.number), batch.number
        ):
            df = df.unionByName(_read_parts(batch.lake, partitions_to_compact))
        batch.lake.write(self.merge(df) if self.merge else df, self._part(batch.number))

    def read(self, lake: Lake) -> DataFrame:
        """Read the table as of the latest fully written batch."""
        markers = storage.glob_paths(
            lake.spark, lake.path(f"{self._part('*')}/{SCHEMA_FILE}")
        )
        if not markers:
            raise MissingInput(f"no batch has been written to {lake.path(self.name)}")
        latest_batch_id = max(
            int(re.search(r"(\d+)/[^/]+\Z", marker)[1]) for marker in markers
        )
        partitions = self._parts(0, latest_batch_id + 1)
        df = _read_parts(lake, partitions)
        return self.merge(df) if self.merge and len(partitions) > 1 else df

    def publish(self, lake: Lake) -> None:
        """Overwrite the merged Parquet snapshot. No-op if append-only or no batch was written."""
        if self.merge and lake.has(self._part(0)):
            lake.write(self.read(lake), self.name)

    def _part(self, batch_id: int | str) -> str:
        directory = f"stream_parts/{self.name}" if self.merge else self.name
        return f"{directory}/batch={batch_id}"

    def _span(self, batch_id: int) -> int:
        """Return the number of batches a partition covers, up to and including ``batch_id``."""
        span = 1
        while self.merge and (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _parts(self, start: int, stop: int) -> list[str]:
        """Return the fewest partitions that cover the batch IDs in ``[start, stop)``."""
        partitions = []
        while stop > start:
            partitions.append(self._part(stop - 1))
            stop -= self._span(stop - 1)
        return partitions


def make_sum_merge(*key_columns: str) -> MergeFunction:
    """Return a merge function that groups by ``key_columns`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in df.columns if name not in key_columns
        )
        return df.groupBy(*key_columns).agg(*sums)

    return merge


def _read_parts(lake: Lake, partitions: Sequence[str]) -> DataFrame:
    schema = read_stored_schema(lake.spark, lake.path(partitions[0]))
    return lake.spark.read.schema(schema).parquet(*map(lake.path, partitions))
