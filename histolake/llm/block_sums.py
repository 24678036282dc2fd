"""Aggregate counts by key across all blocks of a corpus and return the global sums to each block.

Shuffling one row per key would move several times the corpus size. Instead, each block sorts its
keys (hashes), range-partitions them and sends one compressed request per shard. Responses preserve
the request order, so they can omit the keys. Each key is sent once per block regardless of its
frequency, so the most frequent word causes no more skew than any other word found in every block.

With very many shards, each message would hold only a few keys, so requests go through a tree of
relays. Each relay partially aggregates one key range over a subset of blocks, then sends requests
to the next level as if it were a block itself.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from histolake.llm.tasks import release_memory
from histolake.operators.frames import stored

MESSAGE_SCHEMA = "block bigint, shard bigint, payload binary"
_RESPONSE_SCHEMA = f"{MESSAGE_SCHEMA}, n_owned bigint"


class Routing(NamedTuple):
    """The number of routing levels between blocks and shards, and the fan-out at each level."""

    levels: int
    fan_out: int

    @classmethod
    def to(cls, num_shards: int, max_fan_out: int) -> "Routing":
        """Return the routing with the fewest levels that reaches at least ``num_shards`` shards."""
        levels = max(math.ceil(math.log(num_shards, max_fan_out)), 1)
        return cls(levels, math.ceil(num_shards ** (1 / levels)))


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length columns of unsigned integers. Smaller values use fewer bits."""
    widths = [(int(column.max(initial=1)).bit_length() + 7) // 8 for column in columns]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        raw_bytes = column.astype("<u8").view(np.uint8)
        # Bytes of equal significance are similar, so compress each byte plane as its own block.
        for byte_index in range(width):
            parts.append(compressor.compress(raw_bytes[byte_index::8].tobytes()))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack_columns(payload: bytes) -> np.ndarray:
    """Decompress a ``pack_columns`` payload into a matrix with one row per packed column."""
    widths = payload[1 : 1 + payload[0]]
    raw_bytes = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(payload[1 + len(widths) :])
    )
    planes = iter(np.frombuffer(raw_bytes, np.uint8).reshape(sum(widths), -1))
    columns = np.zeros((len(widths), len(raw_bytes) // sum(widths)), "<u8")
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            column.view(np.uint8)[byte_index::8] = next(planes)
    return columns


def make_requests(
    block_id: int,
    keys: np.ndarray,
    counts: Sequence[np.ndarray],
    key_bits: int,
    num_shards: int,
) -> pa.Table:
    """Range-partition a block's keys (``key_bits``-bit hashes) and counts into shard requests."""
    order = np.argsort(keys).astype(np.int32)
    # Halve the keys so that the range width fits in 64 bits even with a single shard.
    range_width = 2 ** (key_bits - 1) // num_shards + 1
    shard_ids = (keys[order] // np.uint64(2) // np.uint64(range_width)).astype(np.int32)
    boundaries = np.flatnonzero(shard_ids[1:] != shard_ids[:-1]) + 1
    payloads = [
        pack_columns(
            [
                np.diff(keys[indices], prepend=np.uint64(0)),
                *(column[indices] for column in counts),
            ]
        )
        for indices in filter(len, np.split(order, boundaries))
    ]
    return _build_message_table(
        np.full(len(payloads), block_id),
        np.append(shard_ids[:1], shard_ids[boundaries]),
        payloads,
    )


def process_requests(
    requests_df: DataFrame,
    min_count: int,
    key_bits: int,
    routing: Routing,
    level: int = 1,
) -> DataFrame:
    """Aggregate the requests sent to ``fan_out`` shards and return one response per request.

    A key whose first sum is below ``min_count`` gets all zeros. Every other key is owned by exactly
    one block, and ``n_owned`` counts the keys in a response that its block owns.
    """

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        _, sums, request_indices = _sum_by_key(requests)
        meets_min_count = sums[0] >= min_count
        sums[:, ~meets_min_count] = 0
        return _build_responses(requests, request_indices, sums, meets_min_count)

    if level == routing.levels:
        return requests_df.groupBy("shard").applyInArrow(
            aggregate_shard, _RESPONSE_SCHEMA
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, sums, _ = _sum_by_key(requests)
        num_shards = routing.fan_out ** (level + 1)
        return make_requests(
            requests["relay"][0].as_py(), keys, sums, key_bits, num_shards
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        keys, sums, request_indices = _sum_by_key(requests)
        retained_indices, is_owned, totals = read_responses(keys, responses, len(sums))
        sums = np.zeros_like(sums)
        is_relay_owned = np.zeros(len(keys), bool)
        sums[:, retained_indices], is_relay_owned[retained_indices] = totals, is_owned
        return _build_responses(requests, request_indices, sums, is_relay_owned)

    relays_per_range = routing.fan_out ** (routing.levels - level)
    relay_id = col("shard") * relays_per_range + pmod(
        xxhash64("block"), lit(relays_per_range)
    )
    by_relay = stored(requests_df.withColumn("relay", relay_id)).groupBy("relay")
    forwarded_df = by_relay.applyInArrow(forward_requests, MESSAGE_SCHEMA)
    responses_df = stored(
        process_requests(forwarded_df, min_count, key_bits, routing, level + 1)
    )
    return by_relay.cogroup(responses_df.groupBy("block")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def read_responses(
    keys: np.ndarray, responses: pa.Table, num_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a block's responses into the indices, ownership mask and sums of its retained keys."""
    order = np.argsort(keys).astype(np.int32)
    start = 0
    indices = [order[:0]]
    parts = [np.zeros((num_columns, 0), np.int64)]
    for payload in responses.sort_by("shard")["payload"]:
        part = unpack_columns(payload.as_py()).view(np.int64)
        nonzero_indices = np.flatnonzero(part[0])
        indices.append(order[start + nonzero_indices])
        parts.append(part[:, nonzero_indices])
        start += part.shape[1]
    if start != len(keys):
        raise RuntimeError(f"{start} of a block's {len(keys)} keys were answered")
    indices = np.concatenate(indices)
    sums = np.hstack(parts)
    del parts
    index_order = np.argsort(indices)
    for column in sums:
        column[:] = column[index_order]
    is_owned = sums[0] % 2 == 1
    sums[0] //= 2
    return indices[index_order], is_owned, sums


def _sum_by_key(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into those keys."""
    keys = [
        unpack_columns(payload.as_py())[0].cumsum() for payload in requests["payload"]
    ]
    end_offsets = np.cumsum(list(map(len, keys)))
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    inverse_indices = np.zeros(len(keys), np.int32)
    keys.sort()
    is_new_key = np.append(True, keys[1:] != keys[:-1])
    inverse_indices[order] = np.cumsum(is_new_key, dtype=np.int32) - 1
    del order
    keys = keys[is_new_key]
    request_indices = np.split(inverse_indices, end_offsets[:-1])
    sums = np.zeros(
        (len(unpack_columns(requests["payload"][0].as_py())) - 1, len(keys)), np.uint64
    )
    for payload, indices in zip(requests["payload"], request_indices):
        for total, counts in zip(sums, unpack_columns(payload.as_py())[1:]):
            np.add.at(total, indices, counts)
    return keys, sums, request_indices


def _build_responses(
    requests: pa.Table,
    request_indices: Sequence[np.ndarray],
    sums: np.ndarray,
    needs_owner: np.ndarray,
) -> pa.Table:
    """Build one response per request with the sums for its keys.

    Each key in ``needs_owner`` is assigned to the lowest block id that requested it. Ownership is
    flagged in the least significant bit of the first sum.
    """
    block_ids = requests["block"].to_numpy()
    shard_ids = requests["shard"].to_numpy()
    order = np.argsort(block_ids)
    payloads = []
    owned_counts = []
    for indices in (request_indices[i] for i in order):
        response = sums[:, indices]
        is_owned = needs_owner[indices]
        response[0] = 2 * response[0] + is_owned
        needs_owner[indices] = False
        payloads.append(pack_columns(response))
        owned_counts.append(np.count_nonzero(is_owned))
    release_memory()
    responses = _build_message_table(block_ids[order], shard_ids[order], payloads)
    return responses.append_column("n_owned", pa.array(owned_counts, pa.int64()))


def _build_message_table(
    block_ids: np.ndarray, shard_ids: np.ndarray, payloads: Sequence[bytes]
) -> pa.Table:
    columns = [
        block_ids.astype(np.int64),
        shard_ids.astype(np.int64),
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, ["block", "shard", "payload"])
