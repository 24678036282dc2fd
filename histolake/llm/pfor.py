"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Each block stores its values as deltas from the block minimum, bit-packed at the width needed for
a chosen percentile. Values that need more bits are patched from an exception list::

    minimum          uint32, little-endian
    width            uint8, bits per value
    exceptions       uint8, number of values that exceed the width
    excess size      uint8, bytes per exception
    low bits         ``width`` bit planes of 16 bytes, least significant plane and bit first
    positions        one byte per exception
    excess           each exception's remaining high bits, little-endian
"""

import math

import numpy as np

from histolake.llm.arrays import lengths_to_offsets, spans

BLOCK_SIZE = 128
PERCENTILE = 90.0

_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("excess", "u1")]
)


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block offsets and encoded bytes. The last block is padded with the last value."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = np.concatenate([values, padding]).astype(np.uint32).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    headers["width"] = _bit_length(np.partition(deltas, rank, axis=1)[:, rank])
    excess = deltas >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(excess, axis=1)
    headers["excess"] = (_bit_length(excess.max(axis=1)) + 7) // 8

    planes = np.zeros(
        (len(blocks), headers["width"].max(initial=0), _BIT_PLANE_BYTES), np.uint8
    )
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            deltas & (1 << bit) != 0, axis=1, bitorder="little"
        )
    block_ids, positions = np.nonzero(excess)
    excess_bytes = (
        excess[block_ids, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    sections = (
        headers.view(np.uint8),
        planes[_prefix_mask(headers["width"], planes.shape[1])].ravel(),
        positions,
        excess_bytes[_prefix_mask(headers["excess"][block_ids], 4)],
    )
    offsets = lengths_to_offsets(sum(_section_sizes(headers)))
    buffer = np.empty(offsets[-1], np.uint8)
    for indices, section in zip(_section_positions(headers, offsets[:-1]), sections):
        buffer[indices] = section
    return offsets, buffer


def decode(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets, returning 128 values per block."""
    headers = (
        buffer[offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    _, low_bits, positions, high_bits = (
        buffer[indices] for indices in _section_positions(headers, offsets)
    )
    planes = np.zeros(
        (len(offsets), headers["width"].max(initial=0), _BIT_PLANE_BYTES), np.uint8
    )
    planes[_prefix_mask(headers["width"], planes.shape[1])] = low_bits.reshape(
        -1, _BIT_PLANE_BYTES
    )
    deltas = np.zeros((len(offsets), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(planes.shape[1])):
        deltas <<= 1
        deltas |= np.unpackbits(planes[:, bit], axis=1, bitorder="little")

    block_ids = np.repeat(np.arange(len(offsets)), headers["exceptions"])
    excess = np.zeros((len(block_ids), 4), np.uint8)
    excess[_prefix_mask(headers["excess"][block_ids], 4)] = high_bits
    deltas[block_ids, positions] |= (
        excess.ravel().view("<u4") << headers["width"][block_ids]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _prefix_mask(counts: np.ndarray, num_columns: int) -> np.ndarray:
    """Return a mask selecting the first ``counts[i]`` columns of each row ``i``."""
    return np.arange(num_columns) < counts[:, None]


def _section_sizes(headers: np.ndarray) -> list[np.ndarray]:
    width = headers["width"].astype(np.int64)
    num_exceptions = headers["exceptions"].astype(np.int64)
    header_sizes = np.full(len(headers), _HEADER_DTYPE.itemsize)
    return [
        header_sizes,
        width * _BIT_PLANE_BYTES,
        num_exceptions,
        num_exceptions * headers["excess"],
    ]


def _section_positions(headers: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the byte indices of all blocks' headers, low bits, exception positions and excess."""
    indices = []
    for sizes in _section_sizes(headers):
        indices.append(spans(offsets, sizes))
        offsets = offsets + sizes
    return indices
