"""Sets of word shingles, as sorted 64-bit hashes, and their MinHash signatures."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from histolake.functions.columns import ColumnOrName
from histolake.llm.arrays import (
    chained_hash,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    spans,
    to_list_array,
    to_string_array,
)
from histolake.llm.tasks import apply_text_udf, chunk_by_size
from histolake.llm.words import split_words, word_hashes

# A signature keeps this much of each minimum.
SIGNATURE_DTYPE = np.dtype(">u2")
# Parity bits are plain columns, which generated code compares far faster than an array.
PARITY_COLUMNS = tuple(f"parity{number}" for number in range(16))

# So many shingles stay in a processor's cache while all hash functions pass over them.
_SHINGLES_PER_CHUNK = 1 << 16


def shingle_set(text: ColumnOrName, width: int) -> Column:
    """The hashes of a text's distinct runs of ``width`` words, with A to Z in lower case.

    A text of fewer words has one shingle, and a text that is null or without words has none.
    """
    return apply_text_udf(
        lambda texts: to_list_array(*_hash_shingles(texts, width)),
        "array<bigint>",
        text,
    )


def minhash_sketch(text: ColumnOrName, width: int, hashes: int, seed: int) -> Column:
    """A struct of a shingle set's ``size``, 128-bit ``fingerprint`` and binary ``signature``."""
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=hashes, dtype=np.uint32) | 1
    )

    def sketch(texts: pa.Array) -> pa.StructArray:
        offsets, shingles = _hash_shingles(texts, width)
        sets = (
            shingles[start:stop] for start, stop in itertools.pairwise(offsets.tolist())
        )
        signatures = _compute_minhash_signatures(offsets, shingles, multipliers).view(
            np.uint8
        )
        cuts = np.arange(len(texts) + 1) * signatures.shape[1]
        columns = {
            "size": pa.array(np.diff(offsets)),
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "signature": to_string_array(cuts, signatures.ravel()).view(pa.binary()),
        }
        return pa.StructArray.from_arrays(columns.values(), columns)

    return apply_text_udf(
        sketch, "struct<size: bigint, fingerprint: binary, signature: binary>", text
    )


def parity_bits(shingles: ColumnOrName) -> Column:
    """The ``PARITY_COLUMNS``: for 1,024 classes of hashes, whether a set has an odd number.

    Two sets differ in at least as many shingles as they do in these bits.
    """

    def compute(sets: pa.Array) -> pa.Array:
        offsets, hashes = from_list_array(sets)
        words = np.zeros((len(PARITY_COLUMNS), len(sets)), np.int64)
        places = (hashes >> 6) % len(words) * len(sets) + offsets_to_row_indices(
            offsets
        )
        np.bitwise_xor.at(words.ravel(), places, 1 << hashes % 64)
        return pa.StructArray.from_arrays(list(words), PARITY_COLUMNS)

    return arrow_udf(compute, ", ".join(f"{name} bigint" for name in PARITY_COLUMNS))(
        shingles
    )


def _hash_shingles(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # A short text is filled up with blank words to the width of one shingle.
    filled = lengths_to_offsets(np.where(lengths > 0, np.maximum(lengths, width), 0))
    sequence = np.zeros(filled[-1] + width, np.uint64)
    sequence[spans(filled[:-1], lengths)] = word_hashes(words.distinct)[words.codes]
    hashes = sequence[: filled[-1]]
    for later in range(1, width):
        hashes = chained_hash(hashes, sequence[later : later + filled[-1]])

    counts = np.maximum(np.diff(filled) - width + 1, 0)
    offsets = lengths_to_offsets(counts)
    hashes = hashes[spans(filled[:-1], counts)]
    for start, stop in itertools.pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = hashes[1:] != hashes[:-1]
    is_new[offsets[:-1][counts > 0]] = True
    return lengths_to_offsets(is_new)[offsets], hashes[is_new].view(np.int64)


def _compute_minhash_signatures(
    offsets: np.ndarray, shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Shingles are well mixed already, so each odd multiplier gives another random order."""
    signatures = np.zeros((len(offsets) - 1, len(multipliers)), SIGNATURE_DTYPE)
    sizes = np.diff(offsets)
    for part in chunk_by_size(sizes, _SHINGLES_PER_CHUNK):
        rows = part.start + np.flatnonzero(sizes[part])
        values = shingles[offsets[part.start] : offsets[part.stop]].astype(np.uint32)
        starts = offsets[rows] - offsets[part.start]
        minima = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[rows] = np.transpose(minima).astype(SIGNATURE_DTYPE)
    return signatures
