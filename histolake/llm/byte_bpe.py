"""Byte-level BPE encoding and decoding of Spark columns, using a merge-rank file."""

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from histolake.functions.columns import ColumnOrName, as_column
from histolake.llm.arrays import (
    from_string_array,
    lengths_to_offsets,
    to_list_array,
    to_string_array,
)
from histolake.llm.tasks import apply_text_udf, worker_singleton, chunk_by_size
from histolake.llm.transducer import BpeTransducer, stream_text
from histolake.llm.words import WordTokenCache, Words

# Pre-tokenisation regex of the public 50k byte-level vocabularies. Matches are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Number of tokens per incremental decoding step.
TOKENS_PER_STEP = 1_024

_CACHE_TTL_CHUNKS = 3
_IDS_PER_CHUNK = 1 << 16
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class ByteBpe:
    """BPE column expressions for one vocabulary. They need no shuffle and affect no other columns.

    ``ranks_path`` points to a file with one line per token: its base64-encoded bytes and its rank,
    which is also its id. There are no special tokens; their strings are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        ranks = read_ranks(ranks_path)
        self._codec = worker_singleton(spark, lambda: _Codec(ranks, pattern))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode each text as token ids, without truncation. Null or empty text yields no ids."""
        get_codec = self._codec
        return apply_text_udf(
            lambda texts: get_codec().encode(texts), "array<int>", text
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode each array of token ids to text. A null array yields an empty string.

        Null ids, unknown ids and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        get_codec = self._codec

        def decode(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return arrow_udf(decode, "string")(as_column(ids).cast("array<bigint>"))

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode each text in one pass, returning a struct of ``ids`` and ``decoded``."""
        get_codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_codec().decode(ids)], ["ids", "decoded"]
            )

        return apply_text_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: string>", text
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file, which must contain all 256 single-byte tokens."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


class _Codec:
    """Per-worker state reused across batches: vocabulary, cached transducer arcs and word cache."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._cuts_at_spaces = pattern == SPLIT_PATTERN
        encode = partial(
            _encode_words, regex.compile(pattern).findall, BpeTransducer(ranks)
        )
        self._codebook = WordTokenCache(encode, _CACHE_TTL_CHUNKS)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        unknown_token = "\N{REPLACEMENT CHARACTER}".encode()
        self._tokens = pa.array(
            [
                tokens_by_rank.get(rank, unknown_token)
                for rank in range(max(tokens_by_rank) + 2)
            ]
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        return to_list_array(*self._codebook.ids_of(self._words(texts)))

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        chunks = chunk_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_CHUNK
        )
        return pa.concat_arrays(
            [pa.array(self._texts(id_lists[chunk]), pa.string()) for chunk in chunks]
        )

    def _words(self, texts: pa.StringArray) -> Words:
        """Split the texts at boundaries that no pattern match can span."""
        offsets, raw_bytes = from_string_array(texts)
        is_boundary = np.zeros(len(raw_bytes) + 1, bool)
        if self._cuts_at_spaces:
            # A space followed by a non-whitespace character always starts a new match.
            is_boundary[:-2] = (raw_bytes[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[
                raw_bytes[1:]
            ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_string_array(boundaries, raw_bytes).dictionary_encode()
        return Words(
            np.searchsorted(boundaries, offsets),
            words.indices.to_numpy(),
            words.dictionary,
        )

    def _texts(self, id_lists: pa.ListArray) -> Iterator[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        token_offsets, raw_bytes = from_string_array(self._tokens.take(lookup_ids))
        for row_start, row_end in pairwise(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ):
            byte_ranges = pairwise(
                [
                    *token_offsets[row_start:row_end:TOKENS_PER_STEP],
                    token_offsets[row_end],
                ]
            )
            yield "".join(
                stream_text(
                    raw_bytes[start:stop].tobytes() for start, stop in byte_ranges
                )
            )


def _encode_words(
    split: Callable[[str], list[str]], transducer: BpeTransducer, words: list[str]
) -> pa.ListArray:
    ids, offsets = array("i"), array("i", [0])
    for word in words:
        for piece in split(word):
            ids.extend(transducer.encode(piece.encode()))
        offsets.append(len(ids))
    return to_list_array(np.asarray(offsets), np.asarray(ids))
