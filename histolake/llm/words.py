"""Words inside tasks. Most of them repeat, so costly work is done once per distinct word."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from histolake.llm.arrays import (
    chained_hash,
    from_string_array,
    lengths_to_offsets,
    spans,
)
from histolake.llm.tasks import release_memory

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Only so many words are Python objects at a time.
_WORDS_PER_CHUNK = 1 << 12


class Words(NamedTuple):
    """The words of some texts."""

    offsets: np.ndarray
    """Where each text's words begin in ``codes``."""
    codes: np.ndarray
    """Each word as its position in ``distinct``."""
    distinct: pa.StringArray


def split_words(texts: pa.StringArray) -> Words:
    """The matches of ``WORD`` in each text."""
    return coded(pc.ascii_split_whitespace(texts))


def coded(pieces: pa.ListArray) -> Words:
    """Lists of strings, without the empty strings, as ``Words``."""
    flat = pieces.flatten()
    is_filled = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(is_filled).dictionary_encode()
    offsets = lengths_to_offsets(is_filled)[
        lengths_to_offsets(pieces.value_lengths().to_numpy())
    ]
    return Words(
        offsets, encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string())
    )


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word that is the same on every machine."""
    digests = map(
        xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(digests, np.uint64, len(words))


def code_points(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the Unicode code points of the words."""
    _, content = from_string_array(words)
    points = np.frombuffer(content.tobytes().decode().encode("utf-32-le"), "<u4")
    return lengths_to_offsets(pc.utf8_length(words).to_numpy()), points


def character_ngrams(
    words: pa.StringArray, sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the offsets and hashes of the words' n-grams.

    A space on either side marks where a word begins and ends. An empty word has no n-grams.
    """
    offsets, points = code_points(pc.binary_join_element_wise(" ", words, " ", ""))
    lengths = np.diff(offsets)
    lengths[lengths == 2] = 0
    hashes = points.astype(np.uint64)
    for size in range(1, max(sizes) + 1):
        hashes = chained_hash(hashes[: len(points[size - 1 :])], points[size - 1 :])
        if size in sizes:
            counts = np.maximum(lengths - size + 1, 0)
            yield lengths_to_offsets(counts), hashes[spans(offsets[:-1], counts)]


class WordTokenCache:
    """Remembers the token ids of the words that a worker has seen.

    A word that isn't met again within ``patience`` calls is forgotten, which bounds its size.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray], patience: int):
        self._encode, self._patience = encode, patience
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._unused_for = np.zeros(0, np.int16)

    def ids_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The offsets and token ids of the texts that consist of these words."""
        # Probing a table of the few new words with the many known ones is the cheaper way round.
        found = (
            pc.index_in(self._words, value_set=words.distinct).fill_null(-1).to_numpy()
        )
        is_new = np.ones(len(words.distinct), bool)
        is_new[found[found >= 0]] = False
        new = words.distinct.filter(is_new)
        parts = [self._ids.filter(found >= 0)]
        for start in range(0, len(new), _WORDS_PER_CHUNK):
            parts.append(
                self._encode(
                    new[start : start + _WORDS_PER_CHUNK].to_numpy(False).tolist()
                )
            )
        places = np.concatenate([found[found >= 0], np.flatnonzero(is_new)])
        of_distinct = pa.concat_arrays(parts).take(np.argsort(places))

        stays = (found < 0) & (self._unused_for + 1 < self._patience)
        self._words = pa.concat_arrays([words.distinct, self._words.filter(stays)])
        self._ids = pa.concat_arrays([of_distinct, self._ids.filter(stays)])
        self._unused_for = np.pad(self._unused_for[stays] + 1, (len(of_distinct), 0))
        release_memory()
        ids = of_distinct.take(words.codes)
        return (
            ids.offsets.to_numpy()[words.offsets].astype(np.int64),
            ids.values.to_numpy(),
        )
