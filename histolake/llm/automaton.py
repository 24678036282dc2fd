"""An executor-side weighted backoff automaton over the n-grams of one token stream."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from histolake.llm.arrays import chained_hash, lengths_to_offsets

# End-of-text token id. The next text starts in the state reached after this token.
END = 0
ROOT = 0

_TOKENS_PER_LANE = 128
_PACKED_BITS = 63
# Process long arrays in chunks of this size to limit the memory used by intermediate results.
_CHUNK_SIZE = 1 << 15


class Ngrams(NamedTuple):
    """The distinct n-grams of one length, sorted by context and then by word."""

    contexts: np.ndarray
    """Index of each n-gram's prefix (all but the last word) among the (n-1)-grams."""
    words: np.ndarray
    suffixes: np.ndarray
    """Index of each n-gram's suffix (all but the first word) among the (n-1)-grams."""
    counts: np.ndarray
    """Number of occurrences of each n-gram that end at a counted token."""


def build_ngram_levels(
    tokens: np.ndarray, is_counted: np.ndarray, max_order: int
) -> list[Ngrams]:
    """Build n-grams of orders 1 to ``max_order``. Contexts stop at the END preceding each text."""
    vocab_size = int(tokens.max()) + 1
    zeros = np.zeros(vocab_size, np.int32)
    words = np.arange(vocab_size, dtype=np.int32)
    levels = [
        Ngrams(zeros, words, zeros, _count_occurrences(tokens[is_counted], vocab_size))
    ]
    stream = np.insert(tokens, 0, END)
    count_mask = np.insert(is_counted, 0, False)
    # Track the id of the n-gram ending at each position, and the positions where a longer one ends.
    ngram_ids = stream
    positions = np.arange(1, len(stream), dtype=np.int32)
    while len(levels) < max_order:
        sorted_positions, is_new = _sort_by_ngram(positions, ngram_ids, stream)
        first = sorted_positions[is_new]
        sorted_ids = np.cumsum(is_new, dtype=np.int32) - 1
        counts = _count_occurrences(
            sorted_ids[count_mask[sorted_positions]], len(first)
        )
        levels.append(
            Ngrams(ngram_ids[first - 1], stream[first], ngram_ids[first], counts)
        )
        ngram_ids = np.full(len(stream), -1, np.int32)
        ngram_ids[sorted_positions] = sorted_ids
        positions = positions[stream[positions] != END] + 1
        del sorted_positions, first, sorted_ids
    return levels


def ngram_hashes(levels: Sequence[Ngrams], word_hashes: np.ndarray) -> np.ndarray:
    """Hash the last level's n-grams. The hashes are consistent across token streams."""
    hashes = word_hashes
    for level in levels[1:]:
        prev = hashes
        hashes = np.empty(len(level.words), np.uint64)
        for chunk in _chunk_slices(len(hashes)):
            hashes[chunk] = chained_hash(
                prev[level.contexts[chunk]], word_hashes[level.words[chunk]]
            )
    return hashes


def _sort_by_ngram(
    positions: np.ndarray, ngram_ids: np.ndarray, stream: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions sorted by (context, word) and a mask marking the start of each group."""
    keys = ngram_ids[positions - 1].astype(np.int64)
    keys *= int(stream.max()) + 1
    keys += stream[positions]
    position_bits = len(stream).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits <= _PACKED_BITS:
        # Sorting keys with the position packed into them is several times faster than argsort.
        keys <<= position_bits
        keys |= positions
        keys.sort()
        sorted_positions = keys.astype(np.int32) & (1 << position_bits) - 1
        keys >>= position_bits
    else:
        sorted_positions = positions[np.argsort(keys)]
        keys.sort()
    return sorted_positions, np.append(True, keys[1:] != keys[:-1])[: len(keys)]


def _chunk_slices(size: int) -> list[slice]:
    return [slice(start, start + _CHUNK_SIZE) for start in range(0, size, _CHUNK_SIZE)]


def _count_occurrences(ids: np.ndarray, size: int) -> np.ndarray:
    counts = np.zeros(size, np.int32)
    np.add.at(counts, ids, np.int32(1))
    return counts


class NgramCounts(NamedTuple):
    """Counts over the full training corpus for the retained n-grams of one length."""

    kept: np.ndarray
    """Indices of the retained n-grams, ascending. The other fields align with this array."""
    occurrences: np.ndarray
    followers: np.ndarray | None = None
    """Number of distinct words that extend each n-gram to a retained (n+1)-gram."""
    followed: np.ndarray | None = None
    """Total occurrences of those (n+1)-grams for each n-gram."""


class BackoffAutomaton:
    """An n-gram model with contexts as states, next words as arcs and failure arcs for backoff.

    Weights are log10 probabilities smoothed with interpolated absolute discounting. The root has an
    arc for every word, so backoff always terminates.
    """

    def __init__(
        self,
        levels: Sequence[Ngrams],
        counts: Sequence[NgramCounts],
        unigram_probs: np.ndarray,
        discount: float,
    ):
        self.order = len(levels)
        self._vocabulary = len(unigram_probs)
        # An n-gram shorter than the model order has state id ``offsets[length] + index``.
        offsets = np.cumsum([ROOT, 1, *(len(level.words) for level in levels[:-1])])
        self.start = offsets[1] + END
        self._root_weights = np.log10(unigram_probs)
        self._failures = np.zeros(offsets[-1], np.int32)
        self._penalties = np.zeros(offsets[-1])
        arc_offsets = lengths_to_offsets(
            np.array([len(stats.kept) for stats in counts[1:]])
        )
        self._labels = np.full(arc_offsets[-1] + 1, np.iinfo(np.int64).max)
        self._targets = np.zeros(arc_offsets[-1], np.int32)
        self._weights = np.zeros(arc_offsets[-1])
        for length, (level, stats) in enumerate(zip(levels[1:], counts[1:]), start=1):
            states = slice(offsets[length], offsets[length + 1])
            context = counts[length - 1]
            self._failures[states] = offsets[length - 1] + levels[length - 1].suffixes
            # An n-gram's count can exceed its context's count only after a hash collision.
            totals = np.ones(len(levels[length - 1].words))
            totals[context.kept] = np.maximum(context.occurrences, context.followed)
            direct_mass = (context.followed - discount * context.followers) / totals[
                context.kept
            ]
            self._penalties[states][context.kept] = np.log10(1 - direct_mass)

            sources = offsets[length] + level.contexts[stats.kept]
            words = level.words[stats.kept]
            direct = (stats.occurrences - discount) / totals[level.contexts[stats.kept]]
            # These states have no arcs yet, so step() returns only the backoff log probability.
            arcs = slice(arc_offsets[length - 1], arc_offsets[length])
            for chunk in _chunk_slices(len(words)):
                targets, backoff = self.step(sources[chunk], words[chunk])
                self._targets[arcs][chunk] = targets
                self._weights[arcs][chunk] = np.log10(
                    np.minimum(direct[chunk] + 10**backoff, 1)
                )
            if length + 1 < self.order:
                self._targets[arcs] = offsets[length + 1] + stats.kept
            self._labels[arcs] = sources * self._vocabulary + words

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state and return the next states and accumulated weights."""
        states, backoff_weights = states.copy(), np.zeros(len(states))
        next_states = 1 + words.astype(np.int64)
        arc_weights = self._root_weights[words]
        pending = np.flatnonzero(states != ROOT)
        while len(pending):
            labels = states[pending] * self._vocabulary + words[pending]
            # Sorting the labels greatly reduces cache misses in the binary search.
            order = np.argsort(labels)
            pending, labels = pending[order], labels[order]
            arcs = np.searchsorted(self._labels, labels)
            has_arc = self._labels[arcs] == labels
            matched = pending[has_arc]
            pending = pending[~has_arc]
            arcs = arcs[has_arc]
            next_states[matched], arc_weights[matched] = (
                self._targets[arcs],
                self._weights[arcs],
            )
            backoff_weights[pending] += self._penalties[states[pending]]
            states[pending] = self._failures[states[pending]]
            pending = pending[states[pending] != ROOT]
        return next_states, backoff_weights + arc_weights

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given the preceding tokens.

        The stream is split into vectorised lanes. A state depends on at most ``order - 1`` tokens,
        so each lane first consumes that many preceding tokens to reach the correct initial state.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _TOKENS_PER_LANE), constant_values=END
        )
        starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(starts), ROOT)
        weights = np.empty((overlap + _TOKENS_PER_LANE, len(starts)))
        for offset, row in enumerate(weights):
            states, row[:] = self.step(states, padded[starts + offset])
        return weights[overlap:].T.ravel()[: len(tokens)]
