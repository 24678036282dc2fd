"""State machines for byte-level BPE: encoding bytes to token ids and decoding tokens to text.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. The merges therefore define a nondeterministic transducer that proposes token
boundaries and validates each token against the previous one. ``BpeTransducer`` determinises it
lazily by subset construction, building only the arcs that the input traverses.
"""

import itertools
import marshal
from array import array
from collections.abc import Iterable, Mapping, Sequence

# Maximum number of cached arcs. At this limit the cache is cleared and rebuilt on demand.
MAX_ARCS = 500_000

# A candidate tokenisation of the pending bytes: complete token ids, then the next token's prefix.
_Hypothesis = tuple[tuple[int, ...], bytes]
_START_STATE: tuple[_Hypothesis, ...] = (((), b""),)
_NO_MERGE = float("inf")
_STATE_BITS = 32
_STATE_MASK = (1 << _STATE_BITS) - 1


class BpeTransducer:
    """BPE encoder that follows one arc per byte and emits each token as soon as it is unambiguous.

    A state is the set of active hypotheses, and a token is emitted once they all start with it.
    Hypotheses are pruned within the maximum token length, which bounds the lookahead.
    """

    def __init__(self, ranks: Mapping[bytes, int], most_arcs: int = MAX_ARCS):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        self._most_arcs = most_arcs
        self._arcs: dict[int, int] = {}
        self._emitted = array("i")
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode a piece into token ids. A piece in the vocabulary maps directly to its id."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, pending_ids = self.run(piece)
        ids += pending_ids
        return ids

    def run(self, piece: bytes) -> tuple[list[int], Sequence[int]]:
        """Return the committed token ids and the pending ids to append if the input ends here."""
        arcs = self._arcs
        emitted = self._emitted
        state = 0
        ids = []
        for byte in piece:
            arc = arcs.get(state + byte) or self._add_arc(state, byte)
            state = arc & _STATE_MASK
            if arc > _STATE_MASK:
                start = arc >> _STATE_BITS
                ids += emitted[start : start + emitted[start - 1]]
        start = self._endings[state >> 8]
        return ids, emitted[start : start + emitted[start - 1]]

    def _add_arc(self, state: int, byte: int) -> int:
        """Build and cache an arc, packed into a single integer.

        The low bits hold the target state and the high bits hold the output offset, if any.
        """
        current = marshal.loads(self._guesses[state >> 8])
        if len(self._arcs) >= self._most_arcs:
            self._forget()
            state = self._state_of(current)
        extended = [(ids, prefix + bytes([byte])) for ids, prefix in current]
        completed_ids = next(
            (*ids, self._ranks[token])
            for ids, token in extended
            if token in self._ranks and self._is_stable((*ids[-1:], self._ranks[token]))
        )
        hypotheses = [hyp for hyp in extended if hyp[1] in self._prefixes] + [
            (completed_ids, b"")
        ]
        n_common = 0
        for candidate_ids in zip(*(ids for ids, _ in hypotheses)):
            if len(set(candidate_ids)) > 1:
                break
            n_common += 1
        next_hypotheses = tuple((ids[n_common:], prefix) for ids, prefix in hypotheses)
        output_offset = self._remember(completed_ids[:n_common]) if n_common else 0
        arc = self._arcs[state + byte] = output_offset << _STATE_BITS | self._state_of(
            next_hypotheses
        )
        return arc

    def _state_of(self, hypotheses: tuple[_Hypothesis, ...]) -> int:
        """Get or create a state id. Ids are multiples of 256, so ``state + byte`` is an arc key."""
        # Serialise hypotheses to save memory. Marshal version 2 encodes equal values identically.
        packed = marshal.dumps(hypotheses, 2)
        if packed not in self._states:
            self._states[packed] = len(self._guesses) << 8
            self._guesses.append(packed)
            self._endings.append(self._remember(hypotheses[-1][0]))
        return self._states[packed]

    def _remember(self, ids: tuple[int, ...]) -> int:
        """Append length-prefixed ids to the output buffer and return the offset of the first id."""
        self._emitted.extend((len(ids), *ids))
        return len(self._emitted) - len(ids)

    def _is_stable(self, ids: tuple[int, ...]) -> bool:
        """Check whether applying BPE merges to the bytes of one or two tokens reproduces them."""
        key = ids[0] << 32 | ids[1] if len(ids) > 1 else ~ids[0]
        if key not in self._stable:
            tokens = [self._tokens[token_id] for token_id in ids]
            parts = [bytes([byte]) for byte in b"".join(tokens)]
            while len(parts) > 1:
                ranks = [
                    self._ranks.get(a + b, _NO_MERGE)
                    for a, b in itertools.pairwise(parts)
                ]
                if min(ranks) == _NO_MERGE:
                    break
                index = ranks.index(min(ranks))
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._stable[key] = parts == tokens
        return self._stable[key]

    def _forget(self) -> None:
        self._arcs.clear()
        del self._emitted[:]
        self._states, self._stable, self._guesses, self._endings = (
            {},
            {},
            [],
            array("i"),
        )
        self._state_of(_START_STATE)


# Well-formed UTF-8 sequences as (min lead byte, max lead byte, continuation byte count, min second
# byte, max second byte). All later bytes are in the range 0x80 to 0xBF.
_UTF8_FORMS = (
    (0xC2, 0xDF, 1, 0x80, 0xBF),
    (0xE0, 0xE0, 2, 0xA0, 0xBF),
    (0xE1, 0xEC, 2, 0x80, 0xBF),
    (0xED, 0xED, 2, 0x80, 0x9F),
    (0xEE, 0xEF, 2, 0x80, 0xBF),
    (0xF0, 0xF0, 3, 0x90, 0xBF),
    (0xF1, 0xF3, 3, 0x80, 0xBF),
    (0xF4, 0xF4, 3, 0x80, 0x8F),
)
_STATE_BY_LEAD_BYTE = {
    byte: tuple(state)
    for low, high, *state in _UTF8_FORMS
    for byte in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers an incomplete trailing character.

    Malformed bytes are replaced with U+FFFD, exactly as if the whole input were decoded at once.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk of bytes and return all completed characters."""
        data = self._held + data
        n_missing = n_pending = low = high = 0
        # UTF-8 is self-synchronising, so the last three bytes determine the state.
        for byte in data[-3:]:
            if n_missing and low <= byte <= high:
                n_missing = n_missing - 1
                low = 0x80
                high = 0xBF
                n_pending = n_pending + 1
            else:
                (n_missing, low, high), n_pending = (
                    _STATE_BY_LEAD_BYTE.get(byte, (0, 0, 0)),
                    1,
                )
        n_complete = len(data) - (n_pending if n_missing else 0)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer: return U+FFFD for a truncated character, otherwise an empty string."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")


def stream_text(chunks: Iterable[bytes]) -> Iterable[str]:
    """Decode token bytes incrementally, yielding one string per chunk and then a final flush."""
    decoder = Utf8StreamDecoder()
    yield from map(decoder.feed, chunks)
    yield decoder.finish()
