"""Static range asymmetric numeral coding of token ids, in numpy.

A block holds many interleaved streams ("lanes"): id i belongs to lane i modulo
LANES, so one array operation advances all lanes by an id.  Blocks share a
frequency table but nothing else, so each can be decoded by itself.
"""

from __future__ import annotations

import numpy as np

LANES = 4096
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to a sum of 2^SCALE_BITS; what occurs keeps 1 or more."""
    total = 1 << SCALE_BITS
    out = np.where(counts > 0, np.maximum(1, counts * (total / max(counts.sum(), 1))), 0).astype(np.int64)
    spare = total - int(out.sum())
    by_size = np.argsort(-out, kind="stable")
    for i in by_size:  # the most frequent give or take the rounding
        change = max(spare, 1 - int(out[i]))
        out[i] += change
        spare -= change
        if not spare:
            break
    return out


class Table:
    """Frequencies as coder and decoder use them."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.concatenate(([0], np.cumsum(frequencies)[:-1])).astype(np.uint64)

    def symbols(self) -> np.ndarray:
        """The id that each of the 2^SCALE_BITS places belongs to."""
        return np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))


def encode(ids: np.ndarray, table: Table) -> tuple[bytes, bytes]:
    """(final states of the lanes, words that the lanes gave off)."""
    state = np.full(LANES, _LOW, dtype=np.uint64)
    given = []
    for begin in range((max(len(ids), 1) - 1) // LANES * LANES, -1, -LANES):  # decoding runs forward, so coding runs back
        own = ids[begin:begin + LANES]
        x, frequency = state[:len(own)], table.frequency[own]
        full = x >= frequency << np.uint64(63 - SCALE_BITS)
        given.append(x[full].astype(np.uint32)[::-1])
        x[full] >>= _WORD
        quotient = x // frequency
        x[:] = (quotient << _SCALE) + (x - quotient * frequency) + table.start[own]
    words = np.concatenate(given)[::-1] if given else np.zeros(0, np.uint32)
    return state.astype("<u8").tobytes(), words.astype("<u4").tobytes()


def decode(states: bytes, words: bytes, count: int, table: Table, symbols: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a block; raises ValueError if it is damaged."""
    state = np.frombuffer(states, "<u8").copy()
    taken, words = 0, np.frombuffer(words, "<u4").astype(np.uint64)
    out = np.empty(count, dtype=np.uint32)
    for begin in range(0, count, LANES):
        x = state[:min(LANES, count - begin)]
        place = x & np.uint64((1 << SCALE_BITS) - 1)
        own = out[begin:begin + len(x)] = symbols[place]
        x[:] = table.frequency[own] * (x >> _SCALE) + place - table.start[own]
        low = np.flatnonzero(x < _LOW)
        more = words[taken:taken + len(low)]
        if len(more) < len(low):
            raise ValueError("a block of token ids ends too early")
        x[low] = (x[low] << _WORD) | more
        taken += len(low)
    if taken != len(words) or (state != _LOW).any():
        raise ValueError("a block of token ids is damaged")
    return out
