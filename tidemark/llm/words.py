"""Words of UTF-8 texts as 64-bit hashes, for a whole Arrow batch at a time.

Words are runs of bytes of a given class; A-Z count as a-z.  A word's hash is
a polynomial over its bytes, taken from prefix sums, so the cost is a few
array operations per byte and none per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20


def byte_class(members: Iterator[int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


WHITE_SPACE = b" \t\n\v\f\r"
#: Anything but ASCII white space.
BETWEEN_SPACES = byte_class(b for b in range(256) if b not in WHITE_SPACE)
#: ASCII letters and digits and every non-ASCII character.
ALPHANUMERIC = byte_class(b for b in range(256) if b >= 0x80 or chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


BYTE_VALUES = _byte_values()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64 for i < size."""
    def series(x):
        steps = np.full(size, x, dtype=np.uint64)
        steps[:1] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return series(BASE), series(pow(BASE, -1, 1 << 64))


@dataclass
class Words:
    """Words of several texts: word ``i`` is ``data[starts[i]:ends[i]]``, and
    text ``t`` has the words ``first[t]`` to ``first[t + 1] - 1``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text offsets, some whole texts at a time (about
    CHUNK_BYTES, or one longer text).  NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin]
        begin = end


def split_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Words of the texts that lie end to end in ``data``; none crosses from
    one text into the next."""
    size = len(data)
    if not size:
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    inside = kind[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < size)]
    begins[borders] = inside[borders]
    finishes[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    power, inverse = _powers(max(CHUNK_BYTES, 1 << (size - 1).bit_length()))
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * power[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, by the run's first word."""
    size = max(len(hashes) - length + 1, 0)
    out = np.full(size, length, dtype=np.uint64)
    for i in range(length):
        out *= np.uint64(BASE)
        out += hashes[i:i + size]
    return mix(out)
