"""Words, shingles and fingerprints of whole texts, computed on Arrow batches with numpy.

Texts are handled as UTF-8 bytes. A word is a maximal run of bytes other than the space and
the control characters 0x09 to 0x0D; A-Z and a-z count as equal. Fingerprints are 64-bit
polynomial hashes over randomly mapped bytes, so that the hash of any substring comes from
two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes of text handled at once; one longer text makes a chunk of its own.
CHUNK_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string or binary column into chunks: first row, bytes, and row offsets into them.

    Null texts count as empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Powers:
    """Powers of the hash base and of its inverse, grown to the longest chunk seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n + 1:
            n = max(n, 2 * len(self.up))
            factors = np.full(n + 1, BASE, np.uint64)
            factors[0] = 1
            self.up = np.multiply.accumulate(factors)
            factors[1:] = BASE_INVERSE
            self.down = np.multiply.accumulate(factors)
        return self.up, self.down


def prefix_hashes(data: np.ndarray, codes: np.ndarray, powers: Powers) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span of ``data``."""
    up, _ = powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Hashes of the spans ``starts`` to ``ends``, equal for equal bytes wherever they stand."""
    return (sums[ends] - sums[starts]) * powers.down[starts]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of the SplitMix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row the number of words before it."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~separators[data]
    starts = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = solid[edges + 1]
    ends[edges - 1] = solid[edges]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> list[np.ndarray]:
    """Each row's distinct shingle hashes, ascending.

    A shingle is five words in a row; a text of one to four words is one shingle, and a text
    without words has none.
    """
    starts, ends, before = word_spans(data, offsets)
    words = mixed(span_hashes(prefix_hashes(data, FOLDED_CODES, powers), starts, ends, powers))
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        joined = joined * np.uint64(BASE) + words[k:k + n]
    joined = mixed(joined)
    sets = []
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(joined[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            short = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for word in words[a:b]:
                    short = short * np.uint64(BASE) + word
            sets.append(mixed(np.array([short])))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
