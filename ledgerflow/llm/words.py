"""Words and word shingles of whole texts as 64-bit hashes.

A text is read as UTF-8 bytes.  ``A`` to ``Z`` count as lower case and the six
ASCII white-space characters separate words; nothing else is normalised.  The
work runs on whole Arrow columns with NumPy, a bounded number of bytes at a
time, so neither a long text nor a large batch needs memory in proportion.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_GROUP_FACTORS = [pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _lower_case_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


BYTE_VALUES = _lower_case_values()
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE):
    """Start and end byte of every word, and for each text the number of its first word (n + 1 values)."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~separators[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    previous = np.zeros(len(data) + 1, dtype=bool)
    previous[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (first | ~previous))
    ends = np.flatnonzero(previous & (first | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


class WordHasher:
    """Hashes byte spans with a polynomial whose powers are computed once."""

    def __init__(self) -> None:
        self._grow(2 * CHUNK_BYTES)

    def _grow(self, n: int) -> None:
        self.up = powers(_BASE, n)
        self.down = powers(pow(_BASE, -1, 1 << 64), n)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), dtype=np.uint64)
        at = 0
        while at < len(starts):
            base = starts[at]
            upto = max(at + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, "right")))
            size = int(ends[upto - 1] - base)
            if size > len(self.up):
                self._grow(size)
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(BYTE_VALUES[data[base:base + size]] * self.up[:size], out=sums[1:])
            begin, end = starts[at:upto] - base, ends[at:upto] - base
            out[at:upto] = mix((sums[end] - sums[begin]) * self.down[begin])
            at = upto
        return out


def group_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, across the whole array."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out += words[k:k + n] * np.uint64(_GROUP_FACTORS[k])
    return mix(out)


def shingle_sets(texts: pa.Array, hasher: WordHasher, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text, its distinct shingles as a sorted array of 64-bit hashes.

    A text of fewer words than a shingle has its whole word sequence as its one
    shingle; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    words = hasher(data, starts, ends)
    groups = group_hashes(words, size)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(groups[a:b - size + 1]))
        elif b > a:
            out.append(group_hashes(words[a:b], b - a) ^ np.uint64(b - a))
        else:
            out.append(groups[:0])
    return out
