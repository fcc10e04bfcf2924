"""Hashed word shingles of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
# A fixed random number per byte; A to Z count as a to z.
BYTES = np.random.default_rng(1).integers(0, 2**63, 256, np.uint64)
BYTES[65:91] = BYTES[97:123]
PART_BYTES = 256
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    out = np.full(n, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


_up, _down = powers(int(BASE), 1 << 16), powers(pow(int(BASE), -1, 2**64), 1 << 16)


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word: the sum of its bytes' numbers, each times a power for its place. Such sums can be
    led to agree over a thousand bytes, so a word is cut into parts of ``PART_BYTES`` whose hashes are added up."""
    global _up, _down
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if len(raw) > len(_up):
        _up, _down = powers(int(BASE), 2 * len(raw)), powers(pow(int(BASE), -1, 2**64), 2 * len(raw))
    space = np.concatenate([[True], IS_SPACE[raw], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[raw] * _up[:len(raw)], dtype=np.uint64)])
    parts = np.maximum(1, -(-(ends - starts) // PART_BYTES))
    if len(parts) == parts.sum():
        return mix((sums[ends] - sums[starts]) * _down[starts])
    first = np.cumsum(parts) - parts
    number = np.arange(parts.sum()) - np.repeat(first, parts)
    begin = np.repeat(starts, parts) + number * PART_BYTES
    end = np.minimum(begin + PART_BYTES, np.repeat(ends, parts))
    each = mix((sums[end] - sums[begin]) * _down[begin])
    return np.add.reduceat(np.where(number > 0, mix(each + number.astype(np.uint64)), each), first)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of all words if there are fewer; none for
    a text without words."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(size, len(words))
    h = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        h = mix(h * BASE + words[k:len(words) - size + 1 + k])
    return np.unique(h)


def shingle_sets(texts: Iterator, size: int) -> Iterator[np.ndarray]:
    """The sets of an Arrow column's texts, one after another."""
    for text in texts:
        yield shingle_set(text.as_py(), size)
