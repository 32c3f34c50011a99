"""Vectorised hashing of words, bytes and windows over a batch of texts.

The functions work on an Arrow string array as it arrives in a Spark task. They read its
flat UTF-8 buffer with numpy, so no Python object is made per word. All hashes are
64-bit: a polynomial over random odd multipliers (modulo 2^64), followed by a mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _SEED.integers(1, 2**64 - 1, 256, dtype=np.uint64)
MULTIPLIERS = _SEED.integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: White space that separates words: a blank and the bytes 9 to 13.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def inverse(odd: int) -> int:
    """The inverse of an odd number modulo 2^64."""
    return pow(int(odd), -1, 2**64)


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each; a longer text stands alone."""
    sizes = np.asarray(pc.binary_length(column).fill_null(0)).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        base = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield start, stop
        start = stop


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offsets of each text in it.
    A null counts as an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


@lru_cache(maxsize=8)
def _powers(multiplier: int, count: int) -> np.ndarray:
    out = np.full(count, np.uint64(multiplier))
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(multiplier: int, count: int) -> np.ndarray:
    """The first ``count`` powers of a multiplier; those for usual batches are kept."""
    usual = (1 << 18) + 1
    return _powers(int(multiplier), usual)[:count] if count <= usual else \
        _powers.__wrapped__(int(multiplier), count)


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    keys = np.sort(keys)
    cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[cuts], np.diff(np.append(cuts, len(keys))).astype(np.uint32)


def first_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the first index at which each occurs."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    order = np.argsort(keys)
    ranked = keys[order]
    cuts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    return ranked[cuts], np.minimum.reduceat(order, cuts)


@dataclass
class Words:
    """Words of a batch of texts, in order: byte ranges in ``data``, the 64-bit hash of
    each word, and ``first``, the index of each text's first word (one more at the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts at white space and hash each word; ``lower`` folds A-Z first."""
    data, offsets = flat(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    if lower:
        data = LOWER[data]
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty(len(data), dtype=bool)
    before[0], before[1:] = False, inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(len(data), dtype=bool)
    after[-1], after[:-1] = False, inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    multiplier = MULTIPLIERS[0]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(multiplier, len(data)), out=total[1:])
    back = powers(inverse(multiplier), len(data))
    hashes = mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(units: np.ndarray, width: int, salt: int = 1) -> np.ndarray:
    """The hash of every run of ``width`` consecutive units (across texts, too: the
    caller drops windows that leave their text)."""
    count = len(units) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    multiplier = MULTIPLIERS[salt]
    out = units[:count].copy()
    for j in range(1, width):
        out *= multiplier
        out += units[j:j + count]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, by doubling the reach."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:count], values[width - reach:width - reach + count])


class Substrings:
    """Hashes of arbitrary byte ranges of ``data``, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.back = powers(inverse(MULTIPLIERS[1]), len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(MULTIPLIERS[1], len(data)), out=self.total[1:])

    def raw(self, width: int) -> np.ndarray:
        """Unmixed hashes of all ranges of ``width`` bytes: only their high bits are good."""
        return (self.total[width:] - self.total[:-width]) * self.back[:len(self.total) - width]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
        value = (self.total[ends] - self.total[starts]) * self.back[starts]
        return mix(value + (ends - starts + (salt << 40)).astype(np.uint64))
