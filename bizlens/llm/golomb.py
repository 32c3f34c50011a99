"""Golomb-Rice coding of sorted integers, for sending fingerprints in few bits.

The gaps between n sorted values spread over a range are close to geometric, for which this
code is near optimal: about log2(range / n) + 1.5 bits for each value.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QB")


def encode(values: np.ndarray) -> bytes:
    """Sorted unsigned values as a head (count and remainder bits), the gaps' quotients in
    unary, then their remainders."""
    if not len(values):
        return _HEAD.pack(0, 0)
    gaps = np.diff(values, prepend=np.uint64(0))
    bits = max(0, int(values[-1] // np.uint64(len(values))).bit_length() - 1)
    quotients = (gaps >> np.uint64(bits)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), bool)
    unary[np.cumsum(quotients + 1) - 1] = True
    rest = (gaps[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    return (_HEAD.pack(len(values), bits) + np.packbits(unary).tobytes()
            + np.packbits(rest.astype(bool)).tobytes())


def decode(coded: bytes) -> np.ndarray:
    count, bits = _HEAD.unpack_from(coded)
    if not count:
        return np.zeros(0, np.uint64)
    body = np.frombuffer(coded, np.uint8, offset=_HEAD.size)
    tail = -(-count * bits // 8)
    stops = np.flatnonzero(np.unpackbits(body[:len(body) - tail]))
    quotients = (np.diff(stops, prepend=-1) - 1).astype(np.uint64)
    rest = np.unpackbits(body[len(body) - tail:], count=count * bits).reshape(count, bits).astype(np.uint64)
    gaps = (quotients << np.uint64(bits)) + (rest << np.arange(bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)
