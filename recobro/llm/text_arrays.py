"""Hashes of words, shingles and byte windows of one text, computed with whole-array NumPy steps."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


#: A fixed random-looking 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
#: ASCII white space separates words.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes with A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 2**64))])
    _powers[base] = known
    return known[:n]


def word_spans(data: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are not separators."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span's bytes, equal wherever the bytes are equal."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; a shorter sequence counts as one shingle, none gives none."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out = mix(out + words[k : k + n] * np.uint64(2 * k + 1))
    return out


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` bytes, built from windows of doubling length."""
    base, have, out = _BASE, 0, None
    part, length = BYTE_VALUES[data], 1
    while True:
        if size & length:
            if out is None:
                out, have = part, length
            else:
                n = len(data) - have - length + 1
                out = part[:n] * np.uint64(pow(base, have, 2**64)) + out[length : length + n]
                have += length
        if have == size:
            return out
        n = len(data) - 2 * length + 1
        part = part[:n] * np.uint64(pow(base, length, 2**64)) + part[length : length + n]
        length *= 2


def windows_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value in each window of ``size`` values."""
    out, length = values, 1
    while 2 * length <= size:
        out = np.minimum(out[:-length], out[length:])
        length *= 2
    rest = size - length
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out
