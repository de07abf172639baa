"""Hashes of word shingles, computed over whole texts with array operations."""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 18
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, BLOCK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES + 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _block_word_hashes(data: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, as differences of prefix sums."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word (run of bytes that are not ASCII white space), in order.

    Long texts are taken in blocks that end at white space, so the memory used
    besides the result is bounded; a single word longer than a block is hashed in
    pieces."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= BLOCK_BYTES:
        return _block_word_hashes(data)
    parts, start = [], 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~_IS_WORD[data[start:end]])
            end = start + int(gaps[-1]) + 1 if len(gaps) else end
        parts.append(_block_word_hashes(data[start:end]))
        start = end
    return np.concatenate(parts)


def shingle_set(text: bytes) -> np.ndarray:
    """The distinct shingles of five words, sorted; a shorter text is one shingle, one without words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = (out + words[k : k + len(out)]) * _STEP
    return np.unique(_mixed(out))
