"""A minimal perfect hash over 64-bit keys, built from levels of bit arrays.

A level hashes the keys left over into twice as many bits; keys alone on their bit
stay there and the others go on to the next level. A key's index is the number of
set bits before its own, so n keys get the indexes 0 to n-1 in about three bits each.
"""

from __future__ import annotations

import numpy as np

_LEVELS = 48


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = keys ^ np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) % np.uint64(size)


def build(keys: np.ndarray) -> list[bytes]:
    """Bit arrays of the levels for distinct unsigned 64-bit ``keys``."""
    levels = []
    while len(keys):
        if len(levels) == _LEVELS:
            raise ValueError("keys are not distinct")
        size = -(-2 * len(keys) // 8) * 8
        at = _place(keys, len(levels), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        keys = keys[~alone[at]]
    return levels


def lookup(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Index of each key, or -1. A key outside the built set may get any index, so compare a fingerprint."""
    found = np.full(len(keys), -1, np.int64)
    left = np.arange(len(keys))
    base = 0
    for level, packed in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        at = _place(keys[left], level, len(bits))
        hit = bits[at] == 1
        found[left[hit]] = (base - 1 + np.cumsum(bits, dtype=np.int64))[at[hit]]
        base += int(bits.sum())
        left = left[~hit]
    return found
