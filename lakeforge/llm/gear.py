"""Gear rolling hash: content decides where a byte string is cut.

The hash at a byte depends on the bytes of a short window before it only, so
the same passage is cut at the same places wherever it stands.
"""

from __future__ import annotations

import numpy as np


def _gear_table() -> np.ndarray:
    """One mixed 32-bit number per byte value."""
    x = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x >> np.uint64(32)).astype(np.uint32)


GEAR = _gear_table()


def gear_hashes(data: np.ndarray, window: int = 16) -> np.ndarray:
    """The gear hash of the last ``window`` (a power of two) bytes at each byte."""
    h = GEAR[data]
    step = 1
    while step < window:
        h[step:] += h[:-step] << np.uint32(step)
        step *= 2
    return h


def cut_points(data: np.ndarray, mean_bits: int, window: int = 16) -> np.ndarray:
    """Ends of the chunks inside ``data``, on average one every ``2 ** mean_bits`` bytes."""
    h = gear_hashes(data, window)
    return np.flatnonzero((h >> np.uint32(32 - mean_bits)) == 0) + 1
