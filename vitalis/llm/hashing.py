"""Polynomial hashes of texts as numpy arrays: words, fixed-length windows, anchors.

All sums run modulo 2**64. With ``P[i] = sum(v[j] * B**j for j < i)`` any slice hashes to
``(P[b] - P[a]) * B**-a``, so a prefix array answers every slice in constant time.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U = np.uint64
BASE, OTHER_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

#: Bytes that separate words: space and the control characters tab to carriage return.
#: Every byte of a multi-byte UTF-8 character is above 127, so bytes can be judged alone.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=8)
def _power_table(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    def table(b: int) -> np.ndarray:
        steps = np.full(1 << bits, b, U)
        steps[0] = 1
        return np.cumprod(steps)

    return table(base), table(pow(base, -1, 1 << 64))


def powers(size: int, base: int = BASE) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` for i below ``size``; tables grow in powers of two."""
    up, down = _power_table(base, max(12, int(size).bit_length()))
    return up[:size], down[:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of every bit over the whole 64-bit value."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def prefix_hashes(values: np.ndarray, base: int = BASE) -> np.ndarray:
    up, _ = powers(len(values), base)
    out = np.zeros(len(values) + 1, U)
    np.cumsum(values * up, out=out[1:])
    return out


def window_hashes(values: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Rabin-Karp hash of each run of ``width`` values."""
    if len(values) < width:
        return np.zeros(0, U)
    p = prefix_hashes(values, base)
    _, down = powers(len(values) - width + 1, base)
    return mixed((p[width:] - p[:-width]) * down)


def word_spans(raw: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes that are not separators."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~separators[raw]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit value per span of bytes."""
    p = prefix_hashes(raw.astype(U) + U(1))
    _, down = powers(len(raw) + 1)
    return mixed((p[ends] - p[starts]) * down[starts] + (ends - starts).astype(U))


def running(f: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``f`` (minimum or maximum) over each run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = f(x[:-step], x[step:])
        done += step
    return x


def window_anchors(values: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest ``gram``-hash inside each window, and that hash at all places chosen.

    Equal windows hold equal grams, so they share their anchor: a window can only occur
    twice if its anchor does. Counting the few anchors first spares most windows.
    """
    if len(values) < window:
        return np.zeros(0, U), np.zeros(0, U)
    grams = window_hashes(values, gram, OTHER_BASE)
    reach = window - gram + 1
    lowest = running(np.minimum, grams, reach)
    edge = np.zeros(reach - 1, U)
    chosen = grams == running(np.maximum, np.concatenate([edge, lowest, edge]), reach)
    return lowest, grams[chosen]
