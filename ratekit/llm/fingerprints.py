"""Fingerprints of every window of a text, computed with numpy on whole arrays.

All arithmetic is modulo 2**64.  A window's fingerprint depends on its content only.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Unrelated 64-bit values for the 256 byte values.
_BYTES = np.random.Generator(np.random.PCG64(17)).integers(0, 2**64, 256, U64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all their bits depend on each other."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


class _Powers:
    """Powers of an odd base and of its inverse, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(4096, 1 << (int(n) - 1).bit_length())
            for name, factor in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, factor, U64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = [_Powers(b) for b in _BASES]


def prefix_sums(values: np.ndarray, which: int = 0) -> np.ndarray:
    """Weighted sums before each value and after the last, for :func:`runs`."""
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _POWERS[which].upto(len(values))[0], dtype=U64, out=total[1:])
    return total


def runs(total: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """Fingerprints of the runs of values from each start up to its end."""
    return mix((total[ends] - total[starts]) * _POWERS[which].upto(len(total))[1][starts])


def rolling(values: np.ndarray, width: int, which: int = 0) -> np.ndarray:
    """Fingerprints of all runs of ``width`` consecutive values (none if there are fewer)."""
    if len(values) < width:
        return np.empty(0, U64)
    return rolled(prefix_sums(values, which), width, which)


def rolled(total: np.ndarray, width: int, which: int = 0) -> np.ndarray:
    """The same from sums already made."""
    n = len(total) - width
    return mix((total[width:] - total[:n]) * _POWERS[which].upto(n)[1])


def byte_values(text: np.ndarray) -> np.ndarray:
    return _BYTES[text]


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space."""
    space = np.ones(len(text) + 2, bool)
    space[1:-1] = _SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_values(text: bytes, piece: int = 1 << 22) -> np.ndarray:
    """A 64-bit value for each white-space separated word, in order."""
    starts, ends = word_places(text)
    data, out, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(starts):  # long texts in pieces, for bounded memory
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + piece, "right")))
        low, high = starts[at], ends[to - 1]
        out.append(runs(prefix_sums(_BYTES[data[low:high]]), starts[at:to] - low, ends[at:to] - low))
        at = to
    return np.concatenate(out) if out else np.empty(0, U64)


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values the position of its smallest, the first one on ties."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    bits = max(1, len(values).bit_length())
    low = U64((1 << bits) - 1)
    rows = -(-len(values) // width)
    keyed = np.full(rows * width, ~U64(0), U64)
    keyed[: len(values)] = (values & ~low) | np.arange(len(values), dtype=U64)
    blocks = keyed.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & low).astype(np.int64)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie between any start and its end."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
