"""NumPy helpers for hashing every word, byte window and word window of a batch of texts at once.

Hashes are polynomials over 64-bit integers. Dividing by a power of an odd base is a multiplication
by its inverse, so one running sum gives the hash of any stretch of symbols without a Python loop.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of the base, kept for the next call."""
    if len(_powers.get(base, ())) < n:
        factors = np.full(max(n, 1 << 20), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


class Stretches:
    """Hashes of arbitrary stretches of a sequence of 64-bit symbol codes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(_BASE, len(codes)), out=self.sums[1:])
        self.unscale = powers(_INVERSE, len(codes) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash per stretch [start, end), equal for equal stretches wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * self.unscale[starts])

    def windows(self, length: int) -> np.ndarray:
        """Quick hashes of all windows of the given length, one per start: fit for choosing among them."""
        n = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:n]) * self.unscale[:n]


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a byte array that ends with white space."""
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).view(np.int8)))
    return edges[::2], edges[1::2]


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, a line feed after each, and the offset at which each text starts (and one past the last)."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), starts


def hashed_words(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all texts, and the index of each text's first word (and one past the last)."""
    data, starts = join_texts([t.lower() for t in texts] if lower else texts)
    begin, end = word_bounds(data)
    return Stretches(byte_codes(data)).hashes(begin, end), np.searchsorted(begin, starts)


#: Places that fit beside a hash in one number.
_MOST_PLACES = 1 << 28


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` neighbouring hashes, the position of the smallest (the first among equals).

    Equal runs choose the same place within them.
    """
    n = len(hashes)
    if n > _MOST_PLACES:  # in halves that share the runs between them
        half = n // 2
        return np.concatenate((anchors(hashes[: half + width - 1], width), half + anchors(hashes[half:], width)))
    if n < width:
        return np.zeros(0, np.int64)
    place = np.uint64(_MOST_PLACES - 1)
    least, reach = (hashes & ~place) | np.arange(n, dtype=np.uint64), 1
    while reach < width:  # the least of twice as many, or of the width where two spans overlap
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return (least & place).astype(np.int64)


def in_chunks(sizes: np.ndarray, most: int):
    """Slices of consecutive rows whose sizes add up to about ``most``; one larger row makes a slice of its own."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if i > first and total + size > most:
            yield slice(first, i)
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield slice(first, len(sizes))
