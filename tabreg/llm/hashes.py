"""Hashes of words and word sequences, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = np.ones((2, 1), np.uint64)
_BYTES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)

#: White space and punctuation as a space, A-Z as a-z; letters, digits and characters beyond ASCII stay.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def powers(n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the base (row 0) and of its inverse (row 1), modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.full((2, max(n, 1 << 16)), _BASE)
        steps[1], steps[:, 0] = _INVERSE, 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers[:, :n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of x over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which `span_hashes` reads the hash of any span of the bytes `data`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start, end) -> np.ndarray:
    """Hashes of the spans [start, end): equal bytes give equal hashes wherever they stand."""
    return mixed((sums[end] - sums[start]) * powers(len(sums))[1][start])


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (in UTF-8 bytes) of every word of a text, in order."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(WORD_BYTES), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 32
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return span_hashes(prefix_sums(data), start, end), start, end


def shingle_hashes(words: np.ndarray, mask: list[int]) -> np.ndarray:
    """For every place, the hash of the words at the offsets `mask` (ascending, from 0)."""
    n = max(0, len(words) - mask[-1])
    total = np.zeros(n, np.uint64)
    for at in mask:
        total += words[at : at + n] * (powers(at + 2)[0][at + 1])
    return mixed(total)


def window_minima(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every `width` neighbours; one window if there are fewer."""
    width = min(width, len(x))
    done = 1
    while 2 * done <= width:
        x = np.minimum(x[: len(x) - done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done :]) if done < width else x
