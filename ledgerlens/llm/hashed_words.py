"""Words of many texts at once, as 64-bit hashes.

Words are runs of bytes other than space, tab and line breaks, with A-Z lower-cased. A word's hash is
a polynomial over random values of its bytes, taken from sums over the whole slice.
"""

from __future__ import annotations

import numpy as np

SLICE = 1 << 18  # bytes of text at once; arrays of eight times that size are made
MULTIPLIER, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BREAK = np.isin(np.arange(256), [32, *range(9, 14)])
VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
powers = {MULTIPLIER: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers_of(base: int, n: int) -> np.ndarray:
    if len(powers[base]) < n:
        out = np.full(max(n, SLICE + SLICE // 4), base, np.uint64)
        out[0] = 1
        powers[base] = np.multiply.accumulate(out)
    return powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads differences over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, each text's first word's place (and one past the last), and the
    first and last byte of each word."""
    parts = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~BREAK[data]
    change = np.flatnonzero(np.diff(inside))
    start, end = change[::2], change[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * powers_of(MULTIPLIER, len(data)), out=sums[1:])
    words = mixed((sums[end] - sums[start]) * powers_of(INVERSE, len(data) + 1)[start])
    text_start = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
    return words, np.searchsorted(start, text_start), LOWER[data[start]], LOWER[data[end - 1]]
