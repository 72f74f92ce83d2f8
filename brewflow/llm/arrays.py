"""Executor-side NumPy helpers shared by several operators."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd multiplier, 2**64 divided by the golden ratio, which mixes every input bit into the upper 32 bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def hash_byte_strings(byte_strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_ngrams(values: np.ndarray, length: int, step: int = 1) -> np.ndarray:
    """Hash every n-gram of ``length`` unsigned 64-bit values spaced ``step`` apart."""
    num_ngrams = max(len(values) - (length - 1) * step, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(0, length * step, step):
        hashes ^= values[offset : offset + num_ngrams]
        hashes *= _GOLDEN_RATIO_64
    return hashes


def select_minimizers(
    hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the minimum of each sliding window of ``width`` hashes by upper 32 bits, taking the leftmost on ties.

    A minimizer depends only on its window, so identical windows select the same offset wherever they occur. Returns
    the minimizer positions and, for each, the start indices of the first and last windows that select it.
    """
    if len(hashes) < width:
        return (np.empty(0, np.int64),) * 3
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    bounds = np.concatenate(
        ([0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)])
    )
    return (
        (minima[bounds[:-1]] & _LOW_32_BITS_MASK).astype(np.int64),
        bounds[:-1],
        bounds[1:] - 1,
    )
