"""Multikey quicksort (Bentley and Sedgewick, 1997) for the byte strings in one bucket, using 8-byte tokens."""

import numpy as np

from brewflow.llm.arrays import ranges

TOKEN_BYTES = 8


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix. Its width must be a multiple of ``TOKEN_BYTES``.

    Each partition is split three ways on one token of a pivot row. Only rows equal to the pivot advance to the next
    token, so no common prefix is compared twice. All unsorted partitions are split in a single vectorised step.
    """
    tokens = np.ascontiguousarray(strings).view(">u8")
    order = np.arange(len(tokens))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(tokens)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < tokens.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        rows = order[ranges(starts, sizes)]
        keys = tokens[rows, depths[partition_ids]].astype(np.uint64)
        pivots = keys[np.cumsum(sizes) - 1 - rng.integers(sizes)][partition_ids]
        sides = (keys >= pivots).astype(np.int8) + (keys > pivots)

        sizes = np.bincount(
            3 * partition_ids + sides, minlength=3 * len(sizes)
        ).reshape(-1, 3)
        starts = starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        depths = depths[:, None] + [0, 1, 0]
        for side in range(3):
            order[ranges(starts[:, side], sizes[:, side])] = rows[sides == side]
    return order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length in bytes of each row and the previous row; 0 for the first row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)
