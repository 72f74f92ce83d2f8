"""Compressed FM-index for one shard (Ferragina and Manzini, 2000), with search vectorized across query texts."""

import numpy as np


class WaveletTree:
    """Answers rank queries on a sequence, which must contain every symbol from 0 to its maximum, and at least two.

    Each node splits its alphabet by total frequency rather than by symbol count. Frequent symbols sit near the root, so
    the size of the packed bit vector shared by all nodes is close to the sequence's entropy.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = np.append(0, np.cumsum(np.bincount(sequence)))
        lows = np.array([0])
        highs = np.array([len(self.smaller) - 1])
        num_nodes = 1
        bits, sizes, splits, children = [], [], [], []
        while len(lows):
            size = self.smaller[highs] - self.smaller[lows]
            split = np.clip(
                np.searchsorted(self.smaller, self.smaller[lows] + size // 2),
                lows + 1,
                highs - 1,
            )
            goes_right = sequence >= np.repeat(split, size)
            lows = np.column_stack([lows, split]).ravel()
            highs = np.column_stack([split, highs]).ravel()
            child_size = self.smaller[highs] - self.smaller[lows]
            is_internal = highs - lows > 1
            in_right_child = np.repeat(np.arange(len(lows)) % 2 == 1, child_size)
            partitioned = np.empty_like(sequence)
            partitioned[in_right_child], partitioned[~in_right_child] = (
                sequence[goes_right],
                sequence[~goes_right],
            )

            bits.append(goes_right)
            sizes.append(size)
            splits.append(split)
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, -1)
            )
            sequence = partitioned[np.repeat(is_internal, child_size)]
            lows = lows[is_internal]
            highs = highs[is_internal]
            num_nodes += len(lows)

        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self.words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before_word = np.append(
            0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        )
        self._splits = np.concatenate(splits)
        self._children = np.concatenate(children)
        self._starts = np.append(0, np.cumsum(np.concatenate(sizes)))
        self._ones_before_node = self._ones_before(self._starts)

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the positions in its column of ``ends``."""
        counts = np.empty_like(ends)
        active = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(active):
            ones = (
                self._ones_before(self._starts[node] + ends)
                - self._ones_before_node[node]
            )
            goes_right = symbols >= self._splits[node]
            ends = np.where(goes_right, ones, ends - ones)
            node = self._children[2 * node + goes_right]
            if len(done := np.flatnonzero(node < 0)):
                counts[:, active[done]] = ends.take(done, axis=1)
                pending = np.flatnonzero(node >= 0)
                active = active[pending]
                node = node[pending]
                symbols = symbols[pending]
                ends = ends.take(pending, axis=1)
        return counts

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._ones_before_word.take(word_index) + np.bitwise_count(
            self.words.take(word_index) & low_mask
        )


class FmIndex:
    """An index of short texts, each with an integer *owner* id. ``symbols`` concatenates them and uses all of 1 to n.

    Neither the texts nor their suffix array are stored: only the Burrows-Wheeler transform in a wavelet tree, the LCP
    array used to shorten a match that cannot be extended, and a sparse table of the minimum owner per suffix interval.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        text = np.insert(symbols, np.cumsum(lengths), 0)
        suffix_array, self._shared = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self._wider_low, self._wider_high = _nearest_smaller(self._shared)
        self._owners, owner_ranks = np.unique(owners, return_inverse=True)
        self._least_owner = _build_sparse_table(
            np.repeat(owner_ranks, lengths + 1)[suffix_array]
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, query_owners: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length from each query position, among texts with a smaller owner id than the query.

        Queries must be non-empty, and each is searched backward from its end. A symbol is prepended to the current match
        if the result occurs in a text with a smaller owner id. Otherwise, the match is truncated to its longest prefix
        with more occurrences and the symbol is retried.
        """
        statistics = np.zeros(len(symbols), np.int32)
        ends = np.cumsum(lengths)
        zeros = np.zeros(len(lengths), np.int64)
        owner_rank = np.searchsorted(self._owners, query_owners)
        searches = np.array(
            [ends - lengths, ends - 1, owner_rank, zeros, zeros + self._size, zeros]
        )
        while searches.size:
            start, position, owner_rank, low, high, match_length = searches
            symbol = symbols[position]
            new_low, new_high = self.transform.smaller[symbol] + self.transform.rank(
                symbol, np.array([low, high])
            )
            extends = new_low < new_high
            extends[extends] = (
                self._least_owner_in(new_low[extends], new_high[extends])
                < owner_rank[extends]
            )
            shortens = ~extends & (match_length > 0)

            low[extends], high[extends] = new_low[extends], new_high[extends]
            match_length += extends
            statistics[position[extends]] = match_length[extends]
            boundary = np.where(self._shared[low] >= self._shared[high], low, high)[
                shortens
            ]
            low[shortens], high[shortens] = (
                self._wider_low[boundary],
                self._wider_high[boundary],
            )
            match_length[shortens] = self._shared[boundary]
            position -= ~shortens
            searches = searches.compress(position >= start, axis=1)
        return statistics

    def _least_owner_in(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._least_owner[level, low], self._least_owner[level, high - (1 << level)]
        )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and each suffix's longest common prefix (LCP) with its predecessor.

    Every 0 is treated as a unique terminator, so no match crosses a text boundary. The LCP array has an extra trailing 0.
    """
    size, is_end = len(text), text == 0
    ranks = [
        np.where(is_end, np.cumsum(is_end) - 1, text - 1 + is_end.sum()).astype(
            np.int32
        )
    ]
    while ranks[-1].max() < size - 1:
        pairs = ranks[-1].astype(np.int64) * size + np.roll(
            ranks[-1], -(2 ** (len(ranks) - 1))
        )
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks.pop()] = np.arange(size)
    lcp = np.zeros(size - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) << level
    return suffix_array, np.pad(lcp, 1)


def _nearest_smaller(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each element's previous and next smaller values.

    ``values`` must begin and end with 0. Zeros map to the first and last index.
    """
    prev_smaller = np.zeros(len(values), np.int32)
    next_smaller = np.full(len(values), len(values) - 1, np.int32)
    for value in range(1, values.max() + 1):
        positions = np.flatnonzero(values == value)
        smaller = np.flatnonzero(values < value)
        next_index = np.searchsorted(smaller, positions)
        prev_smaller[positions], next_smaller[positions] = (
            smaller[next_index - 1],
            smaller[next_index],
        )
    return prev_smaller, next_smaller


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range-minimum table whose row ``level`` holds the minimum of ``2 ** level`` values from each index."""
    minima = np.tile(
        values.astype(np.min_scalar_type(values.max())), (len(values).bit_length(), 1)
    )
    for level in range(1, len(minima)):
        half = 2 ** (level - 1)
        np.minimum(
            minima[level - 1, :-half],
            minima[level - 1, half:],
            out=minima[level, :-half],
        )
    return minima
