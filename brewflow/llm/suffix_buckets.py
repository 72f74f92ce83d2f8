"""Executor-side logic for suffix-array deduplication: extract suffixes from text and find duplicates in a bucket.

A *window* is any ``min_bytes`` consecutive bytes. Each window selects its minimizer, the position whose leading tokens
have the smallest hash. Only suffixes at those positions are sorted, forming a sparse suffix array. Identical windows
select the same minimizer, so their suffixes sort together. Each suffix record stores the surrounding bytes that its
windows cover, padded with zeros.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_128_digest

from brewflow.llm.arrays import hash_ngrams, select_minimizers
from brewflow.llm.multikey import TOKEN_BYTES, common_prefix_lengths, multikey_quicksort

# A row with a null digest is a duplicate span. A row with a digest is a window that may also occur in another bucket.
MATCHES_SCHEMA = "doc_id long, variant long, start long, end long, digest binary"

# Long texts are processed in chunks of this many windows.
_WINDOWS_PER_CHUNK = 2**15


class SuffixLayout:
    """Fixed-width suffix record layout for a given window length.

    A suffix's windows cover ``left`` bytes before ``position`` and ``right`` bytes starting at it. In periodic text,
    only the first and last of a run of identical records are kept; the first's ``stretch`` is the distance between them.
    """

    def __init__(self, min_bytes: int):
        if not TOKEN_BYTES <= min_bytes <= 4_096:
            raise ValueError(f"min_bytes must lie between {TOKEN_BYTES} and 4096")
        self.window = min_bytes
        self.lead = TOKEN_BYTES * min(max(min_bytes // 48, 1), 4)
        self.reach = min_bytes - self.lead
        self.before, self.after = (
            -(-size // TOKEN_BYTES) * TOKEN_BYTES
            for size in (max(self.reach, 1), min_bytes)
        )
        key_fields = [("doc_id", "<i8"), ("variant", "<i8")]
        position_fields = [
            ("position", "<i4"),
            ("stretch", "<i4"),
            ("left", "<i2"),
            ("right", "<i2"),
        ]
        self.record = np.dtype(
            [*key_fields, *position_fields, ("bytes", "u1", self.before + self.after)]
        )
        self.key = np.dtype(f"S{self.lead + TOKEN_BYTES}")

    def suffixes(
        self, doc_id: int, text: bytes, variant: int = 0, offset: int = 0
    ) -> Iterator[np.ndarray]:
        """Yield suffix records for text starting at ``offset`` in its document. Each window maps to exactly one record."""
        for start in range(0, len(text) - self.window + 1, _WINDOWS_PER_CHUNK):
            records = self._cut(
                text[start : start + _WINDOWS_PER_CHUNK + self.window - 1]
            )
            records["doc_id"], records["variant"] = doc_id, variant
            records["position"] += offset + start
            yield _keep_run_boundaries(records)

    def leads(self, records: np.ndarray) -> np.ndarray:
        """Return the leading tokens of each suffix as a byte matrix."""
        return records["bytes"][:, self.before : self.before + self.lead]

    def range_keys(self, records: np.ndarray) -> np.ndarray:
        """Build range-partitioning keys: the leading tokens, salted with a hash of ``doc_id`` and ``position``.

        The salt lets partition boundaries split suffixes that have the same leading tokens.
        """
        locations = np.concatenate([records["doc_id"], records["position"]]).view(
            np.uint64
        )
        salts = (
            hash_ngrams(locations, 2, step=len(records))
            .astype(">u8")
            .view(np.uint8)
            .reshape(-1, TOKEN_BYTES)
        )
        return np.hstack([self.leads(records), salts]).view(self.key).ravel()

    def findings(
        self, records: np.ndarray, is_split: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Sort a bucket and yield its duplicates. ``is_split`` flags suffixes whose leading tokens span several buckets.

        Two windows starting ``left`` bytes before their suffixes are equal if the suffixes have a longest common prefix
        (LCP) of at least ``window - left`` bytes, and their reversed left contexts have an LCP of at least ``left``.
        Each condition corresponds to a contiguous run in the respective sort order.
        """
        order = multikey_quicksort(records["bytes"][:, self.before :])
        lcp_after = common_prefix_lengths(records["bytes"][order, self.before :])
        matches_previous = lcp_after >= self.lead
        is_candidate = (
            matches_previous | np.append(matches_previous[1:], False) | is_split[order]
        )
        records = records[order[is_candidate]]
        is_split = is_split[order[is_candidate]]
        lcp_after = lcp_after[is_candidate]

        reversed_context = records["bytes"][:, self.before - 1 :: -1]
        order = multikey_quicksort(reversed_context)
        lcp_before = common_prefix_lengths(reversed_context[order])
        context_rank = np.argsort(order)

        max_left = records["left"].copy()
        min_left = self.window - records["right"]
        min_match_left = np.full(len(records), self.window)
        max_match_left = np.full(len(records), -1)
        for left in range(self.reach + 1):
            active_indices = np.flatnonzero((min_left <= left) & (left <= max_left))
            run_after = np.cumsum(lcp_after < self.window - left)[active_indices]
            run_before = np.cumsum(lcp_before < left)[context_rank[active_indices]]
            windows = np.unique_all(run_after * (len(records) + 1) + run_before)
            dup_indices = active_indices[windows.counts[windows.inverse_indices] > 1]
            min_match_left[dup_indices], max_match_left[dup_indices] = (
                np.minimum(min_match_left[dup_indices], left),
                left,
            )
            distinct_indices = active_indices[windows.indices]
            if len(
                split_records := records[distinct_indices[is_split[distinct_indices]]]
            ):
                texts = split_records["bytes"][
                    :, self.before - left : self.before - left + self.window
                ]
                start = split_records["position"] - left
                yield _build_match_batch(
                    split_records,
                    start,
                    start + self.window,
                    [xxh3_128_digest(text) for text in texts],
                )

        # All windows of a suffix overlap, so its duplicate windows merge into a single span.
        has_match = max_match_left >= 0
        start = records["position"] - max_match_left
        end = records["position"] + self.window - min_match_left
        yield _build_match_batch(
            records[has_match],
            start[has_match],
            end[has_match],
            [None] * has_match.sum(),
        )

    def _cut(self, chunk: bytes) -> np.ndarray:
        tokens = np.ndarray(
            len(chunk) - TOKEN_BYTES + 1, "<u8", chunk, strides=(1,)
        ).copy()
        positions, first, last = select_minimizers(
            hash_ngrams(tokens, self.lead // TOKEN_BYTES, TOKEN_BYTES), self.reach + 1
        )
        records = np.zeros(len(positions), self.record)
        records["position"] = positions
        records["left"], records["right"] = (
            positions - first,
            last + self.window - positions,
        )
        padded = np.frombuffer(bytes(self.before) + chunk + bytes(self.after), np.uint8)
        offsets = np.arange(-self.before, self.after, dtype=np.int16)
        is_covered = (offsets >= -records["left"][:, None]) & (
            offsets < records["right"][:, None]
        )
        records["bytes"] = (
            sliding_window_view(padded, len(offsets))[positions] * is_covered
        )
        return records


def _keep_run_boundaries(records: np.ndarray) -> np.ndarray:
    left = records["left"]
    right = records["right"]
    content = records["bytes"]
    is_duplicate = (left[1:] == left[:-1]) & (right[1:] == right[:-1])
    if not is_duplicate.any():
        return records
    is_duplicate &= (content[1:] == content[:-1]).all(axis=1)
    is_run_start = np.append(True, ~is_duplicate)
    is_run_end = np.append(~is_duplicate, True)
    records["stretch"][is_run_start] = (
        records["position"][is_run_end] - records["position"][is_run_start]
    )
    return records[is_run_start | is_run_end]


def _build_match_batch(
    records: np.ndarray, start: np.ndarray, end: np.ndarray, digests: list
) -> pa.RecordBatch:
    """Build a batch of matches. Spans are extended by ``stretch``, as a match on a run's first record covers the run."""
    span_cols = {
        "start": start.astype(np.int64),
        "end": end.astype(np.int64) + records["stretch"],
    }
    key_cols = {"doc_id": records["doc_id"], "variant": records["variant"]}
    return pa.record_batch(
        {**key_cols, **span_cols, "digest": pa.array(digests, pa.binary())}
    )
