"""Hamming distance similarity join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into ``m`` segments on a ring. If two fingerprints differ in at most ``d`` bits, there is a starting
segment from which every chain of ``l`` consecutive segments has at most ``l * d / m`` differing bits. With
``m = d + 1`` the starting segment matches exactly, so it serves as a bucket key, and the longer chains prune a bucket's
candidate pairs before the full distance check.

An oversized bucket is split recursively instead of searched: its remaining bits form a smaller ring, to which the same
principle applies. This bounds the work per bucket for both large corpora and dense clusters, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.llm.components import find_local_roots
from brewflow.llm.steps import stored
from brewflow.operators.columns import union_by_name

# Fingerprints in a bucket match on all bits outside the ``ring`` mask and on the ring segment at index ``head``. They
# can differ only within the ``rest`` mask.
_BUCKET_KEYS = ["ring", "head", "key"]
_ENTRY_SCHEMA = "ring long, head long, key long, rest long, fingerprint long, id long"
_ALL_BITS = -1


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges between ids (``high`` > ``low``) with the same connected components as all pairs within the distance.

    ``fingerprints`` must be materialised with ``stored`` and have the columns ``id`` and ``fingerprint``, both unique.
    """
    if not 0 <= max_distance < 64 or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must lie between 0 and 63, and bucket_size be at least 2 ** max_distance"
        )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_bucket_entries(batch, max_distance + 1)

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            partial(_find_edges_within_buckets, max_distance),
            _rebatch_by_bucket(batches),
        )

    pending = fingerprints.select(
        "id", "fingerprint", F.lit(_ALL_BITS).cast("long").alias("ring")
    )
    searchable = []
    while True:
        entries = stored(pending.mapInArrow(assign_buckets, _ENTRY_SCHEMA))
        oversized = stored(
            entries.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > bucket_size)
        )
        if oversized.isEmpty():
            break
        searchable.append(entries.join(oversized, _BUCKET_KEYS, "anti"))
        pending = (
            entries.join(oversized, _BUCKET_KEYS, "semi")
            .selectExpr("id", "fingerprint", "rest AS ring")
            .distinct()
        )
    buckets = (
        union_by_name([*searchable, entries])
        .drop("rest")
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS, "id")
    )
    return buckets.mapInArrow(search_buckets, "high long, low long")


def segment_masks(ring: int, n_segments: int) -> list[int]:
    """Return bitmasks that split the set bits of ``ring`` into consecutive segments of nearly equal length."""
    bits = [1 << pos for pos in range(64) if ring >> pos & 1]
    return [
        sum(bits[len(bits) * i // n_segments : len(bits) * (i + 1) // n_segments])
        for i in range(n_segments)
    ]


def chain_masks(ring: int, head: int, n_segments: int) -> list[int]:
    """Return bitmasks for the chains of 1, 2, ... ``n_segments`` segments starting at segment ``head``."""
    segments = segment_masks(ring, n_segments)
    return list(accumulate(segments[head:] + segments[:head], or_))


def _generate_bucket_entries(
    batch: pa.RecordBatch, n_segments: int
) -> Iterator[pa.RecordBatch]:
    ring = batch["ring"].to_numpy()
    fingerprint = batch["fingerprint"].to_numpy()
    unique_rings, ring_indices = np.unique(ring, return_inverse=True)
    masks = np.array(
        [segment_masks(bits, n_segments) for bits in unique_rings.tolist()], np.uint64
    ).view(np.int64)
    for head in range(n_segments):
        rest_mask = ring & ~masks[ring_indices, head]
        bucket_keys = {
            "ring": ring,
            "head": np.full(len(ring), head),
            "key": fingerprint & ~rest_mask,
        }
        yield pa.record_batch(
            {
                **bucket_keys,
                "rest": rest_mask,
                "fingerprint": fingerprint,
                "id": batch["id"],
            }
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted entries into matrices so that no bucket spans two batches."""
    buffer = np.empty((0, len(_BUCKET_KEYS) + 2), np.int64)
    for batch in batches:
        entries = np.vstack(
            [
                buffer,
                np.column_stack(
                    [batch[name] for name in (*_BUCKET_KEYS, "fingerprint", "id")]
                ),
            ]
        )
        last_bucket_start = (
            (entries[:, : len(_BUCKET_KEYS)] == entries[-1, : len(_BUCKET_KEYS)])
            .all(axis=1)
            .argmax()
        )
        if last_bucket_start:
            yield entries[:last_bucket_start]
        buffer = entries[last_bucket_start:]
    if len(buffer):
        yield buffer


def _find_edges_within_buckets(
    max_distance: int, entries: np.ndarray
) -> pa.RecordBatch:
    """Compare all pairs within each bucket, and return an edge from each non-root entry to its component's root."""
    n_segments = max_distance + 1
    ring, head, _, fingerprint, ids = entries.T.copy()
    bucket_ids = np.cumsum(
        np.append(
            True, (entries[1:] != entries[:-1])[:, : len(_BUCKET_KEYS)].any(axis=1)
        )
    )
    n_following = (
        np.searchsorted(bucket_ids, bucket_ids, side="right")
        - np.arange(len(bucket_ids))
        - 1
    )
    unique_rings, ring_indices = np.unique(ring, return_inverse=True)
    masks = [
        [chain_masks(bits, start, n_segments) for start in range(n_segments)]
        for bits in unique_rings.tolist()
    ]
    chains = np.array(masks, np.uint64)[ring_indices, head]

    active = np.arange(len(ids))
    edges = [np.empty((2, 0), np.int64)]
    for offset in range(1, n_following.max() + 1):
        active = active[n_following[active] >= offset]
        candidates = active
        diff_bits = (fingerprint[active] ^ fingerprint[active + offset]).view(np.uint64)
        for length in range(2, n_segments):
            within_bound = (
                np.bitwise_count(diff_bits & chains[candidates, length - 1])
                <= length * max_distance // n_segments
            )
            candidates = candidates[within_bound]
            diff_bits = diff_bits[within_bound]
        matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
        edges.append(np.array([matches, matches + offset]))

    root_ids = ids[find_local_roots(len(ids), *np.hstack(edges))]
    return pa.record_batch(
        {"high": ids[ids != root_ids], "low": root_ids[ids != root_ids]}
    )
