"""Near-duplicate detection with SimHash: group texts whose 64-bit fingerprints are within a small Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from brewflow.llm.components import find_connected_components
from brewflow.llm.pigeonring import find_spanning_edges
from brewflow.llm.skew import salted_join
from brewflow.llm.steps import select_id_and_text, stored, with_udf_columns

SHINGLE_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` (the smallest id in the group) for each row.

    Shingles are space-joined word n-grams with A-Z lowercased; a text with fewer than ``shingle_words`` words is one
    shingle. A fingerprint bit is set if it is set in the XXH64 of more than half the shingles, so ties give 0. Groups
    are the connected components of the graph that links fingerprints within Hamming distance ``max_distance``.
    Fingerprints are deduplicated before the search, so exact duplicates are searched only once. ``bucket_size`` affects
    only performance (see :mod:`brewflow.llm.pigeonring`).

    Texts are never truncated. Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate
    rows get identical results. A row with a null id adds no edges: it gets the group of its exact fingerprint, or null
    if there is none. Other columns are ignored. Empty input produces empty output.
    """
    hashed = with_udf_columns(
        select_id_and_text(docs),
        partial(_fingerprint, shingle_words),
        ["text"],
        "fingerprint long",
    )
    fingerprints = stored(hashed.drop("text"))
    vertices = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("members")
        )
    )
    components = find_connected_components(
        find_spanning_edges(
            vertices.filter("id IS NOT NULL"), max_distance, bucket_size
        )
    )
    labeled_vertices = vertices.join(
        components.withColumnRenamed("high", "id"), "id", "left"
    )
    groups = stored(
        labeled_vertices.select(
            "fingerprint", "members", F.coalesce("low", "id").alias("component_id")
        )
    )
    return salted_join(fingerprints, groups, "fingerprint", "members").select(
        "doc_id", "fingerprint", "component_id"
    )


def _fingerprint(shingle_words: int, text: bytes | None) -> tuple:
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return (
        int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
        ),
    )
