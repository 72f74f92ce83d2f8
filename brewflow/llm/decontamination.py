"""Detect benchmark contamination in training documents by winnowing.

Both sides select the minimum k-gram hash of every window of words as a *fingerprint*. Identical windows select the same
k-gram, so a join on fingerprints finds every shared window. Each candidate is then expanded to the windows that selected
it. Only those that match a benchmark item word for word are merged into spans, so a hash collision costs only time.

The benchmark is deduplicated to one row per fingerprint and one per expanded window. A phrase common to many items and
many documents therefore causes no many-to-many join, and its matches are not concentrated in one task.

The corpus is scanned once and its full text is never shuffled: a fixed-size Bloom filter drops fingerprints that cannot
be in the benchmark, and the rest carry only a few words of context.
"""

from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.llm.arrays import hash_ngrams, hash_byte_strings, select_minimizers
from brewflow.llm.spans import merge_spans, with_spans
from brewflow.llm.steps import stored, to_utf8_bytes, with_udf_columns
from brewflow.operators.lookups import LookupTable

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# A fingerprint is selected by every window of ``length`` words in its ``context``, which begins at word offset ``start``.
_FINGERPRINTS_SCHEMA = "n_words long, prints array<struct<hash: long, start: long, length: int, context: array<binary>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 7,
    filter_words: int = 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``spans`` and ``item_ids`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is any ``window``
    consecutive words of an item in ``benchmark`` (``item_id``, ``text``), or the entire item if it is shorter.
    ``spans`` are the document's word ranges covered by matching windows, ``n_hit`` is their total word count, and
    ``item_ids`` holds the sorted ids of the matched items. ``gram`` and ``filter_words``, the Bloom filter size in
    64-bit words, affect only performance.

    Each row of ``docs`` is checked independently on its full text, even if its id is null or duplicated. Null and empty
    texts have no words. Duplicate items count once; an item with a null id matches but is omitted from ``item_ids``. An
    empty benchmark leaves all documents uncontaminated, and empty ``docs`` yields no rows. Other columns are ignored.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must lie between 1 and window")
    items = with_udf_columns(
        benchmark.select("item_id", "text"),
        partial(_winnow_benchmark_item, window, gram),
        [to_utf8_bytes()],
        _FINGERPRINTS_SCHEMA,
    )
    items = stored(items.select("item_id", F.inline("prints")))
    short_lengths = [
        row.length
        for row in items.filter(F.col("length") < window)
        .select("length")
        .distinct()
        .collect()
    ]
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, filter_words)
    )

    winnow = partial(_winnow_document, window, gram, short_lengths, bloom)
    winnowed = with_udf_columns(
        docs.select("doc_id", "text"), winnow, [to_utf8_bytes()], _FINGERPRINTS_SCHEMA
    ).drop("text")
    fingerprinted_docs = stored(
        winnowed.withColumn("row", F.monotonically_increasing_id())
    )

    fingerprint_lookup = LookupTable(items.select("hash").distinct(), ["hash"])
    candidates = fingerprint_lookup.join(
        fingerprinted_docs.select("row", F.inline("prints")), "inner"
    )

    join_keys = ["hash", "words"]
    window_lookup = LookupTable(
        _expand_to_windows(items, "item_id")
        .groupBy(*join_keys)
        .agg(F.collect_set("item_id").alias("holders")),
        join_keys,
    )
    matches = stored(
        window_lookup.join(_expand_to_windows(candidates, "row"), "inner").drop(
            "holders"
        )
    )

    matched_windows = window_lookup.join(
        matches.select("row", *join_keys).distinct(), "inner"
    )
    matched_items = matched_windows.select(
        "row", F.explode_outer("holders").alias("item_id")
    )
    item_ids_by_row = matched_items.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    matched_spans = merge_spans(matches, "row").join(item_ids_by_row, "row")
    return with_spans(fingerprinted_docs, matched_spans, "row").select(
        "doc_id",
        "n_words",
        F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("n_hit"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def _expand_to_windows(fingerprints: DataFrame, id_col: str) -> DataFrame:
    """Explode each fingerprint into the windows that selected it, with their ``start``, ``end`` and ``words``."""
    shift, length = F.col("shift"), F.col("length")
    exploded = fingerprints.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("context") - length))
    )
    start = F.col("start") + shift
    words = F.array_join(
        F.slice("context", shift + 1, length).cast("array<string>"), " "
    )
    return exploded.select(
        id_col,
        "hash",
        start.alias("start"),
        (start + length).alias("end"),
        words.alias("words"),
    )


def _winnow_benchmark_item(window: int, gram: int, text: bytes | None) -> tuple:
    words = _tokenize(text)
    if 0 < len(words) < window:
        window = gram = len(words)
    return len(words), _build_fingerprints(
        words, window, *_winnow(hash_byte_strings(words), window, gram)
    )


def _winnow_document(
    window: int,
    gram: int,
    short_lengths: list[int],
    bloom: Broadcast,
    text: bytes | None,
) -> tuple:
    """Return the document's word count and the fingerprints that pass the Bloom filter.

    A benchmark item shorter than a window is a single k-gram, so every k-gram of such a length is looked up as well.
    """
    words, fingerprints = _tokenize(text), []
    word_hashes = hash_byte_strings(words)
    for window_size, length in [
        (window, gram),
        *[(length, length) for length in short_lengths],
    ]:
        hashes, first, last = _winnow(word_hashes, window_size, length)
        is_candidate = _might_contain(bloom.value, hashes)
        fingerprints += _build_fingerprints(
            words,
            window_size,
            hashes[is_candidate],
            first[is_candidate],
            last[is_candidate],
        )
    return len(words), fingerprints


def _tokenize(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMALIZATION_TABLE).split()


def _winnow(
    word_hashes: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprint hashes and, for each, the start offsets of the first and last windows that select it."""
    hashes = hash_ngrams(word_hashes, gram)
    positions, first, last = select_minimizers(hashes, window - gram + 1)
    return hashes[positions].view(np.int64), first, last


def _build_fingerprints(
    words: list[bytes],
    window: int,
    hashes: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> list[tuple]:
    spans = zip(hashes.tolist(), first.tolist(), (last + window).tolist())
    return [(hash_, start, window, words[start:end]) for hash_, start, end in spans]


def _build_bloom_filter(fingerprints: DataFrame, num_words: int) -> np.ndarray:
    """Build a blocked Bloom filter: each hash's low 12 bits select two bits to set, and the rest select the word."""
    word_index = F.pmod(F.shiftright("hash", 12), F.lit(num_words)).alias("word")
    mask = F.expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
    )
    nonzero_words = (
        fingerprints.groupBy(word_index).agg(F.bit_or(mask).alias("bits")).toArrow()
    )
    bloom = np.zeros(num_words, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)
    return bloom[(hashes >> 12) % len(bloom)] & masks == masks
