"""Remove long repeated byte strings from a corpus using a distributed suffix sort.

1. Sort a sample of the suffixes and select evenly spaced ones as *splitters*.
2. Use the splitters to range-partition all suffixes by token prefix. Suffixes for the same bucket are shuffled together
   as compressed blocks.
3. Sort each bucket with multikey quicksort, and find duplicates from the common prefixes of adjacent suffixes.
4. Suffixes that share a prefix are split across buckets only if they would overflow one. In that case, compare their
   windows across buckets by 128-bit digest, with one digest per distinct window per bucket.

See :mod:`brewflow.llm.suffix_buckets` for which suffixes are sorted and why they suffice to find every duplicate.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewflow.llm.spans import (
    DOCUMENT_KEYS,
    merge_spans,
    slices_outside_spans,
    select_text_variants,
    with_spans,
)
from brewflow.llm.steps import lot, stored, with_udf_columns
from brewflow.llm.suffix_buckets import MATCHES_SCHEMA, SuffixLayout
from brewflow.session import get_shuffle_partitions

# Approximate cap on the bucket count, since splitters are broadcast at up to 40 bytes each. Beyond it, buckets grow.
MAX_BUCKETS = 2**21

_SAMPLES_PER_BUCKET = 64
_WINDOWS_PER_SAMPLE_CHUNK = 1_024
_SUFFIXES_PER_FLUSH = 50_000


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = 50_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``spans`` (maximal removed byte ranges) and the ``kept`` bytes for each row.

    A UTF-8 byte is removed if it lies in a substring of length ``min_bytes`` that also occurs at another position in
    any document. All occurrences are removed, including overlapping ones. A span may split a character, so ``kept`` is
    binary. ``bucket_suffixes`` is the number of suffixes a task sorts at a time and does not affect the result.

    Texts are never truncated, and null text is treated as empty. Each row is evaluated on its own text even if its id
    is duplicated, so duplicate rows remove each other's text. Rows with a null id are not compared and keep their full
    text. Other columns are ignored, and empty input produces empty output.
    """
    layout = SuffixLayout(min_bytes)
    texts = select_text_variants(docs)
    eligible = texts.filter(
        F.col("doc_id").isNotNull() & (F.length("text") >= min_bytes)
    )
    matches = stored(
        _sort_suffixes(
            eligible, layout, _choose_splitters(eligible, layout, bucket_suffixes)
        )
    )

    digest_count = F.count("*").over(Window.partitionBy("digest"))
    cross_bucket = (
        matches.filter("digest IS NOT NULL")
        .withColumn("holders", digest_count)
        .filter("holders > 1")
        .drop("holders")
    )
    spans_df = with_spans(
        texts,
        merge_spans(
            matches.filter("digest IS NULL").union(cross_bucket), *DOCUMENT_KEYS
        ),
        *DOCUMENT_KEYS,
    )
    deduplicated = with_udf_columns(
        spans_df, _remove_byte_spans, ["text", "spans"], "n_bytes long, kept binary"
    )
    return deduplicated.select("doc_id", "n_bytes", "spans", "kept")


def _choose_splitters(
    texts: DataFrame, layout: SuffixLayout, bucket_suffixes: int
) -> np.ndarray:
    """Return sorted range boundary keys. Only hot prefixes, shared by adjacent splitters, keep their salt."""
    stride = min(_SAMPLES_PER_BUCKET, bucket_suffixes)
    offsets = F.sequence(
        F.lit(0), F.length("text") - layout.window, F.lit(_WINDOWS_PER_SAMPLE_CHUNK)
    )
    is_sampled = lot("doc_id", "offset") < stride / bucket_suffixes
    chunks = texts.withColumn("offset", F.explode(offsets)).filter(is_sampled)
    chunk = F.substring(
        "text", F.col("offset") + 1, _WINDOWS_PER_SAMPLE_CHUNK + layout.window - 1
    )
    keyed = with_udf_columns(
        chunks,
        partial(_sample_keys, layout),
        ["doc_id", chunk, "offset"],
        "keys array<binary>",
    )
    sample = stored(keyed.select(F.explode("keys").alias("key")))

    stride = max(stride, sample.count() // MAX_BUCKETS + 1)
    indexed = sample.orderBy("key").withColumn("place", F.monotonically_increasing_id())
    splitters = np.sort(
        np.array(
            indexed.filter(F.col("place") % stride == 0).toArrow()["key"].to_pylist(),
            layout.key,
        )
    )
    prefixes = splitters.astype(f"S{layout.lead}")
    return np.where(
        np.isin(prefixes, _find_hot_prefixes(splitters, layout)), splitters, prefixes
    )


def _sample_keys(layout: SuffixLayout, doc_id: int, piece: bytes, offset: int) -> tuple:
    suffix_arrays = layout.suffixes(doc_id, piece, offset=offset)
    return (
        [
            key
            for records in suffix_arrays
            for key in layout.range_keys(records).tolist()
        ],
    )


def _find_hot_prefixes(splitters: np.ndarray, layout: SuffixLayout) -> np.ndarray:
    prefixes = splitters.astype(f"S{layout.lead}")
    return prefixes[1:][prefixes[1:] == prefixes[:-1]]


def _sort_suffixes(
    texts: DataFrame, layout: SuffixLayout, splitters: np.ndarray
) -> DataFrame:
    splitters_bc = texts.sparkSession.sparkContext.broadcast(splitters)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for records in _coalesce_arrays(
            records for row in _iter_rows(batches) for records in layout.suffixes(*row)
        ):
            bucket = np.searchsorted(
                splitters_bc.value, layout.range_keys(records), side="right"
            )
            order = np.argsort(bucket, kind="stable")
            buckets, starts = np.unique(bucket[order], return_index=True)
            blocks = [
                compressor.compress(records.take(indices).tobytes())
                for indices in np.split(order, starts[1:])
            ]
            yield pa.record_batch({"bucket": buckets, "block": blocks})

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for bucket, rows in groupby(_iter_rows(batches), itemgetter(0)):
            records = np.frombuffer(
                b"".join(decompressor.decompress(block) for _, block in rows),
                layout.record,
            )
            hot_prefixes = _find_hot_prefixes(
                splitters_bc.value[max(bucket - 2, 0) : bucket + 2], layout
            )
            prefixes = layout.leads(records).copy().view(hot_prefixes.dtype).ravel()
            yield from layout.findings(records, np.isin(prefixes, hot_prefixes))

    blocks = texts.mapInArrow(partition_suffixes, "bucket long, block binary")
    shuffled = blocks.repartition(
        get_shuffle_partitions(texts.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    return shuffled.mapInArrow(sort_buckets, MATCHES_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _coalesce_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small record arrays into batches large enough to sort into blocks efficiently."""
    buffer = bytearray()
    for array in arrays:
        buffer += array.tobytes()
        if len(buffer) >= _SUFFIXES_PER_FLUSH * array.itemsize:
            yield np.frombuffer(buffer, array.dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, array.dtype)


def _remove_byte_spans(text: bytes | None, spans: list[dict]) -> tuple:
    return len(text or b""), b"".join(slices_outside_spans(text or b"", spans))
