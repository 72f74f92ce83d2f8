"""Remove word sequences that already appear in an earlier document, using one compressed FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so the data is partitioned by content:

1. Each window of words selects its minimum k-gram hash (minimizer) as its *anchor*. Identical windows share an anchor.
2. Consecutive windows of a document with the same anchor form a *passage*. It is routed to that anchor's shard, unless
   no other document contains the anchor.
3. Each shard indexes its distinct passages. Backward search computes the matching statistics of every passage against
   earlier documents, and matches at least one window long are emitted.
4. Hot anchors are salted across several shards. Their windows that have no match in their own shard are repartitioned
   by a hash of the whole window and searched in a second pass.

Hashes are used only for partitioning. The index compares actual words, so the result is exact.
"""

import math
from collections import defaultdict
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewflow.llm.arrays import (
    hash_ngrams,
    hash_byte_strings,
    select_minimizers,
    ranges,
)
from brewflow.llm.fm_index import FmIndex
from brewflow.llm.skew import find_hot_keys, with_salt
from brewflow.llm.spans import (
    DOCUMENT_KEYS,
    merge_spans,
    slices_outside_spans,
    select_text_variants,
    with_spans,
)
from brewflow.llm.steps import lot, stored, with_udf_columns

# ``starts`` holds the word offsets at which a passage occurs in its document.
_PASSAGES_SCHEMA = "passages array<struct<anchor: long, lane: long, words: binary, starts: array<int>>>"

# A row with null ``words`` is a match of ``length`` words at ``offset`` in a passage. Others are second-pass windows.
_MATCHES_SCHEMA = (
    "doc_id long, variant long, starts array<int>, offset int, length int, words binary"
)

_SAMPLES_PER_SALT = 40
_SALTS_PER_SHARD = 4


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int = 7,
    shard_passages: int = 25_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (removed word ranges) and ``kept_text`` for each row.

    Words are split on ASCII whitespace. A word is removed if it is part of a sequence of ``min_words`` words that also
    occurs in a document with a smaller id, comparing the original texts. ``kept_text`` is the remaining words, joined
    by single spaces. ``anchor_words`` and ``shard_passages`` (the number of passages a task indexes at a time) do not
    affect the result.

    Texts are never truncated; null and empty texts have no words. Rows that share an id are not deduplicated against
    each other, and each is evaluated on its own text, so duplicate rows get identical results. Rows with a null id are
    not compared and keep all their words. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    texts = select_text_variants(docs)
    valid_texts = texts.dropna()
    shared = stored(
        _find_shared_anchors(
            valid_texts,
            min_words,
            anchor_words,
            math.ceil(shard_passages / _SALTS_PER_SHARD),
        )
    )
    extract_passages = partial(_extract_passages, min_words, anchor_words)
    candidates = valid_texts.join(shared, list(DOCUMENT_KEYS))
    doc_passages = with_udf_columns(
        candidates,
        extract_passages,
        ["text", "shared.anchor", "shared.lane"],
        _PASSAGES_SCHEMA,
    )
    passages = doc_passages.select(*DOCUMENT_KEYS, F.inline("passages"))
    passages = passages.withColumns(
        {"route": F.xxhash64("anchor", "lane"), "is_spread": F.col("lane") > 0}
    )
    n_queries = shared.select(F.zeroifnull(F.sum(F.size("shared")))).first()[0]
    search_results = stored(
        _search_shards(passages, min_words, n_queries // shard_passages + 1)
    )

    unmatched_df = search_results.filter("words IS NOT NULL")
    if n_queries := unmatched_df.count():
        starts = F.transform("starts", lambda start: start + F.col("offset"))
        windows = unmatched_df.withColumns(
            {"starts": starts, "route": F.xxhash64("words"), "is_spread": F.lit(False)}
        )
        search_results = search_results.union(
            _search_shards(windows, min_words, n_queries // shard_passages + 1)
        )

    start = F.col("passage_start") + F.col("offset")
    matches = search_results.filter("words IS NULL").withColumn(
        "passage_start", F.explode("starts")
    )
    spans = matches.withColumns({"start": start, "end": start + F.col("length")})
    doc_spans = with_spans(texts, merge_spans(spans, *DOCUMENT_KEYS), *DOCUMENT_KEYS)
    deduped = with_udf_columns(
        doc_spans,
        _remove_word_spans,
        ["text", "spans"],
        "n_words long, n_removed long, kept_text binary",
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", "spans", F.col("kept_text").cast("string")
    )


def _find_shared_anchors(
    texts: DataFrame, min_words: int, anchor_words: int, docs_per_salt: int
) -> DataFrame:
    """For each document, list the ``anchor`` and salt (``lane``) of every anchor it may share with another document.

    Hot anchors are estimated from a sample. They are salted and assumed to be shared, which avoids shuffling all of an
    anchor's rows to one partition.
    """
    get_distinct_anchors = partial(_distinct_anchors, min_words, anchor_words)

    def explode_anchors(df: DataFrame) -> DataFrame:
        doc_anchors = with_udf_columns(
            df, get_distinct_anchors, ["text"], "anchors array<long>"
        )
        return doc_anchors.select(*DOCUMENT_KEYS, F.explode("anchors").alias("anchor"))

    samples_per_salt = min(_SAMPLES_PER_SALT, docs_per_salt)
    sample = explode_anchors(
        texts.filter(lot(*DOCUMENT_KEYS) < samples_per_salt / docs_per_salt)
    )
    hot_keys = stored(
        find_hot_keys(
            sample.groupBy("anchor").count(), "anchor", "count", samples_per_salt
        )
    )
    doc_frequency = F.count("*").over(Window.partitionBy("anchor", "lane"))
    salted_df = with_salt(explode_anchors(texts), hot_keys, "anchor", by=DOCUMENT_KEYS)
    shared = salted_df.withColumn("holders", doc_frequency).filter(
        "holders > 1 OR lane > 0"
    )
    anchor_list = F.collect_list(F.struct("anchor", "lane")).alias("shared")
    return shared.repartition(*DOCUMENT_KEYS).groupBy(*DOCUMENT_KEYS).agg(anchor_list)


def _compute_anchors(
    words: list[bytes], min_words: int, anchor_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start offset and end offset of each passage in a text."""
    hashes = hash_ngrams(hash_byte_strings(words), anchor_words)
    positions, first_window, last_window = select_minimizers(
        hashes, min_words - anchor_words + 1
    )
    return hashes[positions].view(np.int64), first_window, last_window + min_words


def _distinct_anchors(min_words: int, anchor_words: int, text: bytes) -> tuple:
    return (np.unique(_compute_anchors(text.split(), min_words, anchor_words)[0]),)


def _extract_passages(
    min_words: int, anchor_words: int, text: bytes, shared: list[int], lanes: list[int]
) -> tuple:
    words = text.split()
    salt_by_anchor = dict(zip(shared, lanes))
    starts = defaultdict(list)
    for anchor, start, end in zip(
        *[
            column.tolist()
            for column in _compute_anchors(words, min_words, anchor_words)
        ]
    ):
        if anchor in salt_by_anchor:
            starts[anchor, b" ".join(words[start:end])].append(start)
    return (
        [
            (anchor, salt_by_anchor[anchor], passage, offsets)
            for (anchor, passage), offsets in starts.items()
        ],
    )


def _search_shards(passages: DataFrame, min_words: int, n_shards: int) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_shard_matches(shard, min_words)

    sharded = passages.select(
        F.pmod("route", F.lit(n_shards)).alias("shard"),
        *DOCUMENT_KEYS,
        "words",
        "starts",
        "is_spread",
    )
    return sharded.groupBy("shard").applyInArrow(search_shard, _MATCHES_SCHEMA)


def _find_shard_matches(shard: pa.Table, min_words: int) -> pa.Table:
    """Index each distinct passage under its smallest ``doc_id``, then query the index with every passage."""
    encoded = shard["words"].combine_chunks().dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    words = pc.split_pattern(encoded.dictionary, " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    bounds = words.offsets.to_numpy()
    min_doc_ids = np.full(len(words), doc_ids.max())
    np.minimum.at(min_doc_ids, passage_ids, doc_ids)
    index = FmIndex(symbols, np.diff(bounds), min_doc_ids)

    lengths = np.diff(bounds)[passage_ids]
    statistics = index.matching_statistics(
        symbols[ranges(bounds[passage_ids], lengths)], lengths, doc_ids
    )

    n_windows = lengths - min_words + 1
    row, offset = np.repeat(np.arange(len(n_windows)), n_windows), ranges(
        np.zeros_like(n_windows), n_windows
    )
    match_lengths = statistics[ranges(np.cumsum(lengths) - lengths, n_windows)]
    is_maximal = (match_lengths >= min_words) & (
        (offset == 0) | (np.roll(match_lengths, 1) <= match_lengths)
    )
    needs_recheck = (match_lengths < min_words) & shard["is_spread"].to_numpy()[row]
    to_emit = is_maximal | needs_recheck
    row, offset, match_lengths, needs_recheck = (
        row[to_emit],
        offset[to_emit],
        match_lengths[to_emit],
        needs_recheck[to_emit],
    )

    window_words = words.flatten().take(
        ranges(bounds[passage_ids[row]] + offset, needs_recheck * min_words)
    )
    window_bounds = np.append(0, np.cumsum(needs_recheck) * min_words).astype(np.int32)
    recheck_windows = pa.ListArray.from_arrays(
        window_bounds, window_words, mask=pa.array(~needs_recheck)
    )
    location = {name: shard[name].take(row) for name in (*DOCUMENT_KEYS, "starts")} | {
        "offset": offset.astype(np.int32)
    }
    return pa.table(
        {
            **location,
            "length": match_lengths,
            "words": pc.binary_join(recheck_windows, b" "),
        }
    )


def _remove_word_spans(text: bytes | None, spans: list[dict]) -> tuple:
    words = (text or b"").split()
    remaining_words = (
        list(chain.from_iterable(slices_outside_spans(words, spans)))
        if spans
        else words
    )
    return len(words), len(words) - len(remaining_words), b" ".join(remaining_words)
