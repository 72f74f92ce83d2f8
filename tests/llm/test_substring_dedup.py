"""Test the wavelet tree, FM-index and substring deduplication against brute-force implementations."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brewflow.llm import plans
from brewflow.llm.fm_index import FmIndex, WaveletTree
from brewflow.llm.substring_dedup import remove_repeated_words
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    assign_doc_ids,
    generate_overlapping_texts,
    generate_random_text,
    load_sample_texts,
)


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    _, sequence, counts = np.unique(
        rng.zipf(1.5, 20_000), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 300)
    ends = rng.integers(20_001, size=(2, 300))
    expected = [
        [
            np.count_nonzero(sequence[:end] == symbol)
            for symbol, end in zip(symbols, row)
        ]
        for row in ends
    ]
    assert tree.rank(symbols, ends).tolist() == expected
    entropy_bits = -(counts * np.log2(counts / counts.sum())).sum()
    assert (
        8 * tree.words.nbytes
        < entropy_bits + len(sequence)
        < 0.7 * len(sequence) * np.log2(len(counts))
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(-2, 2), st.text("abc", min_size=1, max_size=12)),
        min_size=1,
        max_size=8,
    )
)
def test_matching_statistics_only_match_lower_doc_ids(docs):
    doc_ids = np.array([doc_id for doc_id, _ in docs])
    lengths = np.array([len(text) for _, text in docs])
    symbols = (
        np.unique(list("".join(text for _, text in docs)), return_inverse=True)[1] + 1
    )

    def get_longest_match_length(suffix: str, query_doc_id: int) -> int:
        earlier_text = "|".join(text for doc_id, text in docs if doc_id < query_doc_id)
        return max(
            length
            for length in range(len(suffix) + 1)
            if suffix[:length] in earlier_text
        )

    expected = [
        get_longest_match_length(text[start:], query_doc_id)
        for query_doc_id, text in docs
        for start in range(len(text))
    ]
    assert (
        FmIndex(symbols, lengths, doc_ids)
        .matching_statistics(symbols, lengths, doc_ids)
        .tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "shard_passages"),
    [(13, 7, 25_000), (13, 2, 40), (4, 4, 60)],
)
def test_deduplication_matches_brute_force_regardless_of_sharding(
    spark, min_words, anchor_words, shard_passages
):
    overlapping_texts = generate_overlapping_texts(
        anchor_words,
        120,
        ["a", "A", "b,", "é", "c\n", "d e", "\0", *"fghij"],
        " ",
        3 * min_words,
    )
    texts = assign_doc_ids(
        [
            *overlapping_texts,
            *EDGE_CASE_TEXTS,
            "z " * 12,
            "z " * 13,
            "z " * 500,
            "y x " * 40,
        ]
    )
    actual_df = remove_repeated_words(
        documents(spark, texts), min_words, anchor_words, shard_passages
    )
    assert index_by_doc_id(
        actual_df, "spans", "kept_text"
    ) == brute_force.remove_duplicate_word_spans(texts, min_words)


def test_very_long_texts(spark):
    text = generate_random_text(random.Random(2), 60_000)
    texts = {
        1: text,
        2: text.replace("abc", "edited"),
        3: "la " * 100_000,
        4: "la " * 50_000,
    }
    actual = index_by_doc_id(
        remove_repeated_words(documents(spark, texts)), "spans", "kept_text"
    )
    assert actual == brute_force.remove_duplicate_word_spans(texts, 13)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    text = generate_random_text(random.Random(0), 13)
    docs_df = documents(
        spark, [(1, text), (1, text), (2, text), (2, text), (None, text), (3, None)]
    )
    expected = [
        *[(1, 13, 0, text), (2, 13, 13, "")] * 2,
        (None, 13, 0, text),
        (3, 0, 0, ""),
    ]
    assert_rows_equal(remove_repeated_words(docs_df).drop("spans"), expected)
    assert remove_repeated_words(docs_df.limit(0)).collect() == []


def test_texts_with_same_doc_id_have_independent_spans(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (2, "a b c d"), (2, "w x y z"), (2, "w x y")]
    )
    deduplicated_df = remove_repeated_words(
        docs_df, min_words=3, anchor_words=2
    ).select("doc_id", "kept_text")
    assert_rows_equal(
        deduplicated_df, [(1, "a b c"), (2, "d"), (2, "w x y z"), (2, "w x y")]
    )


def test_plan_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    expected = []
    for doc_id, (spans, kept_text) in brute_force.remove_duplicate_word_spans(
        texts, 13
    ).items():
        removed_word_count = sum(span["end"] - span["start"] for span in spans)
        expected.append(
            (
                doc_id,
                len(brute_force.split_words(texts[doc_id])),
                removed_word_count,
                sha256(kept_text.encode()).hexdigest(),
            )
        )
    assert_rows_equal(plans.substring_dedup(spark, sample_dir), expected)
