"""Tests that winnowing finds exactly the same matches as a brute-force comparison of all windows."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brewflow.llm import plans
from brewflow.llm.arrays import select_minimizers
from brewflow.llm.decontamination import find_contamination
from brewflow.operators import lookups
from tests.helpers import assert_rows_equal, make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    BENCHMARK_ITEM_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    assign_doc_ids,
    generate_overlapping_texts,
    generate_random_text,
    load_sample_texts,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 9))
def test_selects_leftmost_minimum_hash_per_window(values, width):
    minimizers = zip(
        *select_minimizers(np.array(values, np.uint64) << np.uint64(32), width)
    )
    expected = [
        start + window.index(min(window))
        for start, window in enumerate(brute_force.get_ngrams(values, width))
    ]
    assert [
        position for position, first, last in minimizers for _ in range(first, last + 1)
    ] == expected


@pytest.mark.parametrize(("gram", "filter_words"), [(7, 2**20), (2, 1)])
def test_matches_brute_force_across_ngram_and_filter_sizes(spark, gram, filter_words):
    overlapping_texts = generate_overlapping_texts(
        gram, 140, ["a", "B", "c,", "d-e", "É", "é", "7", "f\n"], " ", 40
    )
    items = dict(
        enumerate(
            [
                *overlapping_texts[:12],
                "a b C",
                "É é 7 a b c a",
                "two words",
                "x",
                "?!",
                "",
                None,
                "z " * 12,
            ]
        )
    )
    long_text = (
        f"{generate_random_text(random.Random(1), 100_000)} {overlapping_texts[0]}"
    )
    texts = assign_doc_ids(
        [*overlapping_texts[8:], *EDGE_CASE_TEXTS, "z " * 9, "z " * 30, long_text]
    )
    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, items.items(), BENCHMARK_ITEM_SCHEMA),
        10,
        gram,
        filter_words,
    )
    assert index_by_doc_id(
        result_df, "n_words", "spans", "item_ids"
    ) == brute_force.contamination(texts, items)


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_common_phrase_shorter_than_window_is_not_flagged(
    spark, monkeypatch, broadcast_bytes
):
    """A naive many-to-many join on fingerprint would produce a billion rows for this input."""
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    phrase = "which of the following is the best answer to"
    items = {i: f"{phrase} question{i}" for i in range(2_000)} | {-1: "z " * 20_000}
    texts = {i: f"{phrase} remark{i}" for i in range(2_000)} | {
        -1: "z " * 50_000,
        -2: f"So {phrase} question7?",
    }
    result_df = find_contamination(
        documents(spark, texts), make_df(spark, items.items(), BENCHMARK_ITEM_SCHEMA)
    )
    assert index_by_doc_id(result_df, "n_hit", "item_ids") == dict.fromkeys(
        texts, (0, [])
    ) | {-1: (50_000, [-1]), -2: (10, [7])}


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs = documents(
        spark,
        [
            (None, "the answer"),
            (1, "The ANSWER!"),
            (1, "The ANSWER!"),
            (1, "other"),
            (2, "hidden"),
        ],
    )
    items = make_df(
        spark,
        [(5, "the answer"), (5, "the answer"), (None, "hidden")],
        BENCHMARK_ITEM_SCHEMA,
    )
    assert_rows_equal(
        find_contamination(docs, items).selectExpr(
            "doc_id", "n_hit", "contaminated", "string(item_ids)"
        ),
        [
            (None, 2, True, "[5]"),
            *[(1, 2, True, "[5]")] * 2,
            (1, 0, False, "[]"),
            (2, 1, True, "[]"),
        ],
    )
    assert_rows_equal(
        find_contamination(docs, items.limit(0)).select("contaminated"), [(False,)] * 5
    )
    assert find_contamination(docs.limit(0), items).collect() == []


def test_plan_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = []
    reference = brute_force.contamination(
        load_sample_texts(sample_dir), load_sample_texts(sample_dir, "benchmark")
    )
    for doc_id, (n_words, spans, item_ids) in reference.items():
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        n_hit = sum(span["end"] - span["start"] for span in spans)
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert_rows_equal(plans.decontamination(spark, sample_dir), expected)
