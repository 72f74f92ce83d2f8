"""Tests for line deduplication: patience diff alignment and candidate pair selection."""

import random
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brewflow.llm import line_dedup, plans
from brewflow.llm.line_dedup import remove_shared_blocks
from brewflow.llm.patience import IndexedSequence, find_common_blocks
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    assign_doc_ids,
    generate_overlapping_texts,
    generate_random_text,
    load_sample_texts,
)


def dedup_lines_brute_force(
    texts: dict[int, str | None], min_block_chars: int = 100
) -> dict[int, tuple]:
    """Align each document with every earlier one and return its deduplicated text and partner ids."""
    raw_lines = {
        doc_id: text.split("\n") for doc_id, text in texts.items() if text is not None
    }
    indexed_lines = {
        doc_id: IndexedSequence(line.strip(" \t\r\x0b\x0c") for line in lines)
        for doc_id, lines in raw_lines.items()
    }
    results = dict.fromkeys(texts, (None, []))
    for doc_id, lines in indexed_lines.items():
        partner_by_line = {}
        for earlier_id in sorted(
            other_id for other_id in indexed_lines if other_id < doc_id
        ):
            for _, start, length in find_common_blocks(
                indexed_lines[earlier_id], lines
            ):
                if sum(map(len, lines[start : start + length])) >= min_block_chars:
                    partner_by_line = (
                        dict.fromkeys(range(start, start + length), earlier_id)
                        | partner_by_line
                    )
        kept_text = "\n".join(
            line
            for pos, line in enumerate(raw_lines[doc_id])
            if pos not in partner_by_line
        )
        results[doc_id] = (kept_text, sorted(set(partner_by_line.values())))
    return results


def expected_deduplicated_texts(texts: dict[int, str | None]) -> dict[int, str | None]:
    return {
        doc_id: kept_text
        for doc_id, (kept_text, _) in dedup_lines_brute_force(texts).items()
    }


def test_alignment_anchors_on_unique_items():
    assert find_common_blocks("xxxxAB", "ABxxxx") == [(4, 0, 2)]
    assert find_common_blocks("ABCDE", "DEABC") == [(0, 2, 3)]
    assert find_common_blocks("1x2A3x4", "5x6A7x8") == [(1, 1, 1), (3, 3, 1), (5, 5, 1)]
    assert find_common_blocks("aaaa", "aaaa") == [(0, 0, 4)]
    assert find_common_blocks("", "a") == []


@settings(deadline=None, database=None)
@given(st.text("abcdefgh", max_size=25), st.text("abcdefgh", max_size=25))
def test_common_blocks_are_equal_ordered_and_maximal(left, right):
    blocks = find_common_blocks(left, right)
    assert all(left[i : i + length] == right[j : j + length] for i, j, length in blocks)
    blocks_with_sentinels = [(0, 0, 0), *blocks, (len(left), len(right), 0)]
    for (i, j, length), (next_i, next_j, _) in pairwise(blocks_with_sentinels):
        assert i + length <= next_i and j + length <= next_j
        left_gap = left[i + length : next_i]
        right_gap = right[j + length : next_j]
        assert not (left_gap and right_gap) or (
            left_gap[0] != right_gap[0] and left_gap[-1] != right_gap[-1]
        )


def test_sequence_index_is_reused_across_alignments():
    hash_calls = []

    class HashCountingInt(int):
        def __hash__(self) -> int:
            hash_calls.append(self)
            return int(self)

    long_seq = IndexedSequence(map(HashCountingInt, range(2_000)))
    for start in range(1, 1_000):
        short_seq = [-1, start, start + 1, -2]
        assert find_common_blocks(long_seq, short_seq) == [(start, 1, 2)]
        assert find_common_blocks(short_seq, long_seq) == [(1, start, 2)]
    # Inserting an item into the index hashes it twice.
    assert len(hash_calls) < 3 * len(long_seq)


def test_removes_long_blocks_from_later_documents_but_keeps_short_footer(spark):
    a = "a" * 50
    b = "b" * 50
    c = "c" * 49
    footer = "Thank you for reading our pages."
    texts = {
        1: f"{a}\n{b}\n{c}\nfirst",
        2: f"new\n  {a}\r\n{b}\nend",
        3: f"{b}\n{c}\nshort",
    }
    texts |= {doc_id: f"{doc_id}\n{footer}" for doc_id in range(10, 40)}
    texts |= dict.fromkeys(range(100, 1_600), "copy " * 30)
    expected = {doc_id: (text, []) for doc_id, text in texts.items()}
    expected |= {2: ("new\nend", [1])} | dict.fromkeys(range(101, 1_600), ("", [100]))
    assert (
        index_by_doc_id(
            remove_shared_blocks(documents(spark, texts)), "kept_text", "partner_ids"
        )
        == expected
    )


def test_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [
        "",
        " ",
        *[generate_random_text(rng, rng.randint(1, 8)) for _ in range(400)],
    ]
    long_text = "\n".join(
        f"line number {number} of a very long text" for number in range(30_000)
    )
    overlapping_texts = generate_overlapping_texts(3, 60, vocabulary, "\n", 14)
    texts = assign_doc_ids(
        [
            *overlapping_texts,
            *EDGE_CASE_TEXTS,
            long_text,
            long_text.replace("777", "edited"),
        ]
    )
    actual = index_by_doc_id(remove_shared_blocks(documents(spark, texts)), "kept_text")
    assert actual == {
        doc_id: (text,) for doc_id, text in expected_deduplicated_texts(texts).items()
    }


@pytest.mark.parametrize("holders", [5, 60])
def test_removes_duplicates_when_first_candidate_does_not_align(spark, holders):
    passage = generate_random_text(random.Random(0), 60)
    texts = {
        doc_id: f"head {doc_id}\n{passage}\ntail {doc_id}"
        for doc_id in range(2, holders + 1)
    }
    texts[1] = f"one\n{passage}\ntwo\n{passage}\nthree"
    actual = index_by_doc_id(
        remove_shared_blocks(documents(spark, texts)), "kept_text", "partner_ids"
    )
    assert actual[holders] == (f"head {holders}\ntail {holders}", [2])
    assert actual == dedup_lines_brute_force(texts)


def test_removes_duplicate_whose_lines_first_appear_in_separate_documents(spark):
    lines = [letter * 80 for letter in "abcdef"]
    texts = dict(enumerate(lines)) | dict.fromkeys([10, 11], "\n".join(lines))
    expected = {doc_id: (text, []) for doc_id, text in texts.items()} | {11: ("", [10])}
    assert (
        index_by_doc_id(
            remove_shared_blocks(documents(spark, texts)), "kept_text", "partner_ids"
        )
        == expected
    )


def test_finds_match_after_many_candidates_that_do_not_align(spark):
    passage = "\n".join(f"menu entry {number}" for number in range(10))
    texts = {
        doc_id: f"a{doc_id}\n{passage}\nb{doc_id}\n{passage}\na{doc_id + 1}"
        for doc_id in range(70)
    }
    texts |= {
        doc_id: f"head {doc_id}\n{passage}\ntail {doc_id}" for doc_id in (100, 101)
    }
    actual = index_by_doc_id(
        remove_shared_blocks(documents(spark, texts)), "kept_text", "partner_ids"
    )
    assert actual[101] == ("head 101\ntail 101", [100])
    assert actual == dedup_lines_brute_force(texts)


@pytest.mark.parametrize("max_rare_holders, min_block_chars", [(20, 100), (150, 60)])
def test_matches_brute_force_on_frequent_lines_in_random_order(
    spark, max_rare_holders, min_block_chars
):
    rng = random.Random(max_rare_holders)
    vocabulary = [
        letter * n_chars
        for letter, n_chars in zip("abcdefghi", [0, 3, 15, 30, 40, 50, 60, 99, 120])
    ]
    texts = assign_doc_ids(
        "\n".join(rng.choices([*vocabulary, str(i)], k=rng.randint(1, 12)))
        for i in range(300)
    )
    result_df = remove_shared_blocks(
        documents(spark, texts), max_rare_holders, min_block_chars=min_block_chars
    )
    assert index_by_doc_id(
        result_df, "kept_text", "partner_ids"
    ) == dedup_lines_brute_force(texts, min_block_chars)


def test_candidate_pair_count_stays_linear_for_common_passages(spark, monkeypatch):
    pair_counts = []
    original_fn = line_dedup._with_guests

    def record_pair_count(docs, pairs):
        pair_counts.append(pairs.count())
        return original_fn(docs, pairs)

    monkeypatch.setattr(line_dedup, "_with_guests", record_pair_count)
    single_line, repeated_line = "x" * 100, "y" * 100
    texts = {i: f"a{i}\n{single_line}\nb{i // 2}\nc{i}" for i in range(1_500)}
    texts |= {
        i: f"a{i}\n{repeated_line}\nb{i}\n{repeated_line}\nc{i}"
        for i in range(2_000, 3_500)
    }
    assert (
        remove_shared_blocks(documents(spark, texts)).filter("n_removed > 0").count()
        == 1_499
    )
    assert sum(pair_counts) <= 2 * len(texts)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    line = "x" * 100
    docs = documents(
        spark,
        [(1, line), (1, line), (2, line), (2, line), (None, line), (3, None), (4, "")],
    )
    assert_rows_equal(
        remove_shared_blocks(docs).drop("spans", "partner_ids"),
        [
            *[(1, 1, 0, line), (2, 1, 1, "")] * 2,
            (None, 1, 0, line),
            (3, 0, 0, None),
            (4, 1, 0, ""),
        ],
    )
    assert remove_shared_blocks(docs.limit(0)).collect() == []


def test_different_texts_with_same_id_get_separate_spans(spark):
    a, b = "a" * 100, "b" * 100
    docs = documents(
        spark, [(1, a), (2, f"{a}\nrest"), (2, f"{b}\nother"), (3, f"new\n{b}")]
    )
    result_df = remove_shared_blocks(docs).select("doc_id", "kept_text")
    assert_rows_equal(result_df, [(1, a), (2, "rest"), (2, f"{b}\nother"), (3, "new")])


def test_handles_document_with_tens_of_thousands_of_matches(spark):
    entries = {
        doc_id: f"entry {doc_id}".ljust(100, ".")
        for doc_id in range(-15_000, 15_001)
        if doc_id
    }
    texts = {doc_id: f"{doc_id}\n{entry}" for doc_id, entry in entries.items()} | {
        0: "\n".join(entries.values())
    }
    expected = {
        doc_id: (text if doc_id < 0 else str(doc_id),) for doc_id, text in texts.items()
    }
    expected[0] = ("\n".join(entry for doc_id, entry in entries.items() if doc_id > 0),)
    assert (
        index_by_doc_id(remove_shared_blocks(documents(spark, texts)), "kept_text")
        == expected
    )


def test_plan_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        (i, sha256(text.encode()).hexdigest())
        for i, text in expected_deduplicated_texts(
            load_sample_texts(sample_dir)
        ).items()
    ]
    assert_rows_equal(
        plans.line_dedup(spark, sample_dir).select("doc_id", "kept_sha256"), expected
    )
