"""Tests for line-level cleaning and quality filtering, using synthetic navigation, boilerplate and garbled lines."""

import random

import pytest

from brewflow.llm import plans
from brewflow.llm.quality import QualityRules, clean_lines, get_line_reject_reason
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    assign_doc_ids,
    generate_overlapping_texts,
    generate_random_text,
)


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ("Home | About us | Contact", "navigation"),
        ("Shop > Coffee > Beans.", "navigation"),
        ("» Read more...", "navigation"),
        ("Home is where the coffee is.", None),
        (
            "If one side of the sum | is larger than the other side is | then the whole of the sum is void.",
            None,
        ),
        ("Copyright 2020 Example. ALL RIGHTS RESERVED.", "boilerplate"),
        ("This site uses cookies.", "boilerplate"),
        (
            "The court read the privacy policy "
            + "and more " * 15
            + "before it ruled.",
            None,
        ),
        ("A heading without an end", "punctuation"),
        ('She said: "It ends here."', None),
        ("これは文です。", None),
        ("A line of prose that was wrapped before its sentence could", None),
        ("keyword " * 101, "punctuation"),
        ("BUY!! NOW!! CHEAP!!", "punctuation"),
        ("deal### of$$$ the day.", "punctuation"),
        ("It costs $5 & no more than that.", None),
    ],
)
def test_line_reject_reason(line, fault):
    assert (
        get_line_reject_reason(line.encode(), len(line.split()), False, QualityRules())
        == fault
    )


def test_base_metrics_match_brute_force(spark):
    overlapping_texts = generate_overlapping_texts(
        1, 60, ["a", "b", "é", "#", "<x>", "\n", "\n", "c.\n", "\t"], " ", 90
    )
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *overlapping_texts,
            "a b c a b c",
            "a a a a",
            generate_random_text(random.Random(1), 200_000),
        ]
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = {
        doc_id: brute_force.compute_quality_metrics(text)
        for doc_id, text in texts.items()
    }
    assert (
        index_by_doc_id(clean_lines(documents(spark, texts)), *metric_columns)
        == expected
    )


def test_removes_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    body = " ".join(f"w{number:03d}" for number in range(69)) + " end."
    texts = {
        1: f"{body}\n\n{'x' * 120}",
        2: f"{'x' * 121}\n{body}",
        3: f"Menu\nSee you soon.\n{body}\nSee you soon.",
    }
    cleaned_df = clean_lines(documents(spark, texts))
    assert index_by_doc_id(
        cleaned_df,
        "kept",
        "clean_text",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
    ) == {
        1: (True, f"{body}\n", 0, 0, 1),
        2: (False, body, 0, 0, 1),
        3: (True, f"See you soon.\n{body}", 1, 1, 0),
    }


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    cleaned_df = clean_lines(documents(spark, [(None, None), (1, ""), (1, "")]))
    expected = [(None, None, False, "extra"), *[(1, "", False, "extra")] * 2]
    assert_rows_equal(
        cleaned_df.select("doc_id", "clean_text", "kept", "size"), expected
    )
    assert clean_lines(documents(spark, [])).collect() == []


def test_filter_results_match_sample_labels(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    result_df = (
        plans.quality_rules(spark, f"{data_root}/sf0.01")
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert_rows_equal(
        result_df.select("quality", "kept").distinct(), [(0, False), (1, True)]
    )
