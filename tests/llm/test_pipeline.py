"""Tests for the corpus pipeline, using synthetic documents that exercise each stage."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from brewflow.llm.steps import stored
from tests.helpers import make_arrow_table, assert_rows_equal
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    BENCHMARK_ITEM_SCHEMA,
    documents,
    generate_random_text,
)

RNG = random.Random(0)
QUESTION, FIRST, SECOND, LONG = (
    generate_random_text(RNG, n_words) for n_words in (20, 3_000, 80, 60_000)
)
ROWS = [
    (1, FIRST, "en", "web", 0),
    (1, FIRST, "en", "web", 0),
    (2, f"{FIRST} Edited.", "en", "web", 0),
    (3, f"Home | Shop | Help\n{SECOND}", None, None, None),
    (4, f"{generate_random_text(RNG, 80)} {QUESTION}", "en", "web", 0),
    (5, LONG, "en", "books", 0),
    (6, None, "en", "web", None),
    (7, "", "en", "web", 0),
    (None, generate_random_text(RNG, 80), "en", "web", 0),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        make_arrow_table(ROWS, DOCUMENT_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table([(1, QUESTION)], BENCHMARK_ITEM_SCHEMA),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_sharded_output_reflects_all_stages(spark, data_dir):
    output_rows = corpus_pipeline.run(spark, data_dir).collect()
    expected = [
        *[(1, FIRST, len(FIRST)), (3, SECOND, len(SECOND))] * 2,
        (5, LONG, len(LONG)),
    ]
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_chars) for row in output_rows], expected
    )
    assert len({(row.shard, row.slot) for row in output_rows}) == len(output_rows)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [1, 1, 2, 3, 4, 5, None]),
        ("simhash_near_dedup", [1, 3, 4, 5, 6]),
        ("decontamination", [1, 1, 2, 3, 5, 6, 7, None]),
        ("source_mixing", [*[1, 1, 2, 3, 4, 6, 7] * 2, 5]),
        ("sharding", [row[0] for row in ROWS]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, ROWS)
    result_df = stored(stage(spark, docs, data_dir))
    assert_rows_equal(
        result_df.select("doc_id", "kept", "row"),
        [(doc_id, "extra", "extra") for doc_id in ids],
    )
    assert name == "sharding" or result_df.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), data_dir).collect() == []
