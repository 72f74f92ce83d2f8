"""Tests for source mixing: target sizes, balanced and unbiased cube sampling, and document replication."""

import random
from collections import defaultdict
from itertools import cycle, islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewflow.llm import cube
from brewflow.llm.mixing import (
    sample_mixture,
    named_weights,
    cyclic_weights,
    word_count,
)
from brewflow.llm.selection import replicate_documents
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import documents


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.array([5_000, *rng.integers(1, 300, 50), *[7] * 6, 0, 0, 0])
    probs = rng.uniform(0.1, 0.9, 60)
    samples = np.array([cube.run_flight_phase(probs, sizes, rng) for _ in range(1_500)])
    assert np.allclose(samples @ sizes, probs @ sizes) and np.allclose(
        samples.sum(axis=1), probs.sum()
    )
    assert cube.is_fractional(samples).sum(axis=1).max() <= cube.LANDING_SIZE
    assert abs(samples.mean(axis=0) - probs).max() < 0.05


def test_landing_phase_selects_closest_rounding():
    rounded = cube.run_landing_phase(
        np.array([1, 0.2, 0.5, 0.5, 0]),
        np.array([9, 100, 30, 10, 9]),
        np.random.default_rng(0),
    )
    assert rounded.tolist() == [1, 0, 1, 1, 0]


@pytest.mark.parametrize("block_documents", [2_000, 120])
def test_sampling_is_deterministic_and_meets_source_targets(spark, block_documents):
    rng = random.Random(1)
    names = ["B", "a", "hot", "é", "￿", "😀", None]
    sources = rng.choices(names, [1, 3, 8, 4, 2, 3, 3], k=4_000)
    docs = documents(
        spark,
        [
            (i, None, None, name, int(rng.lognormvariate(5, 1)))
            for i, name in enumerate(sources)
        ],
    )

    def collect_sample(df):
        return sample_mixture(
            df, F.col("n_chars"), cyclic_weights([5, 2, 1]), 1.5, 2, 0, block_documents
        ).collect()

    sampled_rows = collect_sample(docs)
    rows_by_source = defaultdict(list)
    assert_rows_equal(collect_sample(docs.repartition(3)), sampled_rows)
    assert sorted(row.doc_id for row in sampled_rows) == list(range(4_000))
    for row in sampled_rows:
        rows_by_source[row.source].append(row)
    sizes = [sum(row.size for row in rows_by_source[name]) for name in names]
    targets = brute_force.compute_mixing_targets(
        sizes, list(islice(cycle([5, 2, 1]), len(names))), 1.5, 2
    )
    for name, size, target in zip(names, sizes, targets):
        rows, rate = rows_by_source[name], target / size
        assert all(
            row.source_size == size and abs(row.target - target) < 1e-6 for row in rows
        )
        assert all(abs(row.copies - rate) < 1 for row in rows)
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            target, rel=0.01
        )
        assert sum(row.copies for row in rows) == pytest.approx(
            rate * len(rows), abs=cube.LANDING_SIZE / 2
        )


def test_handles_nulls_duplicate_rows_long_text_and_empty_input(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c", None, None),
        (2, "w " * 300_000, None, "long"),
    ]
    docs = documents(
        spark,
        [
            *rows,
            (3, None, None, "void"),
            (4, "", None, "void"),
            (5, "x", None, "unwanted"),
        ],
    )
    weights = named_weights({None: 1, "long": 1, "void": 1})
    mixture_df = sample_mixture(docs, word_count(), weights, volume=9)
    assert_rows_equal(
        mixture_df.select("doc_id", "size", "target", "copies"),
        [
            *[(1, 2, 10, 2)] * 2,
            (None, 1, 10, 2),
            (2, 300_000, 600_000, 2),
            (3, 0, 0, 0),
            (4, 0, 0, 0),
            (5, 1, 0, 0),
        ],
    )
    replicated_df = replicate_documents(docs, mixture_df)
    assert replicated_df.columns == docs.columns
    assert_rows_equal(
        replicated_df.select("doc_id", "copies"),
        [(1, "extra")] * 4 + [(2, "extra")] * 2,
    )
    assert sample_mixture(docs.limit(0), word_count(), weights).collect() == []
