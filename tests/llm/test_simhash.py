"""Test SimHash grouping, pigeonring search and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from brewflow.llm import plans
from brewflow.llm.components import find_local_roots, find_connected_components
from brewflow.llm.pigeonring import chain_masks, find_spanning_edges
from brewflow.llm.simhash import find_near_duplicate_groups
from brewflow.schemas import LONG, struct_of
from tests.helpers import assert_rows_equal, make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    assign_doc_ids,
    generate_random_text,
    load_sample_texts,
)


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def test_three_bit_differences_pass_at_least_one_chain_filter():
    chains = [chain_masks(-1, head, 4) for head in range(4)]
    for positions in combinations(range(0, 64, 3), 3):
        bits = sum(1 << position for position in positions)
        counts = [[(bits & mask).bit_count() for mask in chain] for chain in chains]
        assert any(
            all(count <= length * 3 / 4 for length, count in enumerate(chain, 1))
            for chain in counts
        )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 512), (3, 40), (5, 512), (0, 512)]
)
def test_spanning_edges_preserve_connectivity_in_dense_cluster(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    variants = {
        centre
        ^ sum(1 << position for position in rng.sample(range(64), rng.randrange(7)))
        for centre in centres * 6 + centres[:1] * 300
    }
    fingerprints = dict(enumerate(map(signed, variants)))
    fingerprints_df = make_df(
        spark, fingerprints.items(), struct_of(id=LONG, fingerprint=LONG)
    )
    edges = find_spanning_edges(fingerprints_df, distance, bucket_size).collect()
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.find_hamming_components(fingerprints, distance)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    ids = rng.sample(range(300), 300)
    random_edges = [tuple(rng.sample(ids[150:], 2)) for _ in range(100)]
    edges = [
        *pairwise(ids[:60]),
        *[(ids[60], leaf) for leaf in ids[61:150]],
        *random_edges,
    ]
    expected = brute_force.components(ids, edges)
    assert dict(enumerate(find_local_roots(300, *np.array(edges).T))) == expected
    actual_df = find_connected_components(
        make_df(
            spark,
            [(max(edge), min(edge)) for edge in edges],
            struct_of(high=LONG, low=LONG),
        )
    )
    assert_rows_equal(
        actual_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    words = generate_random_text(rng, 300).split()
    versions = []
    for _ in range(40):
        words[rng.randrange(300)] = "Edited"
        versions.append(" ".join(words))
    texts = assign_doc_ids(
        [
            *versions,
            *[versions[0]] * 30,
            *EDGE_CASE_TEXTS,
            "two  words",
            "a b c d",
            generate_random_text(rng, 70_000),
        ]
    )
    fingerprints = {
        doc_id: signed(brute_force.simhash(text)) for doc_id, text in texts.items()
    }
    roots = brute_force.find_hamming_components(fingerprints)
    assert len(set(roots.values())) < len(set(fingerprints.values()))
    actual = index_by_doc_id(
        find_near_duplicate_groups(documents(spark, texts)),
        "fingerprint",
        "component_id",
    )
    assert actual == {doc_id: (fingerprints[doc_id], roots[doc_id]) for doc_id in texts}


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    groups_df = find_near_duplicate_groups(
        documents(spark, [(3, "a b"), (3, "a b"), (None, "A B"), (None, "alone")])
    )
    assert_rows_equal(
        groups_df.drop("fingerprint"), [(3, 3), (3, 3), (None, 3), (None, None)]
    )
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_plan_matches_brute_force_on_sample_data(spark, sample_dir):
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    roots = brute_force.find_hamming_components(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", roots[doc_id]) for doc_id, bits in fingerprints.items()
    ]
    assert_rows_equal(plans.simhash_groups(spark, sample_dir), expected)
