"""Tests for shard balance, contiguous positions and slot map versioning."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from brewflow.llm import plans
from brewflow.llm.sharding import SlotMapStore, assign_shards, write_shards
from tests.helpers import assert_rows_equal
from tests.llm.corpora import index_by_doc_id, documents, load_sample_texts


@pytest.fixture(scope="module")
def docs(spark):
    """Create documents in which a third of the rows have the same text."""
    rng = random.Random(0)
    return documents(
        spark,
        {i: "é" * rng.randrange(200) if i % 3 else "copy" * 50 for i in range(6_000)},
    )


def measure_shard_skew(assignments) -> float:
    """Assert that positions are contiguous within each shard and return ``(max - min) / mean`` of shard bytes."""
    positions_by_shard = defaultdict(list)
    shard_bytes = Counter()
    for shard, position, size in assignments:
        positions_by_shard[shard].append(position)
        shard_bytes[shard] += size
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return (
        (max(shard_bytes.values()) - min(shard_bytes.values()))
        * len(shard_bytes)
        / shard_bytes.total()
    )


def test_resharding_moves_few_records_and_preserves_old_versions(spark, docs, tmp_path):
    assignments_by_version = []
    for version, n_shards in enumerate([8, 9, 8]):
        slot_map = SlotMapStore(spark, str(tmp_path)).rebalance(docs, n_shards)
        assignments = index_by_doc_id(
            assign_shards(docs, slot_map), "shard", "position", "size"
        )
        assert slot_map.version == version
        assert {shard for shard, *_ in assignments.values()} == set(range(n_shards))
        assert measure_shard_skew(assignments.values()) <= 0.01
        assignments_by_version.append(assignments)
    initial, scaled_out, scaled_in = assignments_by_version
    assert {scaled_out[i][0] for i in initial if scaled_out[i][0] != initial[i][0]} == {
        8
    }
    assert {
        scaled_out[i][0] for i in initial if scaled_out[i][0] != scaled_in[i][0]
    } == {8}

    store = SlotMapStore(spark, str(tmp_path))
    assert store.rebalance(docs, 8).version == 2
    assert (
        index_by_doc_id(
            assign_shards(docs.repartition(5), store.read(0)),
            "shard",
            "position",
            "size",
        )
        == initial
    )


def test_rebalancing_new_data_reassigns_few_slots(spark, docs, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    before = store.rebalance(docs.where("doc_id < 500"), 8)
    after = store.rebalance(docs, 8)
    assert (
        0
        < sum(old != new for old, new in zip(before.shard_of_slot, after.shard_of_slot))
        < 100
    )
    assert (
        measure_shard_skew(
            assign_shards(docs, after).select("shard", "position", "size").collect()
        )
        <= 0.01
    )


@pytest.mark.parametrize("hot_id", [None, 0])
def test_hot_key_does_not_skew_shards(spark, tmp_path, hot_id):
    docs = documents(
        spark, [(i if i % 3 else hot_id, f"text {i}") for i in range(6_000)]
    )
    sharded_df = assign_shards(
        docs, SlotMapStore(spark, str(tmp_path)).rebalance(docs, 8)
    )
    assert (
        measure_shard_skew(sharded_df.select("shard", "position", "size").collect())
        <= 0.01
    )
    assert max(Counter(sharded_df.select("virtual_slot").collect()).values()) < 20


def test_written_shards_are_sorted_by_position(spark, docs, tmp_path):
    write_shards(
        assign_shards(docs, SlotMapStore(spark, f"{tmp_path}/maps").rebalance(docs, 3)),
        f"{tmp_path}/out",
    )
    shards = [
        pq.read_table(sorted(shard_dir.glob("part-*")))
        for shard_dir in tmp_path.glob("out/shard=*")
    ]
    assert len(shards) == 3 and sum(map(len, shards)) == 6_000
    assert all(
        shard["position"].to_pylist() == list(range(len(shard))) for shard in shards
    )


def test_handles_nulls_duplicate_rows_long_text_and_empty_input(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    empty_df = documents(spark, [])
    assert assign_shards(empty_df, store.rebalance(empty_df, 3)).collect() == []
    docs = documents(
        spark, [(None, None), (None, ""), (1, "😀"), (1, "😀"), (2, "x" * 3_000_000)]
    )
    sharded_df = assign_shards(docs, store.rebalance(docs, 3))
    measure_shard_skew(sharded_df.select("shard", "position", "size").collect())
    assert_rows_equal(
        sharded_df.select("size", "key"),
        [(size, "extra") for size in (8, 8, 12, 12, 3_000_008)],
    )


def test_plan_shards_sample_data_without_python_udfs(spark, data_root, capsys):
    manifest_df = plans.sharding(spark, f"{data_root}/sf0.01")
    manifest_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
    texts = {
        doc_id: text.encode()
        for doc_id, text in load_sample_texts(f"{data_root}/sf0.01").items()
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    }
    assert (
        index_by_doc_id(manifest_df, "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert (
        measure_shard_skew(manifest_df.select("shard", "slot", "size").collect())
        <= 0.01
    )
