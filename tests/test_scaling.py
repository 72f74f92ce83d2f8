"""Scalability tests for large and skewed input: query plans, partition balance and bounded state."""

import re
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.operators import lookups
from brewflow.operators.decoding import decode_valid_drinks
from brewflow.operators.lateness import advance_windows
from brewflow.operators.lookups import LookupTable
from brewflow.operators.ordered import Ordering, compute_range_boundaries, running_count
from brewflow.operators.pairs import PAIR_ORIGIN_SCHEMA, find_batch_pairs
from brewflow.operators.products import build_nutrient_lookup, with_nutrients
from brewflow.operators.windows import TimeWindows
from brewflow.plans import (
    ingest,
    late_records,
    monitoring,
    nutrition,
    producers,
    product_windows,
    records,
    totals,
)
from brewflow.schemas import PRODUCT_TABLE
from brewflow.storage import get_shared_root
from brewflow.streaming.monitors import MilkSessionMonitor, drink_monitor_job
from brewflow.streaming.nutrition_join import pairs_job
from brewflow.streaming.routing import nutrient_lookup_job
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    at,
    generate_out_of_order_drinks,
    drink,
    parse_drink_records,
    make_df,
    make_nutrition_record,
    settings,
)

NUM_ROWS = 24_000


@pytest.fixture
def as_if_large(spark):
    """Simulate large input by disabling AQE partition coalescing and automatic broadcast joins."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, *mode) -> str:
        capsys.readouterr()
        df.explain(*mode)
        return capsys.readouterr().out

    return capture_plan


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task")).toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("by", [[], ["key"]])
def test_scan_balances_partitions_for_single_key_with_skewed_sequence(spark, by):
    df = spark.range(NUM_ROWS).selectExpr(
        "id * id * id AS seq", "id div 1000000 AS key"
    )
    numbered_df = Ordering.of(df, "seq").scan(df, by, number=running_count())
    assert get_max_partition_fraction(numbered_df.where("number > 0")) < 0.3


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("highs", [1, 200, 399])
def test_batch_join_balances_partitions_for_single_key_and_timestamp(spark, highs):
    readings_df = spark.range(400).selectExpr(
        "'hot' AS msg_key", f"id < {highs} AS is_high", "id AS seq", "1 AS calories"
    )
    pairs_df = find_batch_pairs(readings_df.withColumn("ts", F.lit(at(0))), per_lane=5)
    assert pairs_df.count() == highs * (400 - highs)
    assert get_max_partition_fraction(pairs_df) < 0.3


@pytest.mark.usefixtures("as_if_large")
def test_streaming_join_started_on_empty_topic_distributes_new_hot_key(spark, work):
    readings = [
        make_nutrition_record(seq, seq, 300 if seq % 3 else 100) for seq in range(400)
    ]
    for batch in ([], readings[:200], readings[200:]):
        work.deliver(make_df(spark, batch))
        is_new = F.col("msg_offset") >= work.topics.next_offset()
        pairs_job(work.inbox(), work.topics, work.checkpoint, per_lane=10).catch_up()
        pairs_df = work.topics.read(
            topic_names.JOINED_NUTRITION, extra=PAIR_ORIGIN_SCHEMA
        )
        rows_per_task = [
            size
            for _, size in pairs_df.where(is_new)
            .groupBy(F.shiftright("msg_offset", 33))
            .count()
            .collect()
        ]
        assert not batch or max(rows_per_task) < 0.3 * sum(rows_per_task)
    expected = brute_force.find_join_pairs(
        (seq, seq, "Latte", 300 if seq % 3 else 100) for seq in range(400)
    )
    assert_rows_equal(
        pairs_df.select(*PAIR_ORIGIN_SCHEMA.names),
        [(high[0], low[0]) for high, low in expected],
    )


@pytest.mark.parametrize("rows", [NUM_ROWS, 50 * NUM_ROWS])
def test_range_boundaries_are_balanced_and_independent_of_input_partitioning(
    spark, rows
):
    boundaries, other_boundaries = (
        compute_range_boundaries(spark.range(0, rows, 1, num_partitions), "id", 8)
        for num_partitions in (4, 64)
    )
    assert boundaries == other_boundaries
    assert (
        max(end - start for start, end in pairwise([0, *boundaries, rows]))
        < 1.6 * rows / 8
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_lookup_above_broadcast_threshold_uses_salted_join(
    spark, monkeypatch, plan_of, how
):
    skewed_df = spark.range(0, NUM_ROWS, 1, 48).selectExpr(
        "id", "array(0, 1, id, NULL)[int(id % 4)] AS key"
    )
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS key", "-id AS value")
    assert "BroadcastHashJoin" in plan_of(
        LookupTable(lookup_df, ["key"]).join(skewed_df, how)
    )

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    salted_df = LookupTable(lookup_df, ["key"]).join(skewed_df, how)
    assert "Broadcast" not in plan_of(salted_df)
    assert get_max_partition_fraction(salted_df) < 0.3
    assert_rows_equal(salted_df, skewed_df.join(lookup_df, "key", how))


@pytest.fixture
def enriched_drinks(spark, monkeypatch):
    """Return a callable that joins drinks to a product table above the broadcast threshold."""
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    products_df = make_df(
        spark,
        [(product_id, str(product_id), "tall", 0, 0) for product_id in range(100)],
        PRODUCT_TABLE,
    )
    join_key_exprs = [
        "string(id) AS product_name",
        "'tall' AS size",
        "0 AS milk",
        "0 AS whip",
    ]
    drinks_df = spark.range(NUM_ROWS).selectExpr(
        "id AS seq", "1 AS calories", *join_key_exprs
    )
    return lambda: with_nutrients(drinks_df, build_nutrient_lookup(products_df))


@pytest.mark.usefixtures("as_if_large")
def test_large_product_table_uses_shuffled_hash_join_without_sort(
    enriched_drinks, plan_of
):
    plan = plan_of(enriched_drinks())
    assert re.search("ShuffledHashJoin .* BuildRight", plan)
    assert (plan.count("Exchange"), plan.count("FileScan")) == (2, 1)
    assert not re.search("Sort|Aggregate", plan)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("splits_partitions", ["true", "false"])
def test_nutrient_lookup_balances_partitions_for_skewed_join_key(
    spark, work, monkeypatch, splits_partitions
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    seq = F.col("id")
    payload_template = drink(0, 0, name="%s")[2]
    name = F.when(seq % 2 == 0, "Latte").otherwise(F.md5(seq.cast("string")))
    drinks_df = spark.range(0, NUM_ROWS, 1, 16).select(
        seq.alias("seq"), F.format_string(payload_template, name).alias("msg_value")
    )
    work.deliver(drinks_df)
    products_df = make_df(spark, [(1, "Latte", "tall", 1, 0)], PRODUCT_TABLE)
    scaled_down_conf = {
        "spark.sql.adaptive.skewJoin.enabled": splits_partitions,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.files.minPartitionNum": "16",
    }
    with settings(spark, scaled_down_conf):
        nutrient_lookup_job(
            work.inbox(), products_df, work.output, work.checkpoint
        ).catch_up()
    rows_per_task = [
        size
        for _, size in work.read_output().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == NUM_ROWS
    assert max(rows_per_task) < 0.3 * NUM_ROWS


@pytest.mark.usefixtures("as_if_large")
def test_product_table_above_hash_threshold_avoids_hash_join(
    enriched_drinks, monkeypatch, plan_of
):
    monkeypatch.setattr(lookups, "HASHED_BYTES", 0)
    assert "HashJoin" not in plan_of(enriched_drinks())


@pytest.mark.parametrize("length_ms", [30_000, 25_000])
def test_overlapping_windows_above_broadcast_threshold_are_joined_by_slot(
    spark, monkeypatch, length_ms
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    drinks = generate_out_of_order_drinks(3, 500)
    window_spec = TimeWindows(
        *[timedelta(milliseconds=ms) for ms in (length_ms, 10_000, 5_000)]
    )
    actual_df = advance_windows(
        decode_valid_drinks(make_df(spark, drinks)), window_spec, ["calories"]
    )
    expected = brute_force.compute_streaming_windows(
        parse_drink_records(drinks), length_ms, 10_000, 5_000
    )
    assert_rows_equal(
        actual_df.select("window_start", "message_count", "total_calories"), expected
    )


@pytest.mark.parametrize(
    "plan",
    [
        ingest.csv_reload_diff,
        totals.aggregate_changelog,
        monitoring.window_rollup,
        late_records.grace_period_sweep,
        nutrition.nutrition_interval_join,
        nutrition.join_pair_summary,
        nutrition.joined_pair_episodes,
        producers.fanout_pair_audit,
    ],
)
def test_plans_avoid_python_udfs_and_nested_loop_joins(spark, data_root, plan_of, plan):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        plan_of(plan(spark, f"{data_root}/sf0.001")),
    )


def test_filter_parses_json_once_without_shuffle(spark, data_root, plan_of):
    plan = plan_of(records.high_calorie_filter(spark, f"{data_root}/sf0.001"))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


def test_lateness_query_prunes_payload_columns(spark, data_root, plan_of):
    plan = plan_of(
        late_records.late_record_grace(spark, f"{data_root}/sf0.001"), "formatted"
    )
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<seq:bigint,ts:timestamp>"
    }


def test_product_ranking_applies_partial_limit_before_shuffle(
    spark, data_root, plan_of
):
    plan = plan_of(
        product_windows.product_window_leaders(spark, f"{data_root}/sf0.001")
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_streaming_join_evicts_expired_state_on_both_sides(spark, work):
    job = pairs_job(
        work.topics.stream("readings"),
        work.topics,
        work.checkpoint,
        wait=timedelta(hours=1),
    )
    with job.running(timedelta(0)) as (query,):
        for seq, ms in ((0, 0), (2, 10**7), (4, 10**7)):
            readings_df = make_df(
                spark,
                [
                    make_nutrition_record(seq, ms, 300),
                    make_nutrition_record(seq + 1, ms, 100),
                ],
            )
            work.topics.append(readings_df.withColumn("topic", F.lit("readings")))
            query.processAllAvailable()
    assert_rows_equal(
        spark.read.parquet(f"{work.checkpoint}/readings").select("seq"),
        [(2,), (3,), (4,), (5,)],
    )


def test_running_stream_cleans_up_old_state_and_scratch_folders(spark, work):
    def list_scratch_folders() -> set[Path]:
        return set(Path(urlparse(get_shared_root(spark)).path).glob("brewflow-*"))

    initial_folders = list_scratch_folders()
    job = drink_monitor_job(
        work.topics.stream("drinks"),
        work.topics,
        work.checkpoint,
        [MilkSessionMonitor()],
    )
    with job.running(timedelta(0)) as (query,):
        for seq in range(3):
            work.topics.append(
                make_df(spark, [drink(seq, seq)]).withColumn("topic", F.lit("drinks"))
            )
            query.processAllAvailable()
    assert len(list(Path(work.checkpoint, MilkSessionMonitor.name).iterdir())) == 2
    assert list_scratch_folders() == initial_folders
