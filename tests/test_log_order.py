"""Tests that a backlog is processed in log order regardless of file layout."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.plans.shared_sql import DRINKS
from brewflow.sources.dataset import read_table
from brewflow.sources.locations import open_topics
from brewflow.streaming.analytics import aggregates_job
from brewflow.streaming.log_order import for_each_range
from brewflow.streaming.monitors import throughput_job
from brewflow.streaming.nutrition_join import pairs_job
from brewflow.streaming.readers import once_only_reader_job
from tests.helpers import assert_rows_equal, drink, make_df, run_sql
from tests.test_analytics import expected_aggregates, get_latest_amounts


@pytest.mark.parametrize("is_sorted", [True, False])
def test_multi_file_backlog_processed_in_ranges_matches_brute_force(
    spark, work, data_root, is_sorted
):
    records = read_table(spark, f"{data_root}/sf0.01", "drink_records").withColumn(
        "topic", F.lit("drinks")
    )
    work.topics.append(
        records.repartitionByRange(8, "seq") if is_sorted else records.repartition(8)
    )
    aggregates_job(
        work.topics.stream("drinks"), work.topics, work.checkpoint, range_records=7_000
    ).catch_up()

    assert work.topics.appends(topic_names.TUMBLING_METRICS) == 3
    rows = run_sql(
        f"SELECT seq, ms, milk_type, calories FROM {DRINKS}", f"{data_root}/sf0.01"
    ).to_pylist()
    expected = expected_aggregates([tuple(row.values()) for row in rows])
    assert_rows_equal(get_latest_amounts(work, *topic_names.AGGREGATE_TOPICS), expected)


def test_restart_reprocesses_only_the_failed_range(spark, work):
    calls = []

    def process_range(df, label):
        calls.append((label, sorted(row.seq for row in df.collect())))
        if len(calls) == 2:
            raise OSError("made-up outage")

    work.deliver(
        make_df(
            spark, [drink(seq, 0) for seq in random.Random(0).sample(range(30), 30)]
        )
    )
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        for_each_range(
            work.inbox(), process_range, work.checkpoint, range_records=10
        ).catch_up()
    for_each_range(
        work.inbox(), process_range, work.checkpoint, range_records=1_000
    ).catch_up()
    assert calls.pop(1) == calls[1]
    assert [seqs for _, seqs in calls] == [
        list(range(start, start + 10)) for start in (0, 10, 20)
    ]


def test_out_of_order_batch_fails_without_publishing(spark, work):
    work.deliver(make_df(spark, [drink(5, 60_000)]))
    throughput_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    work.deliver(make_df(spark, [drink(4, 0), drink(6, 60_000)]))
    with pytest.raises(StreamingQueryException, match="seq 4 came after seq 5"):
        throughput_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    assert work.topics.appends(topic_names.TUMBLING_METRICS) == 1


def test_rejects_multiple_topic_partitions(spark, work):
    work.deliver(make_df(spark, [drink(1, 0), drink(2, 0)]))
    with pytest.raises(StreamingQueryException, match="several partitions"):
        throughput_job(
            work.inbox().withColumn("msg_partition", F.col("seq")),
            work.topics,
            work.checkpoint,
        ).catch_up()


@pytest.mark.parametrize(
    "job", [aggregates_job, throughput_job, pairs_job, once_only_reader_job]
)
@pytest.mark.parametrize("cap", ["maxBytesPerTrigger", "maxFilesPerTrigger"])
def test_rejects_file_source_rate_limits(spark, work, job, cap):
    topics = open_topics(spark, f"{work.output}?{cap}=1")
    with pytest.raises(ValueError, match=f"{cap} takes files by age"):
        job(
            topics.stream("drinks"),
            work.rejects if job is once_only_reader_job else topics,
            work.checkpoint,
        )
