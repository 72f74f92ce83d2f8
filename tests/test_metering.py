"""Tests for producer metrics from the streaming metering job and the library's own publishing jobs."""

import json
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.jobs.publishing import PUBLICATION_SCHEMA, publish_fanout, publish_table
from brewflow.operators.metering import SNAPSHOT_ORIGIN_SCHEMA, audit_fanout
from brewflow.operators.reports import decode_producer_snapshots
from brewflow.plans import applications, producers, producers_sql
from brewflow.schemas import (
    PRODUCER_LOG_ENTRY,
    PRODUCER_RUN,
    PRODUCT_TABLE,
    SENT_MESSAGE,
)
from brewflow.sources.tables import FolderTable
from brewflow.storage import CommitFolder
from brewflow.streaming.metering import (
    run_metering_and_finalize,
    metering_job,
    open_run_counters_table,
)
from tests import brute_force
from tests.helpers import assert_rows_equal, at, make_df, uncommit_last_batch, run_sql


def read_snapshots(work):
    return decode_producer_snapshots(
        work.topics.read(topic_names.PRODUCER_METRICS, extra=SNAPSHOT_ORIGIN_SCHEMA)
    )


def create_product_table(spark, work, num_rows: int) -> FolderTable:
    table = FolderTable(spark, work.output)
    table.replace(
        make_df(
            spark,
            [(7 * i, "è" * i, "tall", 0, 0, 350, i) for i in range(num_rows)],
            PRODUCT_TABLE,
        )
    )
    return table


def test_counters_resume_from_checkpoint_and_runs_are_finalized_once(spark, work):
    runs = FolderTable(spark, work.output)
    messages = [
        (i, run_id, "any", None, "Caffè", at(1_000 * i))
        for i, run_id in enumerate([1] * 20 + [9] * 10, 1)
    ]

    def run_metering():
        run_metering_and_finalize(
            work.inbox(SENT_MESSAGE), runs, work.topics, work.checkpoint
        )

    for batch, closed_at in ((messages[:13], None), (messages[13:], at(40_000))):
        runs.replace(
            make_df(
                spark,
                [(1, at(0), closed_at), (2, at(5), at(5)), (3, at(0), None)],
                PRODUCER_RUN,
            )
        )
        work.deliver(make_df(spark, batch, SENT_MESSAGE))
        run_metering()
    uncommit_last_batch(work.checkpoint)
    run_metering()

    assert_rows_equal(
        read_snapshots(work).select(
            "run_id", "total_messages", "is_final", "total_bytes", "messages_per_second"
        ),
        [
            (1, 10, False, 60, 1.0),
            (1, 20, False, 120, 1.0),
            (1, 20, True, 120, 0.5),
            (2, 0, True, 0, None),
        ],
    )
    assert read_snapshots(work).filter("total_messages = 10").first().msg_value == (
        '{"timestamp":"2024-01-01T00:00:10.000Z","total_messages":10,"total_bytes":60,"messages_per_second":1.0}'
    )


def test_rebuilt_metrics_topic_matches_stream_snapshots(spark, data_root):
    rebuilt = decode_producer_snapshots(
        producers.producer_throughput(spark, f"{data_root}/sf0.01")
    )
    assert_rows_equal(
        rebuilt.select(
            "run_id",
            "total_messages",
            "is_final",
            "ts",
            "total_bytes",
            "messages_per_second",
        ),
        run_sql(producers_sql.PRODUCER_METRICS_STREAM, f"{data_root}/sf0.01"),
    )


@pytest.mark.parametrize(
    ("count", "periodic"), [(0, []), (20, [10, 20]), (25, [10, 20])]
)
def test_publish_emits_snapshot_every_ten_messages_and_on_close(
    spark, work, count, periodic
):
    publish_table(create_product_table(spark, work, count), work.topics)
    expected = [*[(total, False) for total in periodic], (count, True)]
    assert_rows_equal(
        read_snapshots(work).select("total_messages", "is_final"), expected
    )


def test_fanout_metrics_cover_both_topics(spark, work):
    publish_fanout(create_product_table(spark, work, 7), work.topics)
    sent = work.topics.read(
        topic_names.DRINKS_INFO, topic_names.NUTRITION_INFO
    ).orderBy("ts", "msg_key", "topic")
    sizes = [len(record.msg_value.encode()) for record in sent.collect()]
    assert_rows_equal(
        read_snapshots(work).select("total_messages", "total_bytes"),
        [(10, sum(sizes[:10])), (14, sum(sizes))],
    )


def test_live_throughput_is_published_between_batches(spark, work):
    publish_table(create_product_table(spark, work, 90), work.topics, instalments=3)
    ms_column = {"ms": F.unix_millis("ts")}
    sent = (
        work.topics.read(topic_names.PRODUCTS, extra=PUBLICATION_SCHEMA)
        .withColumns(ms_column)
        .orderBy("ts", "id")
        .collect()
    )
    *periodic, final = (
        read_snapshots(work)
        .withColumns(ms_column)
        .orderBy("total_messages", "is_final")
        .collect()
    )
    assert (
        len({record.msg_key for record in sent})
        == len(sent)
        == final.total_messages
        == 90
    )
    assert [snapshot.total_messages for snapshot in periodic] == list(range(10, 91, 10))
    assert [snapshot.ms for snapshot in periodic] == [
        record.ms for record in sent[9::10]
    ]
    assert sent[29].msg_offset < periodic[2].msg_offset < sent[30].msg_offset
    assert final.is_final and final.ms >= sent[-1].ms
    for snapshot in (*periodic, final):
        assert snapshot.total_bytes == sum(
            len(record.msg_value.encode()) for record in sent[: snapshot.total_messages]
        )
        assert snapshot.messages_per_second == snapshot.total_messages / (
            (snapshot.ms - sent[0].started_ms) / 1000
        )


def test_each_published_record_is_assigned_to_its_window_and_session(
    spark, data_root, tmp_path
):
    products = spark.read.parquet(f"{data_root}/sf0.01/coffee_products.parquet")
    products.repartition(4).write.parquet(str(tmp_path / "coffee_products.parquet"))
    rows = (
        applications.publish_to_windows_run(spark, str(tmp_path))
        .orderBy("message_no")
        .collect()
    )
    timestamps = [row.sent_ms for row in rows]
    calories = [json.loads(row.msg_value)["calories"] for row in rows]
    assert [row.message_no for row in rows] == list(range(1, products.count() + 1))
    assert (
        timestamps == sorted(timestamps)
        and rows[0].started_ms <= timestamps[0] < timestamps[-1]
    )

    counts = Counter(ts_ms // 30_000 for ts_ms in timestamps)
    sums = Counter()
    for ts_ms, amount in zip(timestamps, calories):
        sums[ts_ms // 30_000] += amount
    sessions = {
        session[:3]
        for session in brute_force.compute_batch_sessions(
            (0, r.sent_ms, r.milk_type, 0) for r in rows
        )
    }
    for row, total_bytes in zip(
        rows, accumulate(len(row.msg_value.encode()) for row in rows)
    ):
        rate = row.message_no / ((row.sent_ms - row.started_ms) / 1000)
        assert (row.total_bytes, row.messages_per_second) == (
            (None, None) if row.message_no % 10 else (total_bytes, rate)
        )
        assert (row.window_count, row.window_calories) == (
            counts[row.sent_ms // 30_000],
            sums[row.sent_ms // 30_000],
        )
        assert (row.milk_type, row.session_start, row.session_end) in sessions
        assert row.session_start <= row.sent_ms <= row.session_end


def test_running_metering_job_finalizes_runs_once_and_rewrites_only_active_runs(
    spark, work
):
    runs = FolderTable(spark, work.output)
    log = CommitFolder(spark, work.rejects)
    high_run_id = 5_000
    runs.replace(
        make_df(
            spark,
            [(1, at(0), None), (2, at(0), at(1)), (high_run_id, at(0), None)],
            PRODUCER_RUN,
        )
    )
    messages = [(i, 1 + i % 2, "any", None, "ab", at(1_000)) for i in range(20)]
    close_markers = {
        run_id: (None, run_id, None, None, None, None, at(4_000))
        for run_id in (1, high_run_id)
    }
    log.write(
        make_df(spark, [*messages[:19], *close_markers.values()], PRODUCER_LOG_ENTRY)
    )
    entries = spark.readStream.schema(PRODUCER_LOG_ENTRY).parquet(
        f"{log.path}/commit=*"
    )
    columns = ("run_id", "total_messages", "is_final", "messages_per_second")
    expected = []

    with metering_job(entries, runs, work.topics, work.checkpoint).running(
        timedelta(milliseconds=50)
    ) as (query,):
        query.processAllAvailable()
        expected += [
            (1, 10, False, 10.0),
            (1, 10, True, 2.5),
            (high_run_id, 0, True, 0.0),
        ]
        assert_rows_equal(read_snapshots(work).select(*columns), expected)
        initial_files = set(
            open_run_counters_table(spark, work.checkpoint).read().inputFiles()
        )

        log.write(make_df(spark, [messages[19], close_markers[1]], PRODUCER_LOG_ENTRY))
        query.processAllAvailable()
        assert_rows_equal(
            read_snapshots(work).select(*columns), [*expected, (2, 10, False, 10.0)]
        )
        assert (
            len(
                initial_files
                & set(
                    open_run_counters_table(spark, work.checkpoint).read().inputFiles()
                )
            )
            == 1
        )

        log.write(make_df(spark, [messages[1]], PRODUCER_LOG_ENTRY))
        with pytest.raises(StreamingQueryException, match="backward in run 2"):
            query.processAllAvailable()


def test_fanout_audit_matches_only_the_next_message_in_the_same_run(spark):
    drinks_topic = topic_names.DRINKS_INFO
    nutrition_topic = topic_names.NUTRITION_INFO
    cases = [
        (1, drinks_topic, None, 5, "ok"),
        (2, drinks_topic, "a", 5, "different"),
        (1, nutrition_topic, None, 5, None),
        (2, nutrition_topic, "a", 6, None),
        (1, drinks_topic, "a", 5, "missing"),
        (1, "coffee_products", "a", 5, None),
        (1, nutrition_topic, "a", 5, None),
        (1, drinks_topic, "a", 5, "missing"),
        (1, nutrition_topic, "A", 5, None),
        (1, drinks_topic, "a", "true", "unreadable"),
        (1, nutrition_topic, "a", 5, None),
        (1, drinks_topic, "a", 5, "missing"),
    ]
    messages = [
        (i, *case[:3], f'{{"calories":{case[3]}}}', at(0))
        for i, case in enumerate(cases)
    ]
    audit = audit_fanout(make_df(spark, messages, SENT_MESSAGE)).select(
        "send_id", "status"
    )
    assert_rows_equal(
        audit, [(i, case[-1]) for i, case in enumerate(cases) if case[-1]]
    )
