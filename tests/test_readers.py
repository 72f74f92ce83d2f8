"""Tests for streaming jobs with table sinks: reports, latest values, the archive and the nutrient lookup."""

import pytest

from brewflow import topic_names
from brewflow.operators import lookups
from brewflow.schemas import PRODUCT_TABLE, RESULT_RECORD
from brewflow.streaming import readers, routing
from tests.helpers import (
    START_MS,
    assert_rows_equal,
    at,
    drink,
    make_df,
    uncommit_last_batch,
)


def deliver(spark, work, topic, *records):
    """Append ``(partition, offset, key, value)`` records to the inbox and return a stream of all its records."""
    work.deliver(
        make_df(spark, [(topic, *record, at(0)) for record in records], RESULT_RECORD)
    )
    return work.inbox(RESULT_RECORD)


def test_report_handles_malformed_keys_and_restarts(spark, work):
    cases = [
        (f"Latte@{START_MS + 999}", "Latte", "2024-01-01 09:00:00"),
        (" a@0@1", " a", "1970-01-01 09:00:00"),
        (f"a@b@{START_MS}", "a", None),
        ("a@12345678901234", "a", None),
        ("a@1\n", "a", None),
        ("@-1", "", None),
        ("Latte", "Latte", None),
        (None, None, None),
    ]
    for batch in (cases[:3], cases[3:]):
        stream_df = deliver(
            spark,
            work,
            topic_names.WINDOWED_COUNT,
            *[(0, 0, case[0], "1") for case in batch],
        )
        readers.results_report_job(
            stream_df, work.output, work.checkpoint, zone="Asia/Tokyo"
        ).catch_up()
    uncommit_last_batch(work.checkpoint)
    readers.results_report_job(
        stream_df, work.output, work.checkpoint, zone="Asia/Tokyo"
    ).catch_up()
    assert_rows_equal(
        work.read_output().select("report_key", "window_time"),
        [case[1:] for case in cases],
    )


def test_stale_update_does_not_overwrite_value_or_restore_deleted_key(spark, work):
    def upsert_and_read(*records):
        readers.latest_results_job(
            deliver(spark, work, "any", *records), work.output, work.checkpoint
        ).catch_up()
        return (
            readers.open_latest_results_table(spark, work.output)
            .read()
            .select("msg_key", "msg_value")
        )

    window_key = f"a@{START_MS}"
    first_batch = [
        (0, 1, "total", "1"),
        (0, 2, window_key, "old"),
        (0, 3, None, "unkeyed"),
    ]
    assert_rows_equal(
        upsert_and_read(*first_batch), [("total", "1"), (window_key, "old")]
    )
    assert_rows_equal(
        upsert_and_read(
            (0, 5, "total", "2"), (1, 5, "total", "3"), (0, 9, window_key, None)
        ),
        [("total", "3")],
    )
    assert_rows_equal(
        upsert_and_read((0, 4, "total", "stale"), (0, 8, window_key, "stale")),
        [("total", "3")],
    )
    assert_rows_equal(
        upsert_and_read((0, 10, window_key, "new")),
        [("total", "3"), (window_key, "new")],
    )
    uncommit_last_batch(work.checkpoint)
    assert_rows_equal(upsert_and_read(), [("total", "3"), (window_key, "new")])


def test_malformed_update_is_rejected_and_last_valid_value_is_kept(spark, work):
    # The truncated payload is synthetic test data.
    updates = [
        (0, 1, "k", '{"session_start":5,"window_start":6}'),
        (0, 2, "k", '{"session_st'),
        (0, 3, None, "{}"),
    ]
    stream_df = deliver(spark, work, topic_names.SESSION_METRICS, *updates)
    readers.current_windows_job(
        stream_df, work.output, work.rejects, work.checkpoint
    ).catch_up()
    windows_df = readers.open_current_windows_table(spark, work.output).read()
    assert_rows_equal(
        windows_df.select("window_type", "msg_key", "window_start", "window_end"),
        [("session", "k", 5, None)],
    )
    assert_rows_equal(
        spark.read.parquet(work.rejects).select("msg_offset", "reason"),
        [(2, "not_object"), (3, "null_key")],
    )


def test_redelivered_records_are_deduplicated(spark, work):
    batches = [[(0, 4), (0, 4), (0, 7)], [(0, 4), (0, 7), (0, 8), (1, 0)]]
    for run_no, batch in enumerate(batches, start=1):
        stream_df = deliver(
            spark,
            work,
            "any",
            *[(*partition_offset, None, None) for partition_offset in batch],
        )
        readers.once_only_reader_job(
            stream_df, work.output, work.checkpoint, run_no
        ).catch_up()
    uncommit_last_batch(work.checkpoint)
    readers.once_only_reader_job(
        stream_df, work.output, work.checkpoint, run_no=3
    ).catch_up()
    reported_df = work.read_output().select("run_no", "msg_partition", "msg_offset")
    assert_rows_equal(reported_df, [(1, 0, 4), (1, 0, 7), (2, 0, 8), (2, 1, 0)])


def test_single_archived_topic_can_be_replayed_into_job(spark, work):
    records = [drink(1, 0, milk=0), drink(2, -1, milk=5), (3, "", "", at(0))]
    for batch in (records[:1], records[1:]):
        work.deliver(make_df(spark, batch))
        routing.archive_job(
            {"one": work.inbox(), "two": work.inbox()}, work.output, work.checkpoint
        ).catch_up()
    dates_df = (
        routing.read_archive(spark, work.output)
        .filter("topic = 'two'")
        .selectExpr("seq", "string(event_date)")
    )
    assert_rows_equal(
        dates_df, [(1, "2024-01-01"), (2, "2023-12-31"), (3, "2024-01-01")]
    )

    replayed_df = routing.replay_archive(spark, work.output, "one")
    routing.milk_branch_job(
        replayed_df, work.topics, f"{work.checkpoint}-replay"
    ).catch_up()
    assert_rows_equal(
        work.topics.read("coconut_milk").select("seq", "msg_key"), [(2, "coconut_milk")]
    )
    assert_rows_equal(
        work.topics.read(topic_names.BRANCH_REJECTS).select(
            "seq", "msg_key", "msg_value"
        ),
        [(3, "", "")],
    )


def test_lookup_uses_latest_serving_and_resumes_from_checkpoint(spark, work):
    servings = [
        (1, "Latte", "tall", 0, 0, 1, 1, 1.5),
        (2, "Latte", "tall", None, None),
        (3, None, "tall", 0, 0),
    ]
    products_df = make_df(spark, servings, PRODUCT_TABLE)
    for batch in (
        [drink(1, 0, milk=0)],
        [drink(2, 0, milk=0, name="latte"), drink(3, 0, milk=0, name=None)],
    ):
        work.deliver(make_df(spark, batch))
        routing.nutrient_lookup_job(
            work.inbox(), products_df, work.output, work.checkpoint
        ).catch_up()
    enriched_df = work.read_output().select("seq", "product_id", "total_fat_g")
    assert_rows_equal(enriched_df, [(1, 2, None), (2, None, None), (3, None, None)])


@pytest.mark.parametrize(
    "exceeded", [[], ["BROADCAST_BYTES"], ["BROADCAST_BYTES", "HASHED_BYTES"]]
)
def test_lookup_handles_edge_cases_consistently_across_join_strategies(
    spark, work, monkeypatch, exceeded
):
    for threshold_name in exceeded:
        monkeypatch.setattr(lookups, threshold_name, 0)
    latte = (2, "Latte", "tall", None, None, 1, 1, 2.5)
    unnamed = (4, "", "tall", 1, 0)
    products_df = make_df(
        spark,
        [latte, latte, (3, None, "tall", 1, 0), unnamed, (5, "Latte", None, 0, 0)],
        PRODUCT_TABLE,
    )
    drinks = [
        drink(1, 0, milk=0),
        drink(1, 0, milk=0),
        drink(2, 0, name=None),
        drink(3, 0, name=""),
    ]
    # These incomplete and malformed payloads are synthetic test data.
    payloads = [
        '{"product_name":"Latte","milk":0,"whip":0,"calories":7}',
        '{"milk":0,"calo',
        "",
        None,
    ]
    for batch in (
        [],
        drinks,
        [(seq, None, payload, at(0)) for seq, payload in enumerate(payloads, start=4)],
    ):
        work.deliver(make_df(spark, batch))
        routing.nutrient_lookup_job(
            work.inbox(), products_df, work.output, work.checkpoint
        ).catch_up()
    assert_rows_equal(
        work.read_output().select("seq", "calories", "product_id", "total_fat_g"),
        [
            (1, 100, 2, 2.5),
            (1, 100, 2, 2.5),
            (2, 100, None, None),
            (3, 100, 4, None),
            (4, 7, None, None),
        ],
    )
