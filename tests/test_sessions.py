"""Tests for streaming and batch sessionization against record-by-record reference implementations."""

import random
from datetime import timedelta

import pytest

from brewflow.operators.decoding import decode_valid_drinks
from brewflow.operators.live_sessions import (
    CHUNK_RECORDS,
    PUBLISHED_COLUMNS,
    advance_sessions,
)
from brewflow.operators.sessions import BLOCK_MS, sessionize_drinks
from brewflow.streaming.product_windows import (
    open_product_sessions_table,
    product_sessions_job,
)
from tests import brute_force
from tests.helpers import (
    START_MS,
    assert_rows_equal,
    generate_out_of_order_drinks,
    drink,
    parse_drink_records,
    make_df,
)


def run_streaming_sessions(spark, records, chunk_records=CHUNK_RECORDS):
    return advance_sessions(
        decode_valid_drinks(make_df(spark, records)), chunk_records=chunk_records
    ).drop(*PUBLISHED_COLUMNS)


@pytest.mark.parametrize("seed", range(3))
def test_streaming_sessions_match_reference_for_out_of_order_records(spark, seed):
    records = generate_out_of_order_drinks(seed, 3_000)
    assert_rows_equal(
        run_streaming_sessions(spark, records),
        brute_force.compute_streaming_sessions(parse_drink_records(records)),
    )


@pytest.mark.parametrize("chunk_records", [2, CHUNK_RECORDS])
def test_late_records_extend_session_start_only_in_arrival_order(spark, chunk_records):
    event_times = [100_000, 90_000, 95_000, 90_000, 84_999, 85_000, 70_000, 84_999]
    records = [drink(seq, ms, calories=seq) for seq, ms in enumerate(event_times)]
    assert_rows_equal(
        run_streaming_sessions(spark, records, chunk_records),
        [("other_milk", START_MS + 84_999, START_MS + 100_000, 5, 0, 7)],
    )


def test_streaming_sessions_are_independent_of_chunk_size(spark):
    records = generate_out_of_order_drinks(7, 1_500)
    assert_rows_equal(
        run_streaming_sessions(spark, records, chunk_records=3),
        brute_force.compute_streaming_sessions(parse_drink_records(records)),
    )


def test_record_of_another_milk_type_can_close_session(spark):
    records = [
        drink(1, 0, milk=0),
        drink(2, 5_001, milk=5),
        drink(3, 1, milk=0),
        drink(4, -6_000, milk=0),
    ]
    sessions_df = (
        run_streaming_sessions(spark, records)
        .filter("milk_type = 'no_milk'")
        .select("session_start", "message_count")
    )
    assert_rows_equal(sessions_df, [(START_MS, 1), (START_MS + 1, 1)])


@pytest.mark.parametrize("gap_ms", [0, 5_000, BLOCK_MS // 6, 2 * BLOCK_MS])
def test_batch_sessions_match_reference_across_block_boundaries(spark, gap_ms):
    rng = random.Random(gap_ms)
    step_ms = max(gap_ms // 2, 1)
    event_times = [
        BLOCK_MS + rng.randrange(-300, 300) * step_ms + rng.choice([0, 0, 0, 1, -1])
        for _ in range(900)
    ]
    records = [
        drink(seq, ms, rng.choice([0, 1, 1]), rng.randrange(400))
        for seq, ms in enumerate(event_times)
    ]
    sessions_df = sessionize_drinks(
        decode_valid_drinks(make_df(spark, records)),
        "milk_type",
        timedelta(milliseconds=gap_ms),
    )
    assert_rows_equal(
        sessions_df,
        brute_force.compute_batch_sessions(parse_drink_records(records), gap_ms),
    )


def test_late_record_merges_stored_sessions_across_midnight(spark, work):
    def ingest_and_read_sessions(*records):
        work.deliver(make_df(spark, records))
        product_sessions_job(work.inbox(), work.output, work.checkpoint).catch_up()
        rows = open_product_sessions_table(spark, work.output).read().collect()
        return sorted(
            (
                row.session_start - START_MS,
                row.session_end - START_MS,
                row.message_count,
            )
            for row in rows
        )

    old_session = (-200_000_000, -200_000_000, 1)
    first_batch = [drink(1, old_session[0]), drink(2, -5_000), drink(3, 5_000)]
    assert ingest_and_read_sessions(*first_batch) == [
        old_session,
        (-5_000, -5_000, 1),
        (5_000, 5_000, 1),
    ]
    assert ingest_and_read_sessions(drink(4, 0)) == [old_session, (-5_000, 5_000, 3)]
    assert ingest_and_read_sessions(drink(5, 0, name=None)) == [
        old_session,
        (-5_000, 5_000, 3),
    ]


def test_very_late_record_rewrites_only_its_day_and_bucket(spark, work):
    def ingest_and_list_files(records) -> set[str]:
        work.deliver(make_df(spark, records))
        product_sessions_job(work.inbox(), work.output, work.checkpoint).catch_up()
        return set(open_product_sessions_table(spark, work.output).read().inputFiles())

    initial_files = ingest_and_list_files(
        [
            drink(seq, seq // 10 * 86_400_000 + 60_000, name=str(seq % 10))
            for seq in range(30)
        ]
    )
    assert len(initial_files) == 6
    assert (
        len(initial_files - ingest_and_list_files([drink(30, 61_000, name="0")])) == 1
    )
