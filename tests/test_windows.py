"""Tests for time windows: boundaries, late data handling, output records and backfills."""

import json
from datetime import timedelta

import pytest

from brewflow import topic_names
from brewflow.jobs.repairs import (
    backfill_windows,
    merge_late_records,
    window_count_table,
    write_live_counts,
)
from brewflow.operators import lookups
from brewflow.operators.decoding import decode_product_calories, decode_valid_drinks
from brewflow.operators.lateness import (
    advance_windows,
    sweep_grace_periods,
    aggregate_windows_in_shared_passes,
    evaluate_window_acceptance,
)
from brewflow.operators.metric_records import build_hopping_records
from brewflow.operators.windows import (
    CALORIE_WINDOWS,
    THROUGHPUT_WINDOWS,
    TimeWindows,
    rank_products_by_calories,
    find_window_gaps,
)
from brewflow.schemas import LONG, struct_of
from brewflow.storage import materialize
from tests import brute_force
from tests.helpers import (
    START_MS,
    assert_rows_equal,
    generate_out_of_order_drinks,
    drink,
    parse_drink_records,
    make_df,
)


def test_window_closes_exactly_at_end_plus_grace_period(spark):
    records_df = make_df(
        spark,
        [drink(1, 124_999), drink(2, 115_000), drink(3, 125_000), drink(4, 115_000)],
    )
    late_df = (
        evaluate_window_acceptance(records_df)
        .filter("NOT accepted")
        .select("seq", "window_type", "window_start")
    )
    closed_window_start = START_MS + 90_000
    assert_rows_equal(
        late_df,
        [
            (2, "tumbling", closed_window_start),
            (4, "tumbling", closed_window_start),
            (4, "hopping", closed_window_start),
        ],
    )


@pytest.mark.parametrize(
    ("length", "advance", "grace"),
    [(30_000, 30_000, 0), (30_000, 10_000, 5_000), (7_000, 3_000, 11_500), (2, 1, 0)],
)
def test_streaming_windows_match_reference_for_out_of_order_records_across_batches(
    spark, length, advance, grace
):
    window_spec = TimeWindows(
        *[timedelta(milliseconds=ms) for ms in (length, advance, grace)]
    )
    records, state_df, latest_by_window = (
        generate_out_of_order_drinks(length, 2_000),
        None,
        {},
    )
    for batch in ([], records[:900], records[900:]):
        state_df = materialize(
            advance_windows(
                decode_valid_drinks(make_df(spark, batch)),
                window_spec,
                ["calories"],
                state_df,
            )
        )
        latest_by_window |= {
            row.window_start: row[:3] for row in state_df.filter("is_changed").collect()
        }
    assert_rows_equal(
        latest_by_window.values(),
        brute_force.compute_streaming_windows(
            parse_drink_records(records), length, advance, grace
        ),
    )


@pytest.mark.parametrize(
    ("shapes", "broadcast_bytes"),
    [
        ([(30_000, 30_000, 0), (30_000, 10_000, 5_000)], lookups.BROADCAST_BYTES),
        ([(7_000, 3_000, 0), (7_000, 6_000, 11_500)], 0),
    ],
)
def test_shared_pass_aggregation_matches_reference_for_each_window_spec(
    spark, monkeypatch, shapes, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    window_specs = [
        TimeWindows(*[timedelta(milliseconds=ms) for ms in durations_ms])
        for durations_ms in shapes
    ]
    records = [
        drink(-2, -START_MS - 1),
        drink(-1, -START_MS - 31_000),
        *generate_out_of_order_drinks(4, 1_000),
    ]
    batch_dfs = [
        decode_valid_drinks(make_df(spark, batch))
        for batch in (records[:400], records[400:])
    ]
    batch_aggregates = [
        aggregate_windows_in_shared_passes(batch_df, window_specs, ["calories"])
        for batch_df in batch_dfs
    ]
    for window_spec, durations_ms in zip(window_specs, shapes):
        state_df, latest_by_window = None, {}
        for batch_df, aggregates_by_spec in zip(batch_dfs, batch_aggregates):
            state_df = materialize(
                advance_windows(
                    batch_df,
                    window_spec,
                    ["calories"],
                    state_df,
                    aggregates_by_spec[window_spec],
                )
            )
            latest_by_window |= {
                row.window_start: row[:3]
                for row in state_df.filter("is_changed").collect()
            }
        assert_rows_equal(
            latest_by_window.values(),
            brute_force.compute_streaming_windows(
                parse_drink_records(records), *durations_ms
            ),
        )


@pytest.mark.parametrize(("length", "advance"), [(60, 10), (30, 20)])
def test_window_specs_with_incompatible_boundaries_do_not_share_passes(
    spark, length, advance
):
    incompatible_spec = TimeWindows(
        timedelta(seconds=length), timedelta(seconds=advance)
    )
    assert not aggregate_windows_in_shared_passes(
        make_df(spark, [drink(1, 0)]), [THROUGHPUT_WINDOWS, incompatible_spec]
    )


def test_grace_sweep_counts_incomplete_and_missing_windows(spark):
    records_df = make_df(
        spark, [drink(1, 30_000), drink(2, 64_000), drink(3, 59_999), drink(4, 0)]
    )
    expected = [(0, 2, 2, 2, 1), (5, 3, 1, 1, 1), (34, 3, 1, 1, 1), (35, 4, 0, 0, 0)]
    assert_rows_equal(
        sweep_grace_periods(records_df, grace_seconds=[0, 5, 34, 35]), expected
    )


@pytest.mark.parametrize(
    ("calories", "count", "total", "average"),
    [
        (41, 40, "41.0", "1.02"),
        (849, 4, "849.0", "212.25"),
        (399, 2, "399.0", "199.5"),
        (0, 3, "0.0", "0.0"),
        (-1, 8, "-1.0", "-0.12"),
        (4_294_967_294, 2, "4294967294.0", "2147483647.0"),
    ],
)
def test_hopping_records_serialize_numbers_as_plain_decimals(
    spark, calories, count, total, average
):
    schema = struct_of(window_start=LONG, total_calories=LONG, message_count=LONG)
    record = build_hopping_records(
        make_df(spark, [(10_000, calories, count)], schema), CALORIE_WINDOWS, 'till "7"'
    ).first()
    assert record.msg_key == "hopping_10000_40000"
    assert record.msg_value == (
        f'{{"window_type":"hopping","window_start":10000,"window_end":40000,"total_calories":{total},'
        f'"message_count":{count},"avg_calories_per_drink":{average},"window_duration_ms":30000,'
        '"advance_ms":10000,"producer_id":"till \\"7\\""}'
    )


def test_finds_gaps_between_non_empty_windows(spark):
    records_df = make_df(
        spark,
        [drink(seq, ms) for seq, ms in enumerate([200_000, 0, 29_999, 30_000, 90_000])],
    )
    expected = [
        (START_MS + 60_000, START_MS + 90_000, 1),
        (START_MS + 120_000, START_MS + 180_000, 2),
    ]
    assert_rows_equal(find_window_gaps(records_df), expected)


def test_product_ranking_breaks_ties_by_code_point(spark):
    records_df = make_df(
        spark,
        [
            drink(seq, 0, name=name)
            for seq, name in enumerate(["😀", "ｚ", "a", "B", None])
        ],
    )
    ranked_df = rank_products_by_calories(decode_product_calories(records_df)).select(
        "calorie_rank", "msg_key"
    )
    assert_rows_equal(ranked_df, [(1, "B"), (2, "a"), (3, "ｚ")])


def test_merge_late_records_is_idempotent(spark, work):
    day_ms = 86_400_000
    records_df = make_df(
        spark, [drink(1, 30_000), drink(2, day_ms), drink(3, 31_000), drink(4, 0)]
    )
    table = window_count_table(spark, work.output)
    write_live_counts(records_df, table)
    assert_rows_equal(table.read(), [(START_MS + 30_000, 1), (START_MS + day_ms, 1)])
    assert_rows_equal(
        merge_late_records(records_df, table),
        [(START_MS, 0, 1, "insert"), (START_MS + 30_000, 1, 2, "update")],
    )
    assert_rows_equal(merge_late_records(records_df, table), [])
    assert_rows_equal(
        table.read(), [(START_MS, 1), (START_MS + 30_000, 2), (START_MS + day_ms, 1)]
    )


def test_backfill_replaces_previous_backfill(spark, work):
    backfill_windows(make_df(spark, [drink(1, 0), drink(2, 30_000)]), work.topics)
    for _ in range(2):
        backfill_windows(
            make_df(spark, [drink(1, 0), drink(2, 1)]), work.topics, producer="second"
        )
    (record,) = work.standing(topic_names.TUMBLING_METRICS).collect()
    assert (
        json.loads(record.msg_value).items()
        >= {"message_count": 2, "producer_id": "second"}.items()
    )
    assert work.topics.appends(topic_names.TUMBLING_METRICS) == 2


@pytest.mark.parametrize(
    ("length", "advance", "grace"), [(0, 0, 0), (10, 20, 0), (10, 0, 0), (10, 10, -1)]
)
def test_invalid_window_specs_are_rejected(length, advance, grace):
    with pytest.raises(ValueError):
        TimeWindows(
            *[timedelta(seconds=seconds) for seconds in (length, advance, grace)]
        )
