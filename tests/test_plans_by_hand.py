"""Tests for plans on small inputs with hand-computed results. All rows, including malformed ones, are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from brewflow.jobs.validation import tabulate_product_windows, validate_drinks
from brewflow.plans import monitoring, producers, publishing, records, results, totals
from brewflow.schemas import RESULT_RECORD
from brewflow.sources.dataset import TABLES
from brewflow.storage import CommitFolder
from tests.helpers import (
    START_MS,
    make_arrow_table,
    assert_rows_equal,
    at,
    drink,
    make_df,
)

DAY_MS = 86_400_000


def record(seq: int, milk: int, calories: str, ms: int = 0) -> tuple:
    return seq, "k", f'{{"milk":{milk},"calories":{calories}}}', at(ms)


# Boundary cases: fractional calories are truncated before comparison with the threshold of 200.
RECORDS = [
    record(10, 0, "199.9"),
    record(20, 0, "200", 29_999),
    record(30, 5, "200.7"),
    record(40, 0, '"201"', 30_000),
    record(50, 3, "900"),
    record(60, 0, "true"),
    (70, None, '{"milk":0,"calories":999', at(0)),
]
WINDOW_RESULTS = [
    ("windowed_calories", 0, 1, "a@5", "100", at(0)),
    ("windowed_calories", 0, 2, "a@5@x", "300", at(0)),
    ("windowed_calories", 1, 2, "a@05", "450", at(0)),
    ("windowed_count", 0, 1, "a@5", "4", at(0)),
    ("windowed_count", 0, 2, "b@5", "0", at(0)),
    ("windowed_count", 0, 3, "gone@5", "7", at(0)),
    ("windowed_count", 0, 4, "gone@5", None, at(0)),
]
UNDECODABLE_WINDOW_RESULTS = [
    ("windowed_count", 0, 5 + i, key, "1", at(0))
    for i, key in enumerate(["a", "a@-5", None])
]


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, **tables):
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(rows, TABLES[name]), tmp_path / f"{name}.parquet"
            )
        return plan(spark, str(tmp_path))

    return run_plan


def test_high_calorie_drink_threshold_is_exclusive(run):
    high_calorie = run(records.high_calorie_filter, drink_records=RECORDS)
    assert_rows_equal(high_calorie.select("seq", "calories"), [(40, 201), (50, 900)])


def test_high_calorie_band_threshold_is_inclusive(run):
    bands = run(records.calorie_band_split, nutrition_records=RECORDS).select(
        "seq", "topic"
    )
    assert_rows_equal(
        bands,
        [
            (10, "low-calorie-nutrition"),
            *[(seq, "high-calorie-nutrition") for seq in (20, 30, 40, 50)],
        ],
    )


def test_lenient_decoding_requires_only_calories(run):
    partially_valid = (
        80,
        "k",
        '{"product_name":7,"calories":-0.5,"sugar_g":"1.5","sodium_mg":"much"}',
        at(0),
    )
    decoded = run(
        records.nutrition_decode_lenient, nutrition_records=[*RECORDS, partially_valid]
    )
    calories_only = [
        (seq, calories, None, None, None)
        for seq, calories in zip(range(10, 60, 10), [199, 200, 200, 201, 900])
    ]
    columns = ("seq", "calories", "product_name", "sugar_g", "sodium_mg")
    assert_rows_equal(
        decoded.select(*columns), [*calories_only, (80, 0, None, 1.5, None)]
    )


def test_high_calorie_drinks_by_milk_type(run):
    assert_rows_equal(
        run(totals.high_calorie_by_milk_type, drink_records=RECORDS),
        [
            ("no_milk", 3, 1, 1 / 3, 600),
            ("coconut_milk", 1, 0, 0.0, 200),
            ("other_milk", 1, 1, 1.0, 900),
        ],
    )


def test_changelog_has_one_update_per_contributing_record(run):
    changelog = run(totals.aggregate_changelog, drink_records=RECORDS[::-1]).select(
        "topic", "seq", "msg_value"
    )
    sums = [
        ("no_milk_calories_sum", seq, value)
        for seq, value in ((10, "199"), (20, "399"), (40, "600"))
    ]
    assert_rows_equal(
        changelog,
        [*sums, ("high_calorie_count", 40, "1"), ("high_calorie_count", 50, "2")],
    )


def test_rollup_splits_at_window_boundary_only_at_finest_granularity(run):
    rollup = (
        run(monitoring.window_rollup, drink_records=RECORDS)
        .filter("milk_type = 'no_milk'")
        .drop("milk_type")
    )
    windows_30s = [
        (30, START_MS, 2, 0, 399, 199, 200),
        (30, START_MS + 30_000, 1, 1, 201, 201, 201),
    ]
    assert_rows_equal(
        rollup,
        [
            *windows_30s,
            *[
                (seconds, START_MS, 3, 1, 600, 199, 201)
                for seconds in (300, 3_600, 86_400)
            ],
        ],
    )


def test_reconciliation_treats_null_integer_as_zero(run):
    names = ["same", "differs", "differs", "unsent"]
    table_rows = [
        (product_id, name, "tall", None, 0, 350, 100)
        for product_id, name in enumerate(names)
    ]
    topic_records = [
        drink(seq, 0, 0, 100, name)
        for seq, name in enumerate(["same", "differs", "Same"])
    ]
    reconciliation = run(
        publishing.table_topic_reconciliation,
        coffee_products=table_rows,
        drink_records=topic_records,
    )
    assert_rows_equal(
        reconciliation.select("product_name", "table_rows", "topic_records", "status"),
        [
            ("same", 1, 1, "same_count"),
            ("differs", 2, 1, "count_differs"),
            ("unsent", 1, 0, "table_only"),
            ("Same", 0, 1, "topic_only"),
        ],
    )


def test_product_window_keeps_latest_record_by_offset_then_partition(run):
    table = run(
        results.windowed_results_table,
        result_records=WINDOW_RESULTS + UNDECODABLE_WINDOW_RESULTS,
    )
    assert_rows_equal(table, [("a", 5, 450, 4, 112.5), ("b", 5, None, 0, None)])


def test_traffic_summary_deduplicates_rows(run):
    duplicate = ("t", 0, 1, "", "é", at(DAY_MS - 1))
    rows = [
        duplicate,
        duplicate,
        ("t", 0, 2, None, None, at(0)),
        ("t", 0, 3, "k", "", at(DAY_MS)),
    ]
    expected = [
        ("t", 0, date(2024, 1, 1), 2, 1, 1, 1, 2),
        ("t", 0, date(2024, 1, 2), 1, 0, 0, 0, 0),
    ]
    assert_rows_equal(run(results.topic_traffic_summary, result_records=rows), expected)


def test_summarizes_closed_killed_and_idle_runs(run):
    runs = [(1, at(0), at(6_000)), (2, at(0), None), (3, at(0), at(0))]
    send_times = [(1, 1_000), (2, 500), (1, 4_000), (2, 400), (1, 3_000), (9, 0)]
    sent = [
        (send_id, run_id, "t", None, "é", at(ms))
        for send_id, (run_id, ms) in enumerate(send_times)
    ]
    assert_rows_equal(
        run(producers.producer_run_summary, producer_runs=runs, sent_messages=sent),
        [
            (1, True, 3, 6, 0.5, 3_000),
            (2, False, 2, 4, 4.0, 0),
            (3, True, 0, 0, None, None),
        ],
    )


def test_unquoted_infinity_or_nan_nulls_only_the_rate(run):
    rates = ["2.5", "Infinity", "NaN", "Unknown"]
    payloads = [
        f'{{"timestamp":"NaN","total_messages":10,"total_bytes":7,"messages_per_second":{r}}}'
        for r in rates
    ]
    rows = [
        ("producer_metrics", 0, offset, None, payload, at(0))
        for offset, payload in enumerate(payloads)
    ]
    assert_rows_equal(
        run(results.producer_metrics_report, result_records=rows).drop(
            "msg_partition", "msg_key", "msg_value"
        ),
        [
            (0, "NaN", 10, 7, 2.5),
            (1, "NaN", 10, 7, None),
            (2, "NaN", 10, 7, None),
            (3, None, None, None, None),
        ],
    )


def test_invalid_drinks_are_quarantined_unchanged(spark, work):
    validate_drinks(make_df(spark, RECORDS), work.rejects)
    assert_rows_equal(
        CommitFolder(spark, work.rejects).read(),
        [(*RECORDS[5], "bad_calories"), (*RECORDS[6], "not_object")],
    )


def test_records_with_undecodable_window_keys_are_quarantined_unchanged(spark, work):
    tabulate_product_windows(
        make_df(spark, WINDOW_RESULTS + UNDECODABLE_WINDOW_RESULTS, RESULT_RECORD),
        work.rejects,
    )
    assert_rows_equal(
        CommitFolder(spark, work.rejects).read(), UNDECODABLE_WINDOW_RESULTS
    )
