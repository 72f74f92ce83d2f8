"""Streaming tests for the drink analytics job and its components: restarts, batch replay, strict mode and reset."""

import json
from collections import Counter
from datetime import timedelta
from itertools import accumulate, product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.operators.windows import TimeWindows
from brewflow.plans import applications, monitoring
from brewflow.plans.shared_sql import DRINKS
from brewflow.schemas import LONG, TEXT, TUMBLING_METRICS, struct_of
from brewflow.storage import materialize_with
from brewflow.streaming import log_order
from brewflow.streaming.analytics import (
    aggregates_job,
    drink_analytics_job,
    reset_aggregates,
)
from brewflow.streaming.monitors import (
    MessageCountMonitor,
    MilkSessionMonitor,
    RunningTotalsMonitor,
    drink_monitor_job,
    throughput_job,
)
from brewflow.streaming.product_windows import product_calories_job, product_counts_job
from brewflow.streaming.totals import deduplicated_totals_job, totals_job
from tests import brute_force
from tests.helpers import (
    START_MS,
    assert_rows_equal,
    at,
    generate_out_of_order_drinks,
    drink,
    parse_drink_records,
    make_df,
    uncommit_last_batch,
    run_sql,
)

# Synthetic record with a truncated payload and a far-future timestamp.
MALFORMED_RECORD = (1, "Latte", '{"milk":0,"calo', at(10**9))


def expected_aggregates(events: list[tuple]) -> list[tuple]:
    """Return the expected ``(topic, key, amount)`` rows for both totals and all windows and sessions."""
    rows = [
        (
            topic_names.HIGH_CALORIE_COUNT,
            "total",
            sum(calories > 200 for *_, calories in events),
        ),
        (
            topic_names.NO_MILK_CALORIES_SUM,
            "total",
            sum(value for *_, kind, value in events if kind == "no_milk"),
        ),
    ]
    for kind, slide_ms, grace_ms in (
        ("tumbling", 30_000, 0),
        ("hopping", 10_000, 5_000),
    ):
        for start, count, _ in brute_force.compute_streaming_windows(
            events, 30_000, slide_ms, grace_ms
        ):
            rows.append(
                (f"producer_metrics_{kind}", f"{kind}_{start}_{start + 30_000}", count)
            )
    for milk_type, start, end, count, *_ in brute_force.compute_streaming_sessions(
        events
    ):
        rows.append(
            (topic_names.SESSION_METRICS, f"session_{milk_type}_{start}_{end}", count)
        )
    return rows


def get_stream_time_intervals(events: list[tuple]) -> list[int]:
    """Return the start of the 30-second stream-time interval for each event, given events in arrival order."""
    return [
        time - time % 30_000 for time in accumulate((event[1] for event in events), max)
    ]


def get_middle_seq(data_dir: str) -> int:
    """Return the first sequence number in the second half of the drink topic."""
    seqs = run_sql("SELECT seq FROM drink_records ORDER BY seq", data_dir)["seq"]
    return seqs[len(seqs) // 2].as_py()


def parse_amount(value: str) -> int:
    return json.loads(value)["message_count"] if value.startswith("{") else int(value)


def get_latest_amounts(work, *topics: str) -> list[tuple]:
    return [
        (row.topic, row.msg_key, parse_amount(row.msg_value))
        for row in work.standing(*topics).collect()
    ]


@pytest.fixture(scope="module")
def sample_facts(data_root):
    def load_events(scale_factor: str) -> list[tuple]:
        table = run_sql(
            f"SELECT seq, ms, milk_type, calories FROM {DRINKS}",
            f"{data_root}/{scale_factor}",
        )
        return [tuple(row.values()) for row in table.to_pylist()]

    return load_events


def test_sessions_match_brute_force_on_sample_data(spark, data_root, sample_facts):
    sessions_df = monitoring.session_milk_stats(spark, f"{data_root}/sf0.01")
    assert sessions_df.filter(
        "session_duration_ms <> session_end - session_start"
    ).isEmpty()
    assert_rows_equal(
        sessions_df.drop("session_duration_ms"),
        brute_force.compute_streaming_sessions(sample_facts("sf0.01")),
    )


def test_application_routes_and_aggregates_sample_data(spark, data_root, sample_facts):
    routed_sql = f"SELECT milk_type || '_drinks', msg_key, count(*) FROM {DRINKS} WHERE calories > 200 GROUP BY ALL"
    expected = [
        tuple(row.values())
        for row in run_sql(routed_sql, f"{data_root}/sf0.01").to_pylist()
    ]
    actual_df = applications.drink_analytics_app(spark, f"{data_root}/sf0.01")
    assert_rows_equal(actual_df, expected + expected_aggregates(sample_facts("sf0.01")))


def test_live_updates_emit_once_per_interval_and_converge_to_final_values(
    spark, data_root, sample_facts
):
    updates = (
        applications.live_changelog_updates(spark, f"{data_root}/sf0.001")
        .orderBy("interval_start")
        .collect()
    )
    assert set(Counter(update[:3] for update in updates).values()) == {1}
    events = sorted(sample_facts("sf0.001"))
    high_calorie_intervals = {
        interval
        for event, interval in zip(events, get_stream_time_intervals(events))
        if event[3] > 200
    }
    assert {
        update.interval_start
        for update in updates
        if update.topic == topic_names.HIGH_CALORIE_COUNT
    } == high_calorie_intervals
    latest_values = {
        (update.topic, update.msg_key): update.msg_value for update in updates
    }
    latest_amounts = [
        (*key, parse_amount(value))
        for key, value in latest_values.items()
        if value is not None
    ]
    assert_rows_equal(latest_amounts, expected_aggregates(events))


def test_each_interval_publishes_only_changed_aggregates_across_restart(spark, work):
    # Start with a session whose start time is moved earlier by late records in three different intervals.
    initial_times = [
        time
        for step in range(20)
        for time in (4_000 * step - 90_000, -90_000 - 4_000 * (step // 5))
    ]
    records = [
        drink(seq - 100, time, 0, 201) for seq, time in enumerate(initial_times)
    ] + generate_out_of_order_drinks(5, 300)
    events = parse_drink_records(records)
    intervals = get_stream_time_intervals(events)
    restart_index = intervals.index(intervals[200])
    for batch in (records[:restart_index], records[restart_index:]):
        work.deliver(make_df(spark, batch))
        aggregates_job(
            work.inbox(),
            work.topics,
            work.checkpoint,
            update_every=timedelta(seconds=30),
        ).catch_up()

    expected, before = [], {}
    for interval in sorted(set(intervals)):
        processed_events = [
            event
            for event, event_interval in zip(events, intervals)
            if event_interval <= interval
        ]
        after = {
            (topic, key): amount
            for topic, key, amount in expected_aggregates(processed_events)
        }
        expected += [
            (interval, *key, after.get(key))
            for key in before | after
            if before.get(key) != after.get(key)
        ]
        before = after
    updates = work.topics.read(
        *topic_names.AGGREGATE_TOPICS, extra=struct_of(interval_start=LONG)
    ).collect()
    actual = [
        (
            u.interval_start,
            u.topic,
            u.msg_key,
            u.msg_value and parse_amount(u.msg_value),
        )
        for u in updates
    ]
    assert_rows_equal(actual, expected)
    assert_rows_equal(
        get_latest_amounts(work, *topic_names.AGGREGATE_TOPICS),
        expected_aggregates(events),
    )


@pytest.mark.parametrize("update_every", [None, timedelta(seconds=30)])
def test_malformed_first_batch_leaves_valid_state(spark, work, update_every):
    valid_records = [drink(2, 0, milk=0, calories=300)]
    for batch in ([MALFORMED_RECORD], valid_records):
        work.deliver(make_df(spark, batch))
        aggregates_job(
            work.inbox(), work.topics, work.checkpoint, update_every=update_every
        ).catch_up()
    assert_rows_equal(
        get_latest_amounts(work, *topic_names.AGGREGATE_TOPICS),
        expected_aggregates(parse_drink_records(valid_records)),
    )


def test_midstream_reset_on_sample_data(spark, data_root, sample_facts):
    data_dir = f"{data_root}/sf0.001"
    events = sample_facts("sf0.001")
    expected = []
    middle_seq = get_middle_seq(data_dir)
    for stage_no, end_seq in ((1, middle_seq), (2, middle_seq), (3, 2**63 - 1)):
        routed_sql = f"SELECT milk_type || '_drinks', msg_key, count(*) FROM {DRINKS} WHERE calories > 200 AND seq < {end_seq}"
        rows = [
            tuple(row.values())
            for row in run_sql(f"{routed_sql} GROUP BY ALL", data_dir).to_pylist()
        ]
        rows += (
            []
            if stage_no == 2
            else expected_aggregates([event for event in events if event[0] < end_seq])
        )
        expected += [(stage_no, *row) for row in rows]
    assert_rows_equal(applications.analytics_reset(spark, data_dir), expected)


def test_reset_handles_edge_case_rows_with_two_scans_per_stage(spark, tmp_path, capsys):
    first_half = [
        drink(0, 31_000, 0, 300, name=None),
        drink(2, 29_000, 0, 7),
        drink(2, 29_000, 0, 7),
    ]
    second_half = [drink(4, 0, 5, 201, name=""), drink(5, 64_000), drink(6, 59_999)]
    records = [*first_half, MALFORMED_RECORD, (3, None, None, at(0)), *second_half]
    make_df(spark, records).write.parquet(str(tmp_path / "drink_records.parquet"))
    stages_df = applications.analytics_reset(spark, str(tmp_path))
    stages_df.explain()

    def compute_aggregates(drinks: list[tuple]) -> list[tuple]:
        """Return expected aggregates, deduplicating late records with the same ``seq`` for sessions only."""
        with_duplicates = expected_aggregates(parse_drink_records(drinks))
        deduplicated = expected_aggregates(parse_drink_records(set(drinks)))
        sessions = [
            row for row in deduplicated if row[0] == topic_names.SESSION_METRICS
        ]
        return sessions + [
            row for row in with_duplicates if row[0] != topic_names.SESSION_METRICS
        ]

    routed_rows = [("no_milk_drinks", None, 1)]
    midpoint_rows = routed_rows + compute_aggregates(first_half)
    final_rows = [
        *routed_rows,
        ("coconut_milk_drinks", "", 1),
        *compute_aggregates(first_half + second_half),
    ]
    assert_rows_equal(
        stages_df,
        [
            (stage_no, *row)
            for stage_no, rows in enumerate([midpoint_rows, routed_rows, final_rows], 1)
            for row in rows
        ],
    )
    assert capsys.readouterr().out.count("FileScan") == 6


def test_aggregates_scan_materialized_batch_six_times(spark, work, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read() -> bool:
        read_count.add(1)
        return True

    def materialize_and_count_reads(batch_df, **metric_exprs):
        materialized_df, metrics = materialize_with(batch_df, **metric_exprs)
        return materialized_df.filter(count_read.asNondeterministic()()), metrics

    monkeypatch.setattr(log_order, "materialize_with", materialize_and_count_reads)
    records = generate_out_of_order_drinks(2, 100)
    work.deliver(make_df(spark, records))
    aggregates_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    assert_rows_equal(
        get_latest_amounts(work, *topic_names.AGGREGATE_TOPICS),
        expected_aggregates(parse_drink_records(records)),
    )
    # Two scans cover both window types, three cover the sessions and one covers the totals.
    assert read_count.value == 6 * len(records)


def test_session_state_survives_midstream_restart(spark, data_root, sample_facts):
    events = sample_facts("sf0.01")
    middle_seq = get_middle_seq(f"{data_root}/sf0.01")
    initial_sessions = set(
        brute_force.compute_streaming_sessions(
            event for event in events if event[0] < middle_seq
        )
    )
    final_sessions = set(brute_force.compute_streaming_sessions(events))
    retracted_keys = {session[:3] for session in initial_sessions} - {
        session[:3] for session in final_sessions
    }
    assert retracted_keys
    published = [
        (
            1 if session in initial_sessions else 2,
            *session[:3],
            "published",
            *session[3:],
        )
        for session in initial_sessions | final_sessions
    ]
    retractions = [(2, *key, "withdrawn", None, None, None) for key in retracted_keys]
    assert_rows_equal(
        monitoring.session_state_restart(spark, f"{data_root}/sf0.01"),
        published + retractions,
    )


def test_interrupted_reset_completes_on_restart(spark, work, monkeypatch):
    records = [drink(1, 0, milk=0, calories=300), drink(2, 90_000, milk=0)]
    original_append = work.topics.append

    def append_then_fail(df):
        original_append(df)
        raise OSError("made-up crash")

    work.deliver(make_df(spark, records))
    drink_analytics_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(work.topics, "append", append_then_fail)
        reset_aggregates(spark, work.topics, work.checkpoint)
    drink_analytics_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    assert_rows_equal(
        get_latest_amounts(work, *topic_names.AGGREGATE_TOPICS),
        expected_aggregates(parse_drink_records(records)),
    )


def test_restarts_and_batch_replays_are_idempotent(spark, work):
    records = generate_out_of_order_drinks(11, 600)
    for batch in (records[:1] + [MALFORMED_RECORD], records[1:290], records[290:]):
        work.deliver(make_df(spark, batch))
        drink_analytics_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    uncommit_last_batch(work.checkpoint)
    drink_analytics_job(work.inbox(), work.topics, work.checkpoint).catch_up()

    events = parse_drink_records(records)
    assert_rows_equal(
        get_latest_amounts(work, *topic_names.AGGREGATE_TOPICS),
        expected_aggregates(events),
    )
    routed_df = work.topics.read(*topic_names.ROUTED_DRINKS).select("seq", "topic")
    assert_rows_equal(
        routed_df,
        [
            (seq, f"{milk_type}_drinks")
            for seq, _, milk_type, calories in events
            if calories > 200
        ],
    )
    rejects_df = work.topics.read(
        topic_names.ROUTING_REJECTS, extra=struct_of(reason=TEXT)
    )
    assert_rows_equal(
        rejects_df.select("seq", "msg_key", "msg_value", "ts", "reason"),
        [(*MALFORMED_RECORD, "not_object")],
    )
    assert not spark.streams.active


def test_output_is_exactly_once_when_publish_fails_after_state_save(
    spark, work, monkeypatch
):
    def run_job():
        drink_monitor_job(
            work.inbox(),
            work.topics,
            work.checkpoint,
            [MessageCountMonitor(), RunningTotalsMonitor()],
        ).catch_up()

    def fail_append(*_):
        raise OSError("made-up outage")

    work.deliver(make_df(spark, [drink(1, 0, calories=300)]))
    run_job()
    work.deliver(make_df(spark, [drink(2, 1, calories=300)]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(work.topics, "append", fail_append)
        run_job()
    run_job()
    updates = work.topics.read(*topic_names.AGGREGATE_TOPICS).collect()
    expected = product(
        [topic_names.HIGH_CALORIE_COUNT, topic_names.TUMBLING_METRICS], [1, 2]
    )
    assert_rows_equal(
        [(update.topic, parse_amount(update.msg_value)) for update in updates], expected
    )


def test_extended_session_emits_tombstone_for_old_key(spark, work):
    batches = [
        [drink(0, 10_000), MALFORMED_RECORD],
        [drink(2, 15_000)],
        [drink(3, 5_000)],
        [drink(4, 7_000)],
        [drink(5, -1)],
    ]
    updates_df = work.replay(
        [make_df(spark, batch) for batch in batches],
        lambda stream_df: drink_monitor_job(
            stream_df, work.topics, work.checkpoint, [MilkSessionMonitor()]
        ),
        topic_names.SESSION_METRICS,
    )

    def make_session_key(start: int, end: int) -> str:
        return f"session_other_milk_{START_MS + start}_{START_MS + end}"

    assert_rows_equal(
        [
            (row.run_no, row.msg_key, row.msg_value and parse_amount(row.msg_value))
            for row in updates_df.collect()
        ],
        [
            (1, make_session_key(10_000, 10_000), 1),
            (2, make_session_key(10_000, 10_000), None),
            (2, make_session_key(10_000, 15_000), 2),
            (3, make_session_key(10_000, 15_000), None),
            (3, make_session_key(5_000, 15_000), 3),
            (4, make_session_key(5_000, 15_000), 4),
        ],
    )
    assert_rows_equal(
        work.topics.read(topic_names.WINDOW_REJECTS).select(
            "seq", "msg_key", "msg_value", "ts"
        ),
        [MALFORMED_RECORD],
    )


def test_strict_mode_stops_all_queries_before_publishing(spark, work):
    work.deliver(make_df(spark, [drink(0, 0, milk=0, calories=300), MALFORMED_RECORD]))
    with pytest.raises(StreamingQueryException, match="seq 1: not_object"):
        drink_analytics_job(
            work.inbox(), work.topics, work.checkpoint, strict=True
        ).catch_up()
    assert not spark.streams.active
    assert work.topics.read(
        *topic_names.AGGREGATE_TOPICS, *topic_names.ROUTED_DRINKS
    ).isEmpty()


def test_reset_recomputes_aggregates_without_duplicating_routed_records(spark, work):
    records = [drink(1, 0, milk=0, calories=300), drink(2, 1_000, milk=0, calories=250)]
    work.deliver(make_df(spark, records[:1]))
    drink_analytics_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    reset_aggregates(spark, work.topics, work.checkpoint)
    assert work.standing(*topic_names.AGGREGATE_TOPICS).isEmpty()

    work.deliver(make_df(spark, records[1:]))
    drink_analytics_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    assert_rows_equal(
        get_latest_amounts(work, *topic_names.AGGREGATE_TOPICS),
        expected_aggregates(parse_drink_records(records)),
    )
    assert_rows_equal(
        work.topics.read(*topic_names.ROUTED_DRINKS).select("seq"), [(1,), (2,)]
    )


def test_window_settings_apply_and_must_match_checkpoint(spark, work):
    windows = TimeWindows(timedelta(seconds=10), grace=timedelta(seconds=3))
    work.deliver(
        make_df(
            spark,
            [
                (seq, None, None, at(ms))
                for seq, ms in enumerate([12_999, 9_000, 13_000, 9_000])
            ],
        )
    )
    throughput_job(
        work.inbox(), work.topics, work.checkpoint, windows, "till-7"
    ).catch_up()
    fields = ("window_end", "message_count", "window_duration_ms", "producer_id")
    published_df = work.standing_fields(
        topic_names.TUMBLING_METRICS, TUMBLING_METRICS, *fields
    )
    assert_rows_equal(
        published_df,
        [
            (START_MS + 10_000, 1, 10_000, "till-7"),
            (START_MS + 20_000, 2, 10_000, "till-7"),
        ],
    )
    with pytest.raises(ValueError, match="other windows"):
        throughput_job(work.inbox(), work.topics, work.checkpoint)


def test_running_job_publishes_updated_totals_per_batch(spark, work):
    def publish(record):
        work.topics.append(
            make_df(spark, [record]).selectExpr(
                f"'{topic_names.PRODUCTS}' AS topic", "*"
            )
        )

    job = totals_job(
        work.topics.stream(topic_names.PRODUCTS), work.topics, work.checkpoint
    )
    with job.running(timedelta(milliseconds=50)) as queries:
        for record in (drink(0, 0, 0, 5), MALFORMED_RECORD, drink(2, 0, 0, 2**31 - 1)):
            publish(record)
            for query in queries:
                query.processAllAvailable()
    assert not spark.streams.active
    assert_rows_equal(
        work.topics.read(*topic_names.TOTALS_TOPICS).select("topic", "msg_value"),
        [
            ("no_milk_calories_sum", "5"),
            ("no_milk_calories_sum", str(2**31 + 4)),
            ("high_calorie_count", "1"),
        ],
    )
    assert_rows_equal(
        work.topics.read(topic_names.TOTALS_REJECTS).select("seq"), [(1,)]
    )


@pytest.mark.parametrize("retention", [None, timedelta(hours=1)])
def test_deduplicates_messages_across_restart(spark, work, retention):
    message = drink(0, 0, milk=0, calories=300, name=None)[1:]
    other_key_message = ("", *message[1:])
    other_time_message = (*message[:2], at(1))
    for batch in (
        [(1, *message), (2, *message)],
        [(3, *message), (4, *other_key_message), (5, *other_time_message)],
    ):
        work.deliver(make_df(spark, batch))
        deduplicated_totals_job(
            work.inbox(), work.topics, work.checkpoint, retention
        ).catch_up()
    assert_rows_equal(
        work.standing(topic_names.DEDUPLICATED_TOTALS).select("msg_key", "msg_value"),
        [
            ("high_calorie_count", '{"delivered_amount":5,"distinct_amount":3}'),
            ("no_milk_calories_sum", '{"delivered_amount":1500,"distinct_amount":900}'),
        ],
    )


@pytest.mark.parametrize(
    ("retention", "counted"), [(None, 2), (timedelta(minutes=1), 1)]
)
def test_product_windows_accept_late_records_within_retention(
    spark, work, retention, counted
):
    for batch in (
        [drink(1, 0), drink(2, 3_600_000)],
        [drink(3, 3_600_000)],
        [drink(4, 1)],
    ):
        work.deliver(make_df(spark, batch))
        calories_job = product_calories_job(
            work.inbox(),
            work.topics,
            f"{work.checkpoint}/calories",
            retention=retention,
        )
        counts_job = product_counts_job(
            work.inbox(), work.topics, f"{work.checkpoint}/counts", retention=retention
        )
        (calories_job + counts_job).catch_up()
    first_window_df = work.standing(*topic_names.PRODUCT_WINDOW_TOPICS).filter(
        f"msg_key = 'Latte@{START_MS}'"
    )
    expected = [
        ("windowed_calories", str(100 * counted)),
        ("windowed_count", str(counted)),
    ]
    assert_rows_equal(first_window_df.select("topic", "msg_value"), expected)
