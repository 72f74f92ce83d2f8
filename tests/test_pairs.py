"""Tests for the interval join of nutrition readings and for results computed without materializing the pairs."""

import json
import random
from collections import Counter
from datetime import timedelta
from statistics import fmean

import pytest

from brewflow import topic_names
from brewflow.operators.pairs import (
    PAIR_ORIGIN_SCHEMA,
    PairRule,
    decode_keyed_readings,
    build_pair_records,
    find_batch_pairs,
)
from brewflow.operators.partners import (
    group_into_episodes,
    summarize_pairs,
    find_unpaired_records,
)
from brewflow.plans.nutrition import joined_pair_episodes
from brewflow.plans.shared_sql import DECODED_NUTRITION
from brewflow.streaming.nutrition_join import nutrition_join_job, pairs_job
from tests import brute_force
from tests.helpers import (
    START_MS,
    assert_rows_equal,
    at,
    make_df,
    make_nutrition_record,
    uncommit_last_batch,
    run_sql,
)

MINUTE_MS = 60_000


@pytest.fixture(scope="module", params=[0, 1])
def facts(request) -> list[tuple]:
    """Generate readings with many gaps at, or within 1 ms of, the five-minute join window boundary."""
    rng = random.Random(request.param)
    return [
        (
            seq,
            START_MS + rng.randrange(400) * 75_000 + rng.choice([0, 0, 1, -1]),
            rng.choice(["hot", "hot", "hot", "Hot", "hot ", "", None]),
            rng.choice([-(2**31), 0, 199, 200, 201, 2**31 - 1]),
        )
        for seq in rng.sample(range(10_000), 700)
    ]


@pytest.fixture
def records(spark, facts):
    return make_df(
        spark,
        [
            make_nutrition_record(seq, ts_ms - START_MS, calories, key)
            for seq, ts_ms, key, calories in facts
        ],
    )


def read_joined_pairs(work):
    return work.topics.read(
        topic_names.JOINED_NUTRITION, extra=PAIR_ORIGIN_SCHEMA
    ).select(*PAIR_ORIGIN_SCHEMA.names)


@pytest.mark.parametrize("per_lane", [1, 500])
def test_batch_pairs_match_brute_force_with_and_without_salting(
    facts, records, per_lane
):
    pairs = find_batch_pairs(decode_keyed_readings(records), per_lane=per_lane).select(
        "high_seq", "low_seq"
    )
    assert_rows_equal(
        pairs, [(high[0], low[0]) for high, low in brute_force.find_join_pairs(facts)]
    )


@pytest.mark.parametrize("per_lane", [2, 500])
def test_streaming_pairs_are_published_exactly_once_across_restarts(
    work, facts, records, per_lane
):
    for predicate in ("seq < 4000", "seq >= 4000"):
        work.deliver(records.filter(predicate))
        pairs_job(
            work.inbox(), work.topics, work.checkpoint, per_lane=per_lane
        ).catch_up()
    uncommit_last_batch(work.checkpoint)
    pairs_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    assert_rows_equal(
        read_joined_pairs(work),
        [(high[0], low[0]) for high, low in brute_force.find_join_pairs(facts)],
    )


def test_pair_summary_matches_brute_force(facts, records):
    pairs = brute_force.find_join_pairs(facts)
    band_counts = Counter((key, calories >= 200) for _, _, key, calories in facts)
    expected = []
    for key in {reading[2] for reading in facts} - {None}:
        diffs = [high[3] - low[3] for high, low in pairs if high[2] == key]
        expected.append(
            (
                key,
                band_counts[key, True],
                band_counts[key, False],
                len(diffs),
                fmean(diffs) if diffs else None,
            )
        )
    assert_rows_equal(summarize_pairs(decode_keyed_readings(records)), expected)


def test_unpaired_records_match_brute_force(facts, records):
    paired = {
        reading for pair in brute_force.find_join_pairs(facts) for reading in pair
    }
    assert_rows_equal(
        find_unpaired_records(records).select("seq"),
        [reading[:1] for reading in facts if reading not in paired],
    )


@pytest.mark.parametrize("reach_ms", [75_000, 300_000])
def test_episodes_match_brute_force(facts, records, reach_ms):
    rule = PairRule(timedelta(milliseconds=reach_ms))
    assert_rows_equal(
        group_into_episodes(decode_keyed_readings(records), rule),
        brute_force.find_episodes(facts, reach_ms),
    )


def test_episodes_match_brute_force_on_sample_data(spark, data_root):
    sql = f"SELECT seq, epoch_ms(ts), msg_key, calories FROM {DECODED_NUTRITION} WHERE calories IS NOT NULL"
    readings = [
        tuple(row.values()) for row in run_sql(sql, f"{data_root}/sf0.01").to_pylist()
    ]
    assert_rows_equal(
        joined_pair_episodes(spark, f"{data_root}/sf0.01"),
        brute_force.find_episodes(readings),
    )


def test_pair_with_missing_product_name_has_null_value(spark):
    records = make_df(
        spark,
        [
            make_nutrition_record(1, 0, 200),
            make_nutrition_record(2, 7, 199),
            (3, "Latte", '{"calories":5}', at(-7)),
        ],
    )
    published = {
        row.low_seq: row
        for row in build_pair_records(
            find_batch_pairs(decode_keyed_readings(records, named=True))
        ).collect()
    }
    assert list(json.loads(published[2].msg_value).values()) == [
        "Latte",
        200,
        "Latte",
        199,
    ]
    assert published[3].msg_value is None


def test_join_state_is_retained_for_one_day_then_evicted(spark, work):
    batches = [
        [
            make_nutrition_record(1, 0, 300),
            make_nutrition_record(2, 1_430 * MINUTE_MS, 1, "other"),
        ],
        [make_nutrition_record(3, 1_430 * MINUTE_MS, 1, "other")],
        [
            make_nutrition_record(4, 0, 100),
            make_nutrition_record(5, 3_000 * MINUTE_MS, 1, "other"),
            make_nutrition_record(6, 3_000 * MINUTE_MS, 300, "another"),
        ],
        [make_nutrition_record(7, 3_000 * MINUTE_MS, 1, "other")],
        [make_nutrition_record(8, 0, 100)],
    ]
    for batch in batches:
        work.deliver(make_df(spark, batch))
        nutrition_join_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    assert_rows_equal(read_joined_pairs(work), [(1, 4)])
    assert work.topics.read(*topic_names.CALORIE_BAND_TOPICS).count() == 8
    assert_rows_equal(
        work.topics.read(topic_names.JOIN_REJECTS).select(
            "seq", "msg_key", "msg_value", "ts"
        ),
        batches[-1],
    )


def test_readings_late_due_to_clock_skew_still_join_and_are_reported(spark, work):
    for batch in (
        [make_nutrition_record(1, 1_800 * MINUTE_MS, 1, "fast")],
        [make_nutrition_record(2, 0, 300), make_nutrition_record(3, 0, 100)],
    ):
        work.deliver(make_df(spark, batch))
        pairs_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    assert_rows_equal(read_joined_pairs(work), [(2, 3)])
    assert_rows_equal(
        work.topics.read(topic_names.JOIN_REJECTS).select("seq"), [(2,), (3,)]
    )


def test_rejects_resuming_checkpoint_with_different_pair_rule(work):
    pairs_job(work.inbox(), work.topics, work.checkpoint)
    with pytest.raises(ValueError, match="another rule"):
        pairs_job(
            work.inbox(), work.topics, work.checkpoint, PairRule(timedelta(minutes=1))
        )
