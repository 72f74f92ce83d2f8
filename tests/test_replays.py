"""Tests for repairing and replaying rejected drinks. The malformed payloads are synthetic test data."""

import json

from brewflow import topic_names
from brewflow.jobs.replays import replay_rejects
from brewflow.streaming.analytics import drink_analytics_job
from tests.helpers import assert_rows_equal, at, drink, make_df
from tests.test_analytics import get_latest_amounts

SPECIAL_CHARS_NAME = 'Say "hi" \\ \n","size":"x'


def make_unescaped_record(seq: int, name: str, milk: object, calories: int) -> tuple:
    return (
        seq,
        f"key {seq}",
        f'{{"product_name":"{name}","size":"tall","milk":{milk},"calories":{calories}}}',
        at(seq),
    )


def test_replay_routes_repaired_drinks_idempotently_and_persists_totals(spark, work):
    repairable = [
        make_unescaped_record(2, SPECIAL_CHARS_NAME, 0, 201),
        make_unescaped_record(3, '"', 0, 200),
        make_unescaped_record(4, "\t", 5, 300),
    ]
    unrepairable = [
        make_unescaped_record(5, '"', "true", 300),
        (6, None, None, at(6)),
        (7, "", '{"product_name":","size":"', at(7)),
    ]
    work.deliver(
        make_df(
            spark, [drink(1, 0, milk=0, calories=1_000), *repairable, *unrepairable]
        )
    )
    drink_analytics_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    for _ in range(2):
        replay_rejects(work.topics.read(topic_names.ROUTING_REJECTS), work.topics)

    routed_df = work.topics.read(*topic_names.ROUTED_DRINKS).filter("seq > 1")
    expected = [
        ("no_milk_drinks", "key 2", at(2)),
        ("coconut_milk_drinks", "key 4", at(4)),
    ]
    assert_rows_equal(routed_df.select("topic", "msg_key", "ts"), expected)
    assert (
        json.loads(routed_df.filter("seq = 2").first().msg_value)["product_name"]
        == SPECIAL_CHARS_NAME
    )
    assert_rows_equal(
        work.topics.read(topic_names.UNREPAIRED_DRINKS).select(
            "seq", "msg_key", "msg_value", "ts"
        ),
        unrepairable,
    )
    assert sorted(
        amount for *_, amount in get_latest_amounts(work, *topic_names.TOTALS_TOPICS)
    ) == [3, 1_401]

    work.deliver(make_df(spark, [drink(8, 0, milk=0, calories=1_000)]))
    drink_analytics_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    assert sorted(
        amount for *_, amount in get_latest_amounts(work, *topic_names.TOTALS_TOPICS)
    ) == [4, 2_401]
