"""Tests that approximate aggregates stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.operators.profiles import hot_keys, lateness_percentiles, product_variety
from brewflow.plans import estimates
from brewflow.plans.shared_sql import DRINKS, UTC_DATE, with_stream_time_sql
from brewflow.sources.dataset import INPUT_TOPICS
from brewflow.streaming.product_windows import PRODUCT_VARIETY, product_variety_job
from tests.helpers import assert_rows_equal, at, drink, make_df, run_sql


def assert_percentiles(approx_percentiles: list[int], values: list[int]) -> None:
    """Assert that the p50, p90 and p99 estimates occur in ``values`` and are within 0.5% rank error."""
    values = sorted(values)
    for estimate, quantile in zip(approx_percentiles, (0.5, 0.9, 0.99), strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values) + 1
        assert bisect_right(values, estimate) >= (quantile - 0.005) * len(values) - 1


def test_calorie_percentiles(spark, data_root):
    exact = run_sql(
        f"SELECT {UTC_DATE}, milk_type, list(calories) FROM {DRINKS} GROUP BY ALL",
        f"{data_root}/sf0.1",
    )
    groups = {
        (date, milk_type): values
        for date, milk_type, values in (row.values() for row in exact.to_pylist())
    }
    rows = estimates.calorie_quantiles_approx(spark, f"{data_root}/sf0.1").collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*group, len(values)) for group, values in groups.items()],
    )
    for row in rows:
        assert_percentiles(row[3:], groups[row[:2]])


def test_lateness_percentiles(spark, data_root):
    rows = {
        row.topic: row
        for row in estimates.lateness_quantiles_approx(
            spark, f"{data_root}/sf0.1"
        ).collect()
    }
    for topic, table in INPUT_TOPICS.items():
        sql = f"SELECT stream_time - epoch_ms(ts) AS lateness FROM {with_stream_time_sql(table)} WHERE lateness > 0"
        values = run_sql(sql, f"{data_root}/sf0.1")["lateness"].to_pylist()
        assert rows[topic][1:3] == (len(values), max(values))
        assert_percentiles(rows[topic][3:], values)


def test_in_order_topic_has_no_late_records(spark):
    assert_rows_equal(
        lateness_percentiles(make_df(spark, [drink(1, 0), drink(2, 0)])),
        [(0, None, None, None, None)],
    )


def test_low_cardinality_distinct_counts_are_exact(spark, data_root):
    sql = f"SELECT ms - ms % 3600000, milk_type, count(*), count(DISTINCT msg_key) FROM {DRINKS} GROUP BY ALL"
    assert_rows_equal(
        estimates.distinct_products_approx(spark, f"{data_root}/sf0.01"),
        run_sql(sql, f"{data_root}/sf0.01"),
    )


def test_high_cardinality_distinct_count_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    def estimate_cardinality(num_records: int, num_partitions: int) -> int:
        columns = {
            "msg_key": (F.col("id") % 50_000).cast("string"),
            "ts": F.lit(at(0)),
            "milk_type": F.lit("no_milk"),
        }
        drinks = spark.range(0, num_records, 1, num_partitions).withColumns(columns)
        return product_variety(drinks).first().distinct_products

    assert (
        47_500
        < estimate_cardinality(50_000, 1)
        == estimate_cardinality(170_000, 7)
        < 52_500
    )


def test_distinct_counts_resume_from_checkpoint(spark, work):
    for names in (["a", "", None], ["a", "b"]):
        work.deliver(make_df(spark, [drink(0, 0, name=name) for name in names]))
        product_variety_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    published = work.standing_fields(
        topic_names.PRODUCT_VARIETY,
        PRODUCT_VARIETY,
        "message_count",
        "distinct_products",
    )
    assert_rows_equal(published, [(5, 3)])


def test_detects_hot_key_exactly_at_threshold_among_many_rare_keys(spark):
    keys = (
        [""] * 5_000
        + ["at"] * 40
        + ["below"] * 39
        + [f"rare {i}" for i in range(14_921)]
        + [None] * 3_000
    )
    random.Random(4).shuffle(keys)
    assert_rows_equal(
        hot_keys(make_df(spark, enumerate(keys)), 0.002), [("", 5_000), ("at", 40)]
    )
