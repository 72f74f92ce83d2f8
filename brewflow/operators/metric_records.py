"""Build the keyed records used to publish window and session results.

A record's ``ts`` is the start of its window or the end of its session. If the results have a stream-time interval
column, it is passed through to the records.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.payloads import (
    build_json_object,
    format_plain_decimal,
    round_to_hundredths,
)
from brewflow.functions.result_keys import build_product_window_key
from brewflow.functions.times import to_millis
from brewflow.operators.windows import TimeWindows
from brewflow.schemas import INTERVAL

PRODUCER_LABEL = "drink-producer"


def build_tumbling_records(
    counts: DataFrame, windows: TimeWindows, producer: str = PRODUCER_LABEL
) -> DataFrame:
    """Build tumbling-window records from ``window_start`` and ``message_count``."""
    start = F.col("window_start")
    end = F.col("window_start") + windows.length_ms
    value = build_json_object(
        window_type="tumbling",
        window_start=start,
        window_end=end,
        message_count=F.col("message_count"),
        window_duration_ms=windows.length_ms,
        producer_id=producer,
    )
    return _build_records(
        counts,
        topic_names.TUMBLING_METRICS,
        _build_key("tumbling", start, end),
        value,
        start,
    )


def build_hopping_records(
    totals: DataFrame, windows: TimeWindows, producer: str = PRODUCER_LABEL
) -> DataFrame:
    """Build hopping-window records from ``window_start``, ``message_count`` and ``total_calories``."""
    start = F.col("window_start")
    end = F.col("window_start") + windows.length_ms
    calories = F.col("total_calories")
    count = F.col("message_count")
    value = build_json_object(
        window_type="hopping",
        window_start=start,
        window_end=end,
        total_calories=format_plain_decimal(calories),
        message_count=count,
        avg_calories_per_drink=format_plain_decimal(
            round_to_hundredths(calories / count)
        ),
        window_duration_ms=windows.length_ms,
        advance_ms=windows.advance_ms,
        producer_id=producer,
    )
    return _build_records(
        totals,
        topic_names.HOPPING_METRICS,
        _build_key("hopping", start, end),
        value,
        start,
    )


def build_session_records(
    sessions: DataFrame, gap: timedelta, producer: str = PRODUCER_LABEL
) -> DataFrame:
    """Build one record per milk-type session."""
    milk_type = F.col("milk_type")
    start = F.col("session_start")
    end = F.col("session_end")
    value = build_json_object(
        window_type="session",
        milk_type=F.concat(F.lit('"'), milk_type, F.lit('"')),
        session_start=start,
        session_end=end,
        session_duration_ms=end - start,
        message_count=F.col("message_count"),
        min_calories=F.col("min_calories"),
        max_calories=F.col("max_calories"),
        inactivity_gap_ms=to_millis(gap),
        producer_id=producer,
    )
    return _build_records(
        sessions,
        topic_names.SESSION_METRICS,
        _build_key("session", milk_type, start, end),
        value,
        end,
    )


def build_session_updates(
    sessions: DataFrame, gap: timedelta, producer: str = PRODUCER_LABEL
) -> DataFrame:
    """Build records for the live sessions that have changed.

    A session's key includes its bounds, so an extended session also emits a tombstone (null value) for its old key.
    """
    changed = sessions.filter(
        ~F.col("message_count").eqNullSafe(F.col("published_count"))
    )
    start = F.col("published_start")
    end = F.col("published_end")
    extended = sessions.filter(
        (start != F.col("session_start")) | (end != F.col("session_end"))
    )
    old_key = _build_key("session", F.col("milk_type"), start, end)
    tombstones = _build_records(
        extended, topic_names.SESSION_METRICS, old_key, F.lit(None), end
    )
    return tombstones.unionByName(build_session_records(changed, gap, producer))


def build_product_window_records(
    results: DataFrame, topic: str, metric_column: str
) -> DataFrame:
    """Build one record per product and window, with the given metric as a decimal string."""
    start = F.col("window_start")
    return _build_records(
        results,
        topic,
        build_product_window_key(F.col("msg_key"), start),
        F.col(metric_column),
        start,
    )


def _build_key(window_type: str, *parts: Column) -> Column:
    return F.concat_ws("_", F.lit(window_type), *parts)


def _build_records(
    df: DataFrame, topic: str, key: Column, value: Column, time_ms: Column
) -> DataFrame:
    return df.select(
        F.lit(topic).alias("topic"),
        key.alias("msg_key"),
        value.cast("string").alias("msg_value"),
        F.timestamp_millis(time_ms).alias("ts"),
        *{INTERVAL}.intersection(df.columns),
    )
