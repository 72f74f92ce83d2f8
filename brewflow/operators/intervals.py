"""Compute totals, windows and sessions as of the end of each stream-time interval.

A job that keeps up with its input publishes once per trigger. A job processing a backlog or a replay sees many
intervals at once, and these operators compute the updates for all of them in parallel.

Each result has the columns of the matching ``advance_*`` function, with a row for every key and ``interval_start`` in
which the key changed. Rows from ``saved_state`` come first, with a null interval. ``is_last`` marks the new state.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from brewflow.functions.times import bucket_start, to_millis
from brewflow.operators.columns import union_by_name
from brewflow.operators.lateness import with_stream_time
from brewflow.operators.live_sessions import (
    PUBLISHED_COLUMNS,
    SESSION_KEY,
    build_partial_sessions,
)
from brewflow.operators.sessions import CALORIE_AGGREGATIONS
from brewflow.operators.totals import explode_contributions
from brewflow.operators.windows import TimeWindows
from brewflow.schemas import INTERVAL


def with_intervals(
    records: DataFrame, interval: timedelta, previous_stream_time: int | None = None
) -> DataFrame:
    """Add ``stream_time``, resuming from ``previous_stream_time``, and the start of the interval that contains it."""
    stream_time = F.greatest("stream_time", F.lit(previous_stream_time))
    time_cols = {
        "stream_time": stream_time,
        INTERVAL: bucket_start(stream_time, to_millis(interval)),
    }
    return with_stream_time(records).withColumns(time_cols)


def totals_by_interval(
    drinks: DataFrame, threshold: int, saved_state: DataFrame | None
) -> DataFrame:
    contributions = explode_contributions(drinks, threshold, also=[INTERVAL])
    return _accumulate_by_interval(
        contributions, saved_state, ["topic"], {"amount": F.sum, "ts": F.max}
    )


def windows_by_interval(
    records: DataFrame,
    windows: TimeWindows,
    sum_cols: Sequence[str],
    saved_state: DataFrame | None,
) -> DataFrame:
    amounts = {
        "message_count": F.lit(1),
        **{f"total_{name}": F.col(name) for name in sum_cols},
    }
    accepted = windows.assign(records).filter(windows.is_open_at(F.col("stream_time")))
    updates = accepted.withColumns({**amounts, "latest_ms": F.unix_millis("ts")})
    open_windows = saved_state and saved_state.filter(
        windows.is_open_at(saved_state.agg(F.max("latest_ms")).scalar())
    )
    return _accumulate_by_interval(
        updates,
        open_windows,
        ["window_start"],
        {**dict.fromkeys(amounts, F.sum), "latest_ms": F.max},
    )


def sessions_by_interval(
    drinks: DataFrame, gap: timedelta, saved_state: DataFrame | None
) -> DataFrame:
    aggregations = {
        "session_start": F.min,
        "session_end": F.max,
        **CALORIE_AGGREGATIONS,
    }
    sessions = _accumulate_by_interval(
        build_partial_sessions(drinks, gap, saved_state, stages=[INTERVAL]),
        None,
        SESSION_KEY,
        aggregations,
    )
    published = {
        name: F.lag(source).over(_interval_window_spec(SESSION_KEY))
        for name, source in PUBLISHED_COLUMNS.items()
    }
    return sessions.withColumns(published).drop("opened_at", "is_changed")


def _interval_window_spec(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(INTERVAL)


def _accumulate_by_interval(
    updates: DataFrame,
    saved_state: DataFrame | None,
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Compute running aggregates per key, pre-aggregating so the window processes one row per key and interval."""
    combined = updates if saved_state is None else union_by_name([updates, saved_state])
    per_interval = combined.groupBy(*keys, INTERVAL).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
    )
    running_aggs = {
        name: agg_fn(name).over(_interval_window_spec(keys))
        for name, agg_fn in aggregations.items()
    }
    flags = {
        "is_changed": F.col(INTERVAL).isNotNull(),
        "is_last": F.lead(INTERVAL).over(_interval_window_spec(keys)).isNull(),
    }
    return per_interval.withColumns(running_aggs | flags)
