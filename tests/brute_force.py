"""Sequential reference implementations of the order-dependent logic, used to verify the parallel operators.

A drink is ``(seq, time in ms, milk type, calories)``; a reading is ``(seq, time in ms, key, calories)``.
"""

from collections import defaultdict
from collections.abc import Iterable
from itertools import product


def compute_streaming_windows(
    drinks: Iterable[tuple], size_ms: int, slide_ms: int, grace_ms: int
) -> list[tuple]:
    """Return ``(start, count, total calories)`` for each window that accepted at least one drink."""
    calories_by_window = defaultdict(list)
    stream_time = float("-inf")
    for _, ts, _, calories in sorted(drinks):
        stream_time = max(stream_time, ts)
        for start in range(ts - ts % slide_ms, ts - size_ms, -slide_ms):
            if start + size_ms + grace_ms > stream_time:
                calories_by_window[start].append(calories)
    return [
        (start, len(values), sum(values))
        for start, values in calories_by_window.items()
    ]


def compute_streaming_sessions(
    drinks: Iterable[tuple], gap_ms: int = 5_000
) -> list[tuple]:
    """Sessionize in arrival order and return ``(milk type, start, end, count, min calories, max calories)`` tuples."""
    sessions, open_sessions, stream_time = [], {}, float("-inf")
    for _, ts, milk_type, calories in sorted(drinks):
        stream_time = max(stream_time, ts)
        open_sessions = {
            key: session
            for key, session in open_sessions.items()
            if stream_time - max(session)[0] <= gap_ms
        }
        events = open_sessions.get(milk_type)
        if events and min(events)[0] - gap_ms <= ts <= max(events)[0] + gap_ms:
            events.append((ts, calories))
        elif stream_time - ts <= gap_ms:
            open_sessions[milk_type] = [(ts, calories)]
            sessions.append((milk_type, open_sessions[milk_type]))
    return [_summarize_session(*session) for session in sessions]


def compute_batch_sessions(drinks: Iterable[tuple], gap_ms: int = 5_000) -> list[tuple]:
    """Sessionize in event-time order and return the same fields as :func:`compute_streaming_sessions`."""
    sessions = []
    for key, ts, calories in sorted(
        (key, ts, calories) for _, ts, key, calories in drinks
    ):
        if (
            not sessions
            or sessions[-1][0] != key
            or ts - sessions[-1][1][-1][0] > gap_ms
        ):
            sessions.append((key, []))
        sessions[-1][1].append((ts, calories))
    return [_summarize_session(*session) for session in sessions]


def find_join_pairs(
    readings: Iterable[tuple], join_window_ms: int = 300_000
) -> list[tuple]:
    """Return all ``(high reading, low reading)`` pairs with the same non-null key, at most ``join_window_ms`` apart."""
    bands_by_key = defaultdict(lambda: ([], []))
    for reading in readings:
        if reading[2] is not None:
            bands_by_key[reading[2]][reading[3] < 200].append(reading)
    return [
        (high, low)
        for bands in bands_by_key.values()
        for high, low in product(*bands)
        if abs(high[1] - low[1]) <= join_window_ms
    ]


def find_episodes(
    readings: Iterable[tuple], join_window_ms: int = 300_000
) -> list[tuple]:
    """Return ``(first seq, key, start, end, high count, low count)`` for each connected component of joined pairs."""
    component_by_reading: dict[tuple, set] = {}
    for high, low in find_join_pairs(readings, join_window_ms):
        high_component = component_by_reading.setdefault(high, {high})
        low_component = component_by_reading.setdefault(low, {low})
        if high_component is not low_component:
            high_component |= low_component
            component_by_reading.update(dict.fromkeys(low_component, high_component))
    episodes = []
    for component in {
        id(component): component for component in component_by_reading.values()
    }.values():
        seqs, timestamps, keys, calories = zip(*component)
        high_count = sum(value >= 200 for value in calories)
        episodes.append(
            (
                min(seqs),
                keys[0],
                min(timestamps),
                max(timestamps),
                high_count,
                len(component) - high_count,
            )
        )
    return episodes


def _summarize_session(key: str, events: list[tuple]) -> tuple:
    timestamps, calories = zip(*events)
    return (
        key,
        min(timestamps),
        max(timestamps),
        len(events),
        min(calories),
        max(calories),
    )
