"""The results of :mod:`brewflow.plans.monitoring` in DuckDB's SQL."""

from brewflow.plans.shared_sql import DRINKS, with_stream_time_sql, sessions, windowed

_ACCEPTED_BY_HOPPING = f"""(
    SELECT * FROM {windowed(with_stream_time_sql(DRINKS), 30_000, 10_000)} WHERE window_start + 35000 > stream_time
)"""

_TOTAL_CALORIES = "CAST(sum(calories) AS DOUBLE)"
_AVG_CALORIES = f"floor({_TOTAL_CALORIES} / count(*) * 100 + 0.5) / 100"

TUMBLING_MESSAGE_COUNT = f"""
SELECT window_start, window_start + 30000 AS window_end, count(*) AS message_count
FROM {windowed(with_stream_time_sql("drink_records"), 30_000, 30_000)}
WHERE window_start + 30000 > stream_time GROUP BY window_start
"""

HOPPING_CALORIE_STATS = f"""
SELECT window_start, window_start + 30000 AS window_end, count(*) AS message_count,
    {_TOTAL_CALORIES} AS total_calories, {_AVG_CALORIES} AS avg_calories_per_drink
FROM {_ACCEPTED_BY_HOPPING} GROUP BY window_start
"""

WINDOW_STATE_RESTART = f"""
WITH runs AS (
    SELECT seq, if(row_number() OVER (ORDER BY seq) <= count(*) OVER () // 2, 1, 2) AS run_no FROM drink_records
)
SELECT run_no, window_start, CAST(sum(count(*)) OVER so_far AS BIGINT) AS message_count,
    sum({_TOTAL_CALORIES}) OVER so_far AS total_calories
FROM {_ACCEPTED_BY_HOPPING} JOIN runs USING (seq) GROUP BY run_no, window_start
WINDOW so_far AS (PARTITION BY window_start ORDER BY run_no)
"""

WINDOW_METRICS_BACKFILL = f"""
SELECT 'producer_metrics_tumbling' AS topic, concat_ws('_', 'tumbling', window_start, window_start + 30000) AS msg_key,
    CAST(json_object(
        'window_type', 'tumbling', 'window_start', window_start, 'window_end', window_start + 30000,
        'message_count', count(*), 'window_duration_ms', 30000, 'producer_id', 'drink-producer'
    ) AS VARCHAR) AS msg_value
FROM {windowed("drink_records", 30_000, 30_000)} GROUP BY window_start
UNION ALL
SELECT 'producer_metrics_hopping', concat_ws('_', 'hopping', window_start, window_start + 30000),
    CAST(json_object(
        'window_type', 'hopping', 'window_start', window_start, 'window_end', window_start + 30000,
        'total_calories', {_TOTAL_CALORIES}, 'message_count', count(*), 'avg_calories_per_drink', {_AVG_CALORIES},
        'window_duration_ms', 30000, 'advance_ms', 10000, 'producer_id', 'drink-producer'
    ) AS VARCHAR)
FROM {windowed(DRINKS, 30_000, 10_000)} GROUP BY window_start
"""

SESSION_METRICS_BACKFILL = f"""
SELECT concat_ws('_', 'session', milk_type, session_start, session_end) AS msg_key,
    CAST(json_object(
        'window_type', 'session', 'milk_type', milk_type, 'session_start', session_start, 'session_end', session_end,
        'session_duration_ms', session_end - session_start, 'message_count', message_count,
        'min_calories', min_calories, 'max_calories', max_calories,
        'inactivity_gap_ms', 5000, 'producer_id', 'drink-producer'
    ) AS VARCHAR) AS msg_value
FROM {sessions(DRINKS, "milk_type")}
"""

WINDOW_ROLLUP = f"""
SELECT window_seconds, ms - ms % (window_seconds * 1000) AS window_start, milk_type, count(*) AS message_count,
    count(*) FILTER (calories > 200) AS high_calorie_count, CAST(sum(calories) AS BIGINT) AS total_calories,
    min(calories) AS min_calories, max(calories) AS max_calories
FROM (SELECT *, unnest([30, 300, 3600, 86400]) AS window_seconds FROM {DRINKS}) GROUP BY ALL
"""

PRODUCER_SILENCES = f"""
SELECT *, (silence_end - silence_start) // 30000 AS empty_windows
FROM (
    SELECT window_start + 30000 AS silence_start, lead(window_start) OVER (ORDER BY window_start) AS silence_end
    FROM {windowed("drink_records", 30_000, 30_000)}
) WHERE silence_start < silence_end
"""
