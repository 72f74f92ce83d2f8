"""The results of :mod:`brewflow.plans.late_records` in DuckDB's SQL."""

from brewflow.plans.shared_sql import with_stream_time_sql, windowed

_TUMBLING_WINDOW_RECORDS = windowed(
    with_stream_time_sql("drink_records"), 30_000, 30_000
)
_HOPPING_WINDOW_RECORDS = windowed(
    with_stream_time_sql("drink_records"), 30_000, 10_000
)

LATE_RECORD_GRACE = f"""
SELECT seq, 'tumbling' AS window_type, window_start, stream_time, window_start + 30000 > stream_time AS accepted
FROM {_TUMBLING_WINDOW_RECORDS}
UNION ALL
SELECT seq, 'hopping', window_start, stream_time, window_start + 35000 > stream_time FROM {_HOPPING_WINDOW_RECORDS}
"""

GRACE_PERIOD_SWEEP = f"""
WITH graces AS (SELECT unnest([0, 5, 30, 300, 3600, 86400]) AS grace_seconds), windows AS (
    SELECT grace_seconds, count(*) FILTER (window_start + 30000 + grace_seconds * 1000 > stream_time) AS accepted,
        count(*) - accepted AS dropped
    FROM (SELECT *, unnest((SELECT list(grace_seconds) FROM graces)) AS grace_seconds FROM {_TUMBLING_WINDOW_RECORDS})
    GROUP BY grace_seconds, window_start
)
SELECT grace_seconds, CAST(coalesce(sum(accepted), 0) AS BIGINT) AS accepted_records,
    CAST(coalesce(sum(dropped), 0) AS BIGINT) AS dropped_records,
    count(*) FILTER (dropped > 0) AS short_windows, count(*) FILTER (accepted = 0) AS lost_windows
FROM graces LEFT JOIN windows USING (grace_seconds) GROUP BY grace_seconds
"""

LATE_WINDOW_CORRECTIONS = f"""
SELECT window_start, count(*) FILTER (window_start + 30000 > stream_time) AS live_count, count(*) AS corrected_count,
    if(live_count = 0, 'insert', 'update') AS change_type
FROM {_TUMBLING_WINDOW_RECORDS} GROUP BY window_start HAVING live_count < corrected_count
"""
