"""The results of :mod:`brewflow.plans.product_windows` in DuckDB's SQL."""

from brewflow.plans.shared_sql import DECODED_DRINKS, sessions, windowed

_KEYED_DRINKS = f"(SELECT *, epoch_ms(ts) AS ms FROM {DECODED_DRINKS} WHERE msg_key IS NOT NULL AND calories IS NOT NULL)"

PRODUCT_TUMBLING_CALORIES = f"""
SELECT msg_key, window_start, msg_key || '@' || window_start AS window_key,
    CAST(sum(calories) AS BIGINT) AS total_calories
FROM {windowed(_KEYED_DRINKS, 300_000, 300_000)} GROUP BY msg_key, window_start
"""

PRODUCT_HOPPING_COUNT = f"""
SELECT msg_key, window_start, msg_key || '@' || window_start AS window_key, count(*) AS message_count
FROM {windowed("drink_records", 300_000, 60_000)} WHERE msg_key IS NOT NULL GROUP BY msg_key, window_start
"""

PRODUCT_WINDOW_LEADERS = f"""
SELECT window_start,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY sum(calories) DESC, msg_key) AS INTEGER) AS calorie_rank,
    msg_key, CAST(sum(calories) AS BIGINT) AS total_calories, count(*) AS message_count
FROM {windowed(_KEYED_DRINKS, 300_000, 300_000)} GROUP BY window_start, msg_key QUALIFY calorie_rank <= 3
"""

PRODUCT_SESSIONS_STREAM = f"SELECT * FROM {sessions(_KEYED_DRINKS, 'msg_key')}"
