"""The results of :mod:`brewflow.plans.results` in DuckDB's SQL."""

from brewflow.plans.shared_sql import UTC_DATE, decode_json_sql
from brewflow.schemas import (
    HOPPING_METRICS,
    JOINED_PAIR,
    PRODUCER_SNAPSHOT,
    SESSION_METRICS,
    concat_schemas,
    select_fields,
)

_SPLIT_KEYS = """(
    SELECT *, topic IN ('windowed_calories', 'windowed_count') AS is_windowed, string_split(msg_key, '@') AS pieces,
        pieces[1] AS product_name,
        CASE WHEN regexp_full_match(pieces[2], '[0-9]{1,13}') THEN CAST(pieces[2] AS BIGINT) END AS window_start
    FROM result_records
)"""

_NEWEST_FIRST = "ORDER BY msg_offset DESC, msg_partition DESC"

_WINDOW_FIELDS = concat_schemas(
    SESSION_METRICS,
    select_fields(
        HOPPING_METRICS,
        "window_start",
        "window_end",
        "total_calories",
        "avg_calories_per_drink",
    ),
)

RESULTS_REPORT = f"""
SELECT CASE WHEN topic = 'producer_metrics' THEN 'metrics' WHEN is_windowed THEN 'windowed' ELSE 'plain' END AS kind,
    topic, if(is_windowed, product_name, msg_key) AS report_key,
    CASE WHEN is_windowed THEN strftime(epoch_ms(window_start), '%Y-%m-%d %H:%M:%S') END AS window_time, msg_value,
    CASE WHEN kind = 'metrics' THEN msg_partition END AS msg_partition,
    CASE WHEN kind = 'metrics' THEN msg_offset END AS msg_offset
FROM {_SPLIT_KEYS}
WHERE is_windowed OR topic IN (
    'no_milk_drinks', 'coconut_milk_drinks', 'other_milk_drinks', 'high_calorie_count', 'no_milk_calories_sum',
    'producer_metrics'
)
"""

JOINED_PAIRS_REPORT = f"""
SELECT topic, msg_key, msg_value, high_calorie_product, high_calorie_value, low_calorie_product, low_calorie_value
FROM {decode_json_sql("result_records", JOINED_PAIR)} WHERE topic = 'joined-nutrition-info'
"""

PRODUCER_METRICS_REPORT = f"""
SELECT msg_partition, msg_offset, msg_key, msg_value, "timestamp" AS reported_at,
    total_messages, total_bytes, messages_per_second
FROM {decode_json_sql("result_records", PRODUCER_SNAPSHOT)} WHERE topic = 'producer_metrics'
"""

RESULTS_READER_RESTART = """
SELECT run_no, topic, msg_partition, count(DISTINCT msg_offset) AS record_count,
    min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset
FROM (
    SELECT *, if(2 * msg_offset <= min(msg_offset) OVER log + max(msg_offset) OVER log, 1, 2) AS run_no
    FROM result_records WINDOW log AS (PARTITION BY topic, msg_partition)
) GROUP BY ALL
"""

LATEST_RESULTS_UPSERT = f"""
SELECT topic, msg_key, msg_value, msg_offset, ts FROM result_records WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, msg_key {_NEWEST_FIRST}) = 1 AND msg_value IS NOT NULL
"""

WINDOW_METRICS_UPSERT = f"""
SELECT split_part(topic, '_', 3) AS window_type, msg_key,
    if(topic = 'producer_metrics_session', session_start, window_start) AS window_start,
    if(topic = 'producer_metrics_session', session_end, window_end) AS window_end,
    milk_type, message_count, total_calories, avg_calories_per_drink, min_calories, max_calories
FROM {decode_json_sql("result_records", _WINDOW_FIELDS)}
WHERE topic IN ('producer_metrics_tumbling', 'producer_metrics_hopping', 'producer_metrics_session')
    AND msg_key IS NOT NULL AND (msg_value IS NULL OR payload IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY topic, msg_key {_NEWEST_FIRST}) = 1 AND msg_value IS NOT NULL
"""

WINDOWED_KEY_DECODE = f"""
SELECT topic, msg_key, product_name, window_start,
    strftime(epoch_ms(window_start), '%Y-%m-%d %H:%M:%S') AS window_time, msg_value
FROM {_SPLIT_KEYS} WHERE is_windowed
"""

WINDOWED_RESULTS_TABLE = f"""
WITH winners AS (
    SELECT topic, product_name, window_start,
        CASE WHEN regexp_full_match(msg_value, '-?[0-9]+') THEN TRY_CAST(msg_value AS BIGINT) END AS amount
    FROM {_SPLIT_KEYS} WHERE window_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, product_name, window_start {_NEWEST_FIRST}) = 1
)
SELECT product_name, window_start, calories.amount AS total_calories, counts.amount AS message_count,
    calories.amount / nullif(counts.amount, 0) AS avg_calories
FROM (FROM winners WHERE topic = 'windowed_calories') AS calories
FULL JOIN (FROM winners WHERE topic = 'windowed_count') AS counts USING (product_name, window_start)
WHERE coalesce(calories.amount, counts.amount) IS NOT NULL
"""

TOPIC_TRAFFIC_SUMMARY = f"""
SELECT topic, msg_partition, {UTC_DATE} AS event_date, count(*) AS record_count,
    CAST(sum(copies - 1) AS BIGINT) AS repeated_rows, count(*) - count(msg_key) AS null_keys,
    count(*) - count(msg_value) AS null_values, CAST(coalesce(sum(strlen(msg_value)), 0) AS BIGINT) AS value_bytes
FROM (SELECT *, count(*) AS copies FROM result_records GROUP BY ALL) GROUP BY ALL
"""
