"""The results of :mod:`brewflow.plans.applications` in DuckDB's SQL."""

from brewflow.plans.shared_sql import (
    DECODED_DRINKS,
    DRINK_COLUMNS,
    LOADED_LINES,
    MILK_TYPE,
    SCANNED_LINES,
    decode_json_sql,
)
from brewflow.schemas import DRINK

CSV_TO_RESULTS_RUN = f"""
WITH loaded AS MATERIALIZED {LOADED_LINES}
SELECT {MILK_TYPE} || '_drinks' AS topic, count(*) AS amount FROM loaded WHERE calories > 200 GROUP BY ALL
UNION ALL
SELECT 'high_calorie_count', count(*) FROM loaded WHERE calories > 200 HAVING count(*) > 0
UNION ALL
SELECT 'no_milk_calories_sum', CAST(sum(calories) AS BIGINT) FROM loaded WHERE milk = 0 HAVING count(*) > 0
UNION ALL
SELECT 'producer_metrics', count(*) FROM loaded
"""

CSV_STREAM_ROUTING = f"""
SELECT {MILK_TYPE} || '_drinks' AS topic, {DRINK_COLUMNS} FROM {SCANNED_LINES} WHERE status = 'ok' AND calories > 200
"""

FANOUT_TO_JOIN_RUN = """
WITH sent AS (
    SELECT product_name AS msg_key, calories, (row_number() OVER (ORDER BY id) - 1) * 100 AS ms FROM coffee_products
)
SELECT msg_key, h.calories AS high_calorie_value, l.calories AS low_calorie_value,
    TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_milliseconds(greatest(h.ms, l.ms)) AS ts
FROM sent AS h JOIN sent AS l USING (msg_key)
WHERE h.calories >= 200 AND l.calories < 200 AND abs(h.ms - l.ms) <= 300000
"""

_UNESCAPED_NAME_PATTERN = r"""'(?s)^\{"product_name":"(.*)(","size":".*)$'"""
_REPAIRED_RECORDS = f"""(
    SELECT seq, msg_key, '{{"product_name":' || CAST(to_json(regexp_extract(raw, {_UNESCAPED_NAME_PATTERN}, 1)) AS VARCHAR)[:-2]
        || regexp_extract(raw, {_UNESCAPED_NAME_PATTERN}, 2) AS msg_value
    FROM (SELECT seq, msg_key, msg_value AS raw FROM {DECODED_DRINKS} WHERE milk IS NULL OR calories IS NULL)
)"""

REJECT_REPAIR_REPLAY = f"""
SELECT seq, msg_key, milk IS NOT NULL AND calories IS NOT NULL AS is_repaired,
    if(is_repaired, product_name, NULL) AS product_name, if(is_repaired, milk, NULL) AS milk,
    if(is_repaired, calories, NULL) AS calories,
    if(is_repaired AND calories > 200, {MILK_TYPE} || '_drinks', NULL) AS topic
FROM {decode_json_sql(_REPAIRED_RECORDS, DRINK)}
"""
