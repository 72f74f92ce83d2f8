"""The results of :mod:`brewflow.plans.nutrition` in DuckDB's SQL."""

from brewflow.plans.shared_sql import DECODED_NUTRITION

_PAIRS_CTE = f"""
WITH readings AS MATERIALIZED (SELECT seq, msg_key, ts, product_name, calories FROM {DECODED_NUTRITION}),
pairs AS (
    SELECT h.seq AS high_seq, l.seq AS low_seq, msg_key, h.calories AS high_calorie_value,
        l.calories AS low_calorie_value, epoch_ms(l.ts) - epoch_ms(h.ts) AS lag_ms, greatest(h.ts, l.ts) AS ts,
        CASE WHEN h.product_name IS NOT NULL AND l.product_name IS NOT NULL THEN CAST(json_object(
            'high_calorie_product', h.product_name, 'high_calorie_value', h.calories,
            'low_calorie_product', l.product_name, 'low_calorie_value', l.calories
        ) AS VARCHAR) END AS msg_value
    FROM readings AS h JOIN readings AS l USING (msg_key)
    WHERE h.calories >= 200 AND l.calories < 200 AND abs(epoch_ms(l.ts) - epoch_ms(h.ts)) <= 300000
)"""

NUTRITION_JOIN_APP = f"{_PAIRS_CTE} SELECT msg_key, msg_value, ts FROM pairs"

NUTRITION_JOIN_RESTART = f"""
{_PAIRS_CTE}, first_half AS (
    SELECT seq FROM nutrition_records QUALIFY row_number() OVER (ORDER BY seq) <= count(*) OVER () // 2
)
SELECT high_seq, low_seq, msg_key, if(greatest(high_seq, low_seq) IN (FROM first_half), 1, 2) AS run_no FROM pairs
"""

NUTRITION_INTERVAL_JOIN = f"""
{_PAIRS_CTE} SELECT high_seq, low_seq, msg_key, high_calorie_value, low_calorie_value, lag_ms FROM pairs
"""

JOINED_PAIR_PAYLOAD = f"""
{_PAIRS_CTE} SELECT 'joined-nutrition-info' AS topic, msg_key, msg_value, ts, high_seq, low_seq FROM pairs
"""

JOIN_PAIR_SUMMARY = f"""
{_PAIRS_CTE}, bands AS (
    SELECT msg_key, count(*) FILTER (calories >= 200) AS high_count, count(*) FILTER (calories < 200) AS low_count
    FROM readings WHERE msg_key IS NOT NULL AND calories IS NOT NULL GROUP BY msg_key
)
SELECT msg_key, high_count, low_count, count(high_seq) AS pair_count,
    avg(CAST(high_calorie_value AS BIGINT) - low_calorie_value) AS avg_calorie_gap
FROM bands LEFT JOIN pairs USING (msg_key) GROUP BY ALL
"""

NUTRITION_UNPAIRED_RECORDS = f"""
{_PAIRS_CTE}
SELECT seq, msg_key, calories,
    CASE WHEN calories IS NULL THEN 'unreadable' WHEN msg_key IS NULL THEN 'null_key'
        WHEN calories >= 200 THEN 'no_low_partner' ELSE 'no_high_partner' END AS reason
FROM readings WHERE seq NOT IN (SELECT unnest([high_seq, low_seq]) FROM pairs)
"""
