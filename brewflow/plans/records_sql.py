"""The results of :mod:`brewflow.plans.records` in DuckDB's SQL."""

from brewflow.plans.shared_sql import (
    DECODED_DRINKS,
    DECODED_NUTRITION,
    DRINK_COLUMNS,
    DRINKS,
    MILK_TYPE,
    NUTRIENT_COLUMNS,
    PUBLISHED_DRINKS,
    UTC_DATE,
)

DRINK_DECODE_STRICT = f"""
SELECT seq, msg_key,
    CASE WHEN payload IS NULL THEN 'not_object' WHEN milk IS NULL THEN 'bad_milk'
        WHEN calories IS NULL THEN 'bad_calories' ELSE 'ok' END AS status,
    {DRINK_COLUMNS}
FROM {DECODED_DRINKS}
"""

NUTRITION_DECODE_LENIENT = f"""
SELECT seq, msg_key, ts, product_name, calories, {NUTRIENT_COLUMNS} FROM {DECODED_NUTRITION} WHERE calories IS NOT NULL
"""

HIGH_CALORIE_FILTER = (
    f"SELECT seq, msg_key, ts, {DRINK_COLUMNS} FROM {DRINKS} WHERE calories > 200"
)

HIGH_CALORIE_ROUTING = f"""
SELECT seq, milk_type || '_drinks' AS topic, msg_key, msg_value, ts FROM {DRINKS} WHERE calories > 200
"""

MILK_BRANCH_REKEY = f"SELECT seq, {MILK_TYPE} AS milk_type, msg_value, ts FROM {DECODED_DRINKS} WHERE milk IS NOT NULL"

CALORIE_BAND_SPLIT = f"""
SELECT seq, if(calories >= 200, 'high', 'low') || '-calorie-nutrition' AS topic, msg_key, msg_value, ts
FROM {DECODED_NUTRITION} WHERE calories IS NOT NULL
"""

DRINK_NUTRIENT_LOOKUP = f"""
WITH newest AS (
    SELECT * FROM {PUBLISHED_DRINKS}
    QUALIFY row_number() OVER (PARTITION BY product_name, size, milk, whip ORDER BY id DESC) = 1
)
SELECT seq, drinks.calories, id AS product_id, {NUTRIENT_COLUMNS}
FROM {DRINKS} AS drinks LEFT JOIN newest USING (product_name, size, milk, whip)
"""

TOPIC_ARCHIVE = f"""
SELECT 'coffee_products' AS topic, seq, {UTC_DATE} AS event_date, msg_key, msg_value, ts FROM drink_records
UNION ALL
SELECT 'nutrition-info', seq, {UTC_DATE}, msg_key, msg_value, ts FROM nutrition_records
"""
