"""The one result of :mod:`brewflow.plans.estimates` that turns out exact, in DuckDB's SQL."""

HOT_KEYS_APPROX = """
SELECT topic, msg_key, count(*) AS estimated_records
FROM (
    SELECT 'coffee_products' AS topic, msg_key FROM drink_records
    UNION ALL
    SELECT 'nutrition-info', msg_key FROM nutrition_records
)
WHERE msg_key IS NOT NULL GROUP BY topic, msg_key QUALIFY count(*) * 500 >= sum(count(*)) OVER (PARTITION BY topic)
"""
