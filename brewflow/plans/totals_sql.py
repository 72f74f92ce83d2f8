"""The results of :mod:`brewflow.plans.totals` in DuckDB's SQL."""

from brewflow.plans.shared_sql import DRINKS

_CONTRIBUTIONS = f"""(
    WITH drinks AS {DRINKS}
    SELECT 'high_calorie_count' AS topic, 1 AS amount, * FROM drinks WHERE calories > 200
    UNION ALL
    SELECT 'no_milk_calories_sum', calories, * FROM drinks WHERE milk = 0
)"""

_TOPICS = "(VALUES ('high_calorie_count'), ('no_milk_calories_sum')) AS topics(topic)"

HIGH_CALORIE_BY_MILK_TYPE = f"""
SELECT milk_type, count(*) AS drink_count, count(*) FILTER (calories > 200) AS high_calorie_count,
    high_calorie_count / drink_count AS high_calorie_share, CAST(sum(calories) AS BIGINT) AS total_calories
FROM {DRINKS} GROUP BY milk_type
"""

HIGH_CALORIE_COUNT = f"""
SELECT 'total' AS msg_key, CAST(count(*) AS VARCHAR) AS msg_value FROM {DRINKS} WHERE calories > 200 HAVING count(*) > 0
"""

NO_MILK_CALORIES_SUM = f"""
SELECT 'total' AS msg_key, CAST(sum(calories) AS VARCHAR) AS msg_value FROM {DRINKS} WHERE milk = 0 HAVING count(*) > 0
"""

AGGREGATE_CHANGELOG = f"""
SELECT topic, seq, 'total' AS msg_key, CAST(sum(amount) OVER (PARTITION BY topic ORDER BY seq) AS VARCHAR) AS msg_value
FROM {_CONTRIBUTIONS}
"""

RESEND_FREE_TOTALS = f"""
WITH messages AS (
    SELECT topic, amount, count(*) AS copies FROM {_CONTRIBUTIONS} GROUP BY topic, amount, msg_key, msg_value, ts
)
SELECT topic, CAST(coalesce(sum(amount * copies), 0) AS BIGINT) AS delivered_amount,
    CAST(coalesce(sum(amount), 0) AS BIGINT) AS distinct_amount
FROM {_TOPICS} LEFT JOIN messages USING (topic) GROUP BY topic
"""

DRINK_TOTALS_RESTART = f"""
WITH first_half AS (
    SELECT seq FROM drink_records QUALIFY row_number() OVER (ORDER BY seq) <= count(*) OVER () // 2
), totals AS (
    SELECT topic, sum(amount) FILTER (seq IN (FROM first_half)) AS halfway, sum(amount) AS overall
    FROM {_TOPICS} LEFT JOIN {_CONTRIBUTIONS} USING (topic) GROUP BY topic
)
SELECT run_no, topic, CAST(coalesce(if(run_no = 1, halfway, overall), 0) AS BIGINT) AS amount
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM totals)
"""
