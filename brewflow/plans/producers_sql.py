"""The results of :mod:`brewflow.plans.producers` in DuckDB's SQL."""

from brewflow.plans.shared_sql import decode_json_sql
from brewflow.schemas import DRINK, select_fields


def _message_rate_sql(end_time_expr: str) -> str:
    elapsed_ms = f"(epoch_ms({end_time_expr}) - epoch_ms(started_at))"
    return f"CASE WHEN {elapsed_ms} > 0 THEN total_messages / ({elapsed_ms} / 1000) END AS messages_per_second"


PRODUCER_METRICS_STREAM = f"""
WITH snapshots AS (
    SELECT run_id, started_at, count(*) OVER so_far AS total_messages, false AS is_final, sent_at AS snapshot_at,
        sum(strlen(msg_value)) OVER so_far AS total_bytes
    FROM sent_messages JOIN producer_runs USING (run_id)
    WINDOW so_far AS (PARTITION BY run_id ORDER BY send_id) QUALIFY total_messages % 10 = 0
    UNION ALL
    SELECT run_id, started_at, count(send_id), true, closed_at, coalesce(sum(strlen(msg_value)), 0)
    FROM producer_runs LEFT JOIN sent_messages USING (run_id)
    WHERE closed_at IS NOT NULL GROUP BY run_id, started_at, closed_at
)
SELECT run_id, total_messages, is_final, snapshot_at, CAST(total_bytes AS BIGINT) AS total_bytes, {_message_rate_sql("snapshot_at")}
FROM snapshots
"""

PRODUCER_RUN_SUMMARY = f"""
WITH steps AS (
    SELECT *, epoch_ms(sent_at) - lag(epoch_ms(sent_at)) OVER (PARTITION BY run_id ORDER BY send_id) AS step
    FROM sent_messages
), runs AS (
    SELECT run_id, started_at, closed_at, count(send_id) AS total_messages, max(sent_at) AS last_sent_at,
        CAST(coalesce(sum(strlen(msg_value)), 0) AS BIGINT) AS total_bytes,
        max(if(step < 0, 0, step)) AS longest_pause_ms
    FROM producer_runs LEFT JOIN steps USING (run_id) GROUP BY ALL
)
SELECT run_id, closed_at IS NOT NULL AS is_closed, total_messages, total_bytes,
    {_message_rate_sql("coalesce(closed_at, last_sent_at)")}, longest_pause_ms
FROM runs
"""

FANOUT_PAIR_AUDIT = f"""
WITH sent AS (
    SELECT *, lead(send_id) OVER (PARTITION BY run_id ORDER BY send_id) AS next_id
    FROM {decode_json_sql("sent_messages", select_fields(DRINK, "calories"))}
)
SELECT drink.send_id, drink.run_id, drink.msg_key, partner.send_id AS partner_send_id,
    CASE WHEN partner.send_id IS NULL THEN 'missing' WHEN drink.calories = partner.calories THEN 'ok'
        WHEN drink.calories <> partner.calories THEN 'different' ELSE 'unreadable' END AS status
FROM sent AS drink LEFT JOIN sent AS partner ON partner.send_id = drink.next_id
    AND partner.topic = 'nutrition-info' AND partner.msg_key IS NOT DISTINCT FROM drink.msg_key
WHERE drink.topic = 'drinks-info'
"""
