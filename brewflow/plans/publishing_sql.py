"""The results of :mod:`brewflow.plans.publishing` in DuckDB's SQL."""

from pyspark.sql.types import StructType

from brewflow.plans.shared_sql import (
    DRINK_COLUMNS,
    DRINKS,
    PUBLISHED_DRINKS,
    SCANNED_LINES,
)
from brewflow.schemas import DOUBLE, DRINK, NUTRITION, PRODUCT


def _payload_sql(schema: StructType) -> str:
    json_args = ", ".join(f"'{name}', {name}" for name in schema.names)
    return f"CAST(json_object({json_args}) AS VARCHAR)"


def _payload_and_fields_sql(schema: StructType) -> str:
    return f"{_payload_sql(schema)} AS msg_value, {', '.join(schema.names)}"


_FINITE_ONLY = ", ".join(
    f"if(isfinite({f.name}), {f.name}, NULL) AS {f.name}"
    for f in PRODUCT
    if f.dataType == DOUBLE
)

DRINK_PROJECTION = f"SELECT id, {DRINK_COLUMNS} FROM {PUBLISHED_DRINKS}"

TABLE_TOPIC_PUBLISH = f"""
SELECT 'coffee_products' AS topic, product_name AS msg_key, {_payload_sql(DRINK)} AS msg_value FROM {PUBLISHED_DRINKS}
"""

CSV_TOPIC_PUBLISH = f"""
SELECT 'coffee-products' AS topic, CAST(NULL AS VARCHAR) AS msg_key, {_payload_and_fields_sql(PRODUCT)}
FROM {SCANNED_LINES} WHERE status = 'ok'
"""

DRINK_NUTRITION_FANOUT = f"""
SELECT 'drinks-info' AS topic, product_name AS msg_key, {_payload_and_fields_sql(DRINK)} FROM coffee_products
UNION ALL BY NAME
SELECT 'nutrition-info' AS topic, product_name AS msg_key, {_payload_and_fields_sql(NUTRITION)}
FROM (SELECT * REPLACE ({_FINITE_ONLY}) FROM coffee_products)
"""

PUBLISH_RUNNING_TOTALS = f"""
WITH sent AS (SELECT id, strlen({_payload_sql(DRINK)}) AS bytes FROM {PUBLISHED_DRINKS})
SELECT row_number() OVER (ORDER BY id) AS total_messages, false AS is_final,
    CAST(sum(bytes) OVER (ORDER BY id) AS BIGINT) AS total_bytes
FROM sent QUALIFY total_messages % 10 = 0
UNION ALL
SELECT count(*), true, CAST(coalesce(sum(bytes), 0) AS BIGINT) FROM sent
"""

TABLE_TOPIC_RECONCILIATION = f"""
SELECT {DRINK_COLUMNS}, count(id) AS table_rows, count(seq) AS topic_records,
    CASE WHEN topic_records = 0 THEN 'table_only' WHEN table_rows = 0 THEN 'topic_only'
        WHEN table_rows = topic_records THEN 'same_count' ELSE 'count_differs' END AS status
FROM (SELECT id, {DRINK_COLUMNS} FROM {PUBLISHED_DRINKS} UNION ALL BY NAME SELECT seq, {DRINK_COLUMNS} FROM {DRINKS})
GROUP BY {DRINK_COLUMNS}
"""
