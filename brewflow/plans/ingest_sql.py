"""The results of :mod:`brewflow.plans.ingest` in DuckDB's SQL."""

from brewflow.plans.shared_sql import LOADED_LINES, PRODUCT_COLUMNS, SCANNED_LINES
from brewflow.schemas import PRODUCT

_VALUES_IF_OK = ", ".join(
    f"CASE WHEN status = 'ok' THEN {name} END AS {name}" for name in PRODUCT.names
)

CSV_TYPED_SCAN = (
    f"SELECT line_id, file_id, status, bad_field, {_VALUES_IF_OK} FROM {SCANNED_LINES}"
)

CSV_FILE_VERDICTS = f"""
SELECT file_id, bool_and(fits) AS is_loadable, count(*) AS data_lines,
    count(*) FILTER (status = 'malformed') AS malformed_lines,
    count(*) FILTER (status = 'bad_number') AS bad_number_lines,
    count(*) FILTER (status = 'ok' AND NOT fits) AS too_long_lines,
    min(line_no) FILTER (NOT fits) AS first_bad_line_no
FROM {SCANNED_LINES} GROUP BY file_id
"""

CSV_TABLE_LOAD = f"SELECT row_number() OVER (ORDER BY line_id) AS id, {PRODUCT_COLUMNS} FROM {LOADED_LINES}"

CSV_RELOAD_DIFF = f"""
WITH old AS (
    SELECT {{'product_name': product_name, 'size': size, 'milk': milk, 'whip': whip}} AS serving, calories
    FROM coffee_products QUALIFY row_number() OVER (PARTITION BY product_name, size, milk, whip ORDER BY id DESC) = 1
), new AS (
    SELECT {{'product_name': product_name, 'size': size, 'milk': milk, 'whip': whip}} AS serving, calories
    FROM {LOADED_LINES}
    QUALIFY row_number() OVER (PARTITION BY product_name, size, milk, whip ORDER BY line_id DESC) = 1
)
SELECT unnest(coalesce(old.serving, new.serving)), old.calories AS old_calories, new.calories AS new_calories,
    CASE WHEN old.serving IS NULL THEN 'added' WHEN new.serving IS NULL THEN 'removed' ELSE 'changed' END AS change_type
FROM old FULL JOIN new ON old.serving IS NOT DISTINCT FROM new.serving
WHERE new.serving IS NULL OR old.calories IS DISTINCT FROM new.calories
"""

TABLE_TRUNCATE_RELOAD = f"SELECT row_number() OVER (ORDER BY id) AS id, {PRODUCT_COLUMNS} FROM coffee_products"
