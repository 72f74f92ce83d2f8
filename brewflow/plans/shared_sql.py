"""DuckDB SQL fragments shared across plans: JSON decoding, CSV parsing and stream time."""

from pyspark.sql.types import StructField, StructType

from brewflow.schemas import (
    DOUBLE,
    DRINK,
    INT,
    LONG,
    NUTRIENTS,
    NUTRITION,
    PRODUCT,
    TEXT,
)

_TYPES = {INT: "INTEGER", LONG: "BIGINT"}
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

DRINK_COLUMNS = ", ".join(DRINK.names)
NUTRIENT_COLUMNS = ", ".join(NUTRIENTS.names)
PRODUCT_COLUMNS = ", ".join(PRODUCT.names)


def _cast_text_sql(text: str, field: StructField) -> str:
    if field.dataType == DOUBLE:
        number = f"TRY_CAST({text} AS DOUBLE)"
        return f"CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}') AND isfinite({number}) THEN {number} END"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {_TYPES[field.dataType]}) END"


def _json_field_sql(field: StructField) -> str:
    json_type = f"json_type(payload, '$.{field.name}')"
    text = f"json_extract_string(payload, '$.{field.name}')"
    if field.dataType == TEXT:
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END"
    if field.dataType == DOUBLE:
        return _cast_text_sql(text, field)
    truncated = (
        f"TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS {_TYPES[field.dataType]})"
    )
    return f"CASE WHEN {json_type} = 'DOUBLE' THEN {truncated} ELSE {_cast_text_sql(text, field)} END"


def decode_json_sql(table: str, schema: StructType) -> str:
    """Build a subquery that adds ``payload`` (null unless the value is a JSON object) and its parsed fields."""
    fields = ", ".join(
        f'{_json_field_sql(field)} AS "{field.name}"' for field in schema
    )
    return rf"""(
    SELECT *, {fields}
    FROM (
        SELECT *, if(json_valid(msg_value) AND regexp_matches(msg_value, '^\s*[{{]'), msg_value, NULL) AS payload
        FROM {table}
    )
)"""


def _csv_field_sql(position: int, field: StructField) -> str:
    text = f"fields[{position}]"
    if field.dataType == TEXT:
        return text
    return _cast_text_sql(
        f"trim({text}, ' ')" if field.dataType == DOUBLE else text, field
    )


_CSV_VALUES = ", ".join(
    f"{_csv_field_sql(i, field)} AS {field.name}"
    for i, field in enumerate(PRODUCT, start=1)
)
_FIRST_INVALID_NUMERIC_FIELD = " ".join(
    f"WHEN {f.name} IS NULL THEN '{f.name}'" for f in PRODUCT if f.dataType != TEXT
)

SCANNED_LINES = f"""(
    WITH split AS (
        SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS written
        FROM product_csv_lines WHERE line_no <> 1
    ), unquoted AS (
        SELECT *, array_to_string(written, ',') <> line_text OR len(written) < 15 AS is_malformed,
            [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN written] AS fields
        FROM split
    ), typed AS (
        SELECT line_id, file_id, line_no, is_malformed, {_CSV_VALUES} FROM unquoted
    )
    SELECT *, CASE WHEN is_malformed THEN NULL {_FIRST_INVALID_NUMERIC_FIELD} END AS bad_field,
        CASE WHEN is_malformed THEN 'malformed' WHEN bad_field IS NOT NULL THEN 'bad_number' ELSE 'ok' END AS status,
        status = 'ok' AND length(product_name) <= 255 AND length(size) <= 50 AS fits
    FROM typed
)"""

LOADED_LINES = f"(SELECT * FROM {SCANNED_LINES} QUALIFY bool_and(fits) OVER (PARTITION BY file_id))"

PUBLISHED_DRINKS = """(
    SELECT * REPLACE (
        coalesce(milk, 0) AS milk, coalesce(whip, 0) AS whip,
        coalesce(serv_size_m_l, 0) AS serv_size_m_l, coalesce(calories, 0) AS calories
    ) FROM coffee_products
)"""

MILK_TYPE = (
    "CASE milk WHEN 0 THEN 'no_milk' WHEN 5 THEN 'coconut_milk' ELSE 'other_milk' END"
)
UTC_DATE = "DATE '1970-01-01' + CAST(epoch_ms(ts) // 86400000 AS INTEGER)"

DECODED_DRINKS = decode_json_sql("drink_records", DRINK)
DECODED_NUTRITION = decode_json_sql("nutrition_records", NUTRITION)

DRINKS = f"""(
    SELECT *, {MILK_TYPE} AS milk_type, epoch_ms(ts) AS ms
    FROM {DECODED_DRINKS} WHERE milk IS NOT NULL AND calories IS NOT NULL
)"""


def with_stream_time_sql(records: str) -> str:
    """Build a subquery that adds ``stream_time``, the running maximum event time in ``seq`` order."""
    return f"(SELECT *, max(epoch_ms(ts)) OVER (ORDER BY seq) AS stream_time FROM {records})"


def windowed(records: str, duration_ms: int, advance_ms: int) -> str:
    """Build a subquery that explodes each record into one row per window, identified by ``window_start``."""
    latest_start = f"epoch_ms(ts) // {advance_ms} * {advance_ms}"
    return f"(SELECT *, {latest_start} - unnest(range(0, {duration_ms}, {advance_ms})) AS window_start FROM {records})"


def sessions(drinks: str, key: str) -> str:
    """Build a subquery that sessionizes drinks by key, splitting on inactivity gaps of more than 5 seconds."""
    return f"""(
    WITH marked AS (
        SELECT {key}, seq, ms, calories, ms - lag(ms) OVER (PARTITION BY {key} ORDER BY ms, seq) > 5000 AS is_first
        FROM {drinks}
    ), numbered AS (
        SELECT *, sum(if(is_first, 1, 0)) OVER (PARTITION BY {key} ORDER BY ms, seq) AS number FROM marked
    )
    SELECT {key}, min(ms) AS session_start, max(ms) AS session_end, count(*) AS message_count,
        min(calories) AS min_calories, max(calories) AS max_calories
    FROM numbered GROUP BY {key}, number
)"""
