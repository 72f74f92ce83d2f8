"""Schema definitions for tables, topic records and JSON payloads."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct_of(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, preserving their order."""
    return StructType([field for schema in schemas for field in schema])


# Products, and the two payloads that are published from them.
DRINK = struct_of(
    product_name=TEXT, size=TEXT, milk=INT, whip=INT, serv_size_m_l=INT, calories=INT
)
NUTRIENTS = struct_of(
    total_fat_g=DOUBLE,
    saturated_fat_g=DOUBLE,
    trans_fat_g=DOUBLE,
    cholesterol_mg=INT,
    sodium_mg=INT,
    total_carbs_g=DOUBLE,
    fiber_g=DOUBLE,
    sugar_g=DOUBLE,
    caffeine_mg=INT,
)
PRODUCT = concat_schemas(DRINK, NUTRIENTS)
NUTRITION = concat_schemas(select_fields(DRINK, "product_name", "calories"), NUTRIENTS)
SERVING = select_fields(DRINK, "product_name", "size", "milk", "whip")

# Tables and topic records.
PRODUCT_TABLE = concat_schemas(struct_of(id=LONG), PRODUCT)
CSV_LINE = struct_of(line_id=LONG, file_id=LONG, line_no=LONG, line_text=TEXT)
RECORD = struct_of(seq=LONG, msg_key=TEXT, msg_value=TEXT, ts=TIMESTAMP)
RESULT_RECORD = struct_of(
    topic=TEXT,
    msg_partition=INT,
    msg_offset=LONG,
    msg_key=TEXT,
    msg_value=TEXT,
    ts=TIMESTAMP,
)
PRODUCER_RUN = struct_of(run_id=LONG, started_at=TIMESTAMP, closed_at=TIMESTAMP)
SENT_MESSAGE = struct_of(
    send_id=LONG,
    run_id=LONG,
    topic=TEXT,
    msg_key=TEXT,
    msg_value=TEXT,
    sent_at=TIMESTAMP,
)
PRODUCER_LOG_ENTRY = concat_schemas(SENT_MESSAGE, struct_of(closed_at=TIMESTAMP))

# Column identifying the stream-time interval for which an update was published.
INTERVAL = "interval_start"

# Payloads of the result topics. Window and session times are epoch milliseconds.
PRODUCER_SNAPSHOT = struct_of(
    timestamp=TEXT, total_messages=LONG, total_bytes=LONG, messages_per_second=DOUBLE
)
JOINED_PAIR = struct_of(
    high_calorie_product=TEXT,
    high_calorie_value=INT,
    low_calorie_product=TEXT,
    low_calorie_value=INT,
)
TUMBLING_METRICS = struct_of(
    window_type=TEXT,
    window_start=LONG,
    window_end=LONG,
    message_count=LONG,
    window_duration_ms=LONG,
    producer_id=TEXT,
)
HOPPING_METRICS = struct_of(
    window_type=TEXT,
    window_start=LONG,
    window_end=LONG,
    total_calories=DOUBLE,
    message_count=LONG,
    avg_calories_per_drink=DOUBLE,
    window_duration_ms=LONG,
    advance_ms=LONG,
    producer_id=TEXT,
)
SESSION_METRICS = struct_of(
    window_type=TEXT,
    milk_type=TEXT,
    session_start=LONG,
    session_end=LONG,
    session_duration_ms=LONG,
    message_count=LONG,
    min_calories=INT,
    max_calories=INT,
    inactivity_gap_ms=LONG,
    producer_id=TEXT,
)
