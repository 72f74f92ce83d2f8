"""Convert product rows and CSV lines to messages for publishing.

An *item* groups the messages for one row of the product table. It has an ``id``, a ``msg_key`` and a ``messages``
array of structs with ``topic`` and ``msg_value`` fields.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewflow import topic_names
from brewflow.functions.payloads import encode
from brewflow.functions.times import to_millis
from brewflow.operators.csv_lines import format_parse_error, parse_lines
from brewflow.operators.decoding import OK
from brewflow.operators.ordered import Ordering, running_count
from brewflow.schemas import DRINK, INT, LONG, NUTRITION, PRODUCT, TEXT, struct_of

LINE_ERROR = struct_of(line_no=LONG, reason=TEXT)


def fill_drink_defaults(products: DataFrame) -> DataFrame:
    """Fill null integer Drink fields with 0, matching how products are published to the drink topic."""
    return products.fillna(0, [field.name for field in DRINK if field.dataType == INT])


def build_drink_items(
    products: DataFrame, topic: str = topic_names.PRODUCTS
) -> DataFrame:
    """Build one Drink message for each product."""
    return _build_items(fill_drink_defaults(products), (topic, DRINK))


def build_fanout_items(
    products: DataFrame,
    drink_topic: str = topic_names.DRINKS_INFO,
    nutrition_topic: str = topic_names.NUTRITION_INFO,
) -> DataFrame:
    """Build a Drink message followed by a Nutrition message for each product, preserving nulls."""
    return _build_items(products, (drink_topic, DRINK), (nutrition_topic, NUTRITION))


def to_untimestamped_records(items: DataFrame) -> DataFrame:
    """Explode items into one record per message, keeping ``id``. Timestamps are assigned on write."""
    return items.select("id", "msg_key", F.inline("messages"))


def to_scheduled_records(
    items: DataFrame, start_time: datetime, interval: timedelta
) -> DataFrame:
    """Explode items into records with evenly spaced timestamps in ``id`` order, for deterministic replay."""
    numbered = Ordering.of(items, "id").scan(items, seq=running_count())
    ts = F.timestamp_millis(
        F.unix_millis(F.lit(start_time)) + (F.col("seq") - 1) * to_millis(interval)
    )
    return numbered.select("seq", "msg_key", ts.alias("ts"), F.inline("messages"))


def csv_lines_to_records(
    lines: DataFrame, topic: str = topic_names.CSV_PRODUCTS
) -> DataFrame:
    """Convert each valid CSV line to an unkeyed record containing all 15 fields.

    Invalid lines are routed unchanged to the reject topic, keyed by file ID and with the ``LINE_ERROR`` columns.
    """
    is_valid = F.col("status") == OK
    return parse_lines(lines).select(
        F.when(is_valid, topic).otherwise(topic_names.CSV_REJECTS).alias("topic"),
        F.when(~is_valid, F.col("file_id").cast("string")).alias("msg_key"),
        F.when(is_valid, encode(PRODUCT))
        .otherwise(F.col("line_text"))
        .alias("msg_value"),
        F.when(~is_valid, F.col("line_no")).alias("line_no"),
        F.when(~is_valid, format_parse_error()).alias("reason"),
    )


def _build_items(
    products: DataFrame, *topic_schemas: tuple[str, StructType]
) -> DataFrame:
    messages = [
        F.struct(F.lit(topic).alias("topic"), encode(schema).alias("msg_value"))
        for topic, schema in topic_schemas
    ]
    return products.select(
        "id",
        F.col("product_name").alias("msg_key"),
        F.array(*messages).alias("messages"),
    )
