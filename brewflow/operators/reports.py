"""Decode records from the result topics into typed rows for analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.result_keys import extract_product, extract_window_start
from brewflow.functions.times import utc_date, format_local_time
from brewflow.operators.changelogs import get_latest_records
from brewflow.operators.decoding import read_fields
from brewflow.schemas import (
    HOPPING_METRICS,
    JOINED_PAIR,
    PRODUCER_SNAPSHOT,
    SESSION_METRICS,
    concat_schemas,
    select_fields,
)

# Unified schema for tumbling, hopping and session windows; columns that do not apply to a window type are null.
WINDOW_METRICS = concat_schemas(
    select_fields(HOPPING_METRICS, "window_start", "window_end"),
    select_fields(SESSION_METRICS, "milk_type", "message_count"),
    select_fields(HOPPING_METRICS, "total_calories", "avg_calories_per_drink"),
    select_fields(SESSION_METRICS, "min_calories", "max_calories"),
)

# A producer that divides by zero seconds writes a rate of Infinity or NaN, which is not valid JSON.
_NON_FINITE_RATE = r'("messages_per_second"\s*:\s*)(?:-?Infinity|NaN)(?=\s*[,}])'


def build_report_rows(records: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Build one report row per record, formatted according to the ``kind`` of its topic.

    Metrics include their partition and offset, windowed results include the product and the window start in the given
    time zone, and all other results keep their key and value unchanged.
    """
    key = F.col("msg_key")
    is_metrics = F.col("topic") == topic_names.PRODUCER_METRICS
    is_windowed = F.col("topic").isin(*topic_names.PRODUCT_WINDOW_TOPICS)
    return records.select(
        F.when(is_metrics, "metrics")
        .when(is_windowed, "windowed")
        .otherwise("plain")
        .alias("kind"),
        "topic",
        F.when(is_windowed, extract_product(key)).otherwise(key).alias("report_key"),
        F.when(
            is_windowed, format_local_time(extract_window_start(key), time_zone)
        ).alias("window_time"),
        "msg_value",
        F.when(is_metrics, F.col("msg_partition")).alias("msg_partition"),
        F.when(is_metrics, F.col("msg_offset")).alias("msg_offset"),
    )


def decode_joined_pairs(records: DataFrame) -> DataFrame:
    """Decode the four joined-pair fields into columns."""
    return read_fields(records, JOINED_PAIR).drop("is_object")


def decode_producer_snapshots(records: DataFrame) -> DataFrame:
    """Decode producer snapshots. A rate of ``Infinity`` or ``NaN`` becomes null without affecting other fields."""
    sanitized = records.withColumn(
        "_mended", F.regexp_replace("msg_value", _NON_FINITE_RATE, "$1null")
    )
    decoded = read_fields(sanitized, PRODUCER_SNAPSHOT, payload="_mended")
    return decoded.drop("is_object", "_mended").withColumnRenamed(
        "timestamp", "reported_at"
    )


def decode_window_metrics(records: DataFrame) -> DataFrame:
    """Add ``window_type``, ``is_object`` and the ``WINDOW_METRICS`` columns to records of the three window topics."""
    bound_cols = {"window_start": "session_start", "window_end": "session_end"}
    decoded = read_fields(
        records,
        concat_schemas(
            WINDOW_METRICS, select_fields(SESSION_METRICS, *bound_cols.values())
        ),
    )
    is_session = F.col("topic") == topic_names.SESSION_METRICS
    bounds = {
        name: F.when(is_session, F.col(session_col)).otherwise(F.col(name))
        for name, session_col in bound_cols.items()
    }
    return decoded.withColumns(
        {"window_type": F.substring_index("topic", "_", -1), **bounds}
    ).drop(*bound_cols.values())


def decode_window_keys(records: DataFrame) -> DataFrame:
    """Filter to the per-product window topics and add ``product_name`` and ``window_start``, null if undecodable."""
    key = F.col("msg_key")
    windowed = records.filter(F.col("topic").isin(*topic_names.PRODUCT_WINDOW_TOPICS))
    return windowed.withColumns(
        {
            "product_name": extract_product(key),
            "window_start": extract_window_start(key),
        }
    )


def pivot_product_windows(decoded: DataFrame) -> DataFrame:
    """Pivot :func:`decode_window_keys` output into the latest calorie total and count per product and window."""
    window_keys = ["product_name", "window_start"]
    value = F.col("msg_value")
    amount = F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("long")).alias(
        "amount"
    )
    updates = decoded.filter(F.col("window_start").isNotNull())
    latest = get_latest_records(
        updates.select("topic", *window_keys, "msg_offset", "msg_partition", amount),
        ["topic", *window_keys],
    )
    metric_topics = {
        "total_calories": topic_names.WINDOWED_CALORIES,
        "message_count": topic_names.WINDOWED_COUNT,
    }
    pivoted = latest.groupBy(*window_keys).agg(
        *[
            F.max(F.when(F.col("topic") == topic, F.col("amount"))).alias(name)
            for name, topic in metric_topics.items()
        ]
    )
    return pivoted.dropna(how="all", subset=list(metric_topics)).withColumn(
        "avg_calories", F.try_divide(*metric_topics)
    )


def summarize_daily_traffic(records: DataFrame) -> DataFrame:
    """Count records, duplicate deliveries, null keys, null values and bytes per topic partition and UTC day."""
    group_cols = ["topic", "msg_partition", "event_date"]
    record_metadata = records.select(
        "topic",
        "msg_partition",
        "msg_offset",
        utc_date(F.col("ts")).alias("event_date"),
        F.col("msg_key").isNull().alias("has_no_key"),
        F.octet_length("msg_value").alias("bytes"),
    )
    delivery_counts = record_metadata.groupBy(*record_metadata.columns).count()
    return delivery_counts.groupBy(*group_cols).agg(
        F.count("*").alias("record_count"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        F.count_if("has_no_key").alias("null_keys"),
        F.count_if(F.col("bytes").isNull()).alias("null_values"),
        F.zeroifnull(F.sum("bytes")).alias("value_bytes"),
    )
