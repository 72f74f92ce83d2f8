"""End-to-end pipelines from product files to results. Stages run in order, and a failure stops the pipeline."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewflow import topic_names
from brewflow.functions.drinks import milk_type
from brewflow.functions.times import bucket_start
from brewflow.jobs.loading import load_csv
from brewflow.jobs.publishing import PUBLICATION_SCHEMA, publish_table
from brewflow.operators.changelogs import get_active_records
from brewflow.operators.columns import union_by_name
from brewflow.operators.decoding import read_fields
from brewflow.operators.lookups import LookupTable
from brewflow.operators.metering import SNAPSHOT_ORIGIN_SCHEMA, with_send_counters
from brewflow.operators.publications import build_fanout_items, to_scheduled_records
from brewflow.operators.reports import decode_joined_pairs, decode_producer_snapshots
from brewflow.operators.windows import THROUGHPUT_WINDOWS
from brewflow.schemas import (
    DRINK,
    HOPPING_METRICS,
    PRODUCT,
    SESSION_METRICS,
    TUMBLING_METRICS,
)
from brewflow.sources.tables import Table
from brewflow.sources.topics import Topics
from brewflow.streaming.analytics import drink_analytics_job
from brewflow.streaming.csv_arrivals import csv_arrivals_job
from brewflow.streaming.monitors import (
    CalorieStatsMonitor,
    MessageCountMonitor,
    MilkSessionMonitor,
    drink_monitor_job,
)
from brewflow.streaming.nutrition_join import nutrition_join_job
from brewflow.streaming.routing import high_calorie_routing_job

REPLAY_START = datetime(2024, 1, 1, tzinfo=UTC)
REPLAY_INTERVAL = timedelta(milliseconds=100)


def csv_to_results(
    spark: SparkSession,
    csv_path: str,
    table: Table,
    topics: Topics,
    rejects_path: str,
    checkpoint: str,
) -> DataFrame:
    """Load the CSV files, publish the table, run the analytics job, and return :func:`summarize_topic_amounts`."""
    load_csv(spark, csv_path, table, rejects_path)
    publish_table(table, topics)
    drink_analytics_job(
        topics.stream(topic_names.PRODUCTS), topics, checkpoint
    ).catch_up()
    return summarize_topic_amounts(topics)


def summarize_topic_amounts(topics: Topics) -> DataFrame:
    """Return one ``amount`` per topic: its routed record count, current total, or last publish run's message count."""
    routed_counts = (
        topics.read(*topic_names.ROUTED_DRINKS)
        .groupBy("topic")
        .agg(F.count("*").alias("amount"))
    )
    totals = get_active_records(topics.read(*topic_names.TOTALS_TOPICS))
    final_snapshots = topics.read(
        topic_names.PRODUCER_METRICS, extra=SNAPSHOT_ORIGIN_SCHEMA
    ).filter("is_final")
    return union_by_name(
        [
            routed_counts,
            totals.select("topic", F.col("msg_value").cast("long").alias("amount")),
            decode_producer_snapshots(get_active_records(final_snapshots)).select(
                "topic", F.col("total_messages").alias("amount")
            ),
        ]
    )


def publish_to_windows(source: Table, topics: Topics, checkpoint: str) -> DataFrame:
    """Publish the table to new topics, monitor the published stream, and return :func:`trace_published_records`."""
    publish_table(source, topics)
    monitors = [MilkSessionMonitor(), CalorieStatsMonitor(), MessageCountMonitor()]
    drink_monitor_job(
        topics.stream(topic_names.PRODUCTS), topics, checkpoint, monitors
    ).catch_up()
    return trace_published_records(topics)


def trace_published_records(topics: Topics) -> DataFrame:
    """Return each record of a single publish run with its message number, snapshot (if any), window and session."""

    def read_current_metrics(topic: str, schema: StructType) -> DataFrame:
        return read_fields(get_active_records(topics.read(topic)), schema)

    published = read_fields(
        topics.read(topic_names.PRODUCTS, extra=PUBLICATION_SCHEMA), DRINK, ["milk"]
    )
    window_ms = THROUGHPUT_WINDOWS.length_ms
    records = with_send_counters(
        published.withColumn("bytes", F.octet_length("msg_value"))
    ).select(
        "id",
        "msg_key",
        "msg_value",
        milk_type(F.col("milk")).alias("milk_type"),
        "started_ms",
        "sent_ms",
        F.col("total_messages").alias("message_no"),
    )
    periodic_snapshots = decode_producer_snapshots(
        topics.read(topic_names.PRODUCER_METRICS, extra=SNAPSHOT_ORIGIN_SCHEMA).filter(
            "NOT is_final"
        )
    )
    snapshots = periodic_snapshots.selectExpr(
        "total_messages AS message_no", "total_bytes", "messages_per_second"
    )

    # A window has only a few sessions, so collect all overlapping sessions into an array per window and milk type.
    start = F.col("session_start")
    end = F.col("session_end")
    window_start = F.explode(
        F.sequence(bucket_start(start, window_ms), end, F.lit(window_ms))
    ).alias("window_start")
    sessions = read_current_metrics(
        topic_names.SESSION_METRICS, SESSION_METRICS
    ).select("milk_type", start, end, window_start)
    sessions_by_window = sessions.groupBy("window_start", "milk_type").agg(
        F.collect_list(F.struct(start, end)).alias("sessions")
    )
    counts = read_current_metrics(
        topic_names.TUMBLING_METRICS, TUMBLING_METRICS
    ).select("window_start", "message_count")
    calories = read_current_metrics(
        topic_names.HOPPING_METRICS, HOPPING_METRICS
    ).select("window_start", "total_calories")
    window_lookup = LookupTable(
        sessions_by_window.join(counts, "window_start").join(calories, "window_start"),
        ["window_start", "milk_type"],
    )

    enriched = records.join(snapshots, "message_no", "left")
    matching_sessions = F.filter(
        "sessions",
        lambda session: F.col("sent_ms").between(
            session.session_start, session.session_end
        ),
    )
    return window_lookup.join(
        enriched.withColumn("window_start", bucket_start(F.col("sent_ms"), window_ms))
    ).select(
        *records.columns,
        "total_bytes",
        "messages_per_second",
        F.col("message_count").alias("window_count"),
        F.col("total_calories").alias("window_calories"),
        F.inline_outer(matching_sessions),
    )


def route_new_csv_files(lines: DataFrame, topics: Topics, checkpoint: str) -> None:
    """Publish the CSV files that have arrived since the last call, and route their high-calorie drinks."""
    csv_arrivals_job(lines, topics, f"{checkpoint}/publish").catch_up()
    high_calorie_routing_job(
        topics.stream(topic_names.CSV_PRODUCTS), topics, f"{checkpoint}/route"
    ).catch_up()


def read_routed_products(topics: Topics) -> DataFrame:
    """Return the topic and Drink fields of every routed record that contains a complete product."""
    return read_fields(
        topics.read(*topic_names.ROUTED_DRINKS), PRODUCT, DRINK.names
    ).select("topic", *DRINK.names)


def fanout_to_pairs(
    source: Table,
    topics: Topics,
    checkpoint: str,
    start_time: datetime = REPLAY_START,
    interval: timedelta = REPLAY_INTERVAL,
) -> DataFrame:
    """Publish the products on a schedule, join the published nutrition stream, and return the joined pairs."""
    topics.append(
        to_scheduled_records(build_fanout_items(source.read()), start_time, interval)
    )
    nutrition_join_job(
        topics.stream(topic_names.NUTRITION_INFO), topics, checkpoint
    ).catch_up()
    return decode_joined_pairs(topics.read(topic_names.JOINED_NUTRITION))
