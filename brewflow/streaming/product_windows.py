"""Streaming jobs for per-product windows and sessions that are updated as late records arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.payloads import encode
from brewflow.functions.result_keys import build_product_window_key
from brewflow.functions.times import DAY_MS, epoch_day, to_millis
from brewflow.operators.decoding import decode_product_calories, decode_valid_drinks
from brewflow.operators.metric_records import build_product_window_records
from brewflow.operators.profiles import product_variety
from brewflow.operators.sessions import (
    CALORIE_AGGREGATIONS,
    SESSION_GAP,
    merge_sessions,
    preaggregate_sessions,
)
from brewflow.operators.windows import (
    HOURLY_WINDOWS,
    PRODUCT_CALORIE_WINDOWS,
    PRODUCT_COUNT_WINDOWS,
    TimeWindows,
    count_messages,
)
from brewflow.schemas import (
    LONG,
    SESSION_METRICS,
    TEXT,
    concat_schemas,
    struct_of,
    select_fields,
)
from brewflow.sources.day_table import (
    UNDATED_PARTITION,
    DayPartitionedTable,
    key_bucket,
)
from brewflow.sources.topics import Topics
from brewflow.storage import materialize
from brewflow.streaming.job import StreamingJob, for_each_batch, write_to_topics
from brewflow.streaming.retention import with_retention_watermark

PRODUCT_SESSION = concat_schemas(
    struct_of(msg_key=TEXT),
    select_fields(
        SESSION_METRICS, "session_start", "session_end", *CALORIE_AGGREGATIONS
    ),
)
PRODUCT_VARIETY = struct_of(
    window_start=LONG, milk_type=TEXT, message_count=LONG, distinct_products=LONG
)


def product_calories_job(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    windows: TimeWindows = PRODUCT_CALORIE_WINDOWS,
    retention: timedelta | None = None,
) -> StreamingJob:
    """Publish total calories per product and window, keyed by ``{product}@{start}``."""
    drinks = with_retention_watermark(decode_product_calories(records), retention)
    calorie_totals = windows.aggregate(
        drinks, ["msg_key"], total_calories=F.sum("calories")
    )
    updates = build_product_window_records(
        calorie_totals, topic_names.WINDOWED_CALORIES, "total_calories"
    )
    return write_to_topics(updates, topics, checkpoint, mode="update")


def product_counts_job(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    windows: TimeWindows = PRODUCT_COUNT_WINDOWS,
    retention: timedelta | None = None,
) -> StreamingJob:
    """Publish record counts per product and window, keyed by ``{product}@{start}``. Payloads are not read."""
    keyed_records = with_retention_watermark(
        records.select("msg_key", "ts").filter(F.col("msg_key").isNotNull()), retention
    )
    counts = count_messages(keyed_records, windows, ["msg_key"])
    updates = build_product_window_records(
        counts, topic_names.WINDOWED_COUNT, "message_count"
    )
    return write_to_topics(updates, topics, checkpoint, mode="update")


def product_variety_job(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    windows: TimeWindows = HOURLY_WINDOWS,
    retention: timedelta | None = None,
) -> StreamingJob:
    """Publish the approximate distinct product count as JSON, keyed by ``{milk type}@{start}``."""
    distinct_counts = product_variety(
        with_retention_watermark(decode_valid_drinks(records), retention), windows
    )
    updates = distinct_counts.select(
        F.lit(topic_names.PRODUCT_VARIETY).alias("topic"),
        build_product_window_key(F.col("milk_type"), F.col("window_start")).alias(
            "msg_key"
        ),
        encode(PRODUCT_VARIETY).alias("msg_value"),
        F.timestamp_millis("window_start").alias("ts"),
    )
    return write_to_topics(updates, topics, checkpoint, mode="update")


def open_product_sessions_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Open the output table of :func:`product_sessions_job`, partitioned by day and product bucket.

    Sessions that span midnight are stored in the undated partition.
    """
    start = F.col("session_start")
    end = F.col("session_end")
    partition_time = F.when(epoch_day(start) == epoch_day(end), end)
    return DayPartitionedTable(
        spark, path, PRODUCT_SESSION, partition_time, key_bucket(spark, path, "msg_key")
    )


def product_sessions_job(
    records: DataFrame, path: str, checkpoint: str, gap: timedelta = SESSION_GAP
) -> StreamingJob:
    """Maintain a table of per-product sessions. Late records can extend and merge existing sessions.

    The table is the job's only state. A record affects only its product's bucket, and within it only the days within
    ``gap`` of the record and the sessions that span midnight. Other partitions are not rewritten.
    """
    table = open_product_sessions_table(records.sparkSession, path)
    start = F.col("session_start")
    end = F.col("session_end")
    days_within_gap = F.sequence(
        epoch_day(start - to_millis(gap)), epoch_day(end + to_millis(gap))
    )
    day_start_columns = dict.fromkeys(
        ["session_start", "session_end"], F.col("day").cast("long") * DAY_MS
    )

    def merge_batch(batch: DataFrame, label: str) -> None:
        partial_sessions = materialize(preaggregate_sessions(batch, "msg_key", gap))
        if affected_partitions := table.parts_of(
            partial_sessions.withColumn("day", F.explode(days_within_gap)).withColumns(
                day_start_columns
            )
        ):
            table.rewrite(
                affected_partitions
                | {(UNDATED_PARTITION, bucket) for _, bucket in affected_partitions},
                lambda existing: merge_sessions(
                    existing.unionByName(partial_sessions),
                    "msg_key",
                    gap,
                    CALORIE_AGGREGATIONS,
                ),
                label,
            )

    return for_each_batch(
        decode_product_calories(records).select("msg_key", "ts", "calories"),
        merge_batch,
        checkpoint,
    )
