"""Plans for streaming and backfilled window metrics on the drink topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow import schemas, topic_names
from brewflow.jobs.repairs import backfill_sessions, backfill_windows
from brewflow.operators.changelogs import (
    get_latest_records,
    build_replacement_records,
    get_active_records,
)
from brewflow.operators.columns import union_by_name
from brewflow.operators.decoding import read_fields, decode_valid_drinks
from brewflow.operators.ordered import split_in_half
from brewflow.operators.sessions import CALORIE_AGGREGATIONS
from brewflow.operators.windows import roll_up_by_milk_type, find_window_gaps
from brewflow.plans.workspace import Workspace
from brewflow.sources.dataset import read_table, stream_table
from brewflow.streaming.monitors import (
    CalorieStatsMonitor,
    MilkSessionMonitor,
    drink_monitor_job,
    throughput_job,
)


def tumbling_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published message count per 30-second window, excluding messages that arrived after it closed."""
    workspace = Workspace(spark)
    throughput_job(
        stream_table(spark, data_dir, "drink_records"),
        workspace.topics,
        workspace.checkpoint,
    ).catch_up()
    fields = ("window_start", "window_end", "message_count")
    return workspace.standing_fields(
        topic_names.TUMBLING_METRICS, schemas.TUMBLING_METRICS, *fields
    )


def hopping_calorie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published calorie statistics for 30-second windows with a 10-second hop and a 5-second grace period."""
    workspace = Workspace(spark)
    records = stream_table(spark, data_dir, "drink_records")
    drink_monitor_job(
        records, workspace.topics, workspace.checkpoint, [CalorieStatsMonitor()]
    ).catch_up()
    fields = (
        "window_start",
        "window_end",
        "message_count",
        "total_calories",
        "avg_calories_per_drink",
    )
    return workspace.standing_fields(
        topic_names.HOPPING_METRICS, schemas.HOPPING_METRICS, *fields
    )


def session_milk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published sessions per milk type. A 5-second inactivity gap closes a session permanently."""
    workspace = Workspace(spark)
    records = stream_table(spark, data_dir, "drink_records")
    drink_monitor_job(
        records, workspace.topics, workspace.checkpoint, [MilkSessionMonitor()]
    ).catch_up()
    time_fields = ("session_start", "session_end", "session_duration_ms")
    fields = (
        "milk_type",
        *time_fields,
        "message_count",
        "min_calories",
        "max_calories",
    )
    return workspace.standing_fields(
        topic_names.SESSION_METRICS, schemas.SESSION_METRICS, *fields
    )


def window_state_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the job halfway through the topic and return the hopping windows published by each run."""
    workspace = Workspace(spark)
    published = workspace.replay(
        split_in_half(read_table(spark, data_dir, "drink_records"), "seq"),
        lambda records: drink_monitor_job(
            records, workspace.topics, workspace.checkpoint, [CalorieStatsMonitor()]
        ),
        topic_names.HOPPING_METRICS,
    )
    fields = ("window_start", "message_count", "total_calories")
    latest_per_run = get_latest_records(published, ["run_no", "msg_key"])
    return read_fields(latest_per_run, schemas.HOPPING_METRICS, fields).select(
        "run_no", *fields
    )


def session_state_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the job halfway through the topic and return the sessions published or tombstoned by each run."""
    workspace = Workspace(spark)
    topic = topic_names.SESSION_METRICS
    changes = []
    for run_no, batch_df in enumerate(
        split_in_half(read_table(spark, data_dir, "drink_records"), "seq"), start=1
    ):
        before = workspace.topics.read(topic)
        workspace.deliver(batch_df)
        drink_monitor_job(
            workspace.inbox(),
            workspace.topics,
            workspace.checkpoint,
            [MilkSessionMonitor()],
        ).catch_up()
        after = get_active_records(workspace.topics.read(topic))
        changes.append(
            build_replacement_records(before, after).withColumn("run_no", F.lit(run_no))
        )

    milk_type, start, end = (
        F.regexp_extract("msg_key", r"session_(.+)_(.+)_(.+)", group)
        for group in (1, 2, 3)
    )
    return read_fields(
        union_by_name(changes), schemas.SESSION_METRICS, list(CALORIE_AGGREGATIONS)
    ).select(
        "run_no",
        milk_type.alias("milk_type"),
        start.cast("long").alias("session_start"),
        end.cast("long").alias("session_end"),
        F.when(F.col("msg_value").isNull(), "withdrawn")
        .otherwise("published")
        .alias("action"),
        *CALORIE_AGGREGATIONS,
    )


def window_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the tumbling and hopping metrics topics from historical data, including late records."""
    workspace = Workspace(spark)
    backfill_windows(read_table(spark, data_dir, "drink_records"), workspace.topics)
    backfilled = workspace.standing(
        topic_names.TUMBLING_METRICS, topic_names.HOPPING_METRICS
    )
    return backfilled.select("topic", "msg_key", "msg_value")


def session_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the session metrics topic from historical data, including late records."""
    workspace = Workspace(spark)
    backfill_sessions(read_table(spark, data_dir, "drink_records"), workspace.topics)
    return workspace.standing(topic_names.SESSION_METRICS).select(
        "msg_key", "msg_value"
    )


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up message counts and calories per milk type at 30-second, 5-minute, hourly and daily granularity."""
    return roll_up_by_milk_type(
        decode_valid_drinks(read_table(spark, data_dir, "drink_records"))
    )


def producer_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive 30-second windows with no drink records."""
    return find_window_gaps(read_table(spark, data_dir, "drink_records"))
