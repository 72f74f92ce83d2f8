"""Plans for producer run metrics and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.operators.metering import (
    SNAPSHOT_ORIGIN_SCHEMA,
    audit_fanout,
    summarize_runs,
    build_snapshot_records,
    build_snapshots_from_history,
)
from brewflow.operators.reports import decode_producer_snapshots
from brewflow.plans.workspace import Workspace
from brewflow.sources.dataset import read_table, stream_table, table_path
from brewflow.sources.tables import FolderTable
from brewflow.streaming.metering import run_metering_and_finalize


def producer_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's streaming metrics snapshots, published every ten messages and when the run closes."""
    workspace = Workspace(spark)
    runs_table = FolderTable(spark, table_path(data_dir, "producer_runs"))
    run_metering_and_finalize(
        stream_table(spark, data_dir, "sent_messages"),
        runs_table,
        workspace.topics,
        workspace.checkpoint,
    )
    return decode_producer_snapshots(
        workspace.topics.read(
            topic_names.PRODUCER_METRICS, extra=SNAPSHOT_ORIGIN_SCHEMA
        )
    ).select(
        "run_id",
        "total_messages",
        "is_final",
        F.col("ts").alias("snapshot_at"),
        "total_bytes",
        "messages_per_second",
    )


def producer_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the producer metrics topic's records from the history of all runs."""
    messages = read_table(spark, data_dir, "sent_messages")
    runs = read_table(spark, data_dir, "producer_runs")
    return build_snapshot_records(build_snapshots_from_history(messages, runs))


def producer_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's volume, overall throughput and longest pause, and whether it shut down cleanly."""
    return summarize_runs(
        read_table(spark, data_dir, "sent_messages"),
        read_table(spark, data_dir, "producer_runs"),
    )


def fanout_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each Drink message was followed by a matching Nutrition message with the same calories."""
    return audit_fanout(read_table(spark, data_dir, "sent_messages"))
