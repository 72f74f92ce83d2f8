"""Streaming job that computes throughput metrics for producer runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.operators import metering
from brewflow.operators.columns import with_row_assertion, union_by_name
from brewflow.operators.reports import decode_producer_snapshots
from brewflow.schemas import BOOLEAN, LONG, PRODUCER_LOG_ENTRY, struct_of
from brewflow.sources.day_table import DayPartitionedTable
from brewflow.sources.tables import Table
from brewflow.sources.topics import Topics
from brewflow.storage import materialize
from brewflow.streaming.job import StreamingJob, for_each_batch

RUN_COUNTERS = struct_of(
    run_id=LONG,
    total_messages=LONG,
    total_bytes=LONG,
    last_send_id=LONG,
    is_closed=BOOLEAN,
)


def open_run_counters_table(
    spark: SparkSession, checkpoint: str
) -> DayPartitionedTable:
    """Open the state table, with one row per run. Runs with nearby IDs tend to be active together, so share a bucket."""
    bucket = F.pmod(F.shiftright("run_id", 12), F.lit(1_024))
    return DayPartitionedTable(
        spark, f"{checkpoint}/runs", RUN_COUNTERS, F.lit(None).cast("long"), bucket
    )


def metering_job(
    producer_log: DataFrame,
    runs: Table,
    topics: Topics,
    checkpoint: str,
    snapshot_every: int = metering.SNAPSHOT_EVERY,
) -> StreamingJob:
    """Build a job that publishes each run's message count, bytes and rate every ``snapshot_every`` messages and on close.

    The log contains sent messages and optional *close markers*: entries with only ``run_id`` and ``closed_at`` that
    follow a run's last message. ``runs`` provides start times and is reloaded for each micro-batch; runs missing from
    it get no snapshots. The job fails if a run's messages arrive out of order across micro-batches.
    """
    counters_table = open_run_counters_table(producer_log.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if counters_table.has_applied(label):
            return
        entries_df = materialize(batch_df)
        batch_stats_df = entries_df.groupBy("run_id").agg(
            F.count("send_id").alias("messages"),
            F.sum("bytes").alias("bytes"),
            F.min("send_id").alias("first_send_id"),
            F.max("send_id").alias("newest_send_id"),
            F.min("closed_at").alias("closed_at"),
        )
        joined_df = batch_stats_df.join(
            counters_table.read_near(entries_df), "run_id", "left"
        )
        error_message = F.format_string(
            "The stream goes backward in run %d, at send_id %d",
            "run_id",
            "first_send_id",
        )
        validated_df = with_row_assertion(
            joined_df,
            F.col("first_send_id") <= F.col("last_send_id"),
            error_message,
            ["messages"],
        )
        previous_state_df = materialize(
            validated_df.join(
                runs.read().select("run_id", "started_at"), "run_id", "left"
            )
        )

        was_closed = F.coalesce("is_closed", F.lit(False))
        updated_state_df = previous_state_df.withColumns(
            {
                "total_messages": F.zeroifnull("total_messages") + F.col("messages"),
                "total_bytes": F.zeroifnull("total_bytes") + F.zeroifnull("bytes"),
                "last_send_id": F.greatest("last_send_id", "newest_send_id"),
                "closed_at": F.when(
                    ~was_closed & F.col("started_at").isNotNull(), F.col("closed_at")
                ),
            }
        ).withColumn("is_closed", was_closed | F.col("closed_at").isNotNull())
        initial_counters_df = previous_state_df.select(
            "run_id", "started_at", *metering.COUNTERS
        )
        periodic_snapshots_df = metering.build_periodic_snapshots(
            entries_df.filter("closed_at IS NULL").drop("closed_at"),
            initial_counters_df,
            snapshot_every,
        )
        topics.append(
            metering.build_snapshot_records(
                union_by_name(
                    [
                        periodic_snapshots_df,
                        metering.build_final_snapshots(updated_state_df),
                    ]
                )
            ),
            label,
        )
        counters_table.merge(updated_state_df, ["run_id"], label=label)

    return for_each_batch(
        metering.message_sizes(producer_log.to(PRODUCER_LOG_ENTRY), "closed_at"),
        process_batch,
        checkpoint,
    )


def run_metering_and_finalize(
    messages: DataFrame,
    runs: Table,
    topics: Topics,
    checkpoint: str,
    snapshot_every: int = metering.SNAPSHOT_EVERY,
) -> None:
    """Process all available messages, then publish a final snapshot for each run that closed before this call.

    Use this for logs without close markers: a run that closed before the stream was drained has sent all its messages.
    Each final snapshot is published once; if late messages arrive, the next call publishes a correction.
    """
    closed_runs_df = materialize(runs.read().filter(F.col("closed_at").isNotNull()))
    metering_job(messages, runs, topics, checkpoint, snapshot_every).catch_up()

    published_df = topics.read(
        topic_names.PRODUCER_METRICS, extra=metering.SNAPSHOT_ORIGIN_SCHEMA
    ).filter("is_final")
    final_snapshots_df = metering.build_final_snapshots_from_totals(
        open_run_counters_table(messages.sparkSession, checkpoint).read(),
        closed_runs_df,
    )
    unpublished_df = final_snapshots_df.join(
        decode_producer_snapshots(published_df),
        ["run_id", "total_messages"],
        "left_anti",
    )
    topics.append(metering.build_snapshot_records(unpublished_df))
