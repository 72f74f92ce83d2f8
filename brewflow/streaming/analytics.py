"""The drink analytics application: one input stream, three routed topics, two totals and three window topics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from brewflow import topic_names
from brewflow.functions.drinks import CALORIE_THRESHOLD
from brewflow.jobs.replays import get_repaired_amounts
from brewflow.operators.changelogs import build_tombstones
from brewflow.operators.metric_records import PRODUCER_LABEL
from brewflow.sources.topics import Topics
from brewflow.storage import SharedPath
from brewflow.streaming.job import StreamingJob
from brewflow.streaming.log_order import MAX_RECORDS_PER_RANGE
from brewflow.streaming.monitors import (
    CalorieStatsMonitor,
    MessageCountMonitor,
    MilkSessionMonitor,
    RunningTotalsMonitor,
    drink_monitor_job,
)
from brewflow.streaming.routing import high_calorie_routing_job


def aggregates_job(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    threshold: int = CALORIE_THRESHOLD,
    producer: str = PRODUCER_LABEL,
    strict: bool = False,
    range_records: int = MAX_RECORDS_PER_RANGE,
    update_every: timedelta | None = None,
) -> StreamingJob:
    """Build a job that publishes updates to two running totals and three windowed aggregates over parseable drinks.

    All five share one scan of the input and are published together. While the job runs, each key is updated at most
    once per trigger interval (30 seconds by default). ``update_every`` applies that cadence to a backlog in stream time.
    """
    window_monitors = [
        MilkSessionMonitor(producer=producer),
        CalorieStatsMonitor(producer=producer),
        MessageCountMonitor(producer=producer),
    ]
    monitors = [
        *window_monitors,
        RunningTotalsMonitor(threshold, get_repaired_amounts(topics)),
    ]
    return drink_monitor_job(
        records, topics, checkpoint, monitors, strict, None, range_records, update_every
    )


def drink_analytics_job(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    threshold: int = CALORIE_THRESHOLD,
    producer: str = PRODUCER_LABEL,
    strict: bool = False,
    range_records: int = MAX_RECORDS_PER_RANGE,
    update_every: timedelta | None = None,
) -> StreamingJob:
    """Combine aggregation and routing into a single job that publishes all eight outputs.

    Malformed records are quarantined once, by the routing query. In strict mode, the first malformed record fails the
    job instead, and nothing from its micro-batch is published.
    """
    state_path = f"{checkpoint}/aggregates-{_apply_pending_reset(records.sparkSession, topics, checkpoint)}"
    aggregates = aggregates_job(
        records,
        topics,
        state_path,
        threshold,
        producer,
        strict,
        range_records,
        update_every,
    )
    return aggregates + high_calorie_routing_job(
        records, topics, f"{checkpoint}/routing", threshold, strict
    )


def reset_aggregates(spark: SparkSession, topics: Topics, checkpoint: str) -> None:
    """Reset the stopped application so it recomputes its totals and windows from the earliest record on restart.

    Published values are retracted with tombstones and the aggregates switch to a new state folder. Nothing is deleted,
    and the routing query keeps its checkpoint, so no drink is routed twice. A reset marker is written first, so an
    interrupted reset is completed on the next start.
    """
    SharedPath(
        spark,
        f"{checkpoint}/reset-{_get_latest_folder_number(spark, checkpoint, 'aggregates') + 1}",
    ).make_folder()
    _apply_pending_reset(spark, topics, checkpoint)


def _apply_pending_reset(spark: SparkSession, topics: Topics, checkpoint: str) -> int:
    """Apply any pending reset and return the version number of the current state folder."""
    requested_version = _get_latest_folder_number(spark, checkpoint, "reset")
    current_version = _get_latest_folder_number(spark, checkpoint, "aggregates")
    if requested_version > current_version:
        topics.append(build_tombstones(topics.read(*topic_names.AGGREGATE_TOPICS)))
        SharedPath(spark, f"{checkpoint}/aggregates-{requested_version}").make_folder()
    return max(requested_version, current_version)


def _get_latest_folder_number(spark: SparkSession, checkpoint: str, prefix: str) -> int:
    folders = SharedPath(spark, f"{checkpoint}/{prefix}-*").matches()
    return max((int(folder.rpartition("-")[2]) for folder in folders), default=0)
