"""Backfill and correct published results from a topic's stored history, including late records."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.operators.changelogs import build_replacement_records
from brewflow.operators.decoding import decode_valid_drinks
from brewflow.operators.lateness import find_count_corrections, compute_live_counts
from brewflow.operators.metric_records import (
    PRODUCER_LABEL,
    build_hopping_records,
    build_session_records,
    build_tumbling_records,
)
from brewflow.operators.sessions import SESSION_GAP, sessionize_drinks
from brewflow.operators.windows import (
    CALORIE_WINDOWS,
    THROUGHPUT_WINDOWS,
    TimeWindows,
    sum_calories,
    count_messages,
)
from brewflow.schemas import TUMBLING_METRICS, select_fields
from brewflow.sources.day_table import DayPartitionedTable
from brewflow.sources.topics import Topics
from brewflow.storage import materialize


def backfill_windows(
    records: DataFrame,
    topics: Topics,
    tumbling: TimeWindows = THROUGHPUT_WINDOWS,
    hopping: TimeWindows = CALORIE_WINDOWS,
    producer: str = PRODUCER_LABEL,
) -> None:
    """Recompute the tumbling and hopping windows from ``records`` and replace their topics' current values."""
    counts = build_tumbling_records(
        count_messages(records, tumbling), tumbling, producer
    )
    calories = build_hopping_records(
        sum_calories(decode_valid_drinks(records), hopping), hopping, producer
    )
    _replace_topic_records(
        topics,
        [topic_names.TUMBLING_METRICS, topic_names.HOPPING_METRICS],
        counts.unionByName(calories),
    )


def backfill_sessions(
    records: DataFrame,
    topics: Topics,
    gap: timedelta = SESSION_GAP,
    producer: str = PRODUCER_LABEL,
) -> None:
    """Recompute the milk-type sessions from ``records`` and replace the session topic's current values."""
    sessions = sessionize_drinks(decode_valid_drinks(records), "milk_type", gap)
    _replace_topic_records(
        topics,
        [topic_names.SESSION_METRICS],
        build_session_records(sessions, gap, producer),
    )


def window_count_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return a day-partitioned table of ``message_count`` per ``window_start``."""
    return DayPartitionedTable(
        spark,
        path,
        select_fields(TUMBLING_METRICS, "window_start", "message_count"),
        F.col("window_start"),
    )


def write_live_counts(
    records: DataFrame,
    table: DayPartitionedTable,
    windows: TimeWindows = THROUGHPUT_WINDOWS,
) -> None:
    """Upsert the counts that the live monitor publishes for ``records`` into a :func:`window_count_table`."""
    table.merge(materialize(compute_live_counts(records, windows)), ["window_start"])


def merge_late_records(
    records: DataFrame,
    table: DayPartitionedTable,
    windows: TimeWindows = THROUGHPUT_WINDOWS,
) -> DataFrame:
    """Idempotently upsert corrected counts into a :func:`window_count_table` and return the corrections applied."""
    corrections = materialize(find_count_corrections(records, table.read(), windows))
    table.merge(
        corrections.withColumnRenamed("corrected_count", "message_count"),
        ["window_start"],
    )
    return corrections


def _replace_topic_records(
    topics: Topics, target_topics: Sequence[str], desired_records: DataFrame
) -> None:
    """Publish updates for changed keys and tombstones for obsolete keys, since topics are append-only."""
    topics.append(
        build_replacement_records(topics.read(*target_topics), desired_records)
    )
