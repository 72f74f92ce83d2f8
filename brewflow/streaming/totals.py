"""Streaming jobs that maintain running totals and publish them as they change."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.drinks import CALORIE_THRESHOLD
from brewflow.functions.payloads import encode
from brewflow.jobs.replays import get_repaired_amounts
from brewflow.operators.columns import union_by_name
from brewflow.operators.decoding import decode_drinks, decode_valid_drinks
from brewflow.operators.totals import (
    update_running_totals,
    to_total_records,
    compute_totals_and_rejects,
    compute_deduplicated_totals,
)
from brewflow.schemas import LONG, struct_of
from brewflow.sources.topics import Topics
from brewflow.streaming.job import StreamingJob, for_each_batch, write_to_topics
from brewflow.streaming.retention import with_retention_watermark
from brewflow.streaming.state import MicroBatchState

DEDUPLICATED_TOTAL = struct_of(delivered_amount=LONG, distinct_amount=LONG)


def totals_job(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    output_topics: Sequence[str] = topic_names.TOTALS_TOPICS,
    threshold: int = CALORIE_THRESHOLD,
    strict: bool = False,
    reject_topic: str | None = topic_names.TOTALS_REJECTS,
) -> StreamingJob:
    """Publish each selected total to its topic as a decimal string, once per micro-batch that contributes to it.

    Each task pre-aggregates its own records, and the state is one row per total. The published totals include
    rejected records that were repaired and replayed before the job started.
    """
    state = MicroBatchState(records.sparkSession, f"{checkpoint}/amounts")
    repaired_amounts = get_repaired_amounts(topics)

    def publish_batch(batch: DataFrame, label: str) -> None:
        batch_totals, rejects = compute_totals_and_rejects(batch, threshold)
        running_totals = state.save(
            label, update_running_totals(batch_totals, state.latest(before=label))
        )
        changed_totals = running_totals.filter(
            F.col("is_changed") & F.col("topic").isin(*output_topics)
        ).drop("is_changed")
        outputs = [to_total_records(changed_totals, repaired_amounts)]
        if reject_topic:
            outputs.append(rejects.withColumn("topic", F.lit(reject_topic)))
        topics.append(union_by_name(outputs), label)

    return for_each_batch(
        decode_drinks(records, strict=strict), publish_batch, checkpoint
    )


def deduplicated_totals_job(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    retention: timedelta | None = None,
) -> StreamingJob:
    """Publish both totals before and after deduplication, as JSON keyed by the total's name.

    If ``retention`` is None, duplicates are detected no matter how late they arrive.
    """
    totals = compute_deduplicated_totals(
        with_retention_watermark(decode_valid_drinks(records), retention)
    )
    updates = totals.select(
        F.lit(topic_names.DEDUPLICATED_TOTALS).alias("topic"),
        F.col("topic").alias("msg_key"),
        encode(DEDUPLICATED_TOTAL).alias("msg_value"),
        "ts",
    )
    return write_to_topics(updates, topics, checkpoint, mode="update")
