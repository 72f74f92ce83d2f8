"""Publish the product table and CSV files to topics. Each record is timestamped when a task writes it."""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.times import rate_per_second
from brewflow.operators.columns import union_by_name
from brewflow.operators.metering import (
    COUNTERS,
    SNAPSHOT_EVERY,
    with_send_counters,
    build_snapshot_records,
)
from brewflow.operators.ordered import split_into_ranges
from brewflow.operators.publications import (
    build_drink_items,
    build_fanout_items,
    csv_lines_to_records,
    to_untimestamped_records,
)
from brewflow.schemas import LONG, TEXT, struct_of
from brewflow.sources.csv_files import read_lines
from brewflow.sources.tables import Table
from brewflow.sources.topics import Topics
from brewflow.storage import materialize_with

# Metadata attached to each published record: the source row id, the batch id and the publish run's start time.
PUBLICATION_SCHEMA = struct_of(id=LONG, instalment=TEXT, started_ms=LONG)


def publish_table(
    source: Table,
    topics: Topics,
    topic: str = topic_names.PRODUCTS,
    instalments: int = 1,
) -> None:
    """Publish every product as a Drink record keyed by name, with metrics every ten messages and on completion.

    Rows are split by ``id`` range into ``instalments`` batches. Each batch's metrics are published before the next.
    """
    _publish_with_metrics(
        build_drink_items(source.read(), topic), topics, [topic], instalments
    )


def publish_fanout(
    source: Table,
    topics: Topics,
    drink_topic: str = topic_names.DRINKS_INFO,
    nutrition_topic: str = topic_names.NUTRITION_INFO,
    instalments: int = 1,
) -> None:
    """Publish every product as a Drink and a Nutrition record, with metrics aggregated across both topics."""
    items = build_fanout_items(source.read(), drink_topic, nutrition_topic)
    _publish_with_metrics(items, topics, [drink_topic, nutrition_topic], instalments)


def publish_csv(
    spark: SparkSession,
    csv_path: str,
    topics: Topics,
    topic: str = topic_names.CSV_PRODUCTS,
) -> None:
    """Publish each valid CSV line as an unkeyed record, and report invalid lines on the reject topic."""
    topics.append(csv_lines_to_records(read_lines(spark, csv_path), topic))


def _publish_with_metrics(
    items: DataFrame, topics: Topics, target_topics: Sequence[str], instalments: int
) -> None:
    """Publish in batches, reading and encoding each row once. Snapshots are computed from the written records."""
    batches = split_into_ranges(items, "id", instalments)
    started_ms, totals = _now_ms(), dict.fromkeys(COUNTERS, 0)
    for batch in batches:
        metadata = {"instalment": F.lit(uuid.uuid4().hex), "started_ms": started_ms}
        topics.append(to_untimestamped_records(batch).withColumns(metadata))
        published = topics.read(*target_topics, extra=PUBLICATION_SCHEMA).filter(
            F.col("instalment") == metadata["instalment"]
        )
        batch_end_ms = _now_ms()

        sizes = published.select(
            "ts", "topic", "id", F.octet_length("msg_value").alias("bytes")
        )
        sizes, batch_totals = materialize_with(
            sizes, total_messages=F.count("*"), total_bytes=F.zeroifnull(F.sum("bytes"))
        )
        batch_counters = with_send_counters(sizes, batch_totals["total_messages"])
        running_totals = batch_counters.selectExpr(
            "ts AS snapshot_at",
            *[f"{name} + {totals[name]} AS {name}" for name in COUNTERS],
        )
        snapshots = [
            running_totals.filter(
                F.col("total_messages") % SNAPSHOT_EVERY == 0
            ).withColumn("is_final", F.lit(False))
        ]
        totals = {name: totals[name] + batch_totals[name] for name in COUNTERS}
        if batch is batches[-1]:
            final_snapshot = {name: F.lit(total) for name, total in totals.items()}
            final_snapshot |= {
                "snapshot_at": F.timestamp_millis(batch_end_ms),
                "is_final": F.lit(True),
            }
            snapshots.append(
                items.sparkSession.range(1, numPartitions=1)
                .select()
                .withColumns(final_snapshot)
            )

        rate = rate_per_second(
            F.col("total_messages"),
            F.timestamp_millis(started_ms),
            F.col("snapshot_at"),
        )
        topics.append(
            build_snapshot_records(
                union_by_name(snapshots).withColumns(
                    {**metadata, "messages_per_second": rate}
                )
            )
        )


def _now_ms() -> Column:
    return F.lit(time.time_ns() // 1_000_000)
