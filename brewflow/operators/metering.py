"""Producer metrics: running message and byte counts, rates, stalls and missing messages.

A *snapshot* holds ``total_messages``, ``total_bytes`` (the UTF-8 bytes of the values) and ``is_final``. One is taken
after every tenth message, and a final one when the producer closes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.payloads import encode
from brewflow.functions.times import rate_per_second
from brewflow.operators.columns import union_by_name
from brewflow.operators.decoding import read_fields
from brewflow.operators.ordered import (
    MIN_POSITION,
    Ordering,
    running_count,
    running_max,
    running_sum,
)
from brewflow.schemas import (
    DRINK,
    BOOLEAN,
    LONG,
    NUTRITION,
    PRODUCER_SNAPSHOT,
    struct_of,
)
from brewflow.storage import materialize

SNAPSHOT_EVERY = 10
COUNTERS = ("total_messages", "total_bytes")

# Metadata published alongside a snapshot's payload. A publication of the product table has no run ID.
SNAPSHOT_ORIGIN_SCHEMA = struct_of(run_id=LONG, is_final=BOOLEAN)


def build_publication_snapshots(
    items: DataFrame, snapshot_interval: int = SNAPSHOT_EVERY
) -> DataFrame:
    """Build the snapshots for one publication that sends the items in ``id`` order."""

    def sum_sizes(sizes: Column) -> Column:
        return F.aggregate(
            sizes, F.lit(0).cast("long"), lambda total, size: total + size
        )

    sizes = F.col("sizes")
    item_sizes = materialize(
        items.select(
            "id", F.transform("messages.msg_value", F.octet_length).alias("sizes")
        )
    )
    totals_after_item = Ordering.of(item_sizes, "id").scan(
        item_sizes,
        messages=running_sum(F.size(sizes)),
        bytes=running_sum(sum_sizes(sizes)),
    )
    unsent_sizes = F.slice(sizes, F.col("place") + 2, F.size(sizes))
    totals_after_message = totals_after_item.select(
        "*", F.posexplode(sizes).alias("place", "size")
    ).select(
        (F.col("messages") - F.size(unsent_sizes)).alias("total_messages"),
        F.lit(False).alias("is_final"),
        (F.col("bytes") - sum_sizes(unsent_sizes)).alias("total_bytes"),
    )
    final_snapshot = item_sizes.agg(
        F.zeroifnull(F.sum(F.size(sizes))).alias("total_messages"),
        F.lit(True).alias("is_final"),
        F.zeroifnull(F.sum(sum_sizes(sizes))).alias("total_bytes"),
    )
    return totals_after_message.filter(
        F.col("total_messages") % snapshot_interval == 0
    ).unionByName(final_snapshot)


def with_send_counters(records: DataFrame, count: int | None = None) -> DataFrame:
    """Add ``sent_ms`` and running counters to a publication's ``count`` records, which must have ``id`` and ``bytes``."""
    timestamped = records.withColumn("sent_ms", F.unix_millis("ts"))
    order = Ordering.of(timestamped, "sent_ms", count=count, ties=["id", "topic"])
    return order.scan(
        timestamped,
        total_messages=running_count(),
        total_bytes=running_sum(F.col("bytes")),
    )


def message_sizes(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns needed for metering, replacing the payload with its size in ``bytes``."""
    size = F.octet_length("msg_value").cast("long").alias("bytes")
    return messages.select("run_id", "send_id", "sent_at", size, *extra_columns)


def compute_run_totals(sizes: DataFrame) -> DataFrame:
    """Return the message and byte totals for each run that has sent at least one message."""
    return sizes.groupBy("run_id").agg(
        F.count("*").alias("total_messages"), F.sum("bytes").alias("total_bytes")
    )


def build_periodic_snapshots(
    sizes: DataFrame, initial_state: DataFrame, snapshot_interval: int = SNAPSHOT_EVERY
) -> DataFrame:
    """Build a snapshot every ``snapshot_interval`` messages of each run, in ``send_id`` order.

    ``initial_state`` has one row for each run to meter: ``run_id``, ``started_at`` and, if the run has already sent
    messages, its counters. It seeds the scan as a row before the run's messages, which avoids a skewed join on long
    runs.
    """
    increments = sizes.withColumn(
        "total_messages", F.lit(1).cast("long")
    ).withColumnRenamed("bytes", "total_bytes")
    running_totals = Ordering.of(sizes, "send_id").scan(
        union_by_name(
            [increments, initial_state.withColumn("send_id", F.lit(MIN_POSITION))]
        ),
        ["run_id"],
        started_at=running_max(F.col("started_at")),
        **{name: running_sum(F.col(name)) for name in COUNTERS},
    )
    is_due = (
        F.col("sent_at").isNotNull()
        & F.col("started_at").isNotNull()
        & (F.col("total_messages") % snapshot_interval == 0)
    )
    return _build_run_snapshots(
        running_totals.filter(is_due), "sent_at", is_final=False
    )


def build_final_snapshots_from_totals(totals: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the final snapshot for each run that has shut down, even if it sent no messages."""
    return build_final_snapshots(
        runs.join(totals.select("run_id", *COUNTERS), "run_id", "left").fillna(
            0, list(COUNTERS)
        )
    )


def build_final_snapshots(runs_with_totals: DataFrame) -> DataFrame:
    """Build the final snapshot for each closed run, from rows that already include the counters."""
    return _build_run_snapshots(
        runs_with_totals.filter(F.col("closed_at").isNotNull()),
        "closed_at",
        is_final=True,
    )


def build_snapshots_from_history(
    messages: DataFrame, runs: DataFrame, snapshot_interval: int = SNAPSHOT_EVERY
) -> DataFrame:
    """Build the periodic and final snapshots for all runs from the stored message history."""
    sizes = materialize(message_sizes(messages))
    periodic = build_periodic_snapshots(
        sizes, runs.select("run_id", "started_at"), snapshot_interval
    )
    return periodic.unionByName(
        build_final_snapshots_from_totals(compute_run_totals(sizes), runs)
    )


def build_snapshot_records(
    snapshots: DataFrame, topic: str = topic_names.PRODUCER_METRICS
) -> DataFrame:
    """Serialize snapshots that have ``snapshot_at`` and a rate as JSON records. Non-payload columns pass through."""
    renamed = snapshots.withColumnRenamed("snapshot_at", "timestamp")
    return renamed.select(
        F.lit(topic).alias("topic"),
        F.lit(topic_names.PRODUCER_METRICS).alias("msg_key"),
        encode(PRODUCER_SNAPSHOT).alias("msg_value"),
        F.col("timestamp").alias("ts"),
        *[name for name in renamed.columns if name not in PRODUCER_SNAPSHOT.names],
    )


def summarize_runs(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize each run's volume, overall rate, longest stall and whether it shut down cleanly."""
    sizes = message_sizes(messages)
    with_previous = Ordering.of(sizes, "send_id").with_previous(
        sizes, "previous", ["sent_at"], by=["run_id"]
    )
    pause_ms = F.unix_millis("sent_at") - F.unix_millis("previous.sent_at")
    run_stats = with_previous.groupBy("run_id").agg(
        F.count("*").alias("total_messages"),
        F.sum("bytes").alias("total_bytes"),
        F.max("sent_at").alias("last_sent_at"),
        F.max(F.when(pause_ms < 0, 0).otherwise(pause_ms)).alias("longest_pause_ms"),
    )
    rate = rate_per_second(
        F.col("total_messages"),
        F.col("started_at"),
        F.coalesce("closed_at", "last_sent_at"),
    )
    runs_with_stats = runs.join(run_stats, "run_id", "left").fillna(0, list(COUNTERS))
    return runs_with_stats.select(
        "run_id",
        F.col("closed_at").isNotNull().alias("is_closed"),
        *COUNTERS,
        rate.alias("messages_per_second"),
        "longest_pause_ms",
    )


def audit_fanout(
    messages: DataFrame,
    drink_topic: str = topic_names.DRINKS_INFO,
    nutrition_topic: str = topic_names.NUTRITION_INFO,
) -> DataFrame:
    """Check that each Drink message is directly followed in its run by its Nutrition message with the same calories."""
    topic = F.col("topic")
    calories = F.col("calories")
    decoded = union_by_name(
        [
            read_fields(messages.filter(topic == drink_topic), DRINK, ["calories"]),
            read_fields(
                messages.filter(topic == nutrition_topic), NUTRITION, ["calories"]
            ),
            messages.filter(~topic.isin(drink_topic, nutrition_topic)).drop("msg_key"),
        ]
    )
    sent_messages = materialize(
        decoded.select("send_id", "run_id", "topic", "msg_key", "calories")
    )
    with_next = Ordering.of(sent_messages, "send_id").with_next(
        sent_messages, "next", ["topic", "msg_key", "calories"], by=["run_id"]
    )

    is_match = (F.col("next.topic") == nutrition_topic) & F.col(
        "next.msg_key"
    ).eqNullSafe(F.col("msg_key"))
    nutrition_message = F.when(is_match, F.col("next"))
    status = (
        F.when(nutrition_message.isNull(), "missing")
        .when(calories.isNull() | nutrition_message.calories.isNull(), "unreadable")
        .when(calories != nutrition_message.calories, "different")
        .otherwise("ok")
    )
    return with_next.filter(topic == drink_topic).select(
        "send_id",
        "run_id",
        "msg_key",
        nutrition_message.send_id.alias("partner_send_id"),
        status.alias("status"),
    )


def _build_run_snapshots(
    totals: DataFrame, timestamp_column: str, is_final: bool
) -> DataFrame:
    return totals.select(
        "run_id",
        "total_messages",
        F.lit(is_final).alias("is_final"),
        F.col(timestamp_column).alias("snapshot_at"),
        "total_bytes",
        rate_per_second(
            F.col("total_messages"), F.col("started_at"), F.col(timestamp_column)
        ).alias("messages_per_second"),
    )
