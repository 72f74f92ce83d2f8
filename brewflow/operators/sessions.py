"""Event-time sessionization that includes all late records.

Grouping by ``session_window`` sorts all records of a key in one task, and there are only three milk types. Instead,
sessions are built within time blocks, and only those that cross a block boundary are merged again by key.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewflow.functions.times import bucket_start, to_millis

SESSION_GAP = timedelta(seconds=5)
BLOCK_MS = 3_600_000

Aggregations = Mapping[str, Callable[[str], Column]]

# Aggregate function applied to each metric when merging partial sessions.
CALORIE_AGGREGATIONS: Aggregations = {
    "message_count": F.sum,
    "min_calories": F.min,
    "max_calories": F.max,
}


def build_session_merge_exprs(aggregations: Aggregations) -> list[Column]:
    """Build the expressions that merge partial sessions: the session bounds plus the given aggregations."""
    agg_funcs = {"session_start": F.min, "session_end": F.max, **aggregations}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def to_single_drink_sessions(drinks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert each drink to a single-record session, with bounds in epoch milliseconds."""
    return drinks.select(
        *passthrough_cols,
        F.unix_millis("ts").alias("session_start"),
        F.unix_millis("ts").alias("session_end"),
        F.lit(1).cast("long").alias("message_count"),
        F.col("calories").alias("min_calories"),
        F.col("calories").alias("max_calories"),
    )


def preaggregate_sessions(
    drinks: DataFrame, key: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate before the shuffle: drinks with the same key and gap-sized time bucket always share a session."""
    bucket = bucket_start(F.col("session_start"), max(to_millis(gap), 1)).alias("_slot")
    return (
        to_single_drink_sessions(drinks, key)
        .groupBy(key, bucket)
        .agg(*build_session_merge_exprs(CALORIE_AGGREGATIONS))
        .drop("_slot")
    )


def sessionize_drinks(
    drinks: DataFrame, key: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each key's sessions with their count and calorie range. Inactivity longer than ``gap`` ends a session."""
    return merge_sessions(
        preaggregate_sessions(drinks, key, gap), key, gap, CALORIE_AGGREGATIONS
    )


def merge_sessions(
    partial_sessions: DataFrame, key: str, gap: timedelta, aggregations: Aggregations
) -> DataFrame:
    """Merge each key's ``[session_start, session_end]`` intervals that overlap or are at most ``gap`` apart.

    The first pass sorts partial sessions per key and block. The second sorts at most two rows per block for each key.
    """
    gap_ms = to_millis(gap)
    start = F.col("session_start")
    expiry = F.col("session_end") + gap_ms
    block_start = F.col("_block")

    # Replicate each partial session to every block up to its expiry, keeping its metrics only in the first.
    blocks = F.sequence(
        bucket_start(start, BLOCK_MS), bucket_start(expiry, BLOCK_MS), F.lit(BLOCK_MS)
    )
    replicated = partial_sessions.withColumn("_block", F.explode(blocks))
    replicated = replicated.withColumns(
        {name: F.when(start >= block_start, F.col(name)) for name in aggregations}
    )

    within_blocks = _merge_sorted_sessions(
        replicated, [key, "_block"], gap_ms, aggregations
    )
    crosses_boundary = (start < block_start) | (expiry >= block_start + BLOCK_MS)
    across_blocks = _merge_sorted_sessions(
        within_blocks.filter(crosses_boundary), [key], gap_ms, aggregations
    )
    return (
        within_blocks.filter(~crosses_boundary)
        .drop("_block")
        .unionByName(across_blocks)
    )


def _merge_sorted_sessions(
    partial_sessions: DataFrame,
    group_cols: Sequence[str],
    gap_ms: int,
    aggregations: Aggregations,
) -> DataFrame:
    by_start = Window.partitionBy(*group_cols).orderBy("session_start")
    prev_expiry = (
        F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
        + gap_ms
    )
    session_id = F.count_if(F.col("session_start") > prev_expiry).over(
        by_start.rowsBetween(Window.unboundedPreceding, 0)
    )
    sessions = partial_sessions.withColumn("_number", session_id).groupBy(
        *group_cols, "_number"
    )
    return sessions.agg(*build_session_merge_exprs(aggregations)).drop("_number")
