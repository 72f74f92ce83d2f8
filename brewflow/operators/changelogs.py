"""Read keyed topics as tables: a key's latest record is its value, and a null value (tombstone) deletes the key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.operators.lookups import LookupTable

TOPIC_AND_KEY = ("topic", "msg_key")
PARTITION_KEYS = ("topic", "msg_partition")


def get_latest_records(
    records: DataFrame, keys: Sequence[str] = TOPIC_AND_KEY
) -> DataFrame:
    """Return the record with the highest offset for each key, breaking ties by highest partition.

    Uses an aggregation instead of a ranking window, so it works on streams and reduces hot keys before the shuffle.
    """
    order_cols = ["msg_offset", "msg_partition"]
    value_cols = [name for name in records.columns if name not in (*keys, *order_cols)]
    return (
        records.groupBy(*keys)
        .agg(F.max(F.struct(*order_cols, *value_cols)).alias("latest"))
        .select(*keys, "latest.*")
    )


def get_active_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each key that has not been deleted."""
    return get_latest_records(records.filter(F.col("msg_key").isNotNull())).filter(
        F.col("msg_value").isNotNull()
    )


def build_replacement_records(published: DataFrame, desired: DataFrame) -> DataFrame:
    """Return the upserts and tombstones to append to ``published`` so that its active records match ``desired``."""
    active = get_active_records(published).select(
        *TOPIC_AND_KEY,
        F.col("msg_value").alias("old_value"),
        F.col("ts").alias("old_ts")
    )
    joined = desired.join(active, list(TOPIC_AND_KEY), "full")
    changed = joined.filter(~F.col("msg_value").eqNullSafe(F.col("old_value")))
    return changed.select(
        *TOPIC_AND_KEY, "msg_value", F.coalesce("ts", "old_ts").alias("ts")
    )


def build_tombstones(published: DataFrame) -> DataFrame:
    """Return a tombstone for every active key in ``published``."""
    return get_active_records(published).select(
        *TOPIC_AND_KEY, F.lit(None).cast("string").alias("msg_value"), "ts"
    )


def get_unread_records(
    records: DataFrame, saved_offsets: DataFrame | None
) -> DataFrame:
    """Return the records at or after their partition's saved ``next_offset``, deduplicating redeliveries."""
    if saved_offsets is not None:
        joined = LookupTable(saved_offsets, PARTITION_KEYS).join(records)
        records = joined.filter(
            F.col("next_offset").isNull()
            | (F.col("msg_offset") >= F.col("next_offset"))
        )
    return records.drop("next_offset").distinct()


def advance_offsets(records: DataFrame, saved_offsets: DataFrame | None) -> DataFrame:
    """Return each partition's ``next_offset`` after consuming ``records``."""
    next_offsets = records.select(
        *PARTITION_KEYS, (F.col("msg_offset") + 1).alias("next_offset")
    )
    if saved_offsets is not None:
        next_offsets = next_offsets.unionByName(saved_offsets)
    return next_offsets.groupBy(*PARTITION_KEYS).agg(
        F.max("next_offset").alias("next_offset")
    )
