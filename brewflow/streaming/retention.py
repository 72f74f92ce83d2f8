"""State retention for stateful streams."""

from datetime import timedelta

from pyspark.sql import DataFrame

from brewflow.functions.times import format_interval


def with_retention_watermark(
    records: DataFrame, retention: timedelta | None
) -> DataFrame:
    """Add a watermark so Spark can evict state and drop records more than ``retention`` behind the latest ``ts``.

    If ``retention`` is None, late records are always accepted and state grows without bound.
    """
    return (
        records
        if retention is None
        else records.withWatermark("ts", format_interval(retention))
    )
