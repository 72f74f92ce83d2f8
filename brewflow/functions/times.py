"""Time arithmetic in epoch milliseconds. All results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_millis(duration)} milliseconds"


def bucket_start(time_ms: Column, width_ms: Column | int) -> Column:
    """Return the start of the epoch-aligned bucket containing ``time_ms``."""
    return time_ms - F.pmod(time_ms, F.lit(width_ms))


def bucket_number(time_ms: Column, width_ms: int) -> Column:
    """Return the index of the epoch-aligned bucket containing ``time_ms``."""
    return F.call_function("div", bucket_start(time_ms, width_ms), F.lit(width_ms))


def epoch_day(time_ms: Column) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return bucket_number(time_ms, DAY_MS).cast("int")


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(epoch_day(F.unix_millis(timestamp)))


def format_local_time(time_ms: Column, zone: str) -> Column:
    """Format a time as ``yyyy-MM-dd HH:mm:ss`` in the given time zone, truncating fractional seconds."""
    utc = F.timestamp_add(
        "MILLISECOND", bucket_start(time_ms, 1000), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("string")


def rate_per_second(count: Column, start: Column, end: Column) -> Column:
    """Divide a count by the seconds between two timestamps. Return null unless the elapsed time is positive."""
    elapsed_ms = F.unix_millis(end) - F.unix_millis(start)
    return F.when(elapsed_ms > 0, count / (elapsed_ms / 1000.0))


def row_processing_time() -> Column:
    """Return the processing time of each row. Spark's ``current_timestamp`` is constant within a query."""
    return F.expr(
        "timestamp_millis(bigint(reflect('java.lang.System', 'currentTimeMillis')))"
    )
