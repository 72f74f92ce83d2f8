"""Event-time window aggregations that include all late records.

Windows are half-open and aligned to the epoch; ``window_start`` and ``window_end`` are epoch milliseconds. For
windows that drop late records, see :mod:`brewflow.operators.lateness`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewflow.functions.drinks import is_high_calorie
from brewflow.functions.times import bucket_start, format_interval, to_millis
from brewflow.operators.ordered import Ordering, running_max

WINDOWS_PER_RANGE = 20_000


@dataclass(frozen=True)
class TimeWindows:
    """Windows of a fixed ``length`` that start every ``advance`` and stay open for ``grace`` after their end.

    Omitting ``advance`` gives tumbling windows, where each starts when the previous one ends.
    """

    length: timedelta
    advance: timedelta | None = None
    grace: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if not 0 < self.advance_ms <= self.length_ms:
            raise ValueError(
                "Windows must advance by at least a millisecond and by at most their length"
            )
        if self.grace < timedelta(0):
            raise ValueError("The grace period cannot be negative")

    @property
    def length_ms(self) -> int:
        return to_millis(self.length)

    @property
    def advance_ms(self) -> int:
        return to_millis(self.length if self.advance is None else self.advance)

    def starts(self) -> Column:
        """Return an array with the start of each window that contains ``ts``."""
        ts_ms = F.unix_millis("ts")
        return F.sequence(
            bucket_start(ts_ms, self.advance_ms),
            ts_ms - self.length_ms + 1,
            F.lit(-self.advance_ms),
        )

    def assign(self, records: DataFrame) -> DataFrame:
        """Explode each record into one row per window that contains it, adding ``window_start``."""
        return records.withColumn("window_start", F.explode(self.starts()))

    def aggregate(
        self, records: DataFrame, group_cols: Sequence[str] = (), **aggregations: Column
    ) -> DataFrame:
        """Aggregate batch or streaming records by ``window_start`` and ``group_cols``, omitting empty windows."""
        window = F.window(
            "ts",
            format_interval(self.length),
            format_interval(self.advance or self.length),
        )
        grouped = records.groupBy(window, *group_cols).agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )
        return grouped.select(
            F.unix_millis("window.start").alias("window_start"),
            *group_cols,
            *aggregations,
        )

    def includes(self, other: "TimeWindows") -> bool:
        """Whether each of the other windows is also one of these, apart from its grace period."""
        return (
            other.length_ms == self.length_ms
            and other.advance_ms % self.advance_ms == 0
        )

    def has_start(self) -> Column:
        """Check whether one of these windows starts at ``window_start``."""
        return F.col("window_start") % self.advance_ms == 0

    def order(self) -> Ordering:
        """Return the ordering for rows with a unique ``window_start``."""
        return Ordering.in_steps("window_start", WINDOWS_PER_RANGE * self.advance_ms)

    def is_open_at(self, stream_time: Column) -> Column:
        """Check whether the window at ``window_start`` still accepts records at ``stream_time``."""
        return (
            F.col("window_start") + (self.length_ms + to_millis(self.grace))
            > stream_time
        )


THROUGHPUT_WINDOWS = TimeWindows(timedelta(seconds=30))
CALORIE_WINDOWS = TimeWindows(
    timedelta(seconds=30), advance=timedelta(seconds=10), grace=timedelta(seconds=5)
)
PRODUCT_CALORIE_WINDOWS = TimeWindows(timedelta(minutes=5))
PRODUCT_COUNT_WINDOWS = TimeWindows(timedelta(minutes=5), advance=timedelta(minutes=1))
HOURLY_WINDOWS = TimeWindows(timedelta(hours=1))

ROLLUP_SECONDS = (30, 300, 3_600, 86_400)


def count_messages(
    records: DataFrame, windows: TimeWindows, group_cols: Sequence[str] = ()
) -> DataFrame:
    return windows.aggregate(records, group_cols, message_count=F.count("*"))


def sum_calories(
    drinks: DataFrame, windows: TimeWindows, group_cols: Sequence[str] = ()
) -> DataFrame:
    return windows.aggregate(
        drinks, group_cols, total_calories=F.sum("calories"), message_count=F.count("*")
    )


def rank_products_by_calories(
    drinks: DataFrame, windows: TimeWindows = PRODUCT_CALORIE_WINDOWS, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` products by total calories in each window, breaking ties by ascending key.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``top_n`` rows per window.
    """
    rank_window = Window.partitionBy("window_start").orderBy(
        F.desc("total_calories"), "msg_key"
    )
    ranked = sum_calories(drinks, windows, ["msg_key"]).withColumn(
        "calorie_rank", F.row_number().over(rank_window)
    )
    top_products = ranked.filter(F.col("calorie_rank") <= top_n)
    return top_products.select(
        "window_start", "calorie_rank", "msg_key", "total_calories", "message_count"
    )


def roll_up_by_milk_type(
    drinks: DataFrame, window_seconds: Sequence[int] = ROLLUP_SECONDS
) -> DataFrame:
    """Aggregate message counts and calories per milk type in tumbling windows of several lengths.

    Records are aggregated once at the finest granularity, then rolled up into the longer windows.
    """
    min_seconds = min(window_seconds)
    if any(length % min_seconds for length in window_seconds):
        raise ValueError("Every window length must be a multiple of the shortest")
    base_aggregates = TimeWindows(timedelta(seconds=min_seconds)).aggregate(
        drinks,
        ["milk_type"],
        message_count=F.count("*"),
        high_calorie_count=F.count_if(is_high_calorie(F.col("calories"))),
        total_calories=F.sum("calories"),
        min_calories=F.min("calories"),
        max_calories=F.max("calories"),
    )
    return (
        base_aggregates.withColumn(
            "window_seconds", F.explode(F.lit(list(window_seconds)))
        )
        .withColumn(
            "window_start",
            bucket_start(
                F.col("window_start"), F.col("window_seconds").cast("long") * 1000
            ),
        )
        .groupBy("window_seconds", "window_start", "milk_type")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("message_count", "high_calorie_count", "total_calories")
            ],
            F.min("min_calories").alias("min_calories"),
            F.max("max_calories").alias("max_calories"),
        )
    )


def find_window_gaps(
    records: DataFrame, windows: TimeWindows = THROUGHPUT_WINDOWS
) -> DataFrame:
    """Find each run of consecutive empty tumbling windows between two non-empty windows."""
    start = F.col("window_start")
    non_empty_windows = windows.assign(records).select(start).distinct()
    gaps = windows.order().scan(
        non_empty_windows,
        silence_start=running_max(start + windows.length_ms).before_own_row(),
    )
    return gaps.filter(F.col("silence_start") < start).select(
        "silence_start",
        start.alias("silence_end"),
        ((start - F.col("silence_start")) / windows.length_ms)
        .cast("long")
        .alias("empty_windows"),
    )
