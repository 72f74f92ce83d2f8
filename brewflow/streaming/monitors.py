"""Streaming jobs that monitor a producer with tumbling, hopping and session windows that close in arrival order.

Each micro-batch is processed in ``seq`` order, starting from the previous batch's open windows, so the results do not
depend on batch boundaries. The state is only a few rows, regardless of input volume. An out-of-order batch fails
the job (see :mod:`brewflow.streaming.log_order`).
"""

from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field
from datetime import timedelta
from typing import ClassVar, Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.drinks import CALORIE_THRESHOLD, milk_type
from brewflow.operators.columns import union_by_name
from brewflow.operators.decoding import OK, decode_drinks, get_rejected_drinks
from brewflow.operators.intervals import (
    sessions_by_interval,
    totals_by_interval,
    windows_by_interval,
    with_intervals,
)
from brewflow.operators.lateness import (
    advance_windows,
    aggregate_windows_in_shared_passes,
)
from brewflow.operators.live_sessions import advance_sessions
from brewflow.operators.metric_records import (
    PRODUCER_LABEL,
    build_hopping_records,
    build_session_updates,
    build_tumbling_records,
)
from brewflow.operators.sessions import SESSION_GAP
from brewflow.operators.totals import update_running_totals, to_total_records, totals
from brewflow.operators.windows import CALORIE_WINDOWS, THROUGHPUT_WINDOWS, TimeWindows
from brewflow.schemas import INTERVAL
from brewflow.sources.topics import Topics
from brewflow.storage import load_or_init_settings, materialize
from brewflow.streaming.job import StreamingJob
from brewflow.streaming.log_order import MAX_RECORDS_PER_RANGE, for_each_range
from brewflow.streaming.state import MicroBatchState


@dataclass(frozen=True)
class MonitorBatch:
    """A batch of records, with its row count (if known) and the window aggregates computed in shared passes."""

    records: DataFrame
    count: int | None
    tallies: Future[dict[TimeWindows, DataFrame]]

    def tally(self, windows: TimeWindows) -> DataFrame | None:
        """Wait for the precomputed aggregate of ``windows``. Return None if they are not part of a shared pass."""
        return self.tallies.result().get(windows)


class Monitor(Protocol):
    """A stateful aggregation. Its ``repr`` includes the settings that its saved state depends on."""

    name: ClassVar[str]

    def advance(
        self, batch: MonitorBatch, previous_state: DataFrame | None
    ) -> DataFrame:
        """Return the state after applying this batch."""

    def history(
        self, records: DataFrame, previous_state: DataFrame | None
    ) -> DataFrame:
        """Return the state changes for each stream-time interval."""

    def updates(self, state: DataFrame) -> DataFrame:
        """Return the output records for the latest state changes."""


@dataclass(frozen=True)
class MessageCountMonitor:
    """Counts messages in tumbling windows."""

    name: ClassVar[str] = "tumbling"
    windows: TimeWindows = THROUGHPUT_WINDOWS
    producer: str = field(default=PRODUCER_LABEL, repr=False)

    def advance(
        self, batch: MonitorBatch, previous_state: DataFrame | None
    ) -> DataFrame:
        return advance_windows(
            batch.records, self.windows, [], previous_state, batch.tally(self.windows)
        )

    def history(
        self, records: DataFrame, previous_state: DataFrame | None
    ) -> DataFrame:
        return windows_by_interval(records, self.windows, [], previous_state)

    def updates(self, state: DataFrame) -> DataFrame:
        return build_tumbling_records(
            state.filter("is_changed"), self.windows, self.producer
        )


@dataclass(frozen=True)
class CalorieStatsMonitor:
    """Sums, counts and averages calories in hopping windows."""

    name: ClassVar[str] = "hopping"
    windows: TimeWindows = CALORIE_WINDOWS
    producer: str = field(default=PRODUCER_LABEL, repr=False)

    def advance(
        self, batch: MonitorBatch, previous_state: DataFrame | None
    ) -> DataFrame:
        return advance_windows(
            batch.records,
            self.windows,
            ["calories"],
            previous_state,
            batch.tally(self.windows),
        )

    def history(
        self, records: DataFrame, previous_state: DataFrame | None
    ) -> DataFrame:
        return windows_by_interval(records, self.windows, ["calories"], previous_state)

    def updates(self, state: DataFrame) -> DataFrame:
        return build_hopping_records(
            state.filter("is_changed"), self.windows, self.producer
        )


@dataclass(frozen=True)
class MilkSessionMonitor:
    """Tracks session windows per milk type, with their record count and calorie range."""

    name: ClassVar[str] = "session"
    gap: timedelta = SESSION_GAP
    producer: str = field(default=PRODUCER_LABEL, repr=False)

    def advance(
        self, batch: MonitorBatch, previous_state: DataFrame | None
    ) -> DataFrame:
        return advance_sessions(
            batch.records, self.gap, previous_state, count=batch.count
        )

    def history(
        self, records: DataFrame, previous_state: DataFrame | None
    ) -> DataFrame:
        return sessions_by_interval(records, self.gap, previous_state)

    def updates(self, state: DataFrame) -> DataFrame:
        return build_session_updates(state, self.gap, self.producer)


@dataclass(frozen=True)
class RunningTotalsMonitor:
    """Maintains both running totals from the records already decoded for the windows, avoiding a separate stream."""

    name: ClassVar[str] = "totals"
    threshold: int = CALORIE_THRESHOLD
    repaired: Mapping[str, int] | None = field(default=None, repr=False, compare=False)

    def advance(
        self, batch: MonitorBatch, previous_state: DataFrame | None
    ) -> DataFrame:
        return update_running_totals(
            totals(batch.records, threshold=self.threshold), previous_state
        )

    def history(
        self, records: DataFrame, previous_state: DataFrame | None
    ) -> DataFrame:
        return totals_by_interval(records, self.threshold, previous_state)

    def updates(self, state: DataFrame) -> DataFrame:
        return to_total_records(
            state.filter("is_changed").drop("is_changed"), self.repaired
        )


def throughput_job(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    windows: TimeWindows = THROUGHPUT_WINDOWS,
    producer: str = PRODUCER_LABEL,
    range_records: int = MAX_RECORDS_PER_RANGE,
) -> StreamingJob:
    """Count all records in tumbling windows, without reading their keys or payloads."""
    checkpointed_monitors = _CheckpointedMonitors(
        records, checkpoint, [MessageCountMonitor(windows, producer)]
    )

    def publish_batch(batch: DataFrame, label: str) -> None:
        topics.append(union_by_name(checkpointed_monitors.advance(batch, label)), label)

    return for_each_range(
        records.drop("msg_key", "msg_value"), publish_batch, checkpoint, range_records
    )


def drink_monitor_job(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    monitors: Sequence[Monitor],
    strict: bool = False,
    reject_topic: str | None = topic_names.WINDOW_REJECTS,
    range_records: int = MAX_RECORDS_PER_RANGE,
    update_every: timedelta | None = None,
) -> StreamingJob:
    """Run several monitors over valid drinks, decoding each record once. Invalid records go to ``reject_topic``, if set.

    Emits one update per changed key per micro-batch. With ``update_every``, emits one per stream-time interval of that
    length within the batch, tagged with its ``interval_start``.
    """
    checkpointed_monitors = _CheckpointedMonitors(
        records, checkpoint, monitors, update_every
    )
    is_ok = F.col("status") == OK

    def publish_batch(decoded: DataFrame, label: str, readable: int) -> None:
        drinks = decoded.filter(is_ok).select(
            "seq", "ts", "calories", milk_type(F.col("milk")).alias("milk_type")
        )
        outputs = checkpointed_monitors.advance(drinks, label, readable)
        if reject_topic:
            outputs.append(
                get_rejected_drinks(decoded).withColumn("topic", F.lit(reject_topic))
            )
        # Later updates to a key must get higher offsets.
        topics.append(
            (
                union_by_name(outputs).orderBy(INTERVAL, "msg_key")
                if update_every
                else union_by_name(outputs)
            ),
            label,
        )

    raw_columns_if_rejected = {
        name: F.when(~is_ok, F.col(name)) for name in ("msg_key", "msg_value")
    }
    decoded_stream = decode_drinks(records, strict=strict).withColumns(
        raw_columns_if_rejected
    )
    return for_each_range(
        decoded_stream, publish_batch, checkpoint, range_records, readable=is_ok
    )


class _CheckpointedMonitors:
    """Runs a set of monitors and persists their state in a checkpoint directory."""

    def __init__(
        self,
        records: DataFrame,
        checkpoint: str,
        monitors: Sequence[Monitor],
        interval: timedelta | None = None,
    ):
        spark = records.sparkSession
        settings = {monitor.name: repr(monitor) for monitor in monitors}
        if not monitors or len(settings) < len(monitors):
            raise ValueError(
                "A job takes at least one monitor, and at most one of each kind"
            )
        if interval:
            settings["interval"] = repr(interval)
        if (
            saved_settings := load_or_init_settings(
                spark, f"{checkpoint}/monitors.json", lambda: settings
            )
        ) != settings:
            raise ValueError(
                f"The state in {checkpoint} belongs to other windows or thresholds: {saved_settings}"
            )
        self._states = {
            monitor: MicroBatchState(spark, f"{checkpoint}/{monitor.name}")
            for monitor in monitors
        }
        self._interval = interval
        self._stream_time = MicroBatchState(spark, f"{checkpoint}/stream_time")
        self._windows = [
            monitor.windows
            for monitor in monitors
            if isinstance(monitor, MessageCountMonitor | CalorieStatsMonitor)
        ]

    def advance(
        self, records: DataFrame, label: str, count: int | None = None
    ) -> list[DataFrame]:
        """Apply a batch to all monitors concurrently, save their state and return their updates."""
        if self._interval:
            records = self._with_intervals(records, label)

        @inheritable_thread_target(records.sparkSession)
        def compute_shared_aggregates() -> dict[TimeWindows, DataFrame]:
            return (
                {}
                if self._interval
                else aggregate_windows_in_shared_passes(
                    records, self._windows, ["calories"]
                )
            )

        @inheritable_thread_target(records.sparkSession)
        def advance_monitor(monitor: Monitor, batch: MonitorBatch) -> DataFrame:
            state = self._states[monitor]
            if not self._interval:
                return monitor.updates(
                    state.save(
                        label, monitor.advance(batch, state.latest(before=label))
                    )
                )
            history = materialize(monitor.history(records, state.latest(before=label)))
            state.save(label, history.filter("is_last").drop("is_last", INTERVAL))
            return monitor.updates(
                history.filter(F.col(INTERVAL).isNotNull()).drop("is_last")
            )

        with ThreadPoolExecutor() as pool:
            batch = MonitorBatch(
                records,
                count,
                pool.submit(copy_context().run, compute_shared_aggregates),
            )
            futures = [
                pool.submit(copy_context().run, advance_monitor, monitor, batch)
                for monitor in self._states
            ]
            return [future.result() for future in futures]

    def _with_intervals(self, records: DataFrame, label: str) -> DataFrame:
        previous_state = self._stream_time.latest(before=label)
        previous_stream_time = previous_state and previous_state.first().stream_time
        interval_records = materialize(
            with_intervals(records, self._interval, previous_stream_time)
        )
        new_stream_time = F.coalesce(F.max("stream_time"), F.lit(previous_stream_time))
        self._stream_time.save(
            label, interval_records.agg(new_stream_time.alias("stream_time"))
        )
        return interval_records
