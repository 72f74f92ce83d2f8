"""Window aggregation with per-record late-data handling in arrival order.

*Stream time* is the maximum ``ts`` of the records that have arrived so far, in ``seq`` order. A window accepts a
record only while its end plus the grace period is later than the stream time. A Spark watermark cannot express this:
it advances only between micro-batches, so which records it drops depends on the batch boundaries.

Only results that expose each record's stream time require sorted records. Aggregates only need each window's
*closing position*: the first ``seq`` whose event time reaches the window end plus the grace period. That is computed
with a scan over windows, without shuffling or sorting the records themselves.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow.functions.times import bucket_start, to_millis
from brewflow.operators.columns import explode_mappings
from brewflow.operators.lookups import LookupTable
from brewflow.operators.ordered import Ordering, running_max, running_min
from brewflow.operators.windows import (
    CALORIE_WINDOWS,
    THROUGHPUT_WINDOWS,
    TimeWindows,
    count_messages,
)
from brewflow.storage import materialize

GRACE_SECONDS = (0, 5, 30, 300, 3_600, 86_400)


def with_stream_time(records: DataFrame, order: Ordering | None = None) -> DataFrame:
    """Add ``stream_time``, the maximum event time up to and including each record, in epoch milliseconds."""
    order = order or Ordering.of(records, "seq")
    return order.scan(records, stream_time=running_max(F.unix_millis("ts")))


def lateness(records: DataFrame) -> DataFrame:
    """Return ``lateness_ms``, the lag behind stream time, for each out-of-order record."""
    stream_times = with_stream_time(records.select("seq", "ts"))
    delays = stream_times.select(
        "seq", (F.col("stream_time") - F.unix_millis("ts")).alias("lateness_ms")
    )
    return delays.filter(F.col("lateness_ms") > 0)


def evaluate_window_acceptance(
    records: DataFrame,
    tumbling: TimeWindows = THROUGHPUT_WINDOWS,
    hopping: TimeWindows = CALORIE_WINDOWS,
) -> DataFrame:
    """Return one row per record and containing window, with a flag for whether the window ``accepted`` it."""
    specs = {"tumbling": tumbling, "hopping": hopping}
    starts_by_type = explode_mappings(
        *[
            {"window_type": F.lit(name), "starts": spec.starts()}
            for name, spec in specs.items()
        ]
    )
    acceptance_exprs = [
        F.when(
            F.col("window_type") == name, specs[name].is_open_at(F.col("stream_time"))
        )
        for name in specs
    ]
    return (
        with_stream_time(records.select("seq", "ts"))
        .select("*", starts_by_type)
        .select(
            "seq",
            "window_type",
            F.explode("starts").alias("window_start"),
            "stream_time",
        )
        .withColumn("accepted", F.coalesce(*acceptance_exprs))
    )


def advance_windows(
    records: DataFrame,
    windows: TimeWindows,
    sum_columns: Sequence[str] = (),
    previous_state: DataFrame | None = None,
    preaggregated: DataFrame | None = None,
) -> DataFrame:
    """Aggregate new records into their windows, resuming from ``previous_state``, this function's previous result.

    The result has one row for each window that was still open or has accepted a record: ``message_count``,
    ``total_{name}`` for each of ``sum_columns``, ``latest_ms`` (its maximum event time) and ``is_changed``. The record
    that sets the stream time is always accepted, so the maximum ``latest_ms`` in the result is the stream time.

    If ``preaggregated`` results from :func:`aggregate_windows_in_shared_passes` are given, the records are not reread.
    """
    increments = _record_increments(sum_columns)
    accepted = preaggregated
    if preaggregated is None:
        assigned = _with_closing_positions(records, windows, {"closed_by": windows})
        accepted = assigned.filter(~_is_too_late("closed_by")).withColumns(
            {**increments, "latest_ms": F.unix_millis("ts")}
        )
    partial_aggs = accepted.select(
        "window_start", *increments, "latest_ms", F.lit(True).alias("is_changed")
    )
    if previous_state is not None:
        previous_stream_time = F.coalesce(
            previous_state.agg(F.max("latest_ms")).scalar(), "window_start"
        )
        partial_aggs = partial_aggs.unionByName(
            previous_state.withColumn("is_changed", F.lit(False))
        ).filter(windows.is_open_at(previous_stream_time))
    elif preaggregated is not None:
        return partial_aggs
    return partial_aggs.groupBy("window_start").agg(
        *[F.sum(name).alias(name) for name in increments],
        F.max("latest_ms").alias("latest_ms"),
        F.bool_or("is_changed").alias("is_changed"),
    )


def aggregate_windows_in_shared_passes(
    records: DataFrame, specs: Sequence[TimeWindows], sum_columns: Sequence[str] = ()
) -> dict[TimeWindows, DataFrame]:
    """Aggregate several window specs in two shared passes, returning one row per window that accepts a record.

    Passes can be shared if the spec with the smallest advance includes the windows of all the others. If it does not,
    or there are fewer than two specs, nothing is computed and the result is empty.
    """
    finest_spec = min(specs, key=lambda spec: spec.advance_ms, default=None)
    if len(specs) < 2 or not all(map(finest_spec.includes, specs)):
        return {}
    specs_by_column = {f"closed_by_{index}": spec for index, spec in enumerate(specs)}
    increments = _record_increments(sum_columns)
    agg_exprs = []
    for closing_column in specs_by_column:
        is_on_time = ~_is_too_late(closing_column)
        agg_exprs += [
            F.sum(F.when(is_on_time, increment)).alias(f"{closing_column}_{name}")
            for name, increment in increments.items()
        ]
        agg_exprs.append(
            F.max(F.when(is_on_time, F.unix_millis("ts"))).alias(
                f"{closing_column}_latest_ms"
            )
        )
    is_too_late_for_all = reduce(and_, map(_is_too_late, specs_by_column))
    accepted = _with_closing_positions(records, finest_spec, specs_by_column).filter(
        ~is_too_late_for_all
    )
    window_aggs = materialize(accepted.groupBy("window_start").agg(*agg_exprs))
    start = F.col("window_start")

    def select_aggregates(closing_column: str, spec: TimeWindows) -> DataFrame:
        spec_aggs = window_aggs.select(
            start,
            *[
                F.col(f"{closing_column}_{name}").alias(name)
                for name in (*increments, "latest_ms")
            ],
        )
        return spec_aggs.filter(spec.has_start() & (F.col("message_count") > 0))

    return {
        spec: select_aggregates(closing_column, spec)
        for closing_column, spec in specs_by_column.items()
    }


def compute_live_counts(
    records: DataFrame, windows: TimeWindows = THROUGHPUT_WINDOWS
) -> DataFrame:
    """Return each window's ``message_count`` as a live monitor reports it, excluding late records."""
    return advance_windows(records.select("seq", "ts"), windows).select(
        "window_start", "message_count"
    )


def find_count_corrections(
    records: DataFrame, published: DataFrame, windows: TimeWindows = THROUGHPUT_WINDOWS
) -> DataFrame:
    """Return the windows whose published ``message_count`` differs from the count of all their records."""
    corrected = count_messages(records, windows).withColumnRenamed(
        "message_count", "corrected_count"
    )
    comparison = corrected.join(published, "window_start", "left").select(
        "window_start",
        F.zeroifnull("message_count").alias("live_count"),
        "corrected_count",
        F.when(F.col("message_count").isNull(), "insert")
        .otherwise("update")
        .alias("change_type"),
    )
    return comparison.filter(F.col("live_count") != F.col("corrected_count"))


def sweep_grace_periods(
    records: DataFrame,
    windows: TimeWindows = THROUGHPUT_WINDOWS,
    grace_seconds: Sequence[int] = GRACE_SECONDS,
) -> DataFrame:
    """Measure tumbling-window data loss for each grace period. All periods share the passes over the records."""
    specs = {
        f"closed_by_{grace}": replace(windows, grace=timedelta(seconds=grace))
        for grace in grace_seconds
    }
    assigned = _with_closing_positions(records.select("seq", "ts"), windows, specs)
    window_counts = assigned.groupBy("window_start").agg(
        F.count("*").alias("records"),
        *[
            F.count_if(_is_too_late(f"closed_by_{grace}")).alias(f"dropped_{grace}")
            for grace in grace_seconds
        ],
    )

    def build_loss_metrics(grace: int) -> dict[str, Column]:
        dropped = F.col(f"dropped_{grace}")
        return {
            "grace_seconds": F.lit(grace),
            "accepted_records": F.zeroifnull(F.sum(F.col("records") - dropped)),
            "dropped_records": F.zeroifnull(F.sum(dropped)),
            "short_windows": F.count_if(dropped > 0),
            "lost_windows": F.count_if(dropped == F.col("records")),
        }

    return window_counts.select(
        explode_mappings(*map(build_loss_metrics, grace_seconds))
    )


def _record_increments(sum_columns: Sequence[str]) -> dict[str, Column]:
    """Return expressions for an accepted record's contribution to its window's totals."""
    return {
        "message_count": F.lit(1).cast("long"),
        **{f"total_{name}": F.col(name).cast("long") for name in sum_columns},
    }


def _is_too_late(closing_position: str) -> Column:
    return F.coalesce(F.col("seq") > F.col(closing_position), F.lit(False))


def _with_closing_positions(
    records: DataFrame, windows: TimeWindows, specs: Mapping[str, TimeWindows]
) -> DataFrame:
    """Return one row per record and window, with a closing position for each named spec that ``windows`` includes.

    The position is null if no record closes the window or the window is not in that spec. ``records`` is read twice.
    """
    event_time = F.unix_millis("ts")
    advance_ms = windows.advance_ms
    start = F.col("window_start")

    # Find the latest window each record closes; this implicitly closes all earlier windows.
    max_ended_start = event_time - windows.length_ms
    last_closed_starts = [
        bucket_start(max_ended_start - to_millis(spec.grace), spec.advance_ms).alias(
            name
        )
        for name, spec in specs.items()
    ]
    slots = records.groupBy(
        bucket_start(event_time, advance_ms).alias("newest"), *last_closed_starts
    ).agg(F.min("seq").alias("first_seq"))

    containing_starts = [
        F.col("newest") - offset_ms
        for offset_ms in range(0, windows.length_ms, advance_ms)
    ]
    window_groups = slots.withColumn(
        "window_start", F.explode(F.array(*containing_starts, *specs))
    ).groupBy(start)
    direct_positions = window_groups.agg(
        *[
            F.min(F.when(F.col(name) == start, F.col("first_seq"))).alias(name)
            for name in specs
        ]
    )
    closing_positions = (
        windows.order()
        .reversed()
        .scan(direct_positions, **{name: running_min(F.col(name)) for name in specs})
    )
    position_exprs = {
        name: F.when(spec.has_start(), F.col(name)) for name, spec in specs.items()
    }
    window_lookup = LookupTable(
        closing_positions.withColumns(position_exprs), ["window_start"]
    )
    if window_lookup.is_small or advance_ms == windows.length_ms:
        return window_lookup.join(windows.assign(records))

    # The join may shuffle the records, so explode them into overlapping windows only after joining.
    slot = F.explode(
        F.sequence(start, start + (windows.length_ms - 1), F.lit(advance_ms))
    ).alias("slot")
    slot_groups = window_lookup.table.select(
        slot, F.struct("*").alias("window")
    ).groupBy("slot")
    slot_lookup = LookupTable(
        slot_groups.agg(F.collect_list("window").alias("windows")), ["slot"]
    )
    joined = slot_lookup.join(
        records.withColumn("slot", bucket_start(event_time, advance_ms))
    )
    return joined.select(*records.columns, F.inline("windows")).filter(
        event_time < start + windows.length_ms
    )
