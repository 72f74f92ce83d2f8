"""Sessionize drinks by milk type in arrival order. Closed sessions never reopen.

The rule is sequential. A session closes once stream time is more than the inactivity gap past its last record. A
record joins its type's open session if it is within the gap of the session bounds; otherwise it opens a session, or
is dropped if it is more than the gap behind stream time. Three invariants allow parallel evaluation:

1. A type has an open session if and only if its maximum event time so far is within the gap of stream time.
2. A session opens later than all previous records of its type, so a running maximum identifies each record's session.
3. A record that is no older than the session's opening record is always accepted.

That leaves *backdated* records, whose event time precedes the opening record's. Each is accepted if it is within the
gap of the current session start, and may move the start earlier. These are folded sequentially in bounded chunks.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from brewflow.functions.drinks import MILK_TYPES
from brewflow.functions.times import bucket_number, to_millis
from brewflow.operators.columns import union_by_name
from brewflow.operators.ordered import Ordering, running_count, running_max
from brewflow.operators.sessions import (
    CALORIE_AGGREGATIONS,
    SESSION_GAP,
    build_session_merge_exprs,
    to_single_drink_sessions,
)
from brewflow.schemas import SESSION_METRICS, select_fields
from brewflow.storage import materialize, materialize_with, create_empty_df

CHUNK_RECORDS = 25_000

# Columns holding the last published values of an already open session, mapped to their source columns.
PUBLISHED_COLUMNS = {
    "published_start": "session_start",
    "published_end": "session_end",
    "published_count": "message_count",
}

SESSION_KEY = ("milk_type", "opened_at")

_STATE_SCHEMA = select_fields(
    SESSION_METRICS, "milk_type", "session_start", "session_end", *CALORIE_AGGREGATIONS
)


def advance_sessions(
    drinks: DataFrame,
    gap: timedelta = SESSION_GAP,
    previous_state: DataFrame | None = None,
    chunk_records: int = CHUNK_RECORDS,
    count: int | None = None,
) -> DataFrame:
    """Sessionize new drinks, resuming from ``previous_state``, this function's previous result.

    The result has one row for each session that was still open or has been opened since: ``milk_type``, its bounds,
    count and calorie range, and the ``PUBLISHED_COLUMNS``, which are null for a new session.

    Passing the row ``count`` of ``drinks``, or an upper bound, saves a pass over them. It never changes the result.
    """
    agg_exprs = build_session_merge_exprs(
        {**CALORIE_AGGREGATIONS, **dict.fromkeys(PUBLISHED_COLUMNS, F.max)}
    )
    partial_sessions = build_partial_sessions(
        drinks, gap, previous_state, chunk_records, count=count
    )
    return partial_sessions.groupBy(*SESSION_KEY).agg(*agg_exprs).drop("opened_at")


def build_partial_sessions(
    drinks: DataFrame,
    gap: timedelta,
    previous_state: DataFrame | None,
    chunk_records: int = CHUNK_RECORDS,
    stages: Sequence[str] = (),
    count: int | None = None,
) -> DataFrame:
    """Return partial aggregates by ``SESSION_KEY`` for the accepted drinks and the open sessions in ``previous_state``.

    ``stages`` are additional grouping columns, which must be non-decreasing in ``seq`` order.
    """
    gap_ms = to_millis(gap)
    order = Ordering.of(drinks, "seq", count=count)
    open_sessions = _get_open_sessions(
        (
            create_empty_df(drinks.sparkSession, _STATE_SCHEMA)
            if previous_state is None
            else previous_state
        ),
        gap_ms,
    )
    segments = materialize(
        _find_candidate_segments(
            drinks,
            order,
            gap_ms,
            [] if previous_state is None else open_sessions.collect(),
            stages,
        )
    )
    assigned = order.scan(
        segments,
        ["milk_type"],
        few_groups=True,
        opened_at=running_max(F.col("opened_at")),
    )

    # Aggregate a session's unconditionally accepted records into one row with a null seq; keep backdated ones separate.
    backdated_seq = F.when(
        F.col("session_start") < F.col("opened_at"), F.col("seq")
    ).alias("seq")
    aggregated = assigned.groupBy(*SESSION_KEY, *stages, backdated_seq).agg(
        *build_session_merge_exprs(CALORIE_AGGREGATIONS)
    )
    partial_sessions, metrics = materialize_with(aggregated, reaching=F.count("seq"))

    backdated = partial_sessions.filter(F.col("seq").isNotNull())
    if stages or metrics["reaching"] > chunk_records:
        backdated_aggs = _fold_in_chunks(
            backdated, order, gap_ms, chunk_records, stages
        )
    else:
        backdated_aggs = _fold_chunk_records(
            _collect_chunks(backdated, SESSION_KEY),
            SESSION_KEY,
            F.col("opened_at"),
            gap_ms,
        )
    return union_by_name(
        [open_sessions, partial_sessions.filter(F.col("seq").isNull()), backdated_aggs]
    )


def _get_open_sessions(state: DataFrame, gap_ms: int) -> DataFrame:
    """Return the sessions in ``state`` that are still open, at most one per milk type. One ends at the stream time."""
    stream_time = state.agg(F.max("session_end")).scalar()
    copied_columns = {
        name: F.col(source)
        for name, source in {**PUBLISHED_COLUMNS, "opened_at": "session_start"}.items()
    }
    return state.filter(F.col("session_end") >= stream_time - gap_ms).withColumns(
        copied_columns
    )


def _find_candidate_segments(
    drinks: DataFrame,
    order: Ordering,
    gap_ms: int,
    open_sessions: Sequence[Row],
    stages: Sequence[str],
) -> DataFrame:
    """Build session segments in the only ordered scan of all drinks, dropping drinks that no session can accept.

    A drink that is out of order within its milk type forms its own segment. The others are aggregated into one segment
    per session and range. A segment has ``opened_at`` if it is known to open a session or continue a saved one.
    """
    event_time = F.unix_millis("ts")
    seq = F.col("seq")
    saved_starts = {
        session.milk_type: F.lit(session.session_start) for session in open_sessions
    }
    saved_ends = {session.milk_type: session.session_end for session in open_sessions}

    previous_max_times = {
        milk_type: running_max(
            _value_for_milk_type({milk_type: event_time})
        ).before_own_row()
        for milk_type in MILK_TYPES
    }
    latest_times = {
        milk_type: F.greatest(milk_type, F.lit(saved_ends.get(milk_type)))
        for milk_type in MILK_TYPES
    }
    cutoff = F.greatest(event_time, *latest_times.values()) - gap_ms
    flagged = order.scan(order.ranged(drinks), **previous_max_times).withColumns(
        {
            "is_recent": event_time >= cutoff,
            "finds_none_open": F.coalesce(
                _value_for_milk_type(latest_times) < cutoff, F.lit(True)
            ),
            "is_in_order": F.coalesce(
                _value_for_milk_type(latest_times) <= event_time, F.lit(True)
            ),
        }
    )

    has_no_open_session = F.col("finds_none_open")
    is_in_order = F.col("is_in_order")
    range_window = order.within_range(["milk_type", *stages])
    segment_start_seq = F.coalesce(
        F.max(F.when(has_no_open_session, seq)).over(range_window),
        F.min(F.when(is_in_order, seq)).over(range_window),
    )
    candidates = flagged.filter(F.col("is_recent") | ~has_no_open_session).withColumns(
        {
            "seq": F.when(is_in_order, segment_start_seq).otherwise(seq),
            "opened_at": F.when(has_no_open_session, event_time).otherwise(
                _value_for_milk_type(saved_starts)
            ),
        }
    )
    segment_groups = to_single_drink_sessions(
        candidates, "seq", *SESSION_KEY, *stages
    ).groupBy("milk_type", "seq", *stages)
    return segment_groups.agg(
        *build_session_merge_exprs({**CALORIE_AGGREGATIONS, "opened_at": F.max})
    )


def _value_for_milk_type(values: Mapping[str, Column]) -> Column:
    """Return the value for the row's milk type, or null if there is none."""
    return F.coalesce(
        *[
            F.when(F.col("milk_type") == milk_type, value)
            for milk_type, value in values.items()
        ],
        F.lit(None),
    )


def _fold_in_chunks(
    records: DataFrame,
    order: Ordering,
    gap_ms: int,
    chunk_records: int,
    stages: Sequence[str],
) -> DataFrame:
    """Fold backdated records into partial session aggregates, iterating until the chunks converge.

    Each chunk depends on the session start produced by the preceding chunks. All chunks initially assume the opening
    time. Each iteration propagates the resulting starts and recomputes only stale chunks: those whose start has changed
    and that contain a rejected record. At least one more chunk is finalized per iteration, so the loop terminates.
    """
    keys = [*SESSION_KEY, *stages, "chunk"]
    numbered = order.scan(records, SESSION_KEY, number=running_count())
    chunks = materialize(
        _collect_chunks(
            numbered.withColumn(
                "chunk", bucket_number(F.col("number") - 1, chunk_records)
            ),
            keys,
        )
    )
    preceding_window = (
        Window.partitionBy(*SESSION_KEY)
        .orderBy(*stages, "chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    propagated_start = F.least(
        "opened_at", F.min("session_start").over(preceding_window)
    )
    is_stale = (F.col("assumed_start") != F.col("handed_on")) & (
        F.col("message_count") < F.col("offered")
    )

    chunk_aggs = _fold_chunk_records(chunks, keys, F.col("opened_at"), gap_ms)
    while True:
        chunk_aggs, metrics = materialize_with(
            chunk_aggs.withColumn("handed_on", propagated_start),
            stale=F.count_if(is_stale),
        )
        if not metrics["stale"]:
            return chunk_aggs
        stale_chunks = chunks.join(
            chunk_aggs.filter(is_stale).select(*keys, "handed_on"), keys
        )
        chunk_aggs = union_by_name(
            [
                chunk_aggs.filter(~is_stale),
                _fold_chunk_records(stale_chunks, keys, F.col("handed_on"), gap_ms),
            ]
        )


def _collect_chunks(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    record = F.struct(
        "seq",
        F.col("session_start").alias("time"),
        F.col("min_calories").alias("calories"),
    )
    return records.groupBy(*keys).agg(
        F.sort_array(F.collect_list(record)).alias("records")
    )


def _fold_chunk_records(
    chunks: DataFrame, keys: Sequence[str], initial_start: Column, gap_ms: int
) -> DataFrame:
    """Apply the session gap rule to each chunk's records in arrival order, from the given session start."""

    def build_accumulator(
        session_start: Column, count: Column, min_calories: Column, max_calories: Column
    ) -> Column:
        values = (session_start, count, min_calories, max_calories)
        return F.struct(
            *[
                value.alias(name)
                for value, name in zip(values, ["session_start", *CALORIE_AGGREGATIONS])
            ]
        )

    def merge_record(acc: Column, record: Column) -> Column:
        updated = build_accumulator(
            F.least(acc.session_start, record.time),
            acc.message_count + 1,
            F.least(acc.min_calories, record.calories),
            F.greatest(acc.max_calories, record.calories),
        )
        return F.when(record.time >= acc.session_start - gap_ms, updated).otherwise(acc)

    null_calories = F.lit(None).cast("int")
    result = F.aggregate(
        "records",
        build_accumulator(
            initial_start, F.lit(0).cast("long"), null_calories, null_calories
        ),
        merge_record,
    )
    record_count = F.size("records").alias("offered")
    return chunks.select(
        *keys,
        initial_start.alias("assumed_start"),
        record_count,
        F.inline(F.array(result)),
    )
