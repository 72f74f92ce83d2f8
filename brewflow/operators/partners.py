"""Analyze pairs of readings without computing the pairwise join.

A product's pair count grows quadratically with its readings, while these operators scale linearly.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewflow.functions.drinks import is_high_band
from brewflow.functions.times import bucket_number
from brewflow.operators.decoding import read_fields
from brewflow.operators.lookups import LookupTable
from brewflow.operators.pairs import FIVE_MINUTE_PAIRS, PairRule
from brewflow.operators.sessions import merge_sessions, build_session_merge_exprs
from brewflow.schemas import NUTRITION
from brewflow.storage import materialize

# Length of the time blocks used for counting, in join windows. Longer blocks replicate fewer rows at their boundaries.
JOIN_WINDOWS_PER_BLOCK = 8

_EPISODE_AGGREGATIONS = {"first_seq": F.min, "high_count": F.sum, "low_count": F.sum}


def summarize_pairs(
    readings: DataFrame, rule: PairRule = FIVE_MINUTE_PAIRS
) -> DataFrame:
    """Compute the high and low reading counts, pair count and mean calorie difference for each key.

    Totals of the low readings in a high reading's join window are the difference of two running sums. Readings are
    pre-aggregated per millisecond and partitioned into time blocks, so the block length bounds each task's sort.
    """
    is_high = F.col("is_high")
    ts_ms = F.col("time")
    window_ms = rule.reach_ms
    totals_per_ms = readings.groupBy("msg_key", F.unix_millis("ts").alias("time")).agg(
        F.count_if(is_high).alias("highs"),
        F.count_if(~is_high).alias("lows"),
        F.sum(F.when(is_high, F.col("calories")).otherwise(0)).alias("high_calories"),
        F.sum(F.when(~is_high, F.col("calories")).otherwise(0)).alias("low_calories"),
    )

    def get_block(epoch_ms: Column) -> Column:
        return bucket_number(epoch_ms, JOIN_WINDOWS_PER_BLOCK * window_ms)

    def sum_over_join_window(col_name: str) -> Column:
        by_time = Window.partitionBy("msg_key", "block").orderBy("time")
        sum_to_end = F.sum(col_name).over(
            by_time.rangeBetween(Window.unboundedPreceding, window_ms)
        )
        sum_before_start = F.sum(col_name).over(
            by_time.rangeBetween(Window.unboundedPreceding, -window_ms - 1)
        )
        return sum_to_end - F.coalesce(sum_before_start, F.lit(0))

    window_totals = (
        totals_per_ms.withColumn(
            "block",
            F.explode(
                F.sequence(get_block(ts_ms - window_ms), get_block(ts_ms + window_ms))
            ),
        )
        .withColumns(
            {
                "near_lows": sum_over_join_window("lows"),
                "near_calories": sum_over_join_window("low_calories"),
            }
        )
        .filter(F.col("block") == get_block(ts_ms))
    )

    def to_decimal(col_name: str) -> Column:
        return F.col(col_name).cast("decimal(19, 0)")

    pair_count = F.sum(F.col("highs") * F.col("near_lows"))
    gap_sum = F.sum(
        to_decimal("high_calories") * to_decimal("near_lows")
        - to_decimal("highs") * to_decimal("near_calories")
    )
    return window_totals.groupBy("msg_key").agg(
        F.sum("highs").alias("high_count"),
        F.sum("lows").alias("low_count"),
        pair_count.alias("pair_count"),
        F.try_divide(gap_sum.cast("double"), pair_count).alias("avg_calorie_gap"),
    )


def find_unpaired_records(
    records: DataFrame, rule: PairRule = FIVE_MINUTE_PAIRS
) -> DataFrame:
    """Return the unpaired nutrition records, each with the first ``reason`` that applies."""
    calories = F.col("calories")
    decoded = materialize(
        read_fields(records, NUTRITION, ["calories"]).select(
            "seq", "msg_key", "ts", "calories"
        )
    )
    classified = decoded.withColumn("is_high", is_high_band(calories, rule.threshold))
    can_pair = calories.isNotNull() & F.col("msg_key").isNotNull()
    unmatched = _with_match_timestamps(classified.filter(can_pair), rule).filter(
        F.col("early_partner").isNull()
    )
    reason = (
        F.when(calories.isNull(), "unreadable")
        .when(F.col("msg_key").isNull(), "null_key")
        .when(F.col("is_high"), "no_low_partner")
        .otherwise("no_high_partner")
    )
    unpaired = classified.filter(~can_pair).unionByName(
        unmatched.select(*classified.columns)
    )
    return unpaired.select("seq", "msg_key", "calories", reason.alias("reason"))


def group_into_episodes(
    readings: DataFrame, rule: PairRule = FIVE_MINUTE_PAIRS
) -> DataFrame:
    """Group paired readings into episodes, the connected components of the pair graph.

    If the time intervals of two pairs overlap, a reading of one is within the join window of both readings of the other
    and so pairs with one of them. Merging overlapping intervals therefore finds the episodes without a graph traversal.
    """
    ts_ms = F.unix_millis("ts")
    is_high = F.col("is_high")
    paired = _with_match_timestamps(materialize(readings), rule).filter(
        F.col("early_partner").isNotNull()
    )
    intervals = paired.withColumns(
        {
            "session_start": F.least(ts_ms, "early_partner"),
            "session_end": F.greatest(ts_ms, "late_partner"),
            "first_seq": F.col("seq"),
            "high_count": is_high.cast("long"),
            "low_count": (~is_high).cast("long"),
        }
    )
    # Readings with the same match belong to the same episode; pre-aggregating leaves at most four rows per time bucket.
    partial_episodes = (
        intervals.groupBy("msg_key", "early_partner")
        .agg(*build_session_merge_exprs(_EPISODE_AGGREGATIONS))
        .drop("early_partner")
    )
    return merge_sessions(
        partial_episodes, "msg_key", timedelta(0), _EPISODE_AGGREGATIONS
    ).select(
        "first_seq",
        "msg_key",
        F.col("session_start").alias("episode_start"),
        F.col("session_end").alias("episode_end"),
        "high_count",
        "low_count",
    )


def _with_match_timestamps(readings: DataFrame, rule: PairRule) -> DataFrame:
    """Add the match timestamps ``early_partner`` and ``late_partner``, both null for an unmatched reading.

    With time buckets of width ``rule.reach``, only four readings of the other band need checking: the first and last
    in the same bucket, the last in the previous bucket and the first in the next.
    """
    ts_ms = F.unix_millis("ts")
    bucket_offset = F.col("side")
    join_keys = ["msg_key", "is_high", "cell"]
    bucketed = readings.withColumn("cell", bucket_number(ts_ms, rule.reach_ms))
    bucket_bounds = bucketed.groupBy(*join_keys).agg(
        F.min(ts_ms).alias("first"), F.max(ts_ms).alias("last")
    )
    adjacent_bounds = bucket_bounds.withColumn(
        "side", F.explode(F.lit([-1, 0, 1]))
    ).withColumns({"cell": F.col("cell") - bucket_offset, "is_high": ~F.col("is_high")})
    candidates = {
        "before": (-1, "last"),
        "own_first": (0, "first"),
        "own_last": (0, "last"),
        "after": (1, "first"),
    }
    candidate_times = adjacent_bounds.groupBy(*join_keys).agg(
        *[
            F.max(F.when(bucket_offset == offset, F.col(bound))).alias(name)
            for name, (offset, bound) in candidates.items()
        ]
    )
    match_times = [
        F.when(F.abs(F.col(name) - ts_ms) <= rule.reach_ms, F.col(name))
        for name in candidates
    ]
    return (
        LookupTable(candidate_times, join_keys)
        .join(bucketed)
        .select(
            *readings.columns,
            F.least(*match_times).alias("early_partner"),
            F.greatest(*match_times).alias("late_partner")
        )
    )
