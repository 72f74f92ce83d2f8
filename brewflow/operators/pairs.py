"""Pair high- and low-calorie readings of the same product within a time window.

Joining on the key alone would cross join all readings of a product in a single task. The join key therefore includes
a time bucket (``cell``), so only nearby readings are compared. Skewed buckets are also salted on both sides
(``high_lane`` and ``low_lane``), so each combination of high and low salts can be joined in a separate task.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.drinks import CALORIE_THRESHOLD, is_high_band
from brewflow.functions.payloads import encode
from brewflow.functions.times import bucket_number, to_millis
from brewflow.operators.decoding import decode_valid_nutrition
from brewflow.operators.lookups import LookupTable
from brewflow.schemas import JOINED_PAIR, LONG, struct_of
from brewflow.storage import materialize

READINGS_PER_SALT = 1_000

# Published with every pair, to trace it back to its two source readings.
PAIR_ORIGIN_SCHEMA = struct_of(high_seq=LONG, low_seq=LONG)

_SALT_COUNT_COLUMNS = ("high_lanes", "low_lanes")
_JOIN_KEYS = ("cell", "high_lane", "low_lane")


@dataclass(frozen=True)
class PairRule:
    """Join condition: same key, at most ``reach`` apart, one reading at or above the threshold and one below it."""

    reach: timedelta = timedelta(minutes=5)
    threshold: int = CALORIE_THRESHOLD

    def __post_init__(self) -> None:
        if self.reach_ms < 1:
            raise ValueError("The reach must be at least a millisecond")

    @property
    def reach_ms(self) -> int:
        return to_millis(self.reach)


FIVE_MINUTE_PAIRS = PairRule()


def decode_keyed_readings(
    records: DataFrame, rule: PairRule = FIVE_MINUTE_PAIRS, named: bool = False
) -> DataFrame:
    """Decode valid, keyed nutrition records into ``calories``, ``is_high`` and, if ``named``, ``product_name``."""
    name_cols = ["product_name"] if named else []
    readings = decode_valid_nutrition(
        records.filter(F.col("msg_key").isNotNull()), also=name_cols
    )
    is_high = is_high_band(F.col("calories"), rule.threshold).alias("is_high")
    return readings.select("msg_key", is_high, "seq", "ts", "calories", *name_cols)


def find_batch_pairs(
    readings: DataFrame,
    rule: PairRule = FIVE_MINUTE_PAIRS,
    per_lane: int = READINGS_PER_SALT,
) -> DataFrame:
    """Return all pairs in a batch: ``msg_key`` plus the other columns, prefixed with ``high_`` and ``low_``.

    The salt count scales with the size of each time bucket, so salting only replicates rows in skewed buckets.
    """
    return find_new_pairs(materialize(readings), None, rule, per_lane)


def find_new_pairs(
    incoming: DataFrame,
    buffered: DataFrame | None,
    rule: PairRule,
    per_lane: int = READINGS_PER_SALT,
) -> DataFrame:
    """Pair the materialized ``incoming`` readings with each other and with previously ``buffered`` readings."""
    high, low = _assign_time_buckets(incoming, rule)
    if buffered is not None:
        # Split each bucket in two so that buffered readings are not joined with each other again: the first half joins
        # new highs with all lows, and the second joins buffered highs with new lows.
        buffered_high, buffered_low = _filter_buffered_readings(
            buffered, high, low, rule
        )
        high = _assign_half_bucket(high, 0).unionByName(
            _assign_half_bucket(buffered_high, 1)
        )
        low = _assign_half_bucket(low.unionByName(buffered_low), 0).unionByName(
            _assign_half_bucket(low, 1)
        )
    salt_counts = (
        high.unionByName(low)
        .groupBy("msg_key", "cell")
        .agg(
            F.ceil(F.count_if(F.col("is_high")) / per_lane).alias("high_lanes"),
            F.ceil(F.count_if(~F.col("is_high")) / per_lane).alias("low_lanes"),
        )
    )
    skewed_buckets = LookupTable(
        salt_counts.filter(F.greatest(*_SALT_COUNT_COLUMNS) > 1), ["msg_key", "cell"]
    )
    return _join_readings(skewed_buckets.join(high), skewed_buckets.join(low), rule)


def build_pair_table(pairs: DataFrame) -> DataFrame:
    """Convert pairs to typed rows; ``lag_ms`` is the low reading's timestamp minus the high reading's."""
    return pairs.select(
        "high_seq",
        "low_seq",
        "msg_key",
        F.col("high_calories").alias("high_calorie_value"),
        F.col("low_calories").alias("low_calorie_value"),
        (F.unix_millis("low_ts") - F.unix_millis("high_ts")).alias("lag_ms"),
    )


def build_pair_records(
    pairs: DataFrame, topic: str = topic_names.JOINED_NUTRITION
) -> DataFrame:
    """Encode pairs of named readings as records with the later timestamp. The value is null if either name is null."""
    columns = ["high_product_name", "high_calories", "low_product_name", "low_calories"]
    has_names = (
        F.col("high_calorie_product").isNotNull()
        & F.col("low_calorie_product").isNotNull()
    )
    return pairs.withColumnsRenamed(dict(zip(columns, JOINED_PAIR.names))).select(
        F.lit(topic).alias("topic"),
        "msg_key",
        F.when(has_names, encode(JOINED_PAIR)).alias("msg_value"),
        F.greatest("high_ts", "low_ts").alias("ts"),
        *PAIR_ORIGIN_SCHEMA.names,
    )


def _assign_time_buckets(
    readings: DataFrame, rule: PairRule
) -> tuple[DataFrame, DataFrame]:
    """Bucket high and low readings by time, replicating the rarer highs to both buckets their join window overlaps."""
    ts_ms = F.unix_millis("ts")
    bucket_ms = 2 * rule.reach_ms
    buckets = F.array(
        bucket_number(ts_ms - rule.reach_ms, bucket_ms),
        bucket_number(ts_ms + rule.reach_ms, bucket_ms),
    )
    high = readings.filter(F.col("is_high")).withColumn("cell", F.explode(buckets))
    low = readings.filter(~F.col("is_high")).withColumn(
        "cell", bucket_number(ts_ms, bucket_ms)
    )
    return high, low


def _filter_buffered_readings(
    buffered: DataFrame, high: DataFrame, low: DataFrame, rule: PairRule
) -> tuple[DataFrame, DataFrame]:
    """Return buffered highs and lows sharing a bucket with a new reading of the other band. Older files are pruned."""
    incoming = high.unionByName(low)
    min_ts_ms = incoming.agg(F.min(F.unix_millis("ts")) - rule.reach_ms).first()[0]
    buffered_high, buffered_low = _assign_time_buckets(
        buffered.filter(
            F.col("ts") >= F.timestamp_millis(F.lit(min_ts_ms).cast("long"))
        ),
        rule,
    )
    match_keys = incoming.select(
        "msg_key", "cell", (~F.col("is_high")).alias("is_high")
    ).distinct()
    matched = materialize(
        LookupTable(match_keys, match_keys.columns).join(
            buffered_high.unionByName(buffered_low), "left_semi"
        )
    )
    return matched.filter(F.col("is_high")), matched.filter(~F.col("is_high"))


def _assign_half_bucket(readings: DataFrame, half: int) -> DataFrame:
    return readings.withColumn("cell", 2 * F.col("cell") + half)


def _join_readings(high: DataFrame, low: DataFrame, rule: PairRule) -> DataFrame:
    join_window = F.lit(rule.reach)
    is_in_window = F.col("low_ts").between(
        F.col("high_ts") - join_window, F.col("high_ts") + join_window
    )
    joined = _assign_salt_grid(high, "high", "low").join(
        _assign_salt_grid(low, "low", "high"), ["msg_key", *_JOIN_KEYS]
    )
    return joined.filter(is_in_window).drop(*_JOIN_KEYS)


def _assign_salt_grid(readings: DataFrame, band: str, other_band: str) -> DataFrame:
    """Salt each reading and replicate it across the other band's salts, so that each pair is joined exactly once."""

    def get_salt_count(band_name: str) -> Column:
        return F.greatest(f"{band_name}_lanes", F.lit(1)).cast("long")

    value_cols = [
        name
        for name in readings.columns
        if name not in ("msg_key", "cell", "is_high", *_SALT_COUNT_COLUMNS)
    ]
    return readings.select(
        "msg_key",
        "cell",
        F.pmod(F.xxhash64("seq"), get_salt_count(band)).alias(f"{band}_lane"),
        F.explode(F.sequence(F.lit(0), get_salt_count(other_band) - 1)).alias(
            f"{other_band}_lane"
        ),
        *[F.col(name).alias(f"{band}_{name}") for name in value_cols],
    )
