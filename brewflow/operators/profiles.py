"""Profile a topic's traffic. Estimates use mergeable sketches whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow.functions.drinks import CALORIE_THRESHOLD, is_high_calorie
from brewflow.functions.times import utc_date
from brewflow.operators.lateness import lateness
from brewflow.operators.windows import HOURLY_WINDOWS, TimeWindows

PERCENTILES = (50, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

# The distinct-count sketch keeps 2 ** 13 hashes: exact up to that many values, with a standard error of 1.1% beyond.
DISTINCT_SKETCH_BITS = 13

HOT_KEY_FRACTION = 0.002
MIN_HOT_KEY_FRACTION = 0.0002
KEY_BUCKETS = 2**16


def summarize_by_milk_type(
    drinks: DataFrame, threshold: int = CALORIE_THRESHOLD
) -> DataFrame:
    """Compute the drink count, high-calorie count and share, and total calories for each milk type."""
    high_calorie_count = F.count_if(is_high_calorie(F.col("calories"), threshold))
    return drinks.groupBy("milk_type").agg(
        F.count("*").alias("drink_count"),
        high_calorie_count.alias("high_calorie_count"),
        (high_calorie_count / F.count("*")).alias("high_calorie_share"),
        F.sum("calories").alias("total_calories"),
    )


def estimate_daily_calorie_percentiles(drinks: DataFrame) -> DataFrame:
    """Compute approximate calorie percentiles for each UTC day and milk type."""
    grouped = drinks.groupBy(utc_date(F.col("ts")).alias("event_date"), "milk_type")
    return grouped.agg(
        F.count("*").alias("message_count"),
        *_percentile_columns("calories", "calories"),
    )


def lateness_percentiles(records: DataFrame) -> DataFrame:
    """Return one row with the out-of-order record count, maximum lateness and approximate lateness percentiles."""
    return lateness(records).agg(
        F.count("*").alias("late_records"),
        F.max("lateness_ms").alias("max_lateness_ms"),
        *_percentile_columns("lateness_ms", "ms"),
    )


def product_variety(
    drinks: DataFrame, windows: TimeWindows = HOURLY_WINDOWS
) -> DataFrame:
    """Count records and estimate distinct keys per window and milk type, for batch or streaming input."""
    # Hash the keys because sketches ignore empty strings, which are valid keys.
    key_hash = F.when(F.col("msg_key").isNotNull(), F.xxhash64("msg_key"))
    distinct_estimate = F.theta_sketch_estimate(
        F.theta_sketch_agg(key_hash, DISTINCT_SKETCH_BITS)
    )
    return windows.aggregate(
        drinks,
        ["milk_type"],
        message_count=F.count("*"),
        distinct_products=distinct_estimate,
    )


def hot_keys(records: DataFrame, share: float = HOT_KEY_FRACTION) -> DataFrame:
    """Return the keys that account for at least ``share`` of the keyed records, with their record counts.

    Records are first counted in a fixed number of hash buckets. A hot key always falls in a hot bucket, and there are
    at most ``1 / share`` of those. Only their keys are counted individually, and no task merges the keys of all splits.
    """
    if not MIN_HOT_KEY_FRACTION <= share <= 1:
        raise ValueError(f"The share must lie between {MIN_HOT_KEY_FRACTION} and 1")
    bucket = F.pmod(F.xxhash64("msg_key"), F.lit(KEY_BUCKETS)).alias("bucket")
    keys = records.filter(F.col("msg_key").isNotNull()).select("msg_key", bucket)
    is_hot = F.try_divide("count", keys.agg(F.count("*")).scalar()) >= share
    hot_buckets = keys.groupBy("bucket").count().filter(is_hot)
    counts = (
        keys.join(F.broadcast(hot_buckets), "bucket", "semi").groupBy("msg_key").count()
    )
    return counts.filter(is_hot).withColumnRenamed("count", "estimated_records")


def _percentile_columns(col_name: str, unit: str) -> list[Column]:
    estimates = F.percentile_approx(
        col_name, [percentile / 100 for percentile in PERCENTILES], PERCENTILE_ACCURACY
    )
    return [
        estimates[i].alias(f"p{percentile}_{unit}")
        for i, percentile in enumerate(PERCENTILES)
    ]
