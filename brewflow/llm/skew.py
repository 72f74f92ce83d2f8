"""Mitigate data skew by salting hot keys across multiple tasks. The salt is stored in the ``lane`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the broadcast table of hot keys, which holds a few numbers per key. Keys beyond the cap are not salted.
MAX_HOT_KEYS = 500_000
ROWS_PER_SALT = 1_000


def find_hot_keys(
    key_counts: DataFrame, key: str, count_col: str, per_lane: int
) -> DataFrame:
    """Return the keys that need salting and their number of salts (``_lanes``). ``key_counts`` has one row per key."""
    hot_keys = (
        key_counts.filter(F.col(count_col) > per_lane)
        .orderBy(F.desc(count_col), key)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select(key, F.ceil(F.col(count_col) / per_lane).alias("_lanes"))


def with_salt(
    df: DataFrame, hot_keys: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Add the salt column ``lane``: 0 for regular keys, and 1 or higher for hot keys, based on a hash of ``by``."""
    return _with_salt_column(
        df,
        hot_keys,
        key,
        F.zeroifnull(F.pmod(F.xxhash64(*by, key), F.col("_lanes")) + 1),
    )


def replicate_across_salts(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Replicate each row once per salt (``lane``) of its key."""
    salts = F.coalesce(F.sequence(F.lit(1), F.col("_lanes")), F.array(F.lit(0)))
    return _with_salt_column(df, hot_keys, key, F.explode(salts))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    per_lane: int = ROWS_PER_SALT,
    by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Inner join ``df`` to a materialized lookup table, salting hot keys.

    ``lookup_df`` must have one row per key, with ``count_col`` holding the number of rows in ``df`` for that key.
    """
    hot_keys = find_hot_keys(lookup_df, key, count_col, per_lane)
    return (
        with_salt(df, hot_keys, key, by)
        .join(replicate_across_salts(lookup_df, hot_keys, key), [key, "lane"])
        .drop("lane")
    )


def _with_salt_column(
    df: DataFrame, hot_keys: DataFrame, key: str, salt: Column
) -> DataFrame:
    return (
        df.join(F.broadcast(hot_keys), key, "left")
        .withColumn("lane", salt)
        .drop("_lanes")
    )
