"""Route records to topics based on their content, leaving the payloads unchanged.

The destination is stored in a ``topic`` column, so routing to any number of topics takes one pass and no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.drinks import (
    CALORIE_THRESHOLD,
    is_high_band,
    is_high_calorie,
    milk_type,
)
from brewflow.operators.decoding import (
    OK,
    decode_drinks,
    decode_valid_drinks,
    decode_valid_nutrition,
)
from brewflow.schemas import DRINK, RECORD


def filter_high_calorie_drinks(
    records: DataFrame, threshold: int = CALORIE_THRESHOLD
) -> DataFrame:
    """Return the drinks above the calorie threshold as typed rows."""
    drinks = decode_valid_drinks(records, also=DRINK.names).filter(
        is_high_calorie(F.col("calories"), threshold)
    )
    return drinks.select("seq", "msg_key", "ts", *DRINK.names)


def route_high_calorie(
    records: DataFrame, threshold: int = CALORIE_THRESHOLD, strict: bool = False
) -> DataFrame:
    """Route drinks above the threshold to ``{milk type}_drinks``, and invalid records to the reject topic."""
    decoded = decode_drinks(records, strict=strict)
    to_route = decoded.filter(
        (F.col("status") != OK) | is_high_calorie(F.col("calories"), threshold)
    )
    return _route_or_reject(
        to_route,
        F.concat(milk_type(F.col("milk")), F.lit("_drinks")),
        topic_names.ROUTING_REJECTS,
    )


def branch_by_milk(records: DataFrame) -> DataFrame:
    """Route every drink to the topic named after its milk type, which also becomes its key."""
    branch = milk_type(F.col("milk"))
    decoded = decode_drinks(records, required=["milk"]).withColumn(
        "msg_key", F.coalesce(branch, "msg_key")
    )
    return _route_or_reject(decoded, branch, topic_names.BRANCH_REJECTS)


def split_calorie_bands(
    records: DataFrame, threshold: int = CALORIE_THRESHOLD
) -> DataFrame:
    """Route nutrition records to the high- or low-calorie topic, dropping those without a valid calorie value."""
    is_high = is_high_band(F.col("calories"), threshold)
    band_topic = F.when(is_high, topic_names.HIGH_CALORIE_NUTRITION).otherwise(
        topic_names.LOW_CALORIE_NUTRITION
    )
    return decode_valid_nutrition(records).select(
        band_topic.alias("topic"), *RECORD.names
    )


def _route_or_reject(decoded: DataFrame, topic: Column, reject_topic: str) -> DataFrame:
    is_valid = F.col("status") == OK
    return decoded.select(
        F.when(is_valid, topic).otherwise(reject_topic).alias("topic"),
        *RECORD.names,
        F.when(~is_valid, F.col("status")).alias("reason"),
    )
