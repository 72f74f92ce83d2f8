"""Plans for approximate statistics on the input topics and models trained on the product table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.models.calories import estimate_calories
from brewflow.models.milk_types import classify_milk_types
from brewflow.models.nutrition_profiles import cluster_nutrition_profiles
from brewflow.operators.columns import union_by_name
from brewflow.operators.decoding import decode_valid_drinks
from brewflow.operators.profiles import (
    estimate_daily_calorie_percentiles,
    hot_keys,
    lateness_percentiles,
)
from brewflow.plans.workspace import Workspace
from brewflow.sources.dataset import INPUT_TOPICS, read_table, stream_table
from brewflow.streaming.product_windows import PRODUCT_VARIETY, product_variety_job


def distinct_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published approximate distinct product count per milk type and hour."""
    workspace = Workspace(spark)
    product_variety_job(
        stream_table(spark, data_dir, "drink_records"),
        workspace.topics,
        workspace.checkpoint,
    ).catch_up()
    return workspace.standing_fields(
        topic_names.PRODUCT_VARIETY, PRODUCT_VARIETY, *PRODUCT_VARIETY.names
    )


def calorie_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper calorie percentiles per milk type, for evaluating the calorie threshold."""
    return estimate_daily_calorie_percentiles(
        decode_valid_drinks(read_table(spark, data_dir, "drink_records"))
    )


def lateness_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lateness percentiles of out-of-order records per input topic, for tuning grace periods."""
    return _profile_input_topics(spark, data_dir, lateness_percentiles)


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.2% of an input topic's keyed records."""
    return _profile_input_topics(spark, data_dir, hot_keys)


def calorie_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each serving's calories from its nutrients using linear regression."""
    return estimate_calories(
        read_table(spark, data_dir, "coffee_products"), Workspace(spark).output
    )


def nutrition_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each serving to one of eight nutrition profile clusters."""
    return cluster_nutrition_profiles(
        read_table(spark, data_dir, "coffee_products"), Workspace(spark).output
    )


def milk_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each serving's milk type from its nutrition values using a decision tree."""
    return classify_milk_types(
        read_table(spark, data_dir, "coffee_products"), Workspace(spark).output
    )


def _profile_input_topics(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_by_name(
        profile_fn(read_table(spark, data_dir, table)).select(
            F.lit(topic).alias("topic"), "*"
        )
        for topic, table in INPUT_TOPICS.items()
    )
